"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
from pyspark.errors import PythonException
from pyspark.sql.functions import get

from loglantern.llm.batches import flatten_text_bytes
from loglantern.llm.bpe import decode_tokens, encode_texts
from loglantern.llm.pretokenizer import code_point_classes, piece_offsets
from loglantern.session import create_small_df
from tests.comparison import assert_rows
from tests.llm.conftest import SPLIT_PATTERN

EDGE_CASE_CHARS = [*"'''stmdrevlS   \n\t\r\x1c\x85\xa0\u2028\u30001²٣.!_é\u0301中🙂\0"]
EDGE_CASE_CHARS += ["'re", "'ll", "'ve", "the", "<|endoftext|>"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    "texts",
    [
        generate_edge_case_texts(20_000),
        [""],
        ["", "'", "s", " ", "a", "'r", "e", ""],
        ["'s" * 500],
    ],
)
def test_pretokenizer_matches_split_pattern(texts):
    data, offsets = flatten_text_bytes(pa.array(texts))
    pieces = [
        bytes(data[start:end]).decode()
        for start, end in pairwise(piece_offsets(data, offsets, code_point_classes()))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks_path, library_encoding):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 20_001,
        " " * 3000,
        "wörd " * 150_000,
        *generate_edge_case_texts(500),
    ]
    texts += [
        "".join(rng.choices("abeo", k=length))
        for length in range(1, 70)
        for _ in range(5)
    ]
    docs_df = create_small_df(
        spark,
        [(text, 7, "x") for text in texts],
        "text string, token_ids int, `odd.name` string",
    )
    encoded_df = encode_texts(docs_df, ranks_path)
    assert encoded_df.columns == ["text", "odd.name", "token_ids", "token_starts"]

    def build_expected_row(text):
        token_ids = library_encoding.encode_ordinary(text or "")
        token_starts = [
            0,
            *accumulate(map(len, library_encoding.decode_tokens_bytes(token_ids))),
        ][:-1]
        return text, "x", token_ids, token_starts, (text or "").encode()

    assert_rows(decode_tokens(encoded_df, ranks_path), map(build_expected_row, texts))


def test_encodes_very_long_word_and_invalid_utf8(spark, ranks_path):
    docs_df = spark.range(1).selectExpr(
        "explode(array(repeat('ab', 200000), string(X'61FF62'))) AS text"
    )
    encoded_df = encode_texts(docs_df, ranks_path, with_decoded=True)
    assert_rows(
        encoded_df.select("decoded"), [(b"ab" * 200_000,), ("a\ufffdb".encode(),)]
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks_path):
    ids_df = create_small_df(spark, [(None,), ([],), ([-1],)], "token_ids array<int>")
    assert_rows(
        decode_tokens(ids_df.filter(get("token_ids", 0).isNull()), ranks_path, keep=[]),
        [(b"",), (b"",)],
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_tokens(ids_df, ranks_path).collect()
