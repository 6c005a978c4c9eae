"""Text statistics for quality filtering in any language with space-delimited words."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loglantern.llm.batches import (
    append_columns,
    run_bounds,
    flatten_text_bytes,
    to_valid_utf8,
)
from loglantern.llm.pretokenizer import decode_code_points
from loglantern.llm.words import hash_shingles, hash_words

_CHAR_CLASSES = ("lower", "upper", "digit", "space", "sentence_end", "pause", "symbol")
# Sentence-ending punctuation, and other punctuation common in prose.
_SENTENCE_ENDS = ".!?…。！？"
_PAUSES = ",;:'\"()-–—‘’“”«»、，"

STATISTICS = (
    "chars",
    "words",
    "lines",
    *(f"{name}_share" for name in _CHAR_CLASSES),
    "chars_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "ended_line_share",
)


@functools.cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``_CHAR_CLASSES`` index. Uncased letters count as lowercase."""
    class_names = {
        "Lu": "upper",
        "Lt": "upper",
        "L": "lower",
        "M": "lower",
        "N": "digit",
        "Z": "space",
    }
    categories = (
        unicodedata.category(chr(code_point))
        for code_point in range(sys.maxunicode + 1)
    )
    get_class_id = functools.cache(
        lambda category: _CHAR_CLASSES.index(
            class_names.get(category) or class_names.get(category[0], "symbol")
        )
    )
    table = np.fromiter(map(get_class_id, categories), np.uint8)
    for name, characters in (
        ("space", "\t\n\v\f\r"),
        ("sentence_end", _SENTENCE_ENDS),
        ("pause", _PAUSES),
    ):
        table[list(map(ord, characters))] = _CHAR_CLASSES.index(name)
    return table


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's distinct hash count, maximum hash frequency, and number of consecutive repeats."""

    def count_repetitions(values: np.ndarray) -> tuple[int, int, int]:
        runs = run_bounds(np.sort(values))
        return (
            len(runs) - 1,
            (runs[1:] - runs[:-1]).max(initial=0),
            np.count_nonzero(values[1:] == values[:-1]),
        )

    return np.array(
        [
            count_repetitions(hashes[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
    ).T


def _line_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's non-blank lines: total, distinct, and ending in sentence-ending punctuation."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(pc.list_flatten(line_lists))
    non_blank = pc.not_equal(lines, "")
    lines, text_idx = (
        lines.filter(non_blank),
        pc.list_parent_indices(line_lists).filter(non_blank).to_numpy(),
    )
    distinct = np.unique(
        text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ) // max(len(lines), 1)
    ends_sentence = functools.reduce(
        pc.or_, (pc.ends_with(lines, end) for end in _SENTENCE_ENDS)
    ).to_numpy(False)
    return np.array(
        [
            np.bincount(idx, minlength=len(texts))
            for idx in (text_idx, distinct, text_idx[ends_sentence])
        ]
    )


def _compute_statistics(texts: pa.Array, class_lookup: np.ndarray) -> pa.Array:
    code_points, _, bounds = decode_code_points(*flatten_text_bytes(texts))
    class_ids = class_lookup.take(code_points)
    class_counts = np.array(
        [
            np.bincount(class_ids[a:b], minlength=len(_CHAR_CLASSES))
            for a, b in pairwise(bounds.tolist())
        ]
    ).T
    hashes, word_bounds = hash_words(texts)
    trigrams, trigram_bounds = hash_shingles(hashes, word_bounds, 3)
    chars = np.diff(bounds)
    words = np.diff(word_bounds)
    distinct_words, top_word_counts, consecutive_repeats = _repetition_counts(
        hashes, word_bounds
    )
    lines, distinct_lines, sentence_end_lines = _line_counts(texts)
    values = {
        "chars": chars,
        "words": words,
        "lines": lines,
        **{
            f"{name}_share": _share(counts, chars)
            for name, counts in zip(_CHAR_CLASSES, class_counts)
        },
        "chars_per_word": _share(
            chars - class_counts[_CHAR_CLASSES.index("space")], words
        ),
        "words_per_line": _share(words, lines),
        "distinct_word_share": _share(distinct_words, words),
        "top_word_share": _share(top_word_counts, words),
        "stutter_share": _share(consecutive_repeats, words),
        "distinct_trigram_share": _share(
            _repetition_counts(trigrams, trigram_bounds)[0], np.diff(trigram_bounds)
        ),
        "distinct_line_share": _share(distinct_lines, lines),
        "ended_line_share": _share(sentence_end_lines, lines),
    }
    return pa.StructArray.from_arrays(
        [values[name].astype(np.float64) for name in STATISTICS], STATISTICS
    )


def with_statistics(
    docs: DataFrame, output_col: str = "statistics", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a struct column of ``STATISTICS`` computed over the full ``text``. All are 0 for null or empty text.

    ``stutter_share`` is the fraction of words that repeat the previous word. ``keep`` lists the columns to retain.
    """
    class_lookup = docs.sparkSession.sparkContext.broadcast(_character_classes())
    schema = (
        f"{output_col} struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    )
    return append_columns(
        docs,
        to_valid_utf8("text"),
        lambda texts: [_compute_statistics(texts, class_lookup.value)],
        schema,
        keep,
    )
