"""Byte-level BPE encoding and decoding with a published rank file. Token ids match ``tiktoken``."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglantern.llm.batches import (
    append_columns,
    byte_slices,
    flatten,
    unflatten,
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
    to_valid_utf8,
)
from loglantern.llm.merging import merge_pieces, build_pair_table
from loglantern.llm.pretokenizer import code_point_classes, piece_offsets

# Each task clears its cache of merged pieces once the estimated size exceeds this limit.
CACHE_BYTES = 48 * 1024 * 1024
_BYTES_PER_CACHED_PIECE = 130


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks single bytes"
        )
    return ranks


class Tokenizer:
    """Executor-side BPE tokenizer; see :func:`load_tokenizer`. Each task has its own cache of merged pieces."""

    def __init__(
        self,
        merges: Broadcast,
        classes: Broadcast,
        token_bytes: Broadcast,
        special_ids: dict[str, int],
    ):
        self.special_ids = special_ids
        self._merges = merges
        self._classes = classes
        self._token_bytes = token_bytes
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, which must have no nulls, into a flat array of token ids and per-text offsets."""
        data, offsets = flatten_text_bytes(texts)
        starts = piece_offsets(data, offsets, self._classes.value)
        pieces = byte_slices(data, starts).dictionary_encode()
        ids, id_bounds = self._merged(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        indices = pieces.indices.to_numpy()
        counts = np.diff(id_bounds)[indices]
        return (
            ids[concat_ranges(id_bounds[indices], counts)],
            lengths_to_offsets(counts)[np.searchsorted(starts, offsets)],
        )

    def _merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to distinct pieces, returning a flat array of token ids and per-piece offsets."""
        if self._cache_bytes > CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        cache = self._cache
        merged = merge_pieces(
            [piece for piece in pieces if piece not in cache], *self._merges.value
        )
        cache.update(merged)
        self._cache_bytes += _BYTES_PER_CACHED_PIECE * len(merged) + sum(
            map(len, chain(merged, merged.values()))
        )
        packed, bounds = flatten_text_bytes(
            pa.array([cache[piece] for piece in pieces], pa.binary())
        )
        return packed.view(np.int32), bounds // 4

    def token_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the final end offset."""
        _, bounds = self._token_bytes.value
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(bounds) - 1:
            raise ValueError("A token id is null or not in the vocabulary")
        return lengths_to_offsets(np.diff(bounds)[ids])

    def decode(self, ids: np.ndarray, id_bounds: np.ndarray) -> pa.Array:
        """Decode each range of ``ids`` to bytes."""
        data, bounds = self._token_bytes.value
        offsets = self.token_offsets(ids)
        return byte_slices(
            data[concat_ranges(bounds[ids], np.diff(offsets))], offsets[id_bounds]
        )


def load_tokenizer(
    spark: SparkSession, ranks_path: str, special_tokens: Sequence[str] = ()
) -> Tokenizer:
    """Read a rank file and broadcast its lookup tables, whose size does not depend on the corpus.

    ``special_tokens`` are assigned the ids after the last rank. They can be decoded, but encoding never emits them.
    """
    ranks = read_ranks(ranks_path)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
    token_bytes = flatten_text_bytes(
        pa.array([*tokens, *map(str.encode, special_tokens)])
    )
    tables = (ranks, build_pair_table(ranks)), code_point_classes(), token_bytes
    special_ids = {token: len(tokens) + i for i, token in enumerate(special_tokens)}
    return Tokenizer(*map(spark.sparkContext.broadcast, tables), special_ids)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    with_offsets: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text into a ``token_ids`` column, without a shuffle.

    ``with_offsets`` adds ``token_starts``, the UTF-8 byte offset of each token, so that any token span can be mapped
    back to its text. ``with_decoded`` adds ``decoded``, the bytes that the ids decode to, for a round-trip check in
    the same pass. The columns in ``keep`` (default: all) are retained unless a new column has the same name.

    Null or empty text produces no tokens. Strings that look like special tokens are encoded as ordinary text.
    Duplicate rows are each encoded, and empty input produces empty output.
    """
    tokenizer = load_tokenizer(docs.sparkSession, ranks_path)
    schema = (
        "token_ids array<int>"
        + ", token_starts array<int>" * with_offsets
        + ", decoded binary" * with_decoded
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = tokenizer.encode(texts)
        columns = [unflatten(ids, bounds)]
        if with_offsets:
            offsets = tokenizer.token_offsets(ids)
            starts = offsets[:-1] - np.repeat(offsets[bounds[:-1]], np.diff(bounds))
            columns.append(unflatten(starts.astype(np.int32), bounds))
        if with_decoded:
            columns.append(tokenizer.decode(ids, bounds))
        return columns

    return append_columns(docs, to_valid_utf8(text_col), encode, schema, keep)


def decode_tokens(
    encoded: DataFrame,
    ranks_path: str,
    ids_col: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode ``ids_col`` into a ``decoded`` column, which is binary because a token sequence may end mid-character.

    A null or empty array decodes to empty bytes. A null or out-of-vocabulary id raises an error.
    """
    tokenizer = load_tokenizer(encoded.sparkSession, ranks_path)

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [tokenizer.decode(*flatten(ids))]

    return append_columns(encoded, col(ids_col), decode, "decoded binary", keep)
