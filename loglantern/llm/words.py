"""Vectorized word tokenization and shingling. A word is a sequence of characters other than ASCII whitespace."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from loglantern.llm.batches import (
    byte_slices,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    splitmix64,
    flatten_text_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _find_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased bytes, the interleaved word start and end positions, and per-text word offsets."""
    data, byte_offsets = flatten_text_bytes(
        pc.binary_join_element_wise(
            "", pc.ascii_lower(texts.cast(pa.string())), "", " "
        )
    )
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return data, boundaries, np.searchsorted(boundaries[::2], byte_offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, ignoring ASCII case, and per-text offsets into the hashes."""
    data, boundaries, offsets = _find_word_boundaries(texts)
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return splitmix64(
            splitmix64(uint64_windows[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, offsets


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shingles as one array per word position, and per-text shingle offsets.

    A text with at least one but fewer than ``width`` words produces a single zero-padded shingle.
    """
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return [
        words[position:][shingle_starts] for position in range(width)
    ], lengths_to_offsets(shingle_counts)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every ``width``-word shingle and per-text offsets, given the output of :func:`hash_words`."""
    (hashes, *remaining_columns), offsets = _shingle_words(word_hashes, offsets, width)
    for column in remaining_columns:
        hashes = splitmix64(hashes) + column
    return hashes, offsets


def _to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_groups = (
        np.sort(values[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [group[run_bounds(group)[:-1]] for group in sorted_groups]


def hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    return _to_sorted_sets(*hash_shingles(*hash_words(texts), width))


def exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free IDs that are only comparable within this batch."""
    data, boundaries, offsets = _find_word_boundaries(texts)
    words_and_separators = byte_slices(
        data, np.append(boundaries, len(data))
    ).dictionary_encode()
    columns, offsets = _shingle_words(
        words_and_separators.indices.to_numpy()[::2] + 1, offsets, width
    )
    rows = np.stack(columns, axis=1)
    shingles = byte_slices(
        rows.ravel().view(np.uint8), np.arange(len(rows) + 1) * width * rows.itemsize
    )
    return _to_sorted_sets(shingles.dictionary_encode().indices.to_numpy(), offsets)
