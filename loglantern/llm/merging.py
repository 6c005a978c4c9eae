"""BPE merging: repeatedly merge the adjacent pair that forms the lowest-ranked token, leftmost first on ties."""

from __future__ import annotations

import heapq
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loglantern.llm.batches import flatten_text_bytes

# Pieces up to this length use a vectorized merge. It is quadratic in piece length, so longer pieces use a heap.
SHORT_PIECE_BYTES = 32

_NO_TOKEN = np.iinfo(np.int32).max

# The token ID of each byte, the sorted keys of all mergeable ID pairs, and the merged token ID for each pair.
PairTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_pair_table(ranks: dict[bytes, int]) -> PairTable:
    """Build a lookup table of all mergeable token pairs, ending in a maximal sentinel key for unmergeable pairs."""
    pairs = [(2**63 - 1, _NO_TOKEN)] + [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    keys, tokens = np.array(pairs).T
    order = np.argsort(keys)
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return byte_ids, keys[order], tokens[order].astype(np.int32)


def merge_pieces(
    pieces: list[bytes], ranks: dict[bytes, int], pair_table: PairTable
) -> dict[bytes, bytes]:
    """Map each piece to its token IDs, packed as 32-bit integers. Pieces already in the vocabulary skip merging."""
    merged, short_pieces = {}, []
    for piece in pieces:
        if piece in ranks:
            merged[piece] = array("i", [ranks[piece]]).tobytes()
        elif len(piece) > SHORT_PIECE_BYTES:
            merged[piece] = array("i", _merge_long_piece(piece, ranks)).tobytes()
        else:
            short_pieces.append(piece)
    merged.update(zip(short_pieces, _merge_short_pieces(short_pieces, pair_table)))
    return merged


def _merge_short_pieces(pieces: list[bytes], pair_table: PairTable) -> list[bytes]:
    """Apply vectorized BPE merges to a batch of short pieces.

    Pieces of n tokens form the rows of a matrix. Each iteration applies one merge per row, reducing the width to
    n - 1, after which pieces of n - 1 bytes are appended.
    """
    byte_ids, pair_keys, pair_tokens = pair_table
    data, offsets = flatten_text_bytes(pa.array(pieces, pa.binary()))
    lengths = np.diff(offsets)
    packed = [b""] * len(pieces)

    def lookup_merges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(pair_keys, keys)
        return np.where(pair_keys[idx] == keys, pair_tokens[idx], _NO_TOKEN)

    # merges[row, i] is the token formed by merging ids[row, i] with its right neighbour.
    piece_indices = np.empty(0, np.int64)
    ids = merges = np.empty((0, lengths.max(initial=0)), np.int32)
    for width in range(ids.shape[1], 0, -1):
        new_indices = np.flatnonzero(lengths == width)
        new_ids = byte_ids[data[offsets[new_indices, None] + np.arange(width)]]
        new_merges = np.full(new_ids.shape, _NO_TOKEN, np.int32)
        new_merges[:, :-1] = lookup_merges(new_ids[:, :-1], new_ids[:, 1:])
        piece_indices, ids, merges = (
            np.append(piece_indices, new_indices),
            np.vstack([ids, new_ids]),
            np.vstack([merges, new_merges]),
        )

        merge_pos = merges.argmin(axis=1)
        merged_ids = merges[np.arange(len(merge_pos)), merge_pos]
        done = merged_ids == _NO_TOKEN
        finished_bytes = ids[done].tobytes()
        for piece_idx, (start, end) in zip(
            piece_indices[done].tolist(),
            pairwise(range(0, len(finished_bytes) + 1, 4 * width)),
        ):
            packed[piece_idx] = finished_bytes[start:end]

        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
        piece_indices, merge_pos, merged_ids = (
            piece_indices[~done],
            merge_pos[~done],
            merged_ids[~done],
        )
        ids, merges = (
            matrix[keep_mask].reshape(len(piece_indices), width - 1)
            for matrix in (ids, merges)
        )
        ids[np.arange(len(merge_pos)), merge_pos] = merged_ids
        for left, rows in (
            (merge_pos - 1, np.flatnonzero(merge_pos > 0)),
            (merge_pos, np.flatnonzero(merge_pos < width - 2)),
        ):
            merges[rows, left[rows]] = lookup_merges(
                ids[rows, left[rows]], ids[rows, left[rows] + 1]
            )
    return packed


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece using a heap, in near-linear time even for a million bytes.

    ``ends[i]`` is the end offset of the token that starts at byte i, or 0 if no token starts there.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
