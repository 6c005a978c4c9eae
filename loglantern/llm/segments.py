"""Pigeonhole filter for candidate generation in the Jaccard similarity join.

Two sets of sizes s and t with a similarity of at least d differ in at most (1 - d) / (1 + d) * (s + t) items. The
item universe is partitioned into segments, and each set allocates a budget of that bound plus one *units* across
them. One unit on a segment matches sets with an identical subset in that segment; two units also match subsets that
differ by one item. A set with no match cannot reach the threshold, so every allocation is exact and the cheapest can
be chosen (Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins").
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, least, lit

from loglantern.llm.batches import (
    arrow_schema,
    flatten,
    unflatten,
    run_bounds,
    splitmix64,
)

# Use more than the minimum number of segments so that a set can skip those that match many other sets.
SEGMENT_COUNT_FACTOR = Fraction(5, 4)

# Target number of index entries per batch emitted by a task, and per index shard.
ENTRIES_PER_BATCH = 250_000
ENTRIES_PER_SHARD = 500_000

Entries = dict[str, np.ndarray]


def _multiply_by_fraction(count: Column, factor: Fraction) -> Column:
    return call_function("div", count * factor.numerator, lit(factor.denominator))


def _band_upper_bound(band: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), band)


@dataclass(frozen=True)
class SizeBands:
    """Segmentation scheme for a ``threshold``. A pair is compared in its larger set's band; band b ends at 2**b."""

    threshold: Fraction

    @property
    def _differing_share(self) -> Fraction:
        return (1 - self.threshold) / (1 + self.threshold)

    @property
    def _segments_per_item(self) -> Fraction:
        return SEGMENT_COUNT_FACTOR * 2 * self._differing_share

    def segments(self, band: Column) -> Column:
        """Return the number of segments the item universe is partitioned into for a band."""
        return (
            _multiply_by_fraction(_band_upper_bound(band), self._segments_per_item) + 1
        )

    def units(self, size: Column, band: Column) -> Column:
        """Return a set's unit budget in a band: the maximum symmetric difference with a similar set, plus one."""
        max_match_size = least(
            _multiply_by_fraction(size, 1 / self.threshold), _band_upper_bound(band)
        )
        return _multiply_by_fraction(size + max_match_size, self._differing_share) + 1

    def _cut(
        self, sets: list[np.ndarray]
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each band with its segment count, member sets, their items, and each item's (member, segment) slot.

        A non-empty set belongs to every band from its own up to that of the largest set it could match.
        """
        sizes = np.array([len(items) for items in sets])
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        min_bands = np.frexp(sizes - 1)[1]
        max_bands = np.frexp(max_match_sizes - 1)[1]
        for band in range(min_bands.min(), max_bands.max() + 1):
            if len(
                members := np.flatnonzero(
                    (sizes > 0) & (min_bands <= band) & (band <= max_bands)
                )
            ):
                count = math.floor(2**band * self._segments_per_item) + 1
                items = np.concatenate([sets[i] for i in members])
                segments = (
                    (items >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
                ).astype(np.int64)
                yield band, count, members, items, np.repeat(
                    np.arange(len(members)) * count, sizes[members]
                ) + segments

    def filled_segments(self, sets: list[np.ndarray]) -> list[list[tuple[int, int]]]:
        """Return the (band, non-empty segment count) pairs for each set of hashes."""
        band_counts = [[] for _ in sets]
        for band, num_segments, members, _, slots in self._cut(sets):
            item_counts = np.bincount(
                slots, minlength=len(members) * num_segments
            ).reshape(-1, num_segments)
            for member, num_non_empty in zip(
                members.tolist(), np.count_nonzero(item_counts, axis=1).tolist()
            ):
                band_counts[member].append((band, num_non_empty))
        return band_counts

    def entries(
        self, doc_ids: np.ndarray, sets: list[np.ndarray], deletions: bool
    ) -> Iterator[Entries]:
        """Yield the index entries for sets of hashes, one band at a time.

        Each segment's subset gets one entry. With ``deletions``, so does each variant of the subset with one item
        removed. A ``key`` is the sum of the item hashes and a segment hash, so deleting an item subtracts its hash.
        """
        for band, num_segments, members, items, item_slots in self._cut(sets):
            item_hashes = splitmix64(items)
            keys = np.tile(
                splitmix64(
                    np.arange(num_segments, dtype=np.uint64) + np.uint64(band << 48)
                ),
                len(members),
            )
            np.add.at(keys, item_slots, item_hashes)
            slots = np.arange(len(keys))
            non_empty = np.bincount(item_slots, minlength=len(keys)) > 0
            if deletions:
                slots = np.append(slots, item_slots)
                keys = np.append(keys, keys[item_slots] - item_hashes)
            yield {
                "key": keys.view(np.int64),
                "doc_id": doc_ids[members][slots // num_segments],
                "band": np.full(len(slots), band, np.int8),
                "segment": (slots % num_segments).astype(np.int32),
                "deleted": np.arange(len(slots)) >= len(non_empty),
                "filled": non_empty[slots],
            }


def _has_match(entries: Entries) -> np.ndarray:
    """Flag entries that share a key with another. Two deletions do not match: their subsets differ by two items."""
    _, key_indices, counts = np.unique(
        entries["key"], return_inverse=True, return_counts=True
    )
    subset_counts = np.bincount(key_indices[~entries["deleted"]], minlength=len(counts))
    return ((counts > 1) & (subset_counts > 0))[key_indices]


def batch_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Concatenate chunks into batches of about ``ENTRIES_PER_BATCH`` entries."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk["key"])
        if count >= ENTRIES_PER_BATCH:
            yield {
                name: np.concatenate([entries[name] for entries in buffer])
                for name in chunk
            }
            buffer, count = [], 0
    if count:
        yield {
            name: np.concatenate([entries[name] for entries in buffer])
            for name in buffer[0]
        }


def shard_entries(entries: Entries, num_shards: int, key_type: type) -> pa.RecordBatch:
    """Pack entries into one row of arrays per shard; one row per entry would be three times the size.

    Duplicates within the batch are marked as matched immediately. To avoid skew from hot keys (such as one found
    in a third of all documents), one representative goes to the key's shard and the rest are distributed evenly.
    ``key_type`` may truncate the keys after shard assignment, which can only add matches.
    """
    keys = entries["key"].view(np.uint64)
    _, key_indices, counts = np.unique(
        keys + entries["deleted"], return_inverse=True, return_counts=True
    )
    representatives = np.empty(len(counts), np.int64)
    representatives[key_indices] = np.arange(len(keys))
    shard = splitmix64(entries["doc_id"].view(np.uint64) + keys)
    shard[representatives] = keys[representatives] >> np.uint64(32)
    shard = (shard % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard, kind="stable")
    bounds = run_bounds(shard[order])
    columns = {
        **entries,
        "key": entries["key"].astype(key_type),
        "matched": counts[key_indices] > 1,
    }
    list_columns = {
        name: unflatten(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard[order[bounds[:-1]]].astype(np.int64), **list_columns}
    )


def matched_entries(sharded_df: DataFrame, schema: str) -> DataFrame:
    """Group the output of :func:`shard_entries` by shard and return the ``schema`` columns of each matched entry."""
    names = arrow_schema(schema).names

    def match_shard(table: pa.Table) -> pa.Table:
        entries = {
            name: flatten(table[name])[0]
            for name in table.column_names
            if name != "shard"
        }
        matched = entries["matched"] | _has_match(entries)
        return pa.table({name: entries[name][matched] for name in names})

    return sharded_df.groupBy("shard").applyInArrow(match_shard, schema)


def shard_count(df: DataFrame, entry_count: Column) -> int:
    """Return the shard count for the total ``entry_count``, with several per shuffle partition to balance load."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        4 * num_partitions,
        math.ceil((df.agg(F.sum(entry_count)).first()[0] or 0) / ENTRIES_PER_SHARD),
    )
