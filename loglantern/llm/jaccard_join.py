"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Index the subsets of all segments (see ``segments``). A set with enough unique subsets can spend its whole probe
   budget on them without finding a candidate, so it has no match. This prunes most documents.
3. Reindex the remaining sets with their one-deletion neighbourhoods. Each spends its probe budget on the shortest
   posting lists.
4. Verify candidates against the original texts. Posting lists with the same smallest ``doc_id`` form one candidate
   group (``family``), so a text is shuffled only a few times however many lists it appears in, and each group emits
   only spanning edges. Members of groups too large for one task are first regrouped by their rarest shingles (see
   ``prefixes``).
5. Compute the connected components of the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from loglantern.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    slice_batches,
    to_valid_utf8,
)
from loglantern.llm.components import (
    connected_components,
    find_local_roots,
    with_component_id,
)
from loglantern.llm.prefixes import assign_blocks_by_reach, build_prefix_groups
from loglantern.llm.segments import (
    Entries,
    SizeBands,
    shard_entries,
    matched_entries,
    batch_entries,
    shard_count,
)
from loglantern.llm.tiles import group_by_tile, into_tiles, shared_item_counts
from loglantern.llm.words import exact_shingle_sets, hashed_shingle_sets
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target documents per block of a candidate group. A long document counts once per SHINGLES_PER_ROW shingles.
BLOCK_ROWS = 512
SHINGLES_PER_ROW = 1000


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    A document's shingles are its distinct sequences of ``width`` words, with A-Z lowercased; a shorter text is one
    shingle. Two documents share an edge when their Jaccard similarity is at least ``threshold``, compared exactly
    to six decimal places. ``component_id`` is the smallest ``doc_id`` in the connected component. There are no false
    negatives, regardless of group size.

    Null or blank text has no shingles and matches nothing. Rows with a null ``doc_id`` are dropped. Rows that share
    a ``doc_id`` must be duplicates; each is returned. Other columns are ignored, and empty input produces empty
    output. ``docs`` is scanned several times, so it should be materialized.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    bands = SizeBands(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    ).filter("doc_id IS NOT NULL")

    profiles = materialize(_profile_documents(texts, width, bands), "shingle-profiles")
    duplicates = Lookup(
        materialize(_find_duplicate_sets(profiles), "same-sets"), ("doc_id",)
    )
    deduplicated = duplicates.attach_to_few(texts, "left_anti"), duplicates.attach(
        profiles, "left_anti"
    )

    candidates = materialize(
        _find_sets_lacking_unique_subsets(*deduplicated, width, bands), "suspects"
    )
    candidate_texts = Lookup(candidates, ("doc_id",)).attach_to_few(texts, "inner")
    candidate_texts = materialize(candidate_texts.distinct(), "suspect-texts")
    members = _build_candidate_groups(
        _build_neighbourhood_index(candidate_texts, width, bands), candidates, bands
    )
    components = _verify_candidates(
        members, candidate_texts, width, bands.threshold, block_rows
    )

    with_first_id = duplicates.attach(profiles).withColumn(
        "first_id", coalesce("first_id", "doc_id")
    )
    return with_component_id(with_first_id, "first_id", components).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each of the :func:`jaccard_components`, with all columns.

    Rows are also deduplicated by ``doc_id``. Documents without words and rows with a null ``doc_id`` are all kept.
    """
    id_counts = (
        jaccard_components(docs, width, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize(
        id_counts.filter("doc_id != component_id OR count > 1"), "duplicates"
    )
    deduplicated = Lookup(duplicates.select("doc_id"), ("doc_id",)).attach_to_few(
        docs, "left_anti"
    )
    repeated_ids = Lookup(
        duplicates.filter("doc_id = component_id").select("doc_id"), ("doc_id",)
    )
    if repeated_ids.row_count:
        deduplicated = deduplicated.unionByName(
            repeated_ids.attach_to_few(docs, "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in slice_batches(batches, "text"):
        yield batch["doc_id"].to_numpy(), hashed_shingle_sets(batch["text"], width)


def _iter_index_entries(
    batches: Iterable[pa.RecordBatch], width: int, bands: SizeBands, deletions: bool
) -> Iterator[Entries]:
    for doc_ids, shingle_sets in _iter_shingle_sets(batches, width):
        yield from bands.entries(doc_ids, shingle_sets, deletions)


def _profile_documents(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Compute each document's shingle count, 128-bit set fingerprint and ``filled`` segment count per band."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets in _iter_shingle_sets(batches, width):
            columns = [
                doc_ids,
                list(map(len, shingle_sets)),
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
            ]
            yield pa.record_batch(
                [*columns, bands.filled_segments(shingle_sets)], schema=schema
            )

    ddl = "doc_id long, n_shingles long, fingerprint binary, filled array<struct<band: byte, subsets: long>>"
    schema = arrow_schema(ddl)
    return texts.mapInArrow(profile_batches, ddl)


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``first_id``, the smallest ID with the same shingle set."""
    grouped = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    duplicate_sets = grouped.agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    ).filter("first_id < last_id")
    first_ids = Lookup(
        materialize(duplicate_sets.drop("last_id"), "repeated-sets"), ("fingerprint",)
    )
    return (
        first_ids.attach(profiles, "inner")
        .filter("doc_id > first_id")
        .select("doc_id", "first_id")
        .distinct()
    )


def _find_sets_lacking_unique_subsets(
    texts: DataFrame, profiles: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for sets with fewer unique subsets than their probe budget in any band."""
    filled_segments = profiles.select("doc_id", "n_shingles", inline("filled"))
    num_shards = shard_count(filled_segments, col("subsets"))

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subsets = (
            {
                name: entries[name][entries["filled"]]
                for name in ("key", "doc_id", "band", "deleted")
            }
            for entries in _iter_index_entries(batches, width, bands, deletions=False)
        )
        return (
            shard_entries(entry_batch, num_shards, np.int32)
            for entry_batch in batch_entries(subsets)
        )

    sharded = texts.mapInArrow(
        index_batches,
        "shard long, key array<int>, doc_id array<long>, band array<byte>, deleted array<boolean>,"
        " matched array<boolean>",
    )
    shared_counts = (
        matched_entries(sharded, "doc_id long, band byte")
        .groupBy("doc_id", "band")
        .count()
    )
    unique_count = col("subsets") - coalesce("count", lit(0))
    is_candidate = unique_count < bands.units(col("n_shingles"), col("band"))
    return (
        filled_segments.join(shared_counts, ["doc_id", "band"], "left")
        .filter(is_candidate)
        .select("doc_id", "n_shingles")
        .distinct()
    )


def _build_neighbourhood_index(
    texts: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Build an inverted index of subsets and one-deletion neighbourhoods, dropping unmatched entries."""
    num_shards = shard_count(texts, 2 * col("n_shingles"))

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry_batch in batch_entries(
            _iter_index_entries(batches, width, bands, deletions=True)
        ):
            del entry_batch["filled"]
            yield shard_entries(entry_batch, num_shards, np.int64)

    sharded = texts.select("doc_id", "text").mapInArrow(
        index_batches,
        "shard long, key array<long>, doc_id array<long>, band array<byte>, segment array<int>,"
        " deleted array<boolean>, matched array<boolean>",
    )
    schema = "key long, doc_id long, band byte, segment int, deleted boolean"
    return materialize(matched_entries(sharded, schema), "matched-entries")


def _build_candidate_groups(
    entries: DataFrame, sizes: DataFrame, bands: SizeBands
) -> DataFrame:
    """Select each set's cheapest probes and return (``family``, ``doc_id``) for the probed posting lists.

    The cost of a segment's first probe is the number of other sets with the same subset. The second probe adds sets
    that have the subset as a deletion, or one of its deletions as their subset. Zero-cost probes only count towards
    the budget.
    """
    is_deletion = col("deleted")
    posting_lists = entries.groupBy("key").agg(
        count_if(~is_deletion).alias("subsets"),
        count_if(is_deletion).alias("deletions"),
        F.min("doc_id").alias("family"),
    )
    posting_lists = Lookup(
        materialize(posting_lists.filter("subsets > 0"), "index-lists"), ("key",)
    )
    list_ref = struct("key", "family")
    segments = (
        posting_lists.attach(entries, "inner")
        .repartition("doc_id")
        .groupBy("doc_id", "band", "segment")
        .agg(
            F.sum(when(~is_deletion, col("subsets") - 1).otherwise(0)).alias("equal"),
            F.sum(when(~is_deletion, col("deletions")).otherwise(col("subsets"))).alias(
                "one_apart"
            ),
            collect_list(when(~is_deletion, list_ref)).alias("first_lists"),
            collect_list(list_ref).alias("second_lists"),
        )
    )
    first_probe = struct(
        col("equal").alias("cost"),
        lit(1).alias("unit"),
        col("first_lists").alias("lists"),
    )
    second_cost = greatest("equal", "one_apart").alias("cost")
    second_probe = struct(
        second_cost, lit(2).alias("unit"), col("second_lists").alias("lists")
    )
    nonzero_probes = segments.select(
        "doc_id", "band", "segment", inline(array(first_probe, second_probe))
    ).filter("cost > 0")

    # Dropping a set's most expensive surplus probes is equivalent to selecting the cheapest ones it needs.
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("cost"), desc("unit"), "segment"
    )
    surplus = 2 * bands.segments(col("band")) - bands.units(
        col("n_shingles"), col("band")
    )
    selected_probes = (
        nonzero_probes.join(sizes, "doc_id")
        .withColumn("spent", row_number().over(cost_desc_window) > surplus)
        .filter("spent")
    )
    probed_lists = (
        selected_probes.select("unit", inline("lists"))
        .groupBy("key", "family")
        .agg(F.max("unit").alias("unit"))
    )
    matches = Lookup(materialize(probed_lists, "probed-lists"), ("key",)).attach(
        entries, "inner"
    )
    return (
        matches.filter(~is_deletion | (col("unit") == 2))
        .select("family", "doc_id")
        .distinct()
    )


def _add_row_weights(members: DataFrame, block_rows: int) -> tuple[DataFrame, Lookup]:
    """Return members with a ``rows`` weight based on ``size``, and a lookup of groups needing multiple ``blocks``."""
    row_weight = least(ceil(col("size") / SHINGLES_PER_ROW), lit(block_rows))
    members = materialize(members.withColumn("rows", row_weight), "family-members")
    large_groups = (
        members.groupBy("family")
        .agg(ceil(F.sum("rows") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    return members, Lookup(materialize(large_groups, "large-families"), ("family",))


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Verify pairs within each candidate group and return the resulting connected components.

    A single-block group is compared directly. Members of all larger groups are regrouped by their rarest shingles.
    A new group that needs multiple blocks is hash-partitioned twice with different salts, with its most central
    member replicated to every block, which is enough to connect a large cluster of near-duplicates. Only members
    left outside the group's largest component are then compared with further blocks, and only with blocks that
    could contain a match.
    """

    def compute_edges(block_assignments: DataFrame) -> DataFrame:
        tiles = into_tiles(
            block_assignments.join(texts.select("doc_id", "text"), "doc_id")
        )
        keys = "family", "low_block", "high_block"
        edges = group_by_tile(
            tiles.select(*keys, "doc_id", "text"), *keys
        ).applyInArrow(
            lambda tile: _spanning_links(tile, width, threshold), "id long, other long"
        )
        return materialize(edges, "verified-links")

    def cluster_within_blocks(block_assignments: DataFrame) -> DataFrame:
        return connected_components(
            compute_edges(block_assignments.withColumn("partners", array("block")))
        )

    sizes = texts.select("doc_id", col("n_shingles").alias("size"))
    members, large_groups = _add_row_weights(members.join(sizes, "doc_id"), block_rows)
    # Block -1 prevents collisions with the new prefix groups, which may reuse the same family ID.
    small_group_members = large_groups.attach(members, "left_anti").select(
        "family", "doc_id", lit(-1).alias("block")
    )
    if not large_groups.row_count:
        return cluster_within_blocks(small_group_members)

    large_group_texts = texts.join(
        large_groups.attach(members, "left_semi"), "doc_id", "left_semi"
    )
    members, large_groups = _add_row_weights(
        build_prefix_groups(
            materialize(large_group_texts, "crowded-texts"), width, threshold
        ),
        block_rows,
    )
    num_blocks = col("blocks")
    is_central = col("doc_id") == col("family")
    salted_blocks = array(
        *(
            salt * num_blocks
            + pmod(xxhash64("family", "doc_id", lit(salt)), num_blocks)
            for salt in (0, 1)
        )
    )
    block_ids = (
        when(num_blocks.isNull(), lit([0]))
        .when(is_central, sequence(lit(0), 2 * num_blocks - 1))
        .otherwise(salted_blocks)
    )
    block_assignments = large_groups.attach(members).select(
        "family", "doc_id", explode(block_ids).alias("block")
    )
    components = cluster_within_blocks(
        small_group_members.unionByName(block_assignments)
    )
    if not large_groups.row_count:
        return components

    labelled_members = with_component_id(
        large_groups.attach(members, "left_semi"), "doc_id", components
    )
    remaining_assignments = assign_blocks_by_reach(labelled_members, block_rows)
    if not remaining_assignments.count():
        return components
    return connected_components(
        components.toDF("id", "other").unionByName(compute_edges(remaining_assignments))
    )


def _spanning_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return an edge from each non-root document to the smallest ``doc_id`` in its component within the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    shingle_sets = exact_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = shared_item_counts(
        np.concatenate(shingle_sets), lengths_to_offsets(sizes)
    ).astype(np.int64)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = doc_ids[find_local_roots(len(shingle_sets), *np.nonzero(adjacency))]
    return pa.table({"id": doc_ids[roots != doc_ids], "other": roots[roots != doc_ids]})
