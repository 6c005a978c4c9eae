"""Find near-duplicate embeddings within the leaves of a random-projection forest (see ``spill_forest``).

Identical vectors are deduplicated first, and pairs within ``dense_cores`` are counted in aggregate. Each vector stores
its leaf ids, so a task can tell whether a pair also shares an earlier leaf, and each pair is counted only in its first
shared leaf. Candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    lit,
    log,
    size,
    to_json,
    when,
    xxhash64,
)

from loglantern.llm.batches import flatten, unflatten, lengths_to_offsets, slice_batches
from loglantern.llm.components import (
    connected_components,
    find_local_roots,
    with_component_id,
)
from loglantern.llm.dense_cores import (
    SAMPLE_ROWS,
    Centroids,
    assign_cores,
    find_centroids,
)
from loglantern.llm.spill_forest import SpillForest, normalize_vectors
from loglantern.llm.tiles import (
    group_by_tile,
    assign_blocks,
    into_tiles,
    shared_item_counts,
)
from loglantern.llm.vectors import as_matrix, is_finite_vector
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

SIMILARITY_THRESHOLD = 0.93


def embedding_components(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    within: Sequence[str] = (),
    forest: SpillForest = SpillForest(),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    Two vectors are linked if they share a leaf and their double-precision cosine similarity is at least ``threshold``.
    They are compared only if they have the same dimension and equal, non-null values in the ``within`` columns.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id`` in the connected
    component, and ``kept`` flags that vector. An oversized leaf is still compared exhaustively, in tiles spread across
    tasks. ``sample_rows`` vectors are collected to the driver to detect dense cores.

    Null vectors, zero vectors and vectors with a null or non-finite element have no links. Rows with a null ``vec_id``
    are dropped. Rows that share a ``vec_id`` must be exact duplicates; they are counted once but all returned. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1")
    vector = col("embedding")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    for name in within:
        is_valid &= col(name).isNotNull()
    group = to_json(
        array(*(value.cast("string") for value in [size(vector), *map(col, within)]))
    )
    fingerprint = when(
        is_valid,
        concat_ws(":", xxhash64(group, vector), xxhash64(lit(1), vector, group)),
    )
    hashed_df = vectors.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        group.alias("group"),
        vector,
        fingerprint.alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df, "vectors")

    ids = (
        hashed_df.filter("fingerprint IS NOT NULL")
        .select("fingerprint", "vec_id")
        .distinct()
    )
    copy_counts = ids.groupBy("fingerprint").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_lookup = Lookup(
        materialize(copy_counts.filter("copies > 1"), "equal-vectors"), ("fingerprint",)
    )
    annotated_df = duplicate_lookup.attach(hashed_df).withColumns(
        {
            "first_id": coalesce("first_id", "vec_id"),
            "copies": coalesce("copies", lit(1)),
        }
    )
    canonical_df = annotated_df.filter("fingerprint IS NOT NULL AND vec_id = first_id")
    distinct_df = materialize(
        canonical_df.select("group", "vec_id", "copies", "embedding").distinct(),
        "distinct-vectors",
    )
    assigned_df = _assign_leaves_and_cores(
        distinct_df,
        threshold,
        forest,
        find_centroids(distinct_df, threshold, sample_rows),
    )
    edges = _compare_in_leaves(
        assigned_df, threshold, 2 * forest.leaf_rows
    ).unionByName(_links_in_cores(assigned_df))

    components = connected_components(edges.select("id", "other"))
    link_counts = edges.groupBy(col("id").alias("first_id")).agg(
        F.sum("links").alias("links")
    )
    with_counts_df = Lookup(
        materialize(link_counts, "link-counts"), ("first_id",)
    ).attach(annotated_df)
    return with_component_id(with_counts_df, "first_id", components).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def _assign_leaves_and_cores(
    vectors: DataFrame, threshold: float, forest: SpillForest, centroids: Centroids
) -> DataFrame:
    """Add the ``leaves`` and ``core`` columns, sizing the forest by each group's row count."""
    depth = ceil(log(count("*") / forest.leaf_rows) / -math.log(forest.shrinkage))
    group_depths = (
        vectors.groupBy("group").agg(depth.alias("depth")).filter("depth > 0")
    )
    with_depth_df = (
        Lookup(materialize(group_depths, "tree-depths"), ("group",))
        .attach(vectors)
        .fillna({"depth": 0})
    )
    tree_counts = np.array(forest.trees_by_depth(threshold))

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            unit_vectors = normalize_vectors(as_matrix(batch["embedding"]))
            depths = batch["depth"].to_numpy()
            batch = batch.append_column(
                "leaves",
                unflatten(*forest.leaves(unit_vectors, depths, tree_counts[depths])),
            )
            yield batch.append_column(
                "core", assign_cores(batch["group"], unit_vectors, centroids, threshold)
            )

    assigned_df = with_depth_df.mapInArrow(
        assign_batches, f"{with_depth_df.schema.toDDL()}, leaves array<long>, core int"
    )
    return materialize(assigned_df.drop("depth"), "routed-vectors")


def _links_in_cores(assigned_df: DataFrame) -> DataFrame:
    """Return each core member's ``id``, its in-core link count (``links``) and the core's smallest id (``other``)."""
    members = assigned_df.filter("core IS NOT NULL")
    core_stats = members.groupBy("core").agg(
        F.min("vec_id").alias("other"), F.sum("copies").alias("size")
    )
    joined_df = Lookup(materialize(core_stats, "cores"), ("core",)).attach(members)
    return joined_df.selectExpr("vec_id AS id", "other", "size - copies AS links")


def _compare_in_leaves(
    assigned_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the new link count (``links``) and smallest reachable id (``other``) per tile and linked vector ``id``."""
    exploded_df = assigned_df.withColumn("leaf", explode("leaves"))
    tiles = into_tiles(
        assign_blocks(
            exploded_df, ["group", "leaf"], "vec_id", "core", lit(1), block_rows
        )
    )
    edges = group_by_tile(
        tiles, "group", "leaf", "low_block", "high_block"
    ).applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "id long, other long, links long"
    )
    return materialize(edges, "leaf-links")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )
    unit_vectors = normalize_vectors(as_matrix(tile["embedding"]))
    cores = tile["core"].fill_null(-1).to_numpy()
    in_same_core = (cores[low, None] == cores[high]) & (cores[high] >= 0)
    is_match = (unit_vectors[low] @ unit_vectors[high].T >= threshold) & ~in_same_core
    low_idx, high_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(low, high) else is_match
    )
    left = np.minimum(low[low_idx], high[high_idx])
    right = np.maximum(low[low_idx], high[high_idx])

    is_linked = np.bincount(np.append(left, right), minlength=len(ids)) > 0
    leaves, offsets = flatten(tile["leaves"].combine_chunks().filter(is_linked))
    is_earlier = leaves < tile["leaf"][0].as_py()
    linked_idx = np.cumsum(is_linked) - 1
    is_new = (
        shared_item_counts(leaves[is_earlier], lengths_to_offsets(is_earlier)[offsets])[
            linked_idx[left], linked_idx[right]
        ]
        == 0
    )
    roots = ids[find_local_roots(len(ids), left, right)]
    left, right = left[is_new], right[is_new]
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(ids)
    ).astype(np.int64)
    return pa.table(
        {
            "id": ids[link_counts > 0],
            "other": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )
