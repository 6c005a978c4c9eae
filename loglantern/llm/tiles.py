"""Pairwise comparison within groups, using tasks of bounded size.

Large groups are split into blocks. A *tile* compares one block with itself or with one other block. Tiles return
counts and spanning edges, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from loglantern.functions.arrays import index_range
from loglantern.llm.batches import concat_ranges, run_bounds
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

# Items found in more than 1/N of the sets are counted by matrix multiplication, rarer items via an inverted index.
_FREQUENT_ITEM_DIVISOR = 64
_ITEMS_PER_PRODUCT = 2048


def group_by_tile(df: DataFrame, *keys: str) -> GroupedData:
    """Group by tile across all shuffle partitions. Tiles are expensive for their size, so avoid AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    class_col: str,
    weight: Column,
    block_rows: int,
) -> DataFrame:
    """Hash each group into blocks with a total ``weight`` of about ``block_rows``, adding ``block`` and ``partners``.

    Rows with the same non-null ``class_col`` need not be compared with each other. A large group's highest-weight
    class therefore gets dedicated blocks, paired only with the remaining blocks, and is dropped if there are none.
    """
    class_weights = df.groupBy(*keys, class_col).agg(F.sum(weight).alias("weight"))
    main_class = F.max(when(col(class_col).isNotNull(), struct("weight", class_col)))
    main_weight = coalesce(main_class["weight"], lit(0))
    large_groups = class_weights.groupBy(*keys).agg(
        main_class[class_col].alias("main_class"),
        ceil((F.sum("weight") - main_weight) / block_rows)
        .cast("int")
        .alias("outer_blocks"),
        ceil(main_weight / block_rows).cast("int").alias("main_blocks"),
        (F.sum("weight") > block_rows).alias("is_large"),
    )
    large_groups = Lookup(
        materialize(large_groups.filter("is_large").drop("is_large"), "large-groups"),
        tuple(keys),
    )

    is_main_class = col(class_col) == col("main_class")
    row_hash = xxhash64(*keys, id_col)
    num_outer = col("outer_blocks")
    num_main = col("main_blocks")
    block = when(is_main_class, num_outer + pmod(row_hash, num_main)).otherwise(
        pmod(row_hash, num_outer)
    )
    joined_df = (
        large_groups.attach(df)
        .fillna({"outer_blocks": 1, "main_blocks": 0})
        .filter(num_outer > 0)
    )
    partners = index_range(
        when(is_main_class, num_outer).otherwise(num_outer + num_main)
    )
    return joined_df.select(
        *df.columns, block.alias("block"), partners.alias("partners")
    )


def into_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to the tiles (``low_block``, ``high_block``) that pair its ``block`` with its ``partners``."""
    return (
        df.withColumn("partner", explode("partners"))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "partners")
    )


def shared_item_counts(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of flattened sets as a strictly upper triangular matrix."""
    num_sets = len(bounds) - 1
    order = np.argsort(items, kind="stable")
    postings = np.repeat(np.arange(num_sets), np.diff(bounds))[order]
    runs = run_bounds(items[order])
    starts, frequencies = runs[:-1], np.diff(runs)
    is_frequent = frequencies > max(1, num_sets // _FREQUENT_ITEM_DIVISOR)
    overlaps = np.zeros((num_sets, num_sets), np.int32)

    frequent_items = np.flatnonzero(is_frequent)
    for offset in range(0, len(frequent_items), _ITEMS_PER_PRODUCT):
        batch = frequent_items[offset : offset + _ITEMS_PER_PRODUCT]
        incidence = np.zeros((num_sets, len(batch)), np.float32)
        columns = np.repeat(np.arange(len(batch)), frequencies[batch])
        incidence[
            postings[concat_ranges(starts[batch], frequencies[batch])], columns
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    left = concat_ranges(starts[~is_frequent], frequencies[~is_frequent] - 1)
    right = left + 1
    ends = np.repeat(runs[1:][~is_frequent], frequencies[~is_frequent] - 1)
    while len(left):
        np.add.at(
            overlaps.ravel(), postings[left] * num_sets + postings[right], np.int32(1)
        )
        has_next = right + 1 < ends
        left = left[has_next]
        right = right[has_next] + 1
        ends = ends[has_next]
    return np.triu(overlaps, 1)
