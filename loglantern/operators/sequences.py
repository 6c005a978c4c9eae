"""Window and ranking operations on sequences that are too large for a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window sends it the
whole table. These operators compute the same results from bounded blocks of consecutive rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loglantern.functions.arrays import constant_array
from loglantern.scratch import materialize


def with_trailing_window(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    lookback: int,
    *,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows, such as lags and rolling sums.

    ``build_columns`` takes an ordered window and returns the columns by name. Each ``by`` group is one
    sequence, and ``order_by`` must order it without ties. ``block`` partitions a sequence into runs of consecutive
    rows, e.g. by the hour of a timestamp. Blocks may be of any size and may have gaps between them. Omit
    ``block`` only for sequences that are known to be short.

    Only the first ``lookback`` rows of a block depend on earlier blocks, and only its last ``lookback`` rows are
    needed by later ones. A second window over just these boundary rows recomputes the leading rows. Both windows
    reuse the same shuffle, so ``df`` is computed once, provided that the window functions take plain columns.
    """
    sequence_window = Window.partitionBy(*by).orderBy(*order_by)
    if block is None:
        return df.withColumns(build_columns(sequence_window))

    block_window = Window.partitionBy(*by, block).orderBy(*order_by)
    is_head = col("_is_head")
    is_tail = col("_is_tail")
    windowed = df.withColumns(
        {
            **build_columns(block_window),
            "_is_head": lag(lit(False), lookback, True).over(block_window),
            "_is_tail": lead(lit(False), lookback, True).over(block_window),
        }
    )
    head_rows = (
        windowed.filter(is_head | is_tail)
        .withColumns(build_columns(sequence_window))
        .filter(is_head)
    )
    return windowed.filter(~is_head).unionByName(head_rows).drop("_is_head", "_is_tail")


def with_history(
    df: DataFrame,
    value_col: str,
    lookback: int,
    *,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``history``: ``value_col`` from the previous ``lookback`` rows, nearest first, padded with nulls."""

    def build_history(window: WindowSpec) -> dict[str, Column]:
        return {
            "history": array(
                *[
                    lag(value_col, offset).over(window)
                    for offset in range(1, lookback + 1)
                ]
            )
        }

    return with_trailing_window(
        df, build_history, lookback, order_by=order_by, by=by, block=block
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size and add the partition id as ``block``.

    Use this for sequences of unknown density. Range boundaries are sampled, so the result is materialized to
    keep them stable. Sampling scans ``df`` an extra time, so it should be cheap to read.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id()),
        "blocks",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output: str
) -> DataFrame:
    """Add a global zero-based row number in the given order, which must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset by the row counts of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbered",
    )
    partition_stats = sorted(
        numbered.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - first_row_id
        rows_before += row_count
    row_number = col("_serial") + constant_array(offsets, "bigint")[col("_part")]
    return numbered.withColumn(output, row_number).drop("_part", "_serial")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    Spark pushes a small limit on ``row_number`` down to each map task, so a large group is never shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def preview_rows(
    df: DataFrame, order_by: Sequence[str | Column], n: int = 20
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a one-based ``position``. Each task keeps only ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
