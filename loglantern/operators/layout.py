"""Query plan helpers that control where expensive per-row expressions are evaluated, without changing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would re-evaluate
    a regular expression for every predicate. A single-element ``explode`` blocks this pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def use_all_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by ``partition_key`` if the scan would leave at least half the cores idle; otherwise return it as is.

    Pass a plain scan: getting the partition count of a plan with shuffles would execute those shuffles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
