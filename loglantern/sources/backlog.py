"""Split a stored backlog into batches by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size, unix_micros

from loglantern.functions.arrays import constant_array
from loglantern.scratch import new_scratch_path
from loglantern.sources.filesystem import Folder


def assign_batches(df: DataFrame, arrival_col: str, num_batches: int) -> DataFrame:
    """Add a zero-based ``batch`` column that splits the rows by timestamp into batches of roughly equal size."""
    arrival_micros = unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (df.agg(percentile_approx(arrival_micros, quantiles)).first()[0] or [])[
        :-1
    ]
    return df.withColumn(
        "batch",
        size(F.filter(constant_array(bounds, "bigint"), lambda x: x < arrival_micros)),
    )


def write_batches(df: DataFrame, min_batches: int) -> list[DataFrame]:
    """Write rows to scratch space partitioned by ``batch`` and return the batches in order. Some may be empty.

    The write takes a single pass, after which reading a batch scans only its own partition.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "batches")
    df.write.partitionBy("batch").parquet(path)
    batch_ids = [
        int(name.removeprefix("batch="))
        for name in Folder(spark, path).names()
        if name.startswith("batch=")
    ]
    backlog_df = spark.read.schema(df.schema).parquet(path)
    return [
        backlog_df.filter(col("batch") == i).drop("batch")
        for i in sorted({*range(min_batches), *batch_ids})
    ]
