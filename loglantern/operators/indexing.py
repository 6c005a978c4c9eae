"""Encode categorical values as integer indices.

``StringIndexer`` collects all distinct values on the driver. Component tags are free text and their cardinality grows
with the fleet, so indexes here are distributed lookup tables. Only small indexes are built without a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, desc, lit, raise_error

from loglantern.operators.lookup import Lookup
from loglantern.operators.sequences import number_rows
from loglantern.scratch import materialize
from loglantern.session import create_small_df

SHORT_INDEX = 10_000


def _count_values(df: DataFrame, col: str) -> DataFrame:
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(count("*").alias("line_count"))
    )


def _build_index_lookup(
    counts_df: DataFrame, col: str, order_by: list[str | Column]
) -> Lookup:
    top_rows = counts_df.orderBy(*order_by).limit(SHORT_INDEX + 1).collect()
    if len(top_rows) <= SHORT_INDEX:
        schema = f"`{col}` {counts_df.schema[col].dataType.simpleString()}, `{col}_index` int"
        ranks = [(row[col], rank) for rank, row in enumerate(top_rows)]
        return Lookup(create_small_df(counts_df.sparkSession, ranks, schema), (col,))
    numbered_df = number_rows(counts_df, order_by, "_number")
    return Lookup(
        numbered_df.select(col, F.col("_number").cast("int").alias(f"{col}_index")),
        (col,),
    )


def fit_frequency_index(df: DataFrame, col: str) -> Lookup:
    """Build a zero-based index of the values in ``col`` by descending frequency, breaking ties in code point order."""
    return _build_index_lookup(_count_values(df, col), col, [desc("line_count"), col])


def fit_alphabetical_index(df: DataFrame, col: str) -> Lookup:
    """Build a zero-based index of the values in ``col`` in code point order."""
    return _build_index_lookup(
        materialize(_count_values(df, col), "values"), col, [col]
    )


def apply_index(df: DataFrame, index: Lookup, strict: bool = False) -> DataFrame:
    """Add ``<col>_index``. Null or unseen values map to null, or fail the job if ``strict`` is set."""
    (col,) = index.keys
    indexed_df = index.attach(df)
    if not strict:
        return indexed_df
    error_message = concat(
        lit(f"Unseen {col}: "), coalesce(F.col(col).cast("string"), lit("null"))
    )
    return indexed_df.withColumn(
        f"{col}_index", coalesce(F.col(f"{col}_index"), raise_error(error_message))
    )


def index_by_frequency(df: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_index``, the frequency rank of each value in ``df``. The input should be cheap to rescan."""
    return apply_index(df, fit_frequency_index(df, col))


def index_alphabetically(
    df: DataFrame, col: str, known: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Add ``<col>_index``, the alphabetical rank of each value among the values in ``known`` (default: ``df``)."""
    return apply_index(
        df, fit_alphabetical_index(df if known is None else known, col), strict
    )
