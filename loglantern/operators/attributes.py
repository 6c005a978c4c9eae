"""Extract and profile the ``key=value`` and ``key: value`` attributes in log messages.

``pairs`` maps each key to its raw string value. ``numeric_pairs`` holds only values usable as model features:
numbers, and booleans encoded as 1 and 0. Keys are case-sensitive, and both maps are sorted by key in code point order.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    create_map,
    desc,
    explode,
    lit,
    map_filter,
    map_keys,
    size,
    transform_values,
    try_element_at,
    when,
)

from loglantern.functions.text import has_key_value_pair, extract_key_value_pairs
from loglantern.functions.values import as_boolean, as_number, as_numeric
from loglantern.operators.layout import with_column_no_pushdown

COLUMN_PREFIX = "key_value_flattened_"

# Timestamps and IDs also parse as keys, so key cardinality is unbounded and the column count needs a cap.
MAX_KEYS = 256


def extract_key_values(df: DataFrame, col: str = "content") -> DataFrame:
    """Add the ``pairs`` map. Duplicate keys keep their last value; null or empty text yields an empty map."""
    return with_column_no_pushdown(df, "pairs", extract_key_value_pairs(F.col(col)))


def filter_has_pairs(df: DataFrame) -> DataFrame:
    """Keep rows with at least one key-value pair, using the ``pairs`` column if present and ``content`` otherwise."""
    return df.filter(
        size("pairs") > 0
        if "pairs" in df.columns
        else has_key_value_pair(F.col("content"))
    )


def fill_null_map(
    df: DataFrame, col: str = "pairs", key: str = "default_key", value: str = "N/A"
) -> DataFrame:
    """Replace null maps with a single placeholder entry. Empty maps are left unchanged."""
    return df.withColumn(col, coalesce(F.col(col), create_map(lit(key), lit(value))))


def explode_pairs(
    df: DataFrame, keep_cols: Sequence[str] = (), col: str = "pairs"
) -> DataFrame:
    """Explode a map into one row per entry, with ``keep_cols``, ``pair_key`` and ``pair_value``."""
    return df.select(*keep_cols, explode(col).alias("pair_key", "pair_value"))


def coerce_values(df: DataFrame, col: str = "pair_value") -> DataFrame:
    """Infer each value's type as ``kind`` and populate ``boolean_value``, ``number_value`` or ``text_value``."""
    typed_df = df.withColumns(
        {"boolean_value": as_boolean(F.col(col)), "number_value": as_number(F.col(col))}
    )
    kind = (
        when(F.col("boolean_value").isNotNull(), "boolean")
        .when(F.col("number_value").isNotNull(), "number")
        .otherwise("text")
    )
    return typed_df.withColumns(
        {"kind": kind, "text_value": when(kind == "text", F.col(col))}
    )


def numeric_key_values(df: DataFrame) -> DataFrame:
    """Derive ``numeric_pairs`` from ``pairs``, dropping text values."""
    typed_pairs = transform_values("pairs", lambda _, value: as_numeric(value))
    numeric_pairs = map_filter(typed_pairs, lambda _, value: value.isNotNull())
    return with_column_no_pushdown(
        df, "numeric_pairs", coalesce(numeric_pairs, create_map())
    )


def with_measurement(records: DataFrame, key: str) -> DataFrame:
    """Keep records with a numeric value for ``key`` and add that value as ``measurement``."""
    candidates_df = extract_key_values(records.filter(F.col("content").contains(key)))
    measurement = as_number(try_element_at("pairs", lit(key)))
    return with_column_no_pushdown(candidates_df, "measurement", measurement).filter(
        F.col("measurement").isNotNull()
    )


def count_map_keys(
    df: DataFrame, col: str = "numeric_pairs", by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows containing each key of a map column, as ``pair_key`` and ``line_count``."""
    keys_df = df.select(*by, explode(map_keys(col)).alias("pair_key"))
    return keys_df.groupBy(*by, "pair_key").agg(count("*").alias("line_count"))


def get_most_frequent_keys(
    df: DataFrame, col: str = "numeric_pairs", max_keys: int = MAX_KEYS
) -> list[str]:
    """Return the top ``max_keys`` keys by descending row count, breaking ties in code point order."""
    top_keys_df = (
        count_map_keys(df, col).orderBy(desc("line_count"), "pair_key").limit(max_keys)
    )
    return [row.pair_key for row in top_keys_df.collect()]


def column_names(keys: Sequence[str]) -> list[str]:
    """Return a unique column name per key. Spark names are case-insensitive, so ``ID`` after ``id`` becomes ``id_2``."""
    reserved_names = {key.lower() for key in keys}
    used_names: set[str] = set()
    names = []
    for key in keys:
        name = key
        if key.lower() in used_names:
            candidates = (f"{key.lower()}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate not in used_names and candidate not in reserved_names
            )
        used_names.add(name.lower())
        names.append(COLUMN_PREFIX + name)
    return names


def map_to_columns(
    df: DataFrame,
    col: str = "numeric_pairs",
    keys: Sequence[str] | None = None,
    max_keys: int = MAX_KEYS,
    fill: float | None = None,
) -> DataFrame:
    """Flatten a map into one column per key, using ``fill`` for missing keys, and drop the map column.

    If ``keys`` is omitted, the ``max_keys`` most frequent keys are used, which requires an extra scan of ``df``.
    """
    keys = get_most_frequent_keys(df, col, max_keys) if keys is None else keys
    values = [try_element_at(col, lit(key)) for key in keys]
    if fill is not None:
        values = [coalesce(value, lit(fill)) for value in values]
    return df.withColumns(dict(zip(column_names(keys), values))).drop(col)


def build_numeric_key_catalog(records: DataFrame) -> DataFrame:
    """For each numeric key, count the records and components in which it has a numeric value."""
    component_counts_df = count_map_keys(
        numeric_key_values(extract_key_values(records)), by=["component"]
    )
    return component_counts_df.groupBy("pair_key").agg(
        F.sum("line_count").alias("line_count"),
        count("component").alias("component_count"),
    )


def profile_attributes(records: DataFrame) -> DataFrame:
    """Compute value type counts, distinct value counts and the numeric range per component and key.

    Pre-aggregating by value spreads hot keys across partitions and coerces each distinct value only once.
    """
    pairs_df = explode_pairs(extract_key_values(records), ["component"])
    value_counts_df = coerce_values(
        pairs_df.groupBy("component", "pair_key", "pair_value").count()
    )
    return value_counts_df.groupBy("component", "pair_key").agg(
        *[
            F.sum(when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(
                f"{kind}s"
            )
            for kind in ("boolean", "number", "text")
        ],
        count("*").alias("distinct_values"),
        F.min("number_value").alias("min_number"),
        F.max("number_value").alias("max_number"),
    )
