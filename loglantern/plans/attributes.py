"""Queries over the ``key=value`` attributes in log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, map_values, when

from loglantern.jobs.attribute_table import (
    describe_attribute_table,
    write_attribute_table,
)
from loglantern.operators import attributes
from loglantern.operators.parsing import parse_log_lines
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    NUMERIC_KEY_RANKS_CTE,
    PAIRS_CTE,
    RECORDS_CTE,
    build_pairs_cte,
)

CHOSEN_KEYS = ("latency_ms", "ok", "temp", "when", "id", "ID")


def _load_numeric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    with_pairs = attributes.filter_has_pairs(
        attributes.extract_key_values(inputs.kept(spark, data_dir))
    )
    return attributes.numeric_key_values(with_pairs).select("line_id", "numeric_pairs")


def extract_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``key=value`` and ``key: value`` attributes from each message."""
    return attributes.explode_pairs(
        attributes.extract_key_values(inputs.kept(spark, data_dir)), ["line_id"]
    )


EXTRACT_KEY_VALUES_SQL = (
    f"WITH {PAIRS_CTE} SELECT line_id, pair_key, pair_value FROM pairs"
)


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each attribute value to a boolean, a number or text."""
    typed = attributes.coerce_values(extract_key_values(spark, data_dir))
    return typed.select(
        "line_id", "pair_key", "kind", "boolean_value", "number_value", "text_value"
    )


COERCE_VALUES_SQL = f"""WITH {PAIRS_CTE}
SELECT line_id, pair_key,
    CASE WHEN boolean_value IS NOT NULL THEN 'boolean' WHEN number_value IS NOT NULL THEN 'number'
        ELSE 'text' END AS kind,
    boolean_value, number_value, CASE WHEN numeric_value IS NULL THEN pair_value END AS text_value
FROM pairs"""


def default_attribute_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute keys and values of every line, with a placeholder entry for unparsed lines."""
    with_pairs = attributes.extract_key_values(
        parse_log_lines(inputs.lines(spark, data_dir))
    )
    with_nullable_pairs = with_pairs.withColumn(
        "pairs", when(col("level") != "", col("pairs"))
    )
    return attributes.fill_null_map(with_nullable_pairs).select(
        "line_id",
        map_keys("pairs").alias("pair_keys"),
        map_values("pairs").alias("pair_values"),
    )


DEFAULT_ATTRIBUTE_MAPS_SQL = f"""WITH {RECORDS_CTE}, {build_pairs_cte("parsed")},
lists AS (
    SELECT line_id, list(pair_key ORDER BY pair_key) AS keys, list(pair_value ORDER BY pair_key) AS texts
    FROM pairs GROUP BY line_id)
SELECT line_id, CASE WHEN level <> '' THEN coalesce(keys, []) ELSE ['default_key'] END AS pair_keys,
    CASE WHEN level <> '' THEN coalesce(texts, []) ELSE ['N/A'] END AS pair_values
FROM parsed LEFT JOIN lists USING (line_id)"""


def numeric_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each message's attributes to those usable as numeric features."""
    return _load_numeric_records(spark, data_dir).select(
        "line_id",
        map_keys("numeric_pairs").alias("numeric_keys"),
        map_values("numeric_pairs").alias("numeric_values"),
    )


NUMERIC_KEY_VALUES_SQL = f"""WITH {PAIRS_CTE}
SELECT line_id, coalesce(list(pair_key ORDER BY pair_key) FILTER (numeric_value IS NOT NULL), []) AS numeric_keys,
    coalesce(list(numeric_value ORDER BY pair_key) FILTER (numeric_value IS NOT NULL), []) AS numeric_values
FROM pairs GROUP BY line_id"""


def numeric_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attribute key that has at least one numeric value in the logs."""
    return attributes.build_numeric_key_catalog(inputs.kept(spark, data_dir))


NUMERIC_KEY_CATALOG_SQL = f"""WITH {PAIRS_CTE}
SELECT pair_key, count(*) AS line_count, count(DISTINCT component) AS component_count
FROM pairs WHERE numeric_value IS NOT NULL GROUP BY pair_key"""


def attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the numeric attributes in ``CHOSEN_KEYS`` into separate columns."""
    return attributes.map_to_columns(
        _load_numeric_records(spark, data_dir), keys=CHOSEN_KEYS
    )


ATTRIBUTE_COLUMNS_SQL = f"""WITH {PAIRS_CTE}
SELECT line_id, max(numeric_value) FILTER (pair_key = 'latency_ms') AS key_value_flattened_latency_ms,
    max(numeric_value) FILTER (pair_key = 'ok') AS key_value_flattened_ok,
    max(numeric_value) FILTER (pair_key = 'temp') AS key_value_flattened_temp,
    max(numeric_value) FILTER (pair_key = 'when') AS key_value_flattened_when,
    max(numeric_value) FILTER (pair_key = 'id') AS key_value_flattened_id,
    max(numeric_value) FILTER (pair_key = 'ID') AS key_value_flattened_id_2
FROM pairs GROUP BY line_id"""


def attribute_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with a column for each of the 256 most frequent numeric keys, and return column statistics."""
    store = inputs.create_scratch_store(spark, "attribute-table")
    write_attribute_table(store, inputs.kept(spark, data_dir))
    column_stats = describe_attribute_table(store)
    return column_stats.select(
        "position", "pair_key", "filled", "missing", "min_value", "max_value"
    )


ATTRIBUTE_WIDE_TABLE_SQL = f"""WITH {PAIRS_CTE}, {NUMERIC_KEY_RANKS_CTE}
SELECT key_rank::INT AS position, pair_key, count(numeric_value) AS filled,
    (SELECT count(*) FROM modelled) - filled AS missing,
    min(numeric_value) AS min_value, max(numeric_value) AS max_value
FROM pairs JOIN key_ranks USING (pair_key) GROUP BY key_rank, pair_key"""


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each component's attributes: counts by type, distinct values and numeric range."""
    return attributes.profile_attributes(inputs.kept(spark, data_dir))


ATTRIBUTE_PROFILE_SQL = f"""WITH {PAIRS_CTE}
SELECT component, pair_key, count(boolean_value) AS booleans, count(number_value) AS numbers,
    count(*) - count(numeric_value) AS texts, count(DISTINCT pair_value) AS distinct_values,
    min(number_value) AS min_number, max(number_value) AS max_number
FROM pairs GROUP BY component, pair_key"""
