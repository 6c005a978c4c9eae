"""Build a wide table of the most frequent numeric attributes, for tools that expect one column per measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, from_json, struct, to_json

from loglantern.operators.attributes import (
    MAX_KEYS,
    column_names,
    get_most_frequent_keys,
    extract_key_values,
    filter_has_pairs,
    map_to_columns,
    numeric_key_values,
)
from loglantern.scratch import materialize
from loglantern.session import create_small_df
from loglantern.sources.store import TableStore

ATTRIBUTES_TABLE = "attributes"
ATTRIBUTE_KEYS_TABLE = "attribute_keys"


def write_attribute_table(
    store: TableStore, records: DataFrame, max_keys: int = MAX_KEYS
) -> None:
    """Write ``attributes``, with one row per record that has a key-value pair and one column per frequent numeric key.

    ``attribute_keys`` maps each column to its source key, so the same schema can be applied to later data.
    """
    numeric_records = numeric_key_values(filter_has_pairs(extract_key_values(records)))
    attribute_maps = materialize(
        numeric_records.select("line_id", "numeric_pairs"), "attributes"
    )
    keys = get_most_frequent_keys(attribute_maps, max_keys=max_keys)
    keys_df = create_small_df(
        store.spark,
        [
            (position, *names)
            for position, names in enumerate(zip(keys, column_names(keys)), 1)
        ],
        "position int, pair_key string, column_name string",
    )
    with store.commit() as commit:
        commit.replace(ATTRIBUTES_TABLE, map_to_columns(attribute_maps, keys=keys))
        commit.replace(ATTRIBUTE_KEYS_TABLE, keys_df)


def read_attribute_keys(store: TableStore) -> list[str]:
    """Return the keys of the stored table in column order, for use with ``map_to_columns``."""
    return [row.pair_key for row in sorted(store.read(ATTRIBUTE_KEYS_TABLE).collect())]


def describe_attribute_table(store: TableStore) -> DataFrame:
    """Return the non-null count (``filled``), null count (``missing``), minimum and maximum for each stored key."""
    attributes = store.read(ATTRIBUTES_TABLE)
    # Nearly all values are null, and JSON omits them. This avoids a plan with three aggregates per column.
    non_null_values = from_json(
        to_json(struct("*"), {"ignoreNullFields": "true"}), "map<string,double>"
    )
    summary = (
        attributes.select(explode(non_null_values).alias("column_name", "value"))
        .groupBy("column_name")
        .agg(
            count("*").alias("filled"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    key_stats = store.read(ATTRIBUTE_KEYS_TABLE).join(summary, "column_name")
    return key_stats.withColumn("missing", attributes.count() - col("filled"))
