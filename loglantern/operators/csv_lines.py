"""Parsing and schema inference for CSV lines stored in ``raw_line``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    get,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from loglantern.functions.csv import parse_csv_fields
from loglantern.functions.values import as_boolean, as_integer, as_number
from loglantern.operators.layout import with_column_no_pushdown

# Parsers for the supported types, narrowest first. Each returns null for text it cannot parse.
_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": lambda text: as_integer(text, "int"),
    "bigint": as_integer,
    "double": as_number,
    "boolean": as_boolean,
    "string": lambda text: text,
}


def parse_csv_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse fields into ``schema`` by position and add ``well_formed``. Fields are not trimmed; empty ones are null.

    A line is well formed if its quoting is valid, it has one field per column, and each field matches its type.
    """
    columns = StructType.fromDDL(schema).fields
    fields = col("_fields")
    typed_cols = {}
    well_formed = size(fields) == len(columns)
    for position, column in enumerate(columns):
        type_name = column.dataType.simpleString()
        if type_name not in _FIELD_PARSERS:
            raise ValueError(
                f"Column {column.name} has type {type_name}; supported are {', '.join(_FIELD_PARSERS)}"
            )
        text = get(fields, position)
        typed_cols[column.name] = _FIELD_PARSERS[type_name](text)
        well_formed &= text.isNull() | typed_cols[column.name].isNotNull()
    fields_df = with_column_no_pushdown(
        lines, "_fields", parse_csv_fields(col("raw_line"))
    )
    return fields_df.withColumns(
        {**typed_cols, "well_formed": fields.isNotNull() & well_formed}
    ).drop("_fields")


def infer_csv_schema(lines: DataFrame, file_col: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, per file identified by ``file_col``.

    Spark's built-in inference returns one schema per read; this handles any number of files in a single pass.
    Data lines with invalid quoting and fields with no header column are ignored.
    """
    is_header = col("is_header")
    fields = coalesce(
        parse_csv_fields(col("raw_line")), when(is_header, split("raw_line", ","))
    )
    cells_df = (
        lines.filter(col("raw_line") != "")
        .withColumn("is_header", col("line_no") == 1)
        .select(file_col, "is_header", posexplode(fields).alias("index", "text"))
    )

    # Group by the header name first, because aggregating a string would force a sort-based aggregation of all cells.
    name = when(is_header, col("text")).alias("column_name")
    value = when(~is_header, col("text"))
    type_counts_df = cells_df.groupBy(file_col, "index", "is_header", name).agg(
        *[
            count(parser(value)).alias(type_name)
            for type_name, parser in _FIELD_PARSERS.items()
        ]
    )
    non_null_count = F.sum("string")
    narrowest_type = coalesce(
        *[
            when(F.sum(type_name) == non_null_count, type_name)
            for type_name in _FIELD_PARSERS
        ]
    )
    return (
        type_counts_df.groupBy(file_col, (col("index") + 1).alias("position"))
        .agg(
            bool_or(is_header).alias("in_header"),
            F.min("column_name").alias("column_name"),
            when(non_null_count > 0, narrowest_type)
            .otherwise("string")
            .alias("column_type"),
            non_null_count.alias("filled"),
        )
        .filter("in_header")
        .drop("in_header")
    )
