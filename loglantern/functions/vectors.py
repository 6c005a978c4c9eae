"""Convert between SQL arrays and Spark ML vectors without densifying the vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    from_json,
    lit,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from loglantern.functions.arrays import index_range

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from ascending indices and their values.

    Parsing JSON is the only way to build a sparse vector from SQL values within the JVM. For a few entries
    out of hundreds it is more than twice as fast as ``array_to_vector`` on a dense array. A numeric array
    cast to string is already valid JSON, and the empty vector is parsed only once per query.
    """
    wrapper_schema = StructType([StructField("v", VectorUDT())])

    def parse_vector(indices_json: Column, values_json: Column) -> Column:
        prefix = lit(f'{{"v":{{"type":{_SPARSE_VECTOR_TYPE},"size":{size},"indices":')
        return from_json(
            concat(prefix, indices_json, lit(',"values":'), values_json, lit("}}")),
            wrapper_schema,
        )["v"]

    empty_vector = parse_vector(lit("[]"), lit("[]"))
    return when(F.size(indices) == 0, empty_vector).otherwise(
        parse_vector(indices.cast("string"), values.cast("string"))
    )


def size_metadata(size: int) -> dict:
    """Return column metadata declaring a vector's size, so Spark ML does not run a job to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def vector_entries(vector: Column) -> Column:
    """Return the stored entries of a sparse or dense ML vector as ``array<struct<position, value>>``."""
    fields = unwrap_udt(vector)
    indices = coalesce(fields["indices"], index_range(F.size(fields["values"])))
    return arrays_zip(indices.alias("position"), fields["values"].alias("value"))
