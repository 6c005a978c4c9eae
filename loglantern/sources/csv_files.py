"""Readers for CSV files that have a header and escape quotes inside quoted fields by doubling them."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    trim,
)
from pyspark.sql.types import StructType

from loglantern.functions.csv import parse_csv_fields
from loglantern.operators.csv_lines import parse_csv_lines
from loglantern.sources.text_files import Paths, to_path_list, read_log_text


def _group_files_by_header(
    spark: SparkSession, paths: list[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. Collects one row per file to the driver, as Spark's file listing already does."""
    lines = spark.read.text(paths).filter(
        (col("_metadata.file_block_start") == 0) & (trim("value") != "")
    )
    indexed_df = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("serial")
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for uri, header in sorted(
        indexed_df.groupBy("file_path").agg(min_by("value", "serial")).collect()
    ):
        files_by_header.setdefault(tuple(next(csv.reader([header]))), []).append(
            unquote(uri)
        )
    return files_by_header


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: str | None = None,
    infer: bool = True,
    multiline: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV in permissive mode. Without a ``schema``, types are inferred, or are strings if ``infer`` is false.

    Each file is read using its own header, and missing columns are null. A file that lacks a ``required`` column,
    or whose columns do not match ``schema``, fails before any row is returned. Schema inference costs an extra
    pass over the data. ``multiline`` allows line breaks in quoted fields. This makes files non-splittable, so the
    result is repartitioned to parallelize downstream work.
    """
    paths = to_path_list(paths)
    struct_type = schema and StructType.fromDDL(schema)
    options = {
        "header": True,
        "inferSchema": infer,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": multiline,
    }
    file_groups = _group_files_by_header(spark, paths)
    dfs = []
    for header, files in file_groups.items():
        _check_required_columns(header, required, files[0])
        if struct_type and sorted(header) != sorted(struct_type.names):
            raise ValueError(
                f"{files[0]} has the columns {', '.join(header)}, not those of {schema}"
            )
        group_paths = (
            [re.sub(r"[][*?{}\\]", r"\\\g<0>", file) for file in files]
            if len(file_groups) > 1
            else paths
        )
        dfs.append(
            spark.read.csv(
                group_paths,
                struct_type and StructType([struct_type[n] for n in header]),
                **options,
            )
        )
    df = _union_by_name(dfs or [spark.read.csv(paths, struct_type, **options)])
    if struct_type:
        df = df.to(struct_type)
    return (
        df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        if multiline
        else df
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, casting columns with conflicting types to string unless all are numeric."""
    types_by_col: dict[str, set[str]] = {}
    for name, dtype in (column for df in dfs for column in df.dtypes):
        types_by_col.setdefault(name, set()).add(
            "double" if dtype in ("int", "bigint") else dtype
        )
    aligned_dfs = (
        df.withColumns(
            {
                name: df[f"`{name}`"].cast("string")
                for name in df.columns
                if len(types_by_col[name]) > 1
            }
        )
        for df in dfs
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )


def build_csv_header(schema: str) -> str:
    """Return the CSV header line for a DDL schema."""
    return ",".join(StructType.fromDDL(schema).names)


def read_csv_strict(
    spark: SparkSession, paths: Paths, schema: str, line_sep: str | None = None
) -> DataFrame:
    """Read every data line with its ``file_path``, ``raw_line``, typed fields and a ``well_formed`` flag.

    Data lines are the non-empty lines after a file's first line, and their text is preserved. Raises if a file's
    first line does not list the columns of ``schema`` in order. See ``read_log_text`` for ``line_sep``.
    """
    lines = read_log_text(spark, paths, line_sep)
    header = lit([name.lower() for name in StructType.fromDDL(schema).names])
    invalid_headers = lines.filter(
        (col("line_no") == 1) & ~parse_csv_fields(lower("raw_line")).eqNullSafe(header)
    )
    if invalid_file := invalid_headers.agg(F.min("file_path")).first()[0]:
        raise ValueError(
            f"{invalid_file} does not start with the header {build_csv_header(schema)}"
        )
    return parse_csv_lines(
        lines.filter("line_no > 1 AND raw_line != ''").select("file_path", "raw_line"),
        schema,
    )


def _check_required_columns(
    columns: Sequence[str], required: Sequence[str], source: str
) -> None:
    if missing := [name for name in required if name not in columns]:
        raise ValueError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {', '.join(columns)}"
        )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail fast with a clear error if a required column is missing."""
    _check_required_columns(df.columns, required, "The input")
