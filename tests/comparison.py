"""Helpers for comparing Spark results with DuckDB query results and Python values."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def majority_class_accuracy(labels: pd.Series) -> float:
    """Return the baseline accuracy of always predicting the most frequent label."""
    return labels.value_counts(normalize=True).max()


def _to_naive_utc(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    return sorted(_arrow_to_tuples(df.toArrow()), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-12 if 0.0 in (left, right) else 0.0
        )
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the expected tuples, in any order and within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run against the tables in ``data_dir``."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, _arrow_to_tuples(expected))
