"""Builders for small test inputs. All log lines in the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.session import create_small_df
from loglantern.sources.tables import SCHEMAS

YEAR = 2024
START = datetime(YEAR, 2, 28, 22)

CONTENT_BY_LEVEL = {
    "D": "probing cache",
    "E": "broken socket",
    "I": "started session",
    "V": "tracing frame",
    "W": "slow lease",
}


def at(**offset: float) -> datetime:
    """Return the naive UTC datetime at the given offset from ``START``."""
    return START + timedelta(**offset)


def log_line(
    content: str = "tick",
    level: str = "I",
    component: str = "Clock",
    when: datetime = START,
) -> str:
    return f"{when:%m-%d %H:%M:%S}.{when.microsecond // 1000:03d}   412   977 {level} {component}: {content}"


def generate_learnable_lines(
    count: int, levels: str = "DDDIIIEWV", seed: int = 7
) -> list[str]:
    """Generate log lines whose level can be predicted from their content."""
    rng = random.Random(seed)
    return [
        log_line(
            f"{CONTENT_BY_LEVEL[level]} of the unit n={rng.randrange(9)}",
            level,
            rng.choice(["Net", "Disk"]),
            at(seconds=i),
        )
        for i, level in enumerate(rng.choices(levels, k=count))
    ]


def make_log_line_rows(
    raw_lines: Iterable[str | None], file_id: int = 1, first_id: int = 1
) -> list[tuple]:
    """Build the ``log_lines`` rows for one uploaded file."""
    return [(first_id + i, file_id, i + 1, 1, line) for i, line in enumerate(raw_lines)]


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[table_name])


def make_log_lines_df(
    spark: SparkSession, raw_lines: Iterable[str | None]
) -> DataFrame:
    return table(spark, "log_lines", make_log_line_rows(raw_lines))


def make_contents_df(spark: SparkSession, contents: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(contents), "line_id bigint, content string")


def collect_column(df: DataFrame, col_name: str) -> list:
    """Collect the values of one column, ordered by ``line_id``."""
    return [
        row[col_name] for row in sorted(df.collect(), key=lambda row: row["line_id"])
    ]


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of the input table ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder``; tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
