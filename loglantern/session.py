"""Helpers for creating a Spark session and submitting jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6


def build_session(
    app_name: str = "loglantern",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the time zone set to UTC and the Spark UI disabled.

    Also disables capturing the Python call site of every expression, which makes large plans slow to build.
    Results do not depend on these settings, so the library also works with an externally created session.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with config defaults scoped to a single scan. Values set on ``spark`` take precedence.

    A scan uses the config of the session that created it, so the read runs in a copy of the session. The result
    is bound to ``spark``, whose other scans are unaffected.
    """
    scan_session = spark.newSession()
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - scan_session.conf.getAll.items():
        # A reused session may list application-level configs, which cannot be changed at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    df = read_fn(scan_session)
    return create_small_df(spark, [], df.schema.toDDL()).union(df)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The short stages of one model fit leave executors idle that another fit can use.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as model scores, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
