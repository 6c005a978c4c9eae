"""Ingestion of raw input into typed tables, with a quarantine table for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when
from pyspark.sql.types import StructType

from loglantern.functions.times import utc_date
from loglantern.jobs.growing_files import GENERATIONS_TABLE, track_file_changes
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import FIELDS, LOADED, triage_lines, union_logs
from loglantern.scratch import materialize
from loglantern.session import create_small_df
from loglantern.sources.csv_files import read_csv_strict
from loglantern.sources.store import (
    TARGET_FILE_BYTES,
    Commit,
    TableStore,
    partition_name,
)
from loglantern.sources.text_files import Paths

RECORDS = "records"
QUARANTINE = "quarantine"
ACCOUNTS = "accounts"
LOADED_UPLOADS = "loaded_uploads"


def _write_records_and_quarantine(
    commit: Commit,
    rows: DataFrame,
    is_valid: Column,
    keep: Sequence[str],
    typed_cols: Sequence[str],
    partition: Column | None = None,
) -> dict[str, DataFrame]:
    """Write valid rows to ``records`` with their typed columns, and the rest to ``quarantine`` with their raw text."""
    projected = rows.select(
        *keep,
        *[when(is_valid, col(name)).alias(name) for name in typed_cols],
        when(~is_valid, col("raw_line")).alias("raw_line"),
        when(is_valid, RECORDS).otherwise(QUARANTINE).alias("table"),
    )
    columns_by_table = {RECORDS: [*keep, *typed_cols], QUARANTINE: [*keep, "raw_line"]}
    return commit.route(projected, col("table"), columns_by_table, partition)


def load_lines(commit: Commit, lines: DataFrame, year: int) -> DataFrame:
    """Parse ``lines`` once and append them to ``records`` (partitioned by day) or ``quarantine``.

    Both tables keep the other input columns and the line's ``status``. Returns the union of the rows
    written to both tables.
    """
    keep = [*(name for name in lines.columns if name != "raw_line"), "status"]
    is_valid = col("status") == LOADED
    day = utc_date(col("datetime"))
    written = _write_records_and_quarantine(
        commit, triage_lines(lines, year), is_valid, keep, [*FIELDS, "datetime"], day
    )
    return written[RECORDS].unionByName(written[QUARANTINE], allowMissingColumns=True)


def register_new_uploads(
    commit: Commit, rows: DataFrame, line_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Mark uploads not yet in the store as loaded. Return their rows and the ``line_count`` per upload.

    ``line_count`` is an aggregate expression over an upload's rows. Uploads are immutable, so a replay with a
    different line count raises an error. Use :func:`ingest_log_files` for text files that grow.

    Only upload ids are joined with the large table of loaded uploads. The rows are anti-joined with just the
    duplicate uploads (usually none), which avoids shuffling them.
    """
    uploads = rows.groupBy("file_id").agg(line_count.alias("line_count"))
    if LOADED_UPLOADS in commit.store:
        loaded = commit.store.read(LOADED_UPLOADS).withColumnRenamed(
            "line_count", "loaded_count"
        )
        joined = materialize(uploads.join(loaded, "file_id", "left"), "uploads")
        if mismatch := joined.filter("line_count != loaded_count").first():
            raise ValueError(
                "Upload {} has {} lines but was loaded with {}; nothing was committed".format(
                    *mismatch
                )
            )
        duplicates = joined.filter(col("loaded_count").isNotNull()).select("file_id")
        rows = Lookup(duplicates, ("file_id",)).attach(rows, "left_anti")
        uploads = joined.filter(col("loaded_count").isNull()).drop("loaded_count")
    return rows, commit.append(LOADED_UPLOADS, uploads)


def _total_lines(counts: DataFrame) -> int:
    return counts.agg(F.sum("line_count")).first()[0] or 0


def _validate_written_count(expected: int, summary: DataFrame) -> None:
    if (written := _total_lines(summary)) != expected:
        raise RuntimeError(
            f"Read {expected} lines but wrote {written}; nothing was committed"
        )


def _line_count_deltas(stored_lines: DataFrame, sign: int = 1) -> DataFrame:
    time_cols = [
        col("datetime").alias(name) for name in ("first_datetime", "last_datetime")
    ]
    return stored_lines.select(
        "file_id", "status", lit(sign).cast("bigint").alias("line_count"), *time_cols
    )


def _summarize_by_file_status(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("file_id", "status").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
    )


def ingest_uploads(store: TableStore, lines: DataFrame, year: int) -> None:
    """Load complete uploads into ``records`` and ``quarantine``, and summarize each by status in ``accounts``.

    Uploads that are already loaded are skipped, so the job is idempotent. Nothing is
    committed unless the number of rows written matches the number read.
    """
    with store.commit() as commit:
        new_lines, new_uploads = register_new_uploads(commit, lines, count("*"))
        summary = commit.append(
            ACCOUNTS,
            _summarize_by_file_status(
                _line_count_deltas(load_lines(commit, new_lines, year))
            ),
        )
        _validate_written_count(_total_lines(new_uploads), summary)


def ingest_log_files(store: TableStore, paths: Paths, year: int) -> None:
    """Incrementally update the :func:`ingest_uploads` tables from text files that may have changed since the last run.

    If a file has grown, its new lines are appended and its previous last line is replaced if it was partial. A file
    replaced at the same path is treated as a new upload. Nothing is committed unless the total in ``accounts``
    matches the files' total line count.
    """
    with store.commit() as commit:
        changes = track_file_changes(commit, paths)
        prior_counts = (
            [store.read(ACCOUNTS), _retract_lines(commit, changes.superseded(), year)]
            if ACCOUNTS in store
            else []
        )
        counts = union_logs(
            *prior_counts, _line_count_deltas(load_lines(commit, changes.added(), year))
        )
        summary = commit.replace(
            ACCOUNTS, _summarize_by_file_status(counts).filter("line_count != 0")
        )
        _validate_written_count(_total_lines(commit.read(GENERATIONS_TABLE)), summary)


def _retract_lines(commit: Commit, lines: DataFrame, year: int) -> DataFrame:
    """Delete lines from ``records`` and ``quarantine``, and return negative count deltas for ``accounts``."""
    day = partition_name(when(col("status") == LOADED, utc_date(col("datetime"))))
    line_partitions = materialize(
        triage_lines(lines, year).select("line_id", day.alias("day")), "cut-lines"
    )
    days = {row.day for row in line_partitions.select("day").distinct().collect()}
    line_ids = Lookup(line_partitions.select("line_id"), ("line_id",))
    records, quarantined = (
        commit.take_out(table, line_ids, days) for table in (RECORDS, QUARANTINE)
    )
    return _line_count_deltas(
        records.unionByName(quarantined, allowMissingColumns=True), -1
    )


def ingest_csv_files(
    store: TableStore, paths: Paths, schema: str, line_sep: str | None = None
) -> None:
    """Append well-formed CSV rows to ``records`` and the raw text of malformed rows to ``quarantine``.

    Both tables include each row's ``file_path``.
    """
    rows = read_csv_strict(store.spark, paths, schema, line_sep)
    with store.commit() as commit:
        _write_records_and_quarantine(
            commit,
            rows,
            col("well_formed"),
            ["file_path"],
            StructType.fromDDL(schema).names,
        )


def compact_records(
    store: TableStore, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in ``records`` and return daily statistics, including file counts before and after."""
    sizes_before = store.file_sizes(RECORDS)
    store.compact(RECORDS, file_bytes)
    counts = [
        (date.fromisoformat(day), len(sizes_before[day]), len(sizes))
        for day, sizes in store.file_sizes(RECORDS).items()
    ]
    file_counts = create_small_df(
        store.spark, counts, "log_date date, files_before bigint, files_after bigint"
    )
    by_day = store.read(RECORDS).groupBy(utc_date(col("datetime")).alias("log_date"))
    return by_day.agg(
        count("*").alias("line_count"),
        F.sum(length("content")).alias("char_count"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    ).join(file_counts, "log_date")
