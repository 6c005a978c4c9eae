"""Incremental, idempotent table updates from upload batches that may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    pmod,
    unix_seconds,
    xxhash64,
)

from loglantern.functions.times import DAY, HOUR, bucket_start
from loglantern.jobs.growing_files import track_file_changes
from loglantern.jobs.ingest import register_new_uploads
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import filter_levels, parse_log_lines, parse_timestamp
from loglantern.operators.series import sum_counts, count_by_time_bucket
from loglantern.operators.spikes import flag_level_buckets
from loglantern.scratch import materialize
from loglantern.sources.backlog import assign_batches, write_batches
from loglantern.sources.store import Commit, TableStore, latest_rows
from loglantern.sources.text_files import Paths

CURRENT_LINES = "current_lines"
KNOWN_FILES = "known_files"
HOURLY_SPIKES = "hourly_spikes"

PATH_BUCKETS = 4


def split_by_arrival(
    rows: DataFrame, uploads: DataFrame, batches: int
) -> list[DataFrame]:
    """Split a backlog into ``batches`` of complete uploads, oldest first, plus one for any missing from ``uploads``."""
    assignments = assign_batches(uploads, "uploaded_at", batches).select(
        "file_id", "batch"
    )
    return write_batches(
        Lookup(assignments, ("file_id",)).attach(rows).fillna({"batch": batches}),
        batches,
    )


def upload_counts(lines: DataFrame, year: int) -> DataFrame:
    """Count all lines by upload, hour and level. Invalid lines are counted under a null hour or non-standard level."""
    return count_by_time_bucket(
        parse_timestamp(parse_log_lines(lines), year), HOUR, ["file_id", "level"]
    )


def refresh_hourly_spikes(store: TableStore, lines: DataFrame, year: int) -> None:
    """Add a batch of complete uploads to ``hourly_spikes``, which holds a count and spike flag per level and hour.

    A late-arriving line affects its own hour and the flags of later hours. Flags are therefore recomputed
    from the stored counts (at most 120 rows per day) without rescanning old uploads. Counts and
    the list of loaded uploads are committed atomically, so no upload is counted twice.
    """
    add_upload_counts(store, materialize(upload_counts(lines, year), "upload-counts"))


def add_upload_counts(store: TableStore, counts: DataFrame) -> None:
    """Like :func:`refresh_hourly_spikes`, but from a batch's :func:`upload_counts`, which should be cheap to rescan."""
    with store.commit() as commit:
        new_counts, _ = register_new_uploads(commit, counts, F.sum("line_count"))
        _update_hourly_spikes(commit, new_counts)


def refresh_from_log_files(store: TableStore, paths: Paths, year: int) -> None:
    """Update ``hourly_spikes`` from text files that may have grown or been replaced since the last run."""
    with store.commit() as commit:
        changes = track_file_changes(commit, paths)
        retractions = upload_counts(changes.superseded(), year).withColumn(
            "line_count", -col("line_count")
        )
        _update_hourly_spikes(
            commit, upload_counts(changes.added(), year).unionByName(retractions)
        )


def _update_hourly_spikes(commit: Commit, counts: DataFrame) -> None:
    counts = filter_levels(counts).dropna(subset="datetime").drop("file_id")
    if HOURLY_SPIKES in commit.store:
        counts = counts.unionByName(commit.store.read(HOURLY_SPIKES).drop("anomaly"))
    hourly_counts = sum_counts(counts).filter("line_count > 0")
    commit.replace(
        HOURLY_SPIKES,
        flag_level_buckets(hourly_counts).select(*hourly_counts.columns, "anomaly"),
    )


def merge_uploads(
    store: TableStore,
    lines: DataFrame,
    uploads: DataFrame,
    partition_seconds: int = DAY,
    path_buckets: int = PATH_BUCKETS,
) -> None:
    """Upsert the lines of ``uploads`` into ``current_lines``, which has one row per path and line number.

    Each line comes from the latest upload containing it, with ties broken by the greater ``file_id``. Rows store
    their upload time, so older uploads and replays never overwrite them. Lines not in ``uploads`` are ignored.

    Most paths are uploaded once, and their lines are simply appended. Only paths with multiple versions are merged.
    Each file is permanently assigned a ``home`` partition from its first-seen period and a hash bucket of its path.
    Re-uploading a file rewrites only the directories in that partition that contain it. For high upload volumes,
    increase ``path_buckets`` or reduce ``partition_seconds`` to make those smaller; both may change between batches.
    """
    with store.commit() as commit:
        versions = uploads.select("file_id", "file_path", "uploaded_at")
        files = _register_files(commit, versions, partition_seconds, path_buckets)
        upload_partitions = materialize(
            Lookup(files.drop("returns"), ("file_path",)).attach(versions), "uploads"
        )

        def select_lines(condition: str) -> DataFrame:
            upload_lookup = Lookup(
                upload_partitions.filter(condition).drop("contested"), ("file_id",)
            )
            rows = upload_lookup.attach(
                lines.select("file_id", "line_no", "raw_line"), "inner"
            )
            return rows.select(
                "file_path", "line_no", "home", "uploaded_at", "file_id", "raw_line"
            )

        lines_to_merge = select_lines("contested")
        if CURRENT_LINES in store:
            existing_files = files.filter("returns")
            partitions = {
                row.home for row in existing_files.select("home").distinct().collect()
            }
            stored = commit.take_out(
                CURRENT_LINES,
                Lookup(existing_files.select("file_path"), ("file_path",)),
                partitions,
            )
            lines_to_merge = lines_to_merge.unionByName(stored)
        merged = latest_rows(
            lines_to_merge, ["file_path", "line_no"], ["uploaded_at", "file_id"]
        )
        commit.append(
            CURRENT_LINES,
            select_lines("NOT contested").unionByName(merged),
            col("home"),
        )


def _register_files(
    commit: Commit, uploads: DataFrame, partition_seconds: int, path_buckets: int
) -> DataFrame:
    """Add new paths to ``known_files``.

    Returns each path's partition (``home``), whether it was already registered (``returns``), and whether it has
    multiple versions to merge (``contested``).
    """
    period = unix_seconds(bucket_start(F.min("uploaded_at"), partition_seconds))
    new_partition = concat_ws(
        "_", period, pmod(xxhash64("file_path"), lit(path_buckets))
    )
    files = uploads.groupBy("file_path").agg(
        new_partition.alias("new_home"), count("*").alias("versions")
    )
    if KNOWN_FILES in commit.store:
        files = files.join(commit.store.read(KNOWN_FILES), "file_path", "left")
    else:
        files = files.withColumn("home", lit(None).cast("string"))
    files = files.selectExpr(
        "file_path",
        "coalesce(home, new_home) AS home",
        "home IS NOT NULL AS returns",
        "home IS NOT NULL OR versions > 1 AS contested",
    )
    files = materialize(files, "paths")
    commit.append(KNOWN_FILES, files.filter("NOT returns").select("file_path", "home"))
    return files
