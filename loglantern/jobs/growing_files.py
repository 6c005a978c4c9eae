"""Incremental ingestion of log files that are appended to or replaced at the same path.

A *snapshot* is a file's content at a point in time. It continues the previous snapshot if it starts with all of that
snapshot's lines, the last of which may have been extended. Otherwise the file was replaced, and a new *generation*
starts. Snapshots are compared by a 128-bit digest of their lines and by their last line, so stored lines are never
rescanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    when,
    xxhash64,
)

from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize
from loglantern.sources.store import Commit, TableStore, latest_rows
from loglantern.sources.text_files import Paths, read_log_text, with_file_and_line_ids

# One table holds each generation's latest snapshot, including its last line. The other holds all earlier lines,
# which are immutable.
GENERATIONS_TABLE = "generations"
FINALIZED_LINES_TABLE = "settled_lines"

_SNAPSHOT_KEYS = ("file_path", "version")
_FILE_RUNS_TABLE = "file_runs"


def _line_hashes(line_no_col: str, text_col: str) -> list[Column]:
    return [xxhash64(lit(seed), line_no_col, text_col) for seed in (1, 2)]


def _lines_digest() -> Column:
    return array(*map(bit_xor, _line_hashes("line_no", "raw_line")))


def _summarize_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each snapshot's ``line_count``, ``reached_at``, ``last_line`` and ``digest`` in a single pass.

    The digest excludes the last line.
    """
    snapshots = lines.groupBy(*_SNAPSHOT_KEYS).agg(
        F.max("line_no").alias("line_count"),
        F.min("uploaded_at").alias("reached_at"),
        _lines_digest().alias("digest"),
        max_by("raw_line", "line_no").alias("last_line"),
    )
    last_line_hashes = enumerate(_line_hashes("line_count", "last_line"))
    return snapshots.withColumn(
        "digest", array(*(col("digest")[i].bitwiseXOR(h) for i, h in last_line_hashes))
    )


def _compute_prefix_digests(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's line at ``count_before`` (``seam_line``) and the ``opening_digest`` of earlier lines."""
    prefix = (
        Lookup(candidates, _SNAPSHOT_KEYS)
        .attach_to_few(lines, "inner")
        .filter("line_no <= count_before")
    )
    return _summarize_snapshots(prefix).selectExpr(
        *_SNAPSHOT_KEYS, "digest AS opening_digest", "last_line AS seam_line"
    )


@dataclass(frozen=True)
class FileChanges:
    """Snapshot lines annotated with their ``generation`` and their snapshot's ``line_count``.

    ``known_count`` and ``known_line`` are the line count and last line of the previous snapshot in that generation.
    """

    lines: DataFrame

    @property
    def _completed(self) -> Column:
        return (col("line_no") == col("known_count")) & (
            col("raw_line") != col("known_line")
        )

    def _identified(self, condition: Column, text_col: str) -> DataFrame:
        rows = with_file_and_line_ids(
            self.lines.filter(condition), "file_path", "generation"
        )
        return rows.select(
            "file_path",
            "file_id",
            "line_id",
            "line_no",
            col(text_col).alias("raw_line"),
        )

    def added(self) -> DataFrame:
        """Return new lines and partial lines that have been completed. Each generation has its own ``file_id``."""
        return self._identified(
            (col("line_no") > col("known_count")) | self._completed, "raw_line"
        )

    def superseded(self) -> DataFrame:
        """Return the previous text of partial lines that have been completed, with the same ``line_id``."""
        return self._identified(self._completed, "known_line")


def track_snapshot_changes(commit: Commit, lines: DataFrame) -> FileChanges:
    """Compare each snapshot with the previous one and upsert the latest per generation into ``generations``.

    ``lines`` must have ``file_path``, ``version``, ``uploaded_at``, a contiguous 1-based ``line_no`` and a non-null
    ``raw_line``, and should be cheap to rescan. Versions of a path increase over time. A snapshot whose version is
    not greater than the stored one is a replay and is skipped.
    """
    snapshots = materialize(_summarize_snapshots(lines), "file-states")
    stored = snapshots.limit(0).withColumn("generation", lit(1))
    if GENERATIONS_TABLE in commit.store:
        matching_generations = commit.store.read(GENERATIONS_TABLE).join(
            snapshots, "file_path", "left_semi"
        )
        stored = latest_rows(matching_generations, ["file_path"], ["version"])

    is_stored = col("generation").isNotNull()
    path_window = Window.partitionBy("file_path")
    version_window = path_window.orderBy("version")
    is_replay = col("version") <= F.max(when(is_stored, col("version"))).over(
        path_window
    )
    history = (
        snapshots.unionByName(stored, allowMissingColumns=True)
        .withColumn("is_replay", ~is_stored & is_replay.eqNullSafe(True))
        .filter("NOT is_replay")
        .withColumn("count_before", lag("line_count", 1, 0).over(version_window))
    )
    history = materialize(history.drop("is_replay"), "state-chain")
    prev_count = col("count_before")
    candidates = history.filter(
        ~is_stored & prev_count.between(1, col("line_count"))
    ).select(*_SNAPSHOT_KEYS, "count_before")
    history = history.join(
        _compute_prefix_digests(lines, candidates), list(_SNAPSHOT_KEYS), "left"
    )

    prev_last_line = lag("last_line").over(version_window)
    is_append = (col("opening_digest") == lag("digest").over(version_window)) & col(
        "seam_line"
    ).startswith(prev_last_line)
    generation = F.sum(
        coalesce("generation", when(col("known_count") > 0, 0).otherwise(1))
    ).over(version_window)
    history = (
        history.withColumns(
            {
                "known_count": when(is_append, prev_count).otherwise(0),
                "known_line": prev_last_line,
            }
        )
        .withColumns({"is_fresh": ~is_stored, "generation": generation.cast("int")})
        .withColumn(
            "reached_at",
            F.min("reached_at").over(
                Window.partitionBy("file_path", "generation", "line_count")
            ),
        )
        .withColumn("known_since", lag("reached_at").over(version_window))
    )
    new_snapshots = materialize(history.filter("is_fresh"), "new-states")
    summary = new_snapshots.select(
        *_SNAPSHOT_KEYS, "generation", "line_count", "reached_at", "digest", "last_line"
    )
    commit.upsert_latest(
        GENERATIONS_TABLE, summary, ["file_path", "generation"], ["version"]
    )
    metadata = new_snapshots.select(
        *_SNAPSHOT_KEYS,
        "generation",
        "line_count",
        "known_count",
        "known_line",
        "known_since",
    )
    return FileChanges(Lookup(metadata, _SNAPSHOT_KEYS).attach(lines, "inner"))


def track_file_changes(commit: Commit, paths: Paths) -> FileChanges:
    """Run :func:`track_snapshot_changes` on the current contents of text files.

    Files are identified by path, so a renamed file is treated as new.
    """
    commit.set_mark(_FILE_RUNS_TABLE, (commit.mark(_FILE_RUNS_TABLE) or 0) + 1)
    run_cols = {
        "version": lit(commit.mark(_FILE_RUNS_TABLE)).cast("bigint"),
        "uploaded_at": lit(datetime.now(timezone.utc)),
    }
    return track_snapshot_changes(
        commit, read_log_text(commit.store.spark, paths).withColumns(run_cols)
    )


def _append_finalized_lines(commit: Commit, changes: FileChanges) -> None:
    position = col("line_no")
    known_count = col("known_count")
    finalized = changes.lines.filter(
        (position >= known_count) & (position < col("line_count"))
    ).select(
        "file_path",
        "generation",
        position.alias("position"),
        "raw_line",
        when(position == known_count, col("known_since"))
        .otherwise(col("uploaded_at"))
        .alias("first_uploaded_at"),
    )
    commit.append(FINALIZED_LINES_TABLE, finalized)


def load_file_snapshots(store: TableStore, lines: DataFrame) -> None:
    """Load snapshots into the tables behind :func:`read_file_lines` without rewriting stored lines.

    See :func:`track_snapshot_changes` for the input schema.
    """
    with store.commit() as commit:
        _append_finalized_lines(commit, track_snapshot_changes(commit, lines))


def load_growing_files(store: TableStore, paths: Paths) -> None:
    """Load the current file contents into the tables behind :func:`read_file_lines`, using this run's timestamp."""
    with store.commit() as commit:
        _append_finalized_lines(commit, track_file_changes(commit, paths))


def read_file_lines(store: TableStore) -> DataFrame:
    """Return every line of every generation, with its ``position`` and the time that position first appeared."""
    last_lines = store.read(GENERATIONS_TABLE).select(
        "file_path", "generation", "line_count", "last_line", "reached_at"
    )
    return store.read(FINALIZED_LINES_TABLE).union(last_lines)
