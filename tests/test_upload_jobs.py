"""Test that ingestion jobs produce the same tables regardless of batching, replays or interruptions."""

import itertools

import pytest
from pyspark.sql.functions import col

from loglantern.functions.times import DAY, HOUR
from loglantern.jobs import ingest, uploads
from loglantern.operators.parsing import FIELDS
from loglantern.plans.loading import (
    INCREMENTAL_SPIKE_REFRESH_SQL,
    LOG_INGEST_JOB_SQL,
    MERGE_REUPLOADED_FILES_SQL,
)
from loglantern.sources.store import TableStore
from loglantern.sources.tables import read_table
from tests.builders import (
    YEAR,
    at,
    make_log_line_rows,
    make_log_lines_df,
    log_line,
    table,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import stop_before_commit


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "log_lines")


@pytest.fixture
def listed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "log_files")


def filter_by_file_ids(df, *file_ids):
    return df.filter(col("file_id").isin(*file_ids))


def test_ingest_partitions_records_by_day_and_quarantines_invalid_lines(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    upload_df = make_log_lines_df(
        spark, [log_line(), log_line("later", when=at(days=1)), "junk", None]
    )
    ingest.ingest_uploads(store, upload_df, YEAR)
    assert {"line_id", "file_id", *FIELDS, "datetime"} <= set(
        store.read(ingest.RECORDS).columns
    )
    assert_rows(
        store.read(ingest.RECORDS, ["2024-02-29"]).select("pid", "content"),
        [(412, "later")],
    )
    assert_rows(
        store.read(ingest.QUARANTINE).select("status", "raw_line"),
        [("unparsed", "junk"), ("blank", None)],
    )


def test_ingest_loads_rows_exactly_once_after_failure(
    spark, tmp_path, lines, awkward_dir
):
    ingest.ingest_uploads(
        TableStore(spark, tmp_path), filter_by_file_ids(lines, 2, 3), YEAR
    )
    with stop_before_commit():
        ingest.ingest_uploads(TableStore(spark, tmp_path), lines, YEAR)
    for _ in range(2):
        ingest.ingest_uploads(TableStore(spark, tmp_path), lines, YEAR)

    store = TableStore(spark, tmp_path)
    assert_matches_sql(store.read(ingest.ACCOUNTS), LOG_INGEST_JOB_SQL, awkward_dir)
    assert (
        store.read(ingest.RECORDS).count() + store.read(ingest.QUARANTINE).count()
        == lines.count()
    )


def test_ingest_aborts_commit_on_row_count_mismatch(
    spark, tmp_path, lines, monkeypatch
):
    original_triage = ingest.triage_lines
    monkeypatch.setattr(
        ingest, "triage_lines", lambda df, year: original_triage(df.dropna(), year)
    )
    with pytest.raises(RuntimeError, match="nothing was committed"):
        ingest.ingest_uploads(TableStore(spark, tmp_path), lines, YEAR)
    assert ingest.RECORDS not in TableStore(spark, tmp_path)


@pytest.mark.parametrize(
    "batches", [[(2,), (1, 3), (5, -4, 6)], [(-4,), (5, 3), (1, 2, 6), (5, 3)]]
)
def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, tmp_path, lines, listed, awkward_dir, batches
):
    for file_ids, partition_seconds in zip(batches, itertools.cycle([HOUR, DAY])):
        uploads.merge_uploads(
            TableStore(spark, tmp_path),
            lines,
            filter_by_file_ids(listed, *file_ids),
            partition_seconds,
        )
    current_df = TableStore(spark, tmp_path).read(uploads.CURRENT_LINES)
    assert_matches_sql(
        current_df.drop("home", "uploaded_at"), MERGE_REUPLOADED_FILES_SQL, awkward_dir
    )


def test_only_paths_with_multiple_versions_are_merged(spark, tmp_path, monkeypatch):
    captured_rows = []
    original_latest_rows = uploads.latest_rows
    monkeypatch.setattr(
        uploads,
        "latest_rows",
        lambda df, *keys: captured_rows.extend(df.collect())
        or original_latest_rows(df, *keys),
    )
    paths = ["once", "twice", "twice"]
    uploaded_df = table(
        spark,
        "log_lines",
        [row for n in range(3) for row in make_log_line_rows([f"text {n}"], n, n)],
    )
    store = TableStore(spark, tmp_path)
    uploads.merge_uploads(
        store,
        uploaded_df,
        table(spark, "log_files", [(n, path, at()) for n, path in enumerate(paths)]),
    )
    assert [row.file_path for row in captured_rows] == ["twice", "twice"]
    assert_rows(
        store.read(uploads.CURRENT_LINES).select("raw_line"), [("text 0",), ("text 2",)]
    )


def test_replayed_upload_with_extra_lines_is_rejected(spark, tmp_path):
    uploads.refresh_hourly_spikes(
        TableStore(spark, tmp_path), make_log_lines_df(spark, [log_line()]), YEAR
    )
    with pytest.raises(ValueError, match="Upload 1 has 2 lines but was loaded with 1"):
        uploads.refresh_hourly_spikes(
            TableStore(spark, tmp_path),
            make_log_lines_df(spark, [log_line(), "junk"]),
            YEAR,
        )


def test_spike_refresh_does_not_double_count_uploads(
    spark, tmp_path, lines, awkward_dir
):
    uploads.refresh_hourly_spikes(
        TableStore(spark, tmp_path), filter_by_file_ids(lines, 1, 99), YEAR
    )
    with stop_before_commit():
        uploads.refresh_hourly_spikes(
            TableStore(spark, tmp_path), filter_by_file_ids(lines, 2), YEAR
        )
    uploads.refresh_hourly_spikes(
        TableStore(spark, tmp_path), filter_by_file_ids(lines, 1, 2, 3, -4, 5), YEAR
    )

    store = TableStore(spark, tmp_path)
    columns = ["level", col("datetime").alias("hour_start"), "line_count", "anomaly"]
    hourly_df = store.read(uploads.HOURLY_SPIKES).select(*columns)
    assert_matches_sql(hourly_df, INCREMENTAL_SPIKE_REFRESH_SQL, awkward_dir)
    assert_rows(
        store.read(ingest.LOADED_UPLOADS),
        collect_sorted_rows(lines.groupBy("file_id").count()),
    )


def test_backlog_is_batched_by_arrival_time_with_unlisted_uploads_last(lines, listed):
    arrival_times = {row.file_id: row.uploaded_at for row in listed.collect()}
    backlog = uploads.split_by_arrival(lines, listed, 3)
    *batches, unlisted_ids = [
        {row.file_id for row in batch_df.collect()} for batch_df in backlog
    ]
    assert unlisted_ids == {99}
    assert len(batches) == 3
    for earlier, later in itertools.pairwise(batches):
        assert max(map(arrival_times.get, earlier)) < min(map(arrival_times.get, later))
