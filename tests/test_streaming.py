"""Test that streaming jobs match their batch definitions with incremental input, duplicates, failures and restarts."""

from pyspark.sql.functions import col

from loglantern.jobs.ingest import QUARANTINE, RECORDS
from loglantern.ml.level_model import fit_level_pipeline
from loglantern.ml.storage import save_model
from loglantern.operators.parsing import filter_parsed_records, filter_standard_records
from loglantern.plans import streams
from loglantern.sources.store import TableStore
from loglantern.sources.tables import SCHEMAS
from loglantern.streaming import alerts, live_tables
from loglantern.streaming.feed import read_feed
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import (
    YEAR,
    at,
    generate_learnable_lines,
    make_log_lines_df,
    log_line,
    table,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import stop_after_commit, stop_before_commit

MESSAGES = EDGE_CASE_TABLES["live_lines"]


class StreamingJobHarness:
    """Run a streaming job with its own input directory and table store. Each run resumes from the state on disk."""

    def __init__(self, spark, folder, start_query, *job_args, source="live_lines"):
        self.spark = spark
        self.folder = folder
        self.start = start_query
        self.arguments = job_args
        self.source = source
        self.deliveries = 0

    @property
    def store(self):
        return TableStore(self.spark, self.folder / "store")

    def deliver(self, rows):
        self.deliveries += 1
        write_rows(
            self.folder / "inbox" / f"{self.deliveries}.parquet", self.source, rows
        )

    def run(self):
        input_dir = self.folder / "inbox"
        feed = (
            input_dir
            if self.start is alerts.start_spike_alerts
            else read_feed(self.spark, input_dir, SCHEMAS[self.source])
        )
        self.start(feed, self.store, *self.arguments).awaitTermination()

    def run_with_stops(self, rows):
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.run()
        self.deliver(rows[batch_size : 2 * batch_size])
        with stop_before_commit():
            self.run()
        with stop_after_commit():
            self.run()
        self.deliver(rows[2 * batch_size :])
        self.run()
        return self.store


def test_ingest(spark, tmp_path, awkward_dir):
    store = StreamingJobHarness(
        spark, tmp_path, live_tables.start_log_ingest, YEAR
    ).run_with_stops(MESSAGES)
    ingested_df = store.read(RECORDS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    columns = ["message_id", "status", "datetime", "level", "component", "content"]
    assert_matches_sql(
        ingested_df.select(*columns), streams.STREAM_LOG_INGEST_SQL, awkward_dir
    )
    assert ("unparsed", "02-") in collect_sorted_rows(
        store.read(QUARANTINE).select("status", "raw_line")
    )


def test_level_counts(spark, tmp_path, awkward_dir):
    store = StreamingJobHarness(
        spark, tmp_path, live_tables.start_level_counts, YEAR
    ).run_with_stops(MESSAGES)
    assert_matches_sql(
        store.read(live_tables.LEVEL_COUNTS),
        streams.STREAM_LEVEL_COUNTS_SQL,
        awkward_dir,
    )


def test_latest_attributes(spark, tmp_path, awkward_dir):
    store = StreamingJobHarness(
        spark, tmp_path, live_tables.start_latest_attributes, YEAR
    ).run_with_stops(MESSAGES)
    columns = ["device_id", "pair_key", "latest_value", "datetime", "message_id"]
    latest_df = store.read(live_tables.LATEST_ATTRIBUTES).select(*columns)
    assert_matches_sql(latest_df, streams.STREAM_LATEST_ATTRIBUTES_SQL, awkward_dir)


def test_daily_accuracy(spark, tmp_path, awkward_dir):
    job = StreamingJobHarness(
        spark, tmp_path, live_tables.start_daily_accuracy, source="holdout_results"
    )
    store = job.run_with_stops(EDGE_CASE_TABLES["holdout_results"])
    assert_matches_sql(
        store.read(live_tables.DAILY_ACCURACY),
        streams.STREAM_DAILY_ACCURACY_SQL,
        awkward_dir,
    )


def test_streaming_scoring_matches_batch_scoring(spark, tmp_path):
    model, _ = fit_level_pipeline(
        filter_standard_records(
            make_log_lines_df(spark, generate_learnable_lines(200))
        ),
        ["the"],
    )
    save_model(spark, model, str(tmp_path / "model"))
    store = StreamingJobHarness(
        spark, tmp_path, live_tables.start_level_scoring, str(tmp_path / "model")
    ).run_with_stops(MESSAGES)
    batch_predictions_df = model.transform(
        filter_parsed_records(table(spark, "live_lines", MESSAGES).distinct())
    )
    assert_rows(
        store.read(live_tables.LABELLED_RECORDS).select(
            "message_id", "logged_level", "predicted", "confidence"
        ),
        collect_sorted_rows(
            batch_predictions_df.select(
                "message_id", "level", "predicted", "confidence"
            )
        ),
    )


def test_alerts_are_emitted_incrementally_without_duplicates(
    spark, tmp_path, awkward_dir
):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_spike_alerts, YEAR)
    count_before_flush = (
        job.run_with_stops(sorted(MESSAGES, key=lambda row: row[2]))
        .read(alerts.ALERTS)
        .count()
    )
    for _ in range(2):
        alerts.flush_spike_alerts(job.store)
    alerts_df = job.store.read(alerts.ALERTS)
    assert 0 < count_before_flush < alerts_df.count()
    columns = [
        "level",
        col("datetime").alias("minute_start"),
        "line_count",
        "rolling_mean",
        "rolling_stddev",
    ]
    assert_matches_sql(
        alerts_df.select(*columns), streams.STREAM_SPIKE_ALERTS_SQL, awkward_dir
    )


def test_minute_window_stays_open_for_max_delay_and_clock_skew(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_spike_alerts, YEAR)
    delayed_event_time = at(minutes=1, seconds=59.999)
    arrival_time = at(minutes=11, seconds=59.999)
    job.deliver(
        [
            (1, 1, at(), log_line(when=at())),
            (2, 1, at(minutes=1), log_line(when=at(minutes=1))),
            (
                3,
                1,
                arrival_time,
                log_line(level="D", when=at(minutes=21, seconds=59.999)),
            ),
        ]
    )
    job.run()
    job.deliver(
        [
            (4, 1, arrival_time, log_line(when=delayed_event_time)),
            (5, 1, at(days=1), log_line(when=at(days=1))),
        ]
    )
    job.run()
    assert_rows(
        job.store.read(alerts.ALERTS).select("level", "datetime", "line_count"),
        [("I", at(minutes=1), 2)],
    )
    assert_rows(job.store.read(alerts.LATE_LINES), [])


def test_accepts_out_of_order_backlog_and_reports_late_data(spark, tmp_path, caplog):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_spike_alerts, YEAR)
    event_times = [at(minutes=minute) for minute in (9, *range(99))]
    messages = [
        (message_id, 1, event_time, log_line(when=event_time))
        for message_id, event_time in enumerate(event_times)
    ]
    for rows in (messages[50:], messages[1:50], messages[:1]):
        job.deliver(rows)
    job.run()
    job.deliver([(500, 1, at(minutes=3), log_line(when=at(minutes=3))), messages[0]])
    job.run()
    assert_rows(
        job.store.read(alerts.ALERTS).select("datetime", "line_count"),
        [(at(minutes=9), 2)],
    )
    assert_rows(job.store.read(alerts.LATE_LINES), [(at(minutes=3), "I", 1)])
    assert "1 line(s) came after" in caplog.text
    open_minutes, baseline_minutes = 21, 5
    assert (
        job.store.read(alerts.RECENT_MINUTES).count() == open_minutes + baseline_minutes
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, live_tables.start_level_counts)
    job.deliver([(1, 1, at(), log_line())])
    feed = read_feed(spark, tmp_path / "inbox", SCHEMAS["live_lines"])
    query = live_tables.start_level_counts(
        feed, job.store, YEAR, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "next.parquet",
            "live_lines",
            [(1, 1, at(), log_line()), (2, 1, at(days=20), log_line())],
        )
        (tmp_path / "next.parquet").rename(tmp_path / "inbox" / "next.parquet")
        # Wait twice: the first call can return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.store.read(live_tables.LEVEL_COUNTS), [(at(), "I", 1, 1)])
