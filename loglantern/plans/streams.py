"""Queries that run a streaming job until all available input is processed, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglantern.jobs.ingest import QUARANTINE, RECORDS
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    LIVE_RECORDS_CTE,
    STATUS_SQL,
    build_counts_subquery,
    build_flagged_cte,
    build_pairs_cte,
    to_utc_sql,
)
from loglantern.streaming import alerts, live_tables
from loglantern.streaming.feed import stream_table, get_table_stream_path


def _stream_live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "live_lines")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the live feed into a record table, deduplicating messages and quarantining rejected lines."""
    store = inputs.create_scratch_store(spark, "live-records")
    live_tables.start_log_ingest(
        _stream_live_lines(spark, data_dir), store, inputs.LOG_YEAR
    ).awaitTermination()
    messages = store.read(RECORDS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return messages.select(
        "message_id", "status", "datetime", "level", "component", "content"
    )


STREAM_LOG_INGEST_SQL = f"""WITH {LIVE_RECORDS_CTE}
SELECT message_id, status, datetime, level, component, content
FROM (SELECT message_id, {STATUS_SQL} AS status FROM parsed) LEFT JOIN timed USING (message_id)"""


def stream_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per level and five-minute event-time window, counting late-arriving lines separately."""
    store = inputs.create_scratch_store(spark, "live-counts")
    live_tables.start_level_counts(
        _stream_live_lines(spark, data_dir), store, inputs.LOG_YEAR
    ).awaitTermination()
    return store.read(live_tables.LEVEL_COUNTS)


STREAM_LEVEL_COUNTS_SQL = f"""WITH {LIVE_RECORDS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, datetime) AS bucket_start, level,
    count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count
FROM (SELECT *, {to_utc_sql("received_at")} > datetime + INTERVAL 10 MINUTE AS late FROM timed) GROUP BY ALL"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a level's per-minute line count spikes in the live feed."""
    store = inputs.create_scratch_store(spark, "alerts")
    alerts.start_spike_alerts(
        get_table_stream_path(data_dir, "live_lines"), store, inputs.LOG_YEAR
    ).awaitTermination()
    alerts.flush_spike_alerts(store)
    return store.read(alerts.ALERTS).select(
        "level",
        col("datetime").alias("minute_start"),
        "line_count",
        "rolling_mean",
        "rolling_stddev",
    )


STREAM_SPIKE_ALERTS_SQL = f"""WITH {LIVE_RECORDS_CTE},
punctual AS (SELECT * FROM timed WHERE abs(epoch_us(received_at) - epoch_us(datetime)) <= 600000000),
{build_flagged_cte(build_counts_subquery("minute", records="punctual"), "PARTITION BY level ORDER BY datetime")}
SELECT level, datetime AS minute_start, line_count, rolling_mean, rolling_stddev FROM flagged WHERE anomaly = 1"""


def stream_level_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live log lines with the saved level model as they arrive."""
    _, model_path = inputs.fit_and_save_level_model(spark, data_dir)
    store = inputs.create_scratch_store(spark, "live-labels")
    live_tables.start_level_scoring(
        _stream_live_lines(spark, data_dir), store, model_path
    ).awaitTermination()
    return store.read(live_tables.LABELLED_RECORDS).select(
        "message_id", "logged_level", "predicted", "confidence"
    )


def stream_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each device's latest numeric attributes, such as battery or temperature."""
    store = inputs.create_scratch_store(spark, "live-attributes")
    live_tables.start_latest_attributes(
        _stream_live_lines(spark, data_dir), store, inputs.LOG_YEAR
    ).awaitTermination()
    latest_attributes = store.read(live_tables.LATEST_ATTRIBUTES)
    return latest_attributes.select(
        "device_id", "pair_key", "latest_value", "datetime", "message_id"
    )


STREAM_LATEST_ATTRIBUTES_SQL = f"""WITH {LIVE_RECORDS_CTE}, {build_pairs_cte("timed", "message_id")}
SELECT device_id, pair_key, numeric_value AS latest_value, datetime, message_id
FROM pairs WHERE numeric_value IS NOT NULL AND device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, pair_key ORDER BY datetime DESC, message_id DESC) = 1"""


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily accuracy from a stream of labelled predictions, to detect model degradation."""
    store = inputs.create_scratch_store(spark, "daily-accuracy")
    live_tables.start_daily_accuracy(
        stream_table(spark, data_dir, "holdout_results"), store
    ).awaitTermination()
    return store.read(live_tables.DAILY_ACCURACY)


STREAM_DAILY_ACCURACY_SQL = f"""
SELECT run_id, {to_utc_sql("scored_at")}::DATE AS scored_date, count(actual = predicted) AS judged,
    count(*) - judged AS unjudged, count(*) FILTER (actual = predicted) AS correct,
    correct / nullif(judged, 0) AS accuracy
FROM holdout_results GROUP BY run_id, scored_date"""
