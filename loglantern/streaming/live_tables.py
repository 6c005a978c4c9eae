"""Streaming jobs that maintain tables in the store. Results are independent of arrival order and batch boundaries.

A log stream has ``message_id``, ``device_id``, ``received_at`` and ``raw_line`` columns. Results are merged into
the store rather than held in streaming state, so events that arrive weeks late are still counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, unix_micros
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import MINUTE, bucket_start, utc_date
from loglantern.jobs.ingest import load_lines
from loglantern.ml.storage import load_level_model
from loglantern.operators.attributes import (
    explode_pairs,
    extract_key_values,
    numeric_key_values,
)
from loglantern.operators.layout import use_all_cores
from loglantern.operators.parsing import (
    filter_parsed_records,
    filter_timestamped_records,
)
from loglantern.sources.store import Commit, TableStore
from loglantern.streaming.feed import deduplicate_messages, write_to_store

LEVEL_COUNTS = "level_counts"
LATEST_ATTRIBUTES = "latest_attributes"
LABELLED_RECORDS = "labelled_records"
DAILY_ACCURACY = "daily_accuracy"

COUNT_BUCKET = 5 * MINUTE
LATENESS_THRESHOLD = 10 * MINUTE


def _make_sum_aggregator(
    group_cols: Sequence[str], sum_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def start_log_ingest(
    feed: DataFrame, store: TableStore, year: int, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and append them to ``records`` (partitioned by day) or ``quarantine``."""
    return write_to_store(
        feed,
        store,
        lambda commit, batch_df: load_lines(
            commit, deduplicate_messages(commit, batch_df), year
        ),
        every,
    )


def start_level_counts(
    feed: DataFrame, store: TableStore, year: int, every: str | None = None
) -> StreamingQuery:
    """Maintain ``level_counts``: on-time and late line counts per level and five-minute event-time window."""
    is_late = (
        unix_micros("received_at") - unix_micros("datetime")
        > LATENESS_THRESHOLD * 1_000_000
    )
    sum_counts = _make_sum_aggregator(
        ["bucket_start", "level"], ["on_time_count", "late_count"]
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        counts_df = filter_timestamped_records(
            deduplicate_messages(commit, batch_df), year
        ).select(
            bucket_start(col("datetime"), COUNT_BUCKET).alias("bucket_start"),
            "level",
            (~is_late).cast("bigint").alias("on_time_count"),
            is_late.cast("bigint").alias("late_count"),
        )
        commit.upsert(
            LEVEL_COUNTS, counts_df, sum_counts, utc_date(col("bucket_start"))
        )

    return write_to_store(feed, store, process_batch, every)


def start_latest_attributes(
    feed: DataFrame, store: TableStore, year: int, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_attributes``: the latest numeric value per device and key, by event time then message id.

    The upsert is idempotent, so redelivered messages need no deduplication. Each batch writes only
    its own latest values and leaves the rows of other devices unchanged.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        device_lines_df = use_all_cores(batch_df, "message_id").filter(
            col("device_id").isNotNull()
        )
        numeric_df = numeric_key_values(
            extract_key_values(filter_timestamped_records(device_lines_df, year))
        )
        attributes_df = explode_pairs(
            numeric_df, ["device_id", "datetime", "message_id"], "numeric_pairs"
        )
        attributes_df = attributes_df.withColumnRenamed("pair_value", "latest_value")
        commit.upsert_latest(
            LATEST_ATTRIBUTES,
            attributes_df,
            ["device_id", "pair_key"],
            ["datetime", "message_id"],
        )

    return write_to_store(feed, store, process_batch, every)


def start_level_scoring(
    feed: DataFrame, store: TableStore, model_path: str, every: str | None = None
) -> StreamingQuery:
    """Score deduplicated records with the saved log level model and append them to ``labelled_records``."""
    model = load_level_model(store.spark, model_path)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        records_df = filter_parsed_records(
            deduplicate_messages(commit, batch_df)
        ).withColumnRenamed("level", "logged_level")
        messages_df = records_df.select(
            "message_id", "received_at", "logged_level", "component", "content"
        )
        predictions_df = model.transform(messages_df).select(
            *messages_df.columns, "predicted", "confidence"
        )
        commit.append(LABELLED_RECORDS, predictions_df, utc_date(col("received_at")))

    return write_to_store(feed, store, process_batch, every)


def start_daily_accuracy(
    outcomes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_accuracy`` per model run from a stream of ``actual`` and ``predicted`` classes."""
    is_correct = col("actual") == col("predicted")
    sum_counts = _make_sum_aggregator(
        ["run_id", "scored_date"], ["judged", "unjudged", "correct"]
    )

    def aggregate_accuracy(counts_df: DataFrame) -> DataFrame:
        return sum_counts(counts_df).withColumn(
            "accuracy", try_divide("correct", "judged")
        )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        counts_df = batch_df.select(
            "run_id",
            utc_date(col("scored_at")).alias("scored_date"),
            is_correct.isNotNull().cast("bigint").alias("judged"),
            is_correct.isNull().cast("bigint").alias("unjudged"),
            is_correct.eqNullSafe(True).cast("bigint").alias("correct"),
        )
        commit.upsert(DAILY_ACCURACY, counts_df, aggregate_accuracy, col("scored_date"))

    return write_to_store(outcomes, store, process_batch, every)
