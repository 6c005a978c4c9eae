"""Shared streaming helpers: the file source, exactly-once writes and message deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import utc_date
from loglantern.sources.store import Commit, TableStore
from loglantern.sources.tables import SCHEMAS

SEEN_MESSAGES = "seen_messages"

# Micro-batch size limit for processing a backlog, used by jobs that do not depend on input order.
MAX_BYTES_PER_BATCH = 64 * 1024**3

_LAST_BATCH_KEY = "last_batch"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or match a glob.

    With no limit on ``bytes_per_batch``, files that arrive together always stay in one micro-batch.
    """
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(path))


def get_table_stream_path(data_dir: str, name: str) -> str:
    """Return the path for streaming an input table in place. A glob supports single files as well as folders."""
    return f"{data_dir}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in place."""
    return read_feed(spark, get_table_stream_path(data_dir, name), SCHEMAS[name])


def write_to_store(
    df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store exactly once.

    The batch ID is committed atomically with the batch's changes, so a committed batch that Spark replays after
    a failure is skipped. The query triggers at the given ``interval``, such as ``"1 minute"``; without one it
    processes all available data and stops. Restarting it on the same store resumes from the checkpoint.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(_LAST_BATCH_KEY)
        if last_batch_id is None or batch_id > last_batch_id:
            with store.commit() as commit:
                apply_batch(commit, batch_df)
                commit.set_mark(_LAST_BATCH_KEY, batch_id)

    writer = df.writeStream.foreachBatch(apply_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.path}/_checkpoint").start()


def deduplicate_messages(commit: Commit, batch_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, both within the batch and against earlier batches.

    Duplicates can arrive after any delay, so a watermark would either miss them or drop late originals, and
    streaming state without one would be unbounded. Seen IDs are stored in a table instead. Duplicates have the
    same ``received_at``, so a batch reads only the date partitions that it covers.
    """
    received_date = utc_date(col("received_at"))
    commit.append(
        SEEN_MESSAGES, batch_df.select("message_id", "received_at"), received_date
    )
    deduplicated_df = batch_df.dropDuplicates(["message_id"])
    if SEEN_MESSAGES not in commit.store:
        return deduplicated_df
    min_id, max_id, dates = batch_df.agg(
        F.min("message_id"),
        F.max("message_id"),
        collect_set(received_date.cast("string")),
    ).first()
    seen_df = commit.store.read(SEEN_MESSAGES, dates).filter(
        col("message_id").between(min_id, max_id)
    )
    return deduplicated_df.join(
        seen_df.select("message_id").distinct(), "message_id", "left_anti"
    )
