"""Spike alerts on per-minute line counts for each log level, from a feed that arrives in ``received_at`` order.

Alerts cannot be retracted, so a one-minute window is evaluated only once its count is final. Lines whose event time
differs from their arrival time by more than ``CLOCK_SKEW_TOLERANCE`` are ignored. No more lines can therefore arrive
for a window that is twice that tolerance behind the latest one, and only later windows stay open.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import MINUTE
from loglantern.operators.parsing import filter_timestamped_records
from loglantern.operators.sequences import top_n_per_group
from loglantern.operators.series import (
    FRAME_ROWS,
    sum_counts,
    count_by_time_bucket,
    flag_anomalies,
    filter_spikes,
)
from loglantern.scratch import cached
from loglantern.sources.store import Commit, TableStore
from loglantern.sources.tables import SCHEMAS
from loglantern.streaming.feed import deduplicate_messages, read_feed, write_to_store

ALERTS = "alerts"

# State table of the open windows, plus each level's latest finalized windows, which form its baseline.
RECENT_MINUTES = "recent_minutes"

# Counts of out-of-order lines that arrived after their window was finalized.
LATE_LINES = "late_lines"

CLOCK_SKEW_TOLERANCE = 10 * MINUTE

_WATERMARK_DELAY = 2 * CLOCK_SKEW_TOLERANCE + MINUTE
_WATERMARK_KEY = "settled_until"

logger = logging.getLogger(__name__)


def start_spike_alerts(
    feed_path: str, store: TableStore, year: int, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends a row to ``alerts`` for each finalized window in which a log level spiked.

    A micro-batch includes all available files, so batches are split by arrival and never by size, and the order
    of the files in a backlog does not matter. Lines for an already finalized window are counted in
    ``late_lines`` and reported in a warning.
    """
    clock_skew = F.abs(unix_micros("received_at") - unix_micros("datetime"))

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        records = filter_timestamped_records(
            deduplicate_messages(commit, batch_df), year
        )
        with cached(
            count_by_time_bucket(
                records.filter(clock_skew <= CLOCK_SKEW_TOLERANCE * 1_000_000), MINUTE
            )
        ) as counts:
            _finalize_windows(commit, counts, _WATERMARK_DELAY)

    stream_df = read_feed(
        store.spark, feed_path, SCHEMAS["live_lines"], bytes_per_batch=None
    )
    return write_to_store(stream_df, store, apply_batch, every)


def flush_spike_alerts(store: TableStore) -> None:
    """Finalize all open windows. Call this after the feed has ended and its query has stopped."""
    if RECENT_MINUTES in store:
        with store.commit() as commit:
            _finalize_windows(
                commit, store.read(RECENT_MINUTES).limit(0), settling_time=0
            )


def _finalize_windows(
    commit: Commit, new_counts: DataFrame, settling_time: int
) -> None:
    """Merge a batch's counts and evaluate the windows that are at least ``settling_time`` seconds behind the latest."""
    store = commit.store
    window_start = unix_seconds("datetime")
    prev_watermark = store.mark(_WATERMARK_KEY)
    is_pending = lit(True) if prev_watermark is None else window_start > prev_watermark
    if (
        late_count := commit.append(LATE_LINES, new_counts.filter(~is_pending))
        .agg(F.sum("line_count"))
        .first()[0]
    ):
        logger.warning(
            "%d line(s) came after their minute had been tested; see the table %s",
            late_count,
            LATE_LINES,
        )

    counts = new_counts.filter(is_pending)
    if RECENT_MINUTES in store:
        counts = counts.unionByName(store.read(RECENT_MINUTES))
    latest_start = counts.agg(F.max(window_start)).first()[0]
    if latest_start is not None and (
        prev_watermark is None or latest_start - settling_time > prev_watermark
    ):
        commit.set_mark(_WATERMARK_KEY, latest_start - settling_time)
    is_finalized = window_start <= lit(commit.mark(_WATERMARK_KEY))

    window_counts = sum_counts(counts)
    finalized_df = window_counts.filter(is_finalized)
    flagged_df = flag_anomalies(
        finalized_df, by=["level"], offsets=(), block_seconds=None
    )
    commit.append(ALERTS, filter_spikes(flagged_df).filter(is_pending).drop("anomaly"))
    baseline_df = top_n_per_group(
        finalized_df, ["level"], [desc("datetime")], FRAME_ROWS - 1
    ).drop("position")
    commit.replace(
        RECENT_MINUTES, baseline_df.unionByName(window_counts.filter(~is_finalized))
    )
