"""Time series of line counts, and rolling statistics for spike detection.

A series has the columns ``datetime`` and ``line_count``. With ``by=()`` all rows form one series, ordered by
time and then by level; otherwise each ``by`` group is a separate series. Gaps are not filled by default.
A row's window *frame* spans ``rows`` rows: the current row and those immediately preceding it.

A series is partitioned into blocks of ``block_seconds`` so that no single task processes all of it (see
:func:`loglantern.operators.sequences.with_trailing_window`). This affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from loglantern.functions.spike_rule import (
    is_count_spike,
    count_stddev,
    window_sums,
    square_parts,
)
from loglantern.functions.times import DAY, HOUR, MINUTE, bucket_number, bucket_start
from loglantern.operators.sequences import with_trailing_window
from loglantern.scratch import materialize

# Spike detection defaults: frame size in rows, threshold in standard deviations above the mean, and lags to report.
FRAME_ROWS = 6
SPIKE_STDDEV_THRESHOLD = 0.5
LAGS = (1, 5)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Regardless of log volume, a 30-minute block has at most 1.8 million per-millisecond counts per level.
BLOCK_SECONDS = 30 * MINUTE


def count_by_timestamp(
    records: DataFrame, keys: Sequence[str] = ("level",)
) -> DataFrame:
    """Count timestamped records by exact ``datetime`` and ``keys``."""
    return records.groupBy("datetime", *keys).agg(F.count("*").alias("line_count"))


def count_by_time_bucket(
    records: DataFrame, bucket_seconds: int, keys: Sequence[str] = ("level",)
) -> DataFrame:
    """Count timestamped records by UTC time bucket and ``keys``; ``datetime`` is the start of the bucket."""
    return count_by_timestamp(
        records.withColumn("datetime", bucket_start(col("datetime"), bucket_seconds)),
        keys,
    )


def sum_counts(counts: DataFrame, keys: Sequence[str] = ("level",)) -> DataFrame:
    """Sum ``line_count`` by ``datetime`` and ``keys``."""
    return counts.groupBy("datetime", *keys).agg(
        F.sum("line_count").alias("line_count")
    )


def count_by_grain(records: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Count records by level at several named time grains, rolling up from the finest."""
    finest_seconds = min(grains.values())
    if any(seconds % finest_seconds for seconds in grains.values()):
        raise ValueError("Every grain must be a multiple of the shortest one")
    buckets = [
        struct(
            lit(grain).alias("grain"),
            bucket_start(col("datetime"), seconds).alias("datetime"),
        )
        for grain, seconds in grains.items()
    ]
    base_counts = count_by_time_bucket(records, finest_seconds)
    return sum_counts(
        base_counts.select(inline(array(*buckets)), "level", "line_count"),
        ["grain", "level"],
    )


def fill_gaps(counts: DataFrame, bucket_seconds: int) -> DataFrame:
    """Zero-fill each level's missing buckets between the first and last bucket of ``counts``."""
    counts = materialize(counts, "counts")
    bucket_index = bucket_number(col("datetime"), bucket_seconds)
    summary = counts.agg(
        F.min(bucket_index).alias("first"),
        F.max(bucket_index).alias("last"),
        collect_set("level").alias("levels"),
    ).first()
    if not summary["levels"]:
        return counts
    zero_counts = counts.sparkSession.range(
        summary["first"], summary["last"] + 1
    ).select(
        timestamp_seconds(col("id") * bucket_seconds).alias("datetime"),
        explode(lit(summary["levels"])).alias("level"),
        lit(0).alias("line_count"),
    )
    return sum_counts(counts.unionByName(zero_counts))


def _with_series_window(
    counts: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    lookback: int,
    by: Sequence[str],
    block_seconds: int | None = BLOCK_SECONDS,
) -> DataFrame:
    tiebreakers = ["level"] if "level" in counts.columns and "level" not in by else []
    block = bucket_number(col("datetime"), block_seconds) if block_seconds else None
    return with_trailing_window(
        counts,
        build_columns,
        lookback,
        order_by=["datetime", *tiebreakers],
        by=by,
        block=block,
    )


def _build_lag_columns(window: WindowSpec, offsets: Sequence[int]) -> dict[str, Column]:
    return {
        "prev_count" if offset == 1 else f"prev_{offset}_count": lag(
            "line_count", offset
        ).over(window)
        for offset in offsets
    }


def with_frame_sums(
    counts: DataFrame,
    frames: Mapping[str, int],
    by: Sequence[str] = (),
    offsets: Sequence[int] = (),
    block_seconds: int | None = BLOCK_SECONDS,
) -> DataFrame:
    """Add exact rolling sums for ``frames``, a mapping of output column to frame size, and any requested lags."""
    if min(frames.values()) < 1:
        raise ValueError("A frame holds at least the row itself")
    count = col("line_count")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        sums = {
            name: window_sums(count, window.rowsBetween(1 - rows, 0))
            for name, rows in frames.items()
        }
        return {**_build_lag_columns(window, offsets), **sums}

    square_cols = square_parts(count)
    lookback = max([max(frames.values()) - 1, *offsets])
    return _with_series_window(
        counts.withColumns(square_cols), build_columns, lookback, by, block_seconds
    ).drop(*square_cols)


def flag_anomalies(
    counts: DataFrame,
    k: float = SPIKE_STDDEV_THRESHOLD,
    rows: int = FRAME_ROWS,
    by: Sequence[str] = (),
    offsets: Sequence[int] = LAGS,
    block_seconds: int | None = BLOCK_SECONDS,
) -> DataFrame:
    """Add the lags, ``rolling_mean``, ``rolling_stddev`` and ``anomaly`` in a single pass over the series.

    ``anomaly`` is 1 where the count is strictly above its frame's mean plus ``k`` sample standard
    deviations, null in the first row of a series, and 0 otherwise. The frame includes the current row, so no
    count can exceed the mean by more than ``(rows - 1) / sqrt(rows)`` standard deviations.
    """
    count, sums = col("line_count"), col("_sums")
    statistics = {
        "rolling_mean": sums["total"] / sums["size"],
        "rolling_stddev": count_stddev(count, sums),
        "anomaly": when(sums["size"] > 1, is_count_spike(count, sums, k).cast("int")),
    }
    return (
        with_frame_sums(counts, {"_sums": rows}, by, offsets, block_seconds)
        .withColumns(statistics)
        .drop("_sums")
    )


def with_lag_counts(
    counts: DataFrame, offsets: Sequence[int] = LAGS, by: Sequence[str] = ()
) -> DataFrame:
    """Add the lagged count at each offset as ``prev_count`` or ``prev_<n>_count``; null if there is no such row."""
    return _with_series_window(
        counts, lambda window: _build_lag_columns(window, offsets), max(offsets), by
    )


def rolling_mean(
    counts: DataFrame, rows: int = FRAME_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rolling_mean``, the mean count of each row's frame."""

    def build_mean(window: WindowSpec) -> dict[str, Column]:
        return {"rolling_mean": avg("line_count").over(window.rowsBetween(1 - rows, 0))}

    return _with_series_window(counts, build_mean, rows - 1, by)


def rolling_stddev(
    counts: DataFrame, rows: int = FRAME_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rolling_stddev``, the sample standard deviation of each row's frame; null for a single row."""
    stddev = count_stddev(col("line_count"), col("_sums"))
    return (
        with_frame_sums(counts, {"_sums": rows}, by)
        .withColumn("rolling_stddev", stddev)
        .drop("_sums")
    )


def filter_spikes(flagged: DataFrame) -> DataFrame:
    """Keep the rows that are flagged as spikes."""
    return flagged.filter(col("anomaly") == 1)


def drop_unscored(flagged: DataFrame) -> DataFrame:
    """Drop the first row of each series, which has no baseline and therefore a null ``anomaly`` flag."""
    return flagged.filter(col("anomaly").isNotNull())


def fill_missing_lags(
    df: DataFrame, cols: Sequence[str] = ("prev_5_count",), value: int = 0
) -> DataFrame:
    """Fill the null lags at the start of a series with ``value``."""
    return df.fillna(value, subset=list(cols))
