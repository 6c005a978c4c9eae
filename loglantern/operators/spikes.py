"""Spike detection, grouping, attribution and threshold tuning for timestamped records.

Most operators here first aggregate by minute or hour, so series length is bounded by the time range rather
than by log volume: even the busiest component or device has at most 1,440 rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    session_window,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from loglantern.functions.spike_rule import (
    is_count_spike,
    is_first_value_spike_exact,
    measurement_moments,
    sample_stddev,
)
from loglantern.functions.times import DAY, HOUR, MINUTE
from loglantern.operators.attributes import with_measurement
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.parsing import ERROR
from loglantern.operators.sequences import (
    top_n_per_group,
    with_history,
    with_range_blocks,
)
from loglantern.operators.series import (
    FRAME_ROWS,
    SPIKE_STDDEV_THRESHOLD,
    sum_counts,
    count_by_time_bucket,
    fill_gaps,
    flag_anomalies,
    filter_spikes,
    with_frame_sums,
)
from loglantern.scratch import materialize

# Fall back to exact arithmetic when a measurement is this close to the threshold, relative to its frame's magnitude.
_NEAR_THRESHOLD_TOLERANCE = 1e-12

# Squares can overflow or underflow beyond these magnitudes. Scaling by a power of two avoids that and is exact.
_HUGE, _TINY, _RESCALE = 1e120, 1e-120, 2.0**600


def flag_level_buckets(counts: DataFrame, by: Sequence[str] = ("level",)) -> DataFrame:
    """Flag spikes in per-minute or hourly level counts. There are few such series, so each is partitioned by day."""
    return flag_anomalies(counts, by=by, offsets=(), block_seconds=DAY)


def flag_minute_spikes(records: DataFrame, key: str) -> DataFrame:
    """Count records by minute and ``key``, and flag spikes against each key's own history."""
    counts = count_by_time_bucket(records, MINUTE, [key])
    return flag_anomalies(counts, by=[key], offsets=(), block_seconds=None)


def detect_volume_drops(
    counts: DataFrame,
    bucket_seconds: int,
    threshold_ratio: float = 0.2,
    lookback_days: int = 7,
    min_days: int = 3,
    min_baseline: int = 5,
) -> DataFrame:
    """Return the buckets, including empty ones, where a level's count is below ``threshold_ratio`` of its baseline.

    This detects outages in which devices stop logging or uploading. The baseline, ``usual_count``, is the median for
    the same time of day over up to ``lookback_days`` previous days, so normal overnight lows are not flagged and a
    single burst or outage does not skew it. A bucket is evaluated only if it has ``min_days`` of history and a
    baseline of at least ``min_baseline`` lines.
    """
    time_of_day_window = Window.partitionBy(
        "level", pmod(unix_seconds("datetime"), lit(DAY))
    ).orderBy("datetime")
    history = col("history")
    history_size = size("history")
    median = (
        sum(
            get(history, floor(n / 2).cast("int"))
            for n in (history_size - 1, history_size)
        )
        / 2
    )
    return (
        fill_gaps(counts, bucket_seconds)
        .withColumn(
            "history",
            sort_array(
                collect_list("line_count").over(
                    time_of_day_window.rowsBetween(-lookback_days, -1)
                )
            ),
        )
        .withColumn("usual_count", median)
        .filter(
            (history_size >= min_days)
            & (median >= min_baseline)
            & (col("line_count") < threshold_ratio * median)
        )
        .drop("history")
    )


def device_error_spikes(records: DataFrame) -> DataFrame:
    """Summarize errors per device: total, minutes with errors, peak per minute, spike count and first spike time."""
    errors = records.filter((col("level") == ERROR) & col("device_id").isNotNull())
    spike_time = when(col("anomaly") == 1, col("datetime"))
    return (
        flag_minute_spikes(errors, "device_id")
        .groupBy("device_id")
        .agg(
            F.sum("line_count").alias("error_lines"),
            F.count("*").alias("error_minutes"),
            F.max("line_count").alias("peak_count"),
            F.count(spike_time).alias("spikes"),
            F.min(spike_time).alias("first_spike_at"),
        )
    )


def merge_spike_episodes(records: DataFrame) -> DataFrame:
    """Merge each level's spikes in consecutive minutes into one row per episode."""
    spikes = filter_spikes(flag_level_buckets(count_by_time_bucket(records, MINUTE)))
    # Any session gap between one and two minutes merges only consecutive minutes.
    episode_window = session_window("datetime", "90 seconds")
    return (
        spikes.groupBy("level", episode_window)
        .agg(
            F.min("datetime").alias("first_minute"),
            F.max("datetime").alias("last_minute"),
            F.sum("line_count").alias("total_lines"),
            F.max("line_count").alias("peak_count"),
        )
        .drop("session_window")
    )


def spike_top_components(
    records: DataFrame, bucket_seconds: int = HOUR, n: int = 3
) -> DataFrame:
    """Return the top ``n`` components by line count for each level spike, with their ``share`` of its lines."""
    counts = materialize(
        count_by_time_bucket(records, bucket_seconds, ["level", "component"]), "counts"
    )
    spikes = filter_spikes(flag_level_buckets(sum_counts(counts))).select(
        "level", "datetime", "line_count"
    )
    top_components = top_n_per_group(
        counts.withColumnRenamed("line_count", "component_lines"),
        ["level", "datetime"],
        [desc("component_lines"), "component"],
        n,
    )
    spike_components = top_components.join(spikes, ["level", "datetime"])
    return spike_components.withColumn(
        "share", col("component_lines") / col("line_count")
    )


def sweep_thresholds(
    counts: DataFrame, frames: Sequence[int], ks: Sequence[float]
) -> DataFrame:
    """Count the spikes for each combination of frame size and ``k`` in a single pass over the series."""
    count = col("line_count")
    frame_sizes = {f"_sums_{rows}": rows for rows in frames}
    frame_structs = [
        struct(lit(rows).alias("frame_rows"), col(name).alias("sums"))
        for name, rows in frame_sizes.items()
    ]
    frame_sums = (
        with_frame_sums(counts, frame_sizes)
        .select(count, inline(array(*frame_structs)))
        .filter(col("sums.size") > 1)
    )
    flags = {
        f"spike_{i}": is_count_spike(count, col("sums"), k) for i, k in enumerate(ks)
    }
    spike_counts = [
        struct(lit(float(k)).alias("k"), count_if(flag).alias("spikes"))
        for flag, k in zip(flags, ks)
    ]
    # One placeholder row per frame size keeps every combination in the output, even for a series too short to score.
    placeholders = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(frames))).alias("frame_rows")
    )
    return (
        frame_sums.withColumns(flags)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("frame_rows")
        .agg(
            F.count(count).alias("scored_rows"), array(*spike_counts).alias("outcomes")
        )
        .select("frame_rows", "scored_rows", inline("outcomes"))
        .select("frame_rows", "k", "scored_rows", "spikes")
    )


def detect_measurement_spikes(
    records: DataFrame,
    key: str,
    k: float = SPIKE_STDDEV_THRESHOLD,
    rows: int = FRAME_ROWS,
) -> DataFrame:
    """Return timestamped records whose numeric attribute ``key`` spikes relative to the component's recent readings.

    This series has one row per record, and a component may log any number of records in one millisecond, so it
    is partitioned into blocks by size rather than by time.
    """
    sort_cols = ["datetime", "line_id"]
    readings = materialize(
        with_measurement(records, key).select("component", *sort_cols, "measurement"),
        "readings",
    )
    partitioned = with_range_blocks(readings, ["component", *sort_cols])
    series = with_history(
        partitioned,
        "measurement",
        rows - 1,
        order_by=sort_cols,
        by=["component"],
        block=col("block"),
    )

    value, values, scale, moments = map(
        col, ("measurement", "_values", "_scale", "_moments")
    )
    magnitude = greatest(array_max(values), -array_min(values))
    candidates = (
        series.filter(value > array_min("history"))
        .withColumn("_values", array_compact(array_prepend("history", value)))
        .withColumn(
            "_scale",
            when(magnitude > _HUGE, 1 / _RESCALE)
            .when(magnitude < _TINY, _RESCALE)
            .otherwise(1.0),
        )
    )
    stddev = sample_stddev(moments)
    margin = (moments["excess"] / moments["size"] - k * stddev) / (magnitude * scale)
    near_threshold_values = when(margin <= _NEAR_THRESHOLD_TOLERANCE, values)
    return (
        with_column_no_pushdown(
            candidates, "_moments", measurement_moments(values, scale)
        )
        .filter(margin >= -_NEAR_THRESHOLD_TOLERANCE)
        .filter(
            (margin > _NEAR_THRESHOLD_TOLERANCE)
            | is_first_value_spike_exact(near_threshold_values, k)
        )
        .select(
            *readings.columns,
            (
                (value * scale * moments["size"] - moments["excess"])
                / moments["size"]
                / scale
            ).alias("rolling_mean"),
            (stddev / scale).alias("rolling_stddev"),
        )
    )
