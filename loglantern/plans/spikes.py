"""Queries that aggregate log lines into time series and detect spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from loglantern.functions.times import HOUR, MINUTE
from loglantern.ml.spike_forest import SPIKE_FEATURES, build_spike_examples
from loglantern.operators import series, spikes
from loglantern.operators.baselines import compute_sigma_clipped_baseline
from loglantern.operators.parsing import with_calendar_parts, filter_timestamped_records
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    RECORDS_CTE,
    build_counts_subquery,
    build_flagged_cte,
    build_pairs_cte,
)

_ROLLING = ("line_count", "rolling_mean", "rolling_stddev")
_ONE_SERIES = "ORDER BY datetime, level"
_PER_LEVEL = "PARTITION BY level ORDER BY datetime"
_MILLISECONDS = build_counts_subquery("millisecond")
_FLAG_COLUMNS = "datetime, level, line_count, prev_count, prev_5_count, rolling_mean, rolling_stddev, anomaly"


def _count_by_millisecond(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.count_by_timestamp(inputs.timed(spark, data_dir))


def counts_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by level and millisecond timestamp."""
    counts = with_calendar_parts(_count_by_millisecond(spark, data_dir))
    return counts.select("datetime", "level", "minute", "day", "month", "line_count")


COUNTS_BY_TIMESTAMP_SQL = f"""WITH {RECORDS_CTE}
SELECT datetime, level, minute(datetime)::INT AS minute, day(datetime)::INT AS day, month(datetime)::INT AS month,
    count(*) AS line_count
FROM timed GROUP BY ALL"""


def counts_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by level in minute, hour and day buckets."""
    counts = series.count_by_grain(inputs.timed(spark, data_dir))
    return counts.select(
        "grain", col("datetime").alias("bucket_start"), "level", "line_count"
    )


COUNTS_BY_TIME_BUCKET_SQL = f"""WITH {RECORDS_CTE}
SELECT grain, date_trunc(grain, datetime) AS bucket_start, level, count(*) AS line_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM timed) GROUP BY ALL"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and spike flags on millisecond counts, treating all levels as one series."""
    return series.flag_anomalies(_count_by_millisecond(spark, data_dir))


FLAG_ANOMALIES_SQL = f"WITH {RECORDS_CTE}, {build_flagged_cte(_MILLISECONDS, _ONE_SERIES)} SELECT {_FLAG_COLUMNS} FROM flagged"


def flag_anomalies_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and spike flags over a window partitioned by level."""
    return series.flag_anomalies(_count_by_millisecond(spark, data_dir), by=["level"])


FLAG_ANOMALIES_BY_LEVEL_SQL = f"""WITH {RECORDS_CTE}, {build_flagged_cte(_MILLISECONDS, _PER_LEVEL)}
SELECT {_FLAG_COLUMNS} FROM flagged"""


def anomaly_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the seven time series features and the spike label used to train the random forest."""
    features = array(*[col(name).cast("double") for name in SPIKE_FEATURES]).alias(
        "features"
    )
    return build_spike_examples(_count_by_millisecond(spark, data_dir)).select(
        "datetime", "level", features, "anomaly"
    )


ANOMALY_FEATURE_VECTORS_SQL = f"""WITH {RECORDS_CTE}, {build_flagged_cte(_MILLISECONDS, _ONE_SERIES)}
SELECT datetime, level, [prev_count, coalesce(prev_5_count, 0), rolling_mean, rolling_stddev,
    minute(datetime), day(datetime), month(datetime)]::DOUBLE[] AS features, anomaly
FROM flagged WHERE anomaly IS NOT NULL"""


def hourly_level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in hourly level counts, treating all levels as one series."""
    counts = series.count_by_time_bucket(inputs.timed(spark, data_dir), HOUR)
    detected_spikes = series.filter_spikes(spikes.flag_level_buckets(counts, by=()))
    return detected_spikes.select(
        col("datetime").alias("hour_start"), "level", *_ROLLING
    )


HOURLY_LEVEL_SPIKES_SQL = f"""WITH {RECORDS_CTE}, {build_flagged_cte(build_counts_subquery("hour"), _ONE_SERIES)}
SELECT datetime AS hour_start, level, line_count, rolling_mean, rolling_stddev FROM flagged WHERE anomaly = 1"""


def gap_filled_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes per level after filling missing hours with zero counts."""
    filled_counts = series.fill_gaps(
        series.count_by_time_bucket(inputs.timed(spark, data_dir), HOUR), HOUR
    )
    flagged = spikes.flag_level_buckets(filled_counts)
    return flagged.select(
        "level", col("datetime").alias("hour_start"), "line_count", "anomaly"
    )


_FILLED_HOURS = f"""{RECORDS_CTE}, counts AS {build_counts_subquery("hour")},
grid AS (
    SELECT level, unnest(generate_series(
        (SELECT min(datetime) FROM counts), (SELECT max(datetime) FROM counts), INTERVAL 1 HOUR)) AS datetime
    FROM (SELECT DISTINCT level FROM counts)),
filled AS (SELECT level, datetime, coalesce(line_count, 0) AS line_count FROM grid NATURAL LEFT JOIN counts)"""
GAP_FILLED_SPIKES_SQL = f"""WITH {_FILLED_HOURS}, {build_flagged_cte("filled", _PER_LEVEL)}
SELECT level, datetime AS hour_start, line_count, anomaly FROM flagged"""


def hourly_level_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume drops and outages: hourly level counts below 20% of the same hour's median on previous days."""
    drops = spikes.detect_volume_drops(
        series.count_by_time_bucket(inputs.timed(spark, data_dir), HOUR), HOUR
    )
    return drops.select(
        "level", col("datetime").alias("hour_start"), "line_count", "usual_count"
    )


HOURLY_LEVEL_DROPS_SQL = f"""WITH {_FILLED_HOURS}
SELECT level, datetime AS hour_start, line_count, median(line_count) OVER w AS usual_count
FROM filled WINDOW w AS (PARTITION BY level, hour(datetime) ORDER BY datetime ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 3 AND usual_count >= 5 AND line_count < 0.2::DOUBLE * usual_count"""


def component_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each component's per-minute line count."""
    detected_spikes = series.filter_spikes(
        spikes.flag_minute_spikes(inputs.timed(spark, data_dir), "component")
    )
    return detected_spikes.select(
        "component", col("datetime").alias("minute_start"), *_ROLLING
    )


COMPONENT_SPIKES_SQL = f"""WITH {RECORDS_CTE},
{build_flagged_cte(build_counts_subquery("minute", "component"), "PARTITION BY component ORDER BY datetime")}
SELECT component, datetime AS minute_start, line_count, rolling_mean, rolling_stddev FROM flagged WHERE anomaly = 1"""


def device_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise error counts and error spikes per device to identify unhealthy devices."""
    return spikes.device_error_spikes(inputs.timed(spark, data_dir))


DEVICE_ERROR_SPIKES_SQL = f"""WITH {RECORDS_CTE},
errors AS (SELECT * FROM timed WHERE level = 'E' AND device_id IS NOT NULL),
{build_flagged_cte(build_counts_subquery("minute", "device_id", "errors"), "PARTITION BY device_id ORDER BY datetime")}
SELECT device_id, sum(line_count)::BIGINT AS error_lines, count(*) AS error_minutes, max(line_count) AS peak_count,
    count(*) FILTER (anomaly = 1) AS spikes, min(datetime) FILTER (anomaly = 1) AS first_spike_at
FROM flagged GROUP BY device_id"""


def attribute_value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rolling spike rule to a logged measurement, ``latency_ms``, for each component."""
    key = "latency_ms"
    matching_lines = inputs.lines(spark, data_dir).filter(col("raw_line").contains(key))
    detected_spikes = spikes.detect_measurement_spikes(
        filter_timestamped_records(matching_lines, inputs.LOG_YEAR), key
    )
    return detected_spikes.select(
        "line_id",
        "component",
        "datetime",
        col("measurement").alias(key),
        "rolling_mean",
        "rolling_stddev",
    )


ATTRIBUTE_VALUE_SPIKES_SQL = f"""WITH {RECORDS_CTE}, {build_pairs_cte("timed")},
readings AS (SELECT * FROM pairs WHERE pair_key = 'latency_ms' AND number_value IS NOT NULL),
{build_flagged_cte("readings", "PARTITION BY component ORDER BY datetime, line_id", "number_value")}
SELECT line_id, component, datetime, number_value AS latency_ms, rolling_mean, rolling_stddev
FROM flagged WHERE anomaly = 1"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spikes in consecutive minutes into episodes, so that each incident raises only one alert."""
    return spikes.merge_spike_episodes(inputs.timed(spark, data_dir))


SPIKE_EPISODES_SQL = f"""WITH {RECORDS_CTE}, {build_flagged_cte(build_counts_subquery("minute"), _PER_LEVEL)}
SELECT level, min(datetime) AS first_minute, max(datetime) AS last_minute,
    sum(line_count)::BIGINT AS total_lines, max(line_count) AS peak_count
FROM (SELECT *, epoch_ms(datetime) // 60000 - row_number() OVER ({_PER_LEVEL}) AS episode
    FROM flagged WHERE anomaly = 1)
GROUP BY level, episode"""


def spike_top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three components by line count for each hourly spike."""
    return spikes.spike_top_components(inputs.timed(spark, data_dir)).select(
        "level",
        col("datetime").alias("hour_start"),
        "position",
        "component",
        "component_lines",
        "share",
    )


SPIKE_TOP_COMPONENTS_SQL = f"""WITH {RECORDS_CTE}, {build_flagged_cte(build_counts_subquery("hour"), _PER_LEVEL)},
parts AS (
    SELECT level, date_trunc('hour', datetime) AS datetime, component, count(*) AS component_lines
    FROM timed GROUP BY 1, 2, 3)
SELECT level, datetime AS hour_start,
    row_number() OVER (PARTITION BY level, datetime ORDER BY component_lines DESC, component)::INT AS position,
    component, component_lines, component_lines / line_count AS share
FROM flagged JOIN parts USING (level, datetime) WHERE anomaly = 1 QUALIFY position <= 3"""


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts for each combination of window size and threshold, to tune the spike rule."""
    return spikes.sweep_thresholds(
        _count_by_millisecond(spark, data_dir), frames=(6, 12, 24), ks=(0.5, 1, 2, 3)
    )


SPIKE_THRESHOLD_SWEEP_SQL = f"""WITH {RECORDS_CTE},
frames AS (
    SELECT frame_rows, count(*) OVER w AS n, n * line_count - sum(line_count) OVER w AS excess,
        n * sum(line_count * line_count) OVER w - sum(line_count) OVER w * sum(line_count) OVER w AS spread
    FROM (SELECT *, unnest([6, 12, 24]) AS frame_rows FROM {_MILLISECONDS})
    WINDOW w AS (PARTITION BY frame_rows {_ONE_SERIES} ROWS frame_rows - 1 PRECEDING)),
settings AS (SELECT frame_rows, unnest([0.5, 1, 2, 3]) AS k FROM (SELECT unnest([6, 12, 24]) AS frame_rows))
SELECT frame_rows, k::DOUBLE AS k, count(*) FILTER (n > 1) AS scored_rows,
    count(*) FILTER (excess > 0 AND 4 * (n - 1) * excess * excess > (4 * k * k)::INT * n * spread) AS spikes
FROM settings LEFT JOIN frames USING (frame_rows) GROUP BY frame_rows, settings.k"""


def clipped_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's baseline lines per minute, sigma-clipping the spikes that would inflate it."""
    counts = series.count_by_time_bucket(
        inputs.timed(spark, data_dir), MINUTE, ["component"]
    )
    baseline = compute_sigma_clipped_baseline(counts, "component")
    return baseline.withColumnsRenamed(
        {"bucket_count": "minute_count", "passes": "rounds"}
    )


CLIPPED_SPIKE_BASELINE_SQL = f"""WITH RECURSIVE {RECORDS_CTE},
clipping AS (
    SELECT component, count(*) AS minute_count, 0 AS passes, list(line_count) AS remaining
    FROM {build_counts_subquery("minute", "component")} GROUP BY component
    UNION ALL
    SELECT component, minute_count, passes + 1, list_filter(remaining,
        lambda c: NOT (n * c > s AND (n - 1) * (n * c - s) * (n * c - s) > 9 * n * (n * q - s * s))) AS fewer
    FROM (SELECT *, len(remaining) AS n, list_sum(remaining) AS s,
        list_sum(list_transform(remaining, lambda c: c * c)) AS q FROM clipping)
    WHERE len(fewer) < n)
SELECT component, minute_count, minute_count - len(remaining) AS removed, passes AS rounds,
    list_avg(remaining) AS baseline_mean, list_stddev_samp(remaining) AS baseline_stddev
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY component)"""
