import statistics
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.functions.times import HOUR
from loglantern.operators import series
from loglantern.operators.baselines import (
    compute_sigma_clipped_baseline,
    evaluate_majority_baseline,
)
from loglantern.operators.parsing import filter_timestamped_records
from loglantern.operators.spikes import (
    detect_measurement_spikes,
    merge_spike_episodes,
    detect_volume_drops,
)
from loglantern.plans.inputs import CUTOFF
from loglantern.session import create_small_df
from tests.builders import YEAR, at, make_log_lines_df, log_line
from tests.comparison import assert_rows

# The sixth count lies exactly on the threshold: its window has mean 4 and standard deviation 2.
COUNTS = [1, 7, 4, 4, 3, 5, 20, 2]


def make_count_series_df(spark, counts, minutes_apart=20):
    rows = [
        (at(minutes=i * minutes_apart), "I", count) for i, count in enumerate(counts)
    ]
    return create_small_df(
        spark, rows, "datetime timestamp, level string, line_count bigint"
    )


def collect_ordered_column(df, column):
    return [row[column] for row in df.orderBy("datetime", "level").collect()]


def exceeds_stddev_threshold(value, window, k):
    exact_values = [Fraction(x) for x in window]
    deviation = Fraction(value) - statistics.mean(exact_values)
    return deviation > 0 and deviation**2 > Fraction(
        str(k)
    ) ** 2 * statistics.variance(exact_values)


def get_trailing_windows(values, window_size=6):
    return [
        values[max(0, end - window_size) : end] for end in range(1, len(values) + 1)
    ]


def test_rolling_statistics_lags_and_flags_match_known_values(spark):
    counts_df = make_count_series_df(spark, COUNTS)
    flagged_df = series.flag_anomalies(counts_df)
    assert collect_ordered_column(flagged_df, "anomaly") == [None, 1, 0, 0, 0, 0, 1, 0]
    assert collect_ordered_column(
        series.with_lag_counts(counts_df), "prev_5_count"
    ) == [None] * 5 + [1, 7, 4]
    assert collect_ordered_column(
        series.rolling_mean(counts_df), "rolling_mean"
    ) == pytest.approx([1, 4, 4, 4, 3.8, 4, 43 / 6, 38 / 6])
    expected_stddevs = [None, *map(statistics.stdev, get_trailing_windows(COUNTS)[1:])]
    assert collect_ordered_column(
        series.rolling_stddev(counts_df), "rolling_stddev"
    ) == pytest.approx(expected_stddevs)
    assert collect_ordered_column(
        series.fill_missing_lags(series.drop_unscored(flagged_df)), "prev_5_count"
    ) == [0, 0, 0, 0, 1, 7, 4]


@pytest.mark.parametrize("scale", [1, 1_000_003, 999_999_999_989])
@pytest.mark.parametrize(("nudge", "flag"), [(0, 0), (1, 1)])
def test_anomaly_threshold_is_exact_for_large_counts(spark, scale, nudge, flag):
    counts = [count * scale for count in COUNTS[:5]] + [5 * scale + nudge]
    assert (
        collect_ordered_column(
            series.flag_anomalies(make_count_series_df(spark, counts)), "anomaly"
        )[-1]
        == flag
    )


def test_32_bit_counts_do_not_overflow(spark):
    counts_df = make_count_series_df(spark, [count * 100_000 for count in COUNTS])
    int32_df = counts_df.withColumn("line_count", counts_df["line_count"].cast("int"))
    assert collect_ordered_column(series.flag_anomalies(int32_df), "anomaly") == [
        None,
        1,
        0,
        0,
        0,
        0,
        1,
        0,
    ]


def test_rolling_stddev_is_numerically_stable_for_large_counts(spark):
    flagged_df = series.flag_anomalies(
        make_count_series_df(spark, [10**12 + count for count in COUNTS[:6]])
    )
    assert collect_ordered_column(flagged_df, "rolling_stddev")[-1] == 2.0


@given(
    st.lists(st.integers(0, 4), min_size=30, max_size=60),
    st.sampled_from([0, 0.1, 0.5, 1.5]),
    st.integers(2, 9),
)
def test_anomaly_flags_match_exact_arithmetic(spark, counts, k, window_size):
    expected = [None] + [
        int(exceeds_stddev_threshold(window[-1], window, k))
        for window in get_trailing_windows(counts, window_size)[1:]
    ]
    assert (
        collect_ordered_column(
            series.flag_anomalies(
                make_count_series_df(spark, counts, 2), k, window_size
            ),
            "anomaly",
        )
        == expected
    )


def test_flag_anomalies_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="negative"):
        series.flag_anomalies(make_count_series_df(spark, COUNTS), k=-1)
    with pytest.raises(ValueError, match="decimal places"):
        series.flag_anomalies(make_count_series_df(spark, COUNTS), k=1 / 3)
    with pytest.raises(ValueError, match="at least"):
        series.flag_anomalies(make_count_series_df(spark, COUNTS), rows=0)


def test_gaps_are_filled_with_zeros(spark):
    assert collect_ordered_column(
        series.fill_gaps(make_count_series_df(spark, [2, 5], 180), HOUR), "line_count"
    ) == [2, 0, 0, 5]


@pytest.mark.parametrize("scale", [1, 10**9])
def test_volume_drops_flag_outages_and_dips_but_not_nightly_lows_or_spikes(
    spark, scale
):
    hourly_counts = [
        0 if at(hours=hour).hour < 6 else 100 + hour // 24 for hour in range(6 * 24)
    ]
    spike_hour = 24 + 16
    outage_hour = 4 * 24 + 16
    dip_hour = 5 * 24 + 12
    hourly_counts[spike_hour], hourly_counts[outage_hour], hourly_counts[dip_hour] = (
        5000,
        0,
        20,
    )
    nonzero_df = make_count_series_df(
        spark, [count * scale for count in hourly_counts], minutes_apart=60
    ).filter("line_count > 0")
    expected = [
        (at(hours=outage_hour), 0, 102.5 * scale),
        (at(hours=dip_hour), 20 * scale, 102.0 * scale),
    ]
    assert_rows(
        detect_volume_drops(nonzero_df, HOUR).select(
            "datetime", "line_count", "usual_count"
        ),
        expected,
    )


def test_only_spikes_in_adjacent_minutes_form_an_episode(spark):
    counts_by_minute = {118: 1, 119: 5, 120: 20, 122: 60}
    lines = [
        log_line(when=at(minutes=minute))
        for minute, count in counts_by_minute.items()
        for _ in range(count)
    ]
    assert_rows(
        merge_spike_episodes(
            filter_timestamped_records(make_log_lines_df(spark, lines), YEAR)
        ),
        [
            ("I", at(minutes=119), at(minutes=120), 25, 20),
            ("I", at(minutes=122), at(minutes=122), 60, 60),
        ],
    )


def test_measurement_spike_detection_is_exact_at_any_magnitude(spark):
    measurements = {
        "Tie": ["0.1", "0.7", "0.4", "0.4", "0.3", "0.5"],
        "JustAbove": ["0.1", "0.7", "0.4", "0.4", "0.3", "0.500000000000001"],
        "Plateau": ["0.3", "7.7", "7.7", "7.7", "7.7"],
        "Constant": ["0.1"] * 7,
        "Close": [str(10**15 + count) for count in COUNTS],
        "Huge": [f"{count}e300" for count in COUNTS],
        "Tiny": [f"{count}e-300" for count in COUNTS],
        "Mixed": ["-1e308", "1e-300", "1e308", "3"],
    }
    lines = [
        log_line(f"ms={value}", component=component)
        for component, values in measurements.items()
        for value in values
    ]
    component_windows = [
        (component, window)
        for component, values in measurements.items()
        for window in get_trailing_windows(values)
    ]
    expected = [
        (
            line_id,
            component,
            float(statistics.mean(map(Fraction, window))),
            statistics.stdev(map(Fraction, window)),
        )
        for line_id, (component, window) in enumerate(component_windows, 1)
        if len(window) > 1 and exceeds_stddev_threshold(window[-1], window, 0.5)
    ]
    spikes_df = detect_measurement_spikes(
        filter_timestamped_records(make_log_lines_df(spark, lines), YEAR), "ms"
    )
    assert_rows(
        spikes_df.select("line_id", "component", "rolling_mean", "rolling_stddev"),
        expected,
    )


@given(
    st.lists(
        st.lists(st.integers(0, 25).map(lambda power: 2**power), max_size=12),
        min_size=8,
        max_size=12,
    )
)
def test_sigma_clipping_matches_iterative_reference(spark, outliers_by_group):
    groups = [
        [1, 2, 2, 3] * (3 * key) + outliers or [5]
        for key, outliers in enumerate(outliers_by_group)
    ]

    def compute_expected_row(key, counts):
        remaining, passes = counts, 0
        while len(remaining) > 1 and (
            clipped := {
                count
                for count in set(remaining)
                if exceeds_stddev_threshold(count, remaining, 3)
            }
        ):
            remaining, passes = [
                count for count in remaining if count not in clipped
            ], passes + 1
        stddev = statistics.stdev(remaining) if len(remaining) > 1 else None
        return (
            key,
            len(counts),
            len(counts) - len(remaining),
            passes,
            statistics.fmean(remaining),
            stddev,
        )

    rows = [(key, count) for key, counts in enumerate(groups) for count in counts]
    baseline_df = compute_sigma_clipped_baseline(
        create_small_df(spark, rows, "key int, line_count bigint"), "key"
    )
    assert_rows(
        baseline_df,
        [compute_expected_row(key, counts) for key, counts in enumerate(groups)],
    )


def test_majority_baseline_is_empty_without_history(spark):
    records_df = filter_timestamped_records(
        make_log_lines_df(spark, [log_line(when=at(days=9))]), YEAR
    )
    assert_rows(evaluate_majority_baseline(records_df, CUTOFF), [])
