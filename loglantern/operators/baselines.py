"""Baselines for normal log volume and for model evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from loglantern.functions.spike_rule import (
    WIDE_INTEGER,
    exceeds_threshold,
    compute_moments,
    sample_stddev,
)
from loglantern.scratch import materialize


def _sums(size: Column, total: Column, sum_of_squares: Column) -> Column:
    return struct(
        size.cast("bigint").alias("size"),
        total.cast(WIDE_INTEGER).alias("total"),
        sum_of_squares.cast(WIDE_INTEGER).alias("squares"),
    )


def _moments(sums: Column, value: Column) -> Column:
    return compute_moments(value, sums["size"], sums["total"], sums["squares"])


def _build_clipping_state(
    remaining_sums: Column, threshold_sums: Column, passes: Column
) -> Column:
    """Build the accumulator: sums of the remaining counts, sums defining the current threshold, and the pass count."""
    return struct(
        remaining_sums.alias("remaining"),
        threshold_sums.alias("basis"),
        passes.alias("passes"),
    )


def compute_sigma_clipped_baseline(
    counts_df: DataFrame, key: str, k: float = 3
) -> DataFrame:
    """Compute the mean and standard deviation of ``line_count`` per key after iterative sigma clipping.

    Each pass removes counts above ``mean + k * stddev`` of the remaining counts, until no outliers are left.
    Only the largest counts are ever removed, so a single descending scan of the key's histogram covers all
    passes without a Spark job per pass. The histogram has one bin per distinct count, so it has fewer than
    ``sqrt(2 * lines)`` bins and no more than the number of time buckets.
    """
    count = col("line_count").cast(WIDE_INTEGER)
    frequency = col("repeats")
    histograms_df = (
        counts_df.groupBy(key, "line_count")
        .agg(F.count("*").alias("repeats"))
        .groupBy(key)
        .agg(
            sort_array(
                collect_list(struct(count.alias("value"), frequency)), asc=False
            ).alias("bars"),
            _sums(
                F.sum(frequency),
                F.sum(count * frequency),
                F.sum(count * count * frequency),
            ).alias("whole"),
        )
    )

    def clip_bin(state: Column, hist_bin: Column) -> Column:
        value = hist_bin["value"]
        remaining_sums = state["remaining"]
        threshold_sums = state["basis"]
        passes = state["passes"]
        sums_without_bin = _sums(
            remaining_sums["size"] - hist_bin["repeats"],
            remaining_sums["total"] - value * hist_bin["repeats"],
            remaining_sums["squares"] - value * value * hist_bin["repeats"],
        )
        return (
            when(
                (passes > 0) & exceeds_threshold(_moments(threshold_sums, value), k),
                _build_clipping_state(sums_without_bin, threshold_sums, passes),
            )
            .when(
                exceeds_threshold(_moments(remaining_sums, value), k),
                _build_clipping_state(sums_without_bin, remaining_sums, passes + 1),
            )
            .otherwise(state)
        )

    initial_sums = col("whole")
    clipped_df = histograms_df.withColumn(
        "end",
        aggregate(
            "bars", _build_clipping_state(initial_sums, initial_sums, lit(0)), clip_bin
        ),
    )
    final_sums = col("end")["remaining"]
    return clipped_df.select(
        key,
        initial_sums["size"].alias("bucket_count"),
        (initial_sums["size"] - final_sums["size"]).alias("removed"),
        col("end")["passes"].alias("passes"),
        (final_sums["total"].cast("double") / final_sums["size"]).alias(
            "baseline_mean"
        ),
        sample_stddev(_moments(final_sums, lit(0))).alias("baseline_stddev"),
    )


def evaluate_majority_baseline(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return confusion counts from ``cutoff`` onward, predicting each component's most frequent earlier level.

    Components with no history fall back to the most frequent historical level overall. Ties are broken
    alphabetically. The result is empty if there are no records before ``cutoff``.
    """
    is_before_cutoff = col("datetime") < lit(cutoff)
    counts_df = materialize(
        records.groupBy("component", "level").agg(
            count_if(is_before_cutoff).alias("earlier"),
            count_if(~is_before_cutoff).alias("later"),
        ),
        "counts",
    )
    history_df = (
        counts_df.filter(col("earlier") > 0)
        .groupBy("level")
        .agg(F.sum("earlier").alias("earlier"))
    )
    global_majority = history_df.orderBy(desc("earlier"), "level").first()
    # After aggregation each component has one row per level, so the window partitions are small.
    sort_key = when(col("earlier") > 0, struct(-col("earlier"), "level"))
    component_majority = F.min(sort_key).over(Window.partitionBy("component"))["level"]
    return (
        counts_df.withColumn(
            "predicted",
            coalesce(
                component_majority,
                lit(global_majority["level"] if global_majority else None),
            ),
        )
        .filter((col("later") > 0) & col("predicted").isNotNull())
        .groupBy(col("level").alias("actual"), "predicted")
        .agg(F.sum("later").alias("line_count"))
    )
