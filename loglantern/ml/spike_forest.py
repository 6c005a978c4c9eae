"""Random forest classifier for spikes flagged by the rolling-window rule.

Labels come from that rule, so accuracy measures agreement with the rule rather than the ability to detect
real incidents.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loglantern.ml.training import (
    NUM_TREES,
    EmptyTrainingSetError,
    as_label,
    build_random_forest,
    drop_training_summary,
)
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.parsing import with_calendar_parts
from loglantern.operators.sampling import TEST, TRAIN
from loglantern.operators.series import drop_unscored, fill_missing_lags, flag_anomalies
from loglantern.session import create_small_df

SPIKE_SEED = 42
SERIES_KEY = ("datetime", "level")
SPIKE_FEATURES = (
    "prev_count",
    "prev_5_count",
    "rolling_mean",
    "rolling_stddev",
    "minute",
    "day",
    "month",
)

_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def build_spike_examples(counts_df: DataFrame) -> DataFrame:
    """Add ``SPIKE_FEATURES`` and the ``anomaly`` label to a time series of level counts, dropping its first row."""
    return with_calendar_parts(
        fill_missing_lags(drop_unscored(flag_anomalies(counts_df)))
    )


def train_anomaly_classifier(
    examples: DataFrame, num_trees: int = NUM_TREES, seed: int = SPIKE_SEED
) -> PipelineModel:
    """Fit a random forest on the output of :func:`build_spike_examples`, which should be cheap to rescan.

    Random forests sample per partition, so the input is first repartitioned and sorted deterministically.
    This makes training reproducible across clusters.
    """
    row_count = examples.count()
    if not row_count:
        raise EmptyTrainingSetError
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    partitioned_df = examples.repartition(
        num_partitions, *SERIES_KEY
    ).sortWithinPartitions(*SERIES_KEY)
    assembler = VectorAssembler(inputCols=list(SPIKE_FEATURES), outputCol="features")
    features_df = assembler.transform(partitioned_df).select(
        "features", as_label(col("anomaly"), 2)
    )
    return PipelineModel(
        [
            assembler,
            drop_training_summary(
                build_random_forest(seed, num_trees).fit(features_df)
            ),
        ]
    )


def predict_spikes(
    model: PipelineModel, examples: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Add ``spike_probability`` and ``predicted``, which is 1 if the probability exceeds ``threshold`` and 0 otherwise.

    Spikes are the minority class, so 0.5 may yield no positives. Tune it with :func:`evaluate_probability_thresholds`.
    """
    scored_df = with_column_no_pushdown(
        model.transform(examples),
        "spike_probability",
        vector_to_array(col("probability"))[1],
    )
    predicted = (col("spike_probability") > threshold).cast("int").alias("predicted")
    return scored_df.select(*examples.columns, "spike_probability", predicted)


def evaluate_probability_thresholds(predictions: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and F1 per ``split`` and threshold (``cut_percent``, 0 to 100).

    ``chosen`` marks the threshold with the best training F1, preferring the higher one on ties. Spark counts rows by
    the highest threshold they exceed, and the driver derives all metrics from those few hundred counts.
    """
    probability = col("spike_probability")
    nearest_percent = F.round(probability * 100).cast("int")
    highest_exceeded_threshold = nearest_percent - (
        probability <= nearest_percent / 100
    ).cast("int")
    counts = (
        predictions.groupBy("split", "anomaly", highest_exceeded_threshold)
        .count()
        .collect()
    )

    def compute_metrics(split: str, threshold: int) -> tuple:
        tp, fp, fn, tn = (
            sum(
                count
                for row_split, actual, max_threshold, count in counts
                if (row_split, actual, max_threshold >= threshold) == (split, *outcome)
            )
            for outcome in ((1, True), (0, True), (1, False), (0, False))
        )
        ratios = ((tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn))
        return (
            tp,
            fp,
            fn,
            tn,
            *(
                Fraction(numerator, denominator or 1)
                for numerator, denominator in ratios
            ),
        )

    results = {
        (split, threshold): compute_metrics(split, threshold)
        for split in (TRAIN, TEST)
        for threshold in range(101)
    }
    best_threshold = max(
        range(101), key=lambda threshold: (results[TRAIN, threshold][-1], threshold)
    )
    return create_small_df(
        predictions.sparkSession,
        [
            (
                split,
                threshold,
                *metrics[:4],
                *map(float, metrics[4:]),
                threshold == best_threshold,
            )
            for (split, threshold), metrics in results.items()
        ],
        "split string, cut_percent int, tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double, "
        "f1 double, chosen boolean",
    )
