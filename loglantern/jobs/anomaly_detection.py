"""Flag volume spikes in raw log lines and train a random forest to detect them."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loglantern.functions.times import utc_date
from loglantern.jobs.report import (
    TrainingRun,
    collect_sections,
    log_report,
    build_volume_sections,
)
from loglantern.ml.spike_forest import (
    SERIES_KEY,
    SPIKE_SEED,
    predict_spikes,
    build_spike_examples,
    train_anomaly_classifier,
)
from loglantern.ml.storage import load_model, validate_save_path, save_model
from loglantern.operators.metrics import (
    accuracy,
    confusion_by_prediction,
    confusion_counts,
)
from loglantern.operators.parsing import (
    LEVELS,
    filter_levels,
    parse_log_lines,
    parse_timestamp,
    filter_timestamped_records,
)
from loglantern.operators.sampling import TEST, TRAIN, train_test_split
from loglantern.operators.series import count_by_timestamp
from loglantern.scratch import materialize
from loglantern.sources.text_files import Paths, scan_log_text

PREVIEW_ROWS = 5


def fit_spike_forest(counts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on a random 80% of the labelled series. Return the model and the series with a ``split`` column."""
    examples = train_test_split(
        materialize(build_spike_examples(counts), "series"), SPIKE_SEED, key=SERIES_KEY
    )
    return train_anomaly_classifier(examples.filter(col("split") == TRAIN)), examples


def detect_anomalies(
    lines: DataFrame, year: int, threshold: float = 0.5
) -> TrainingRun:
    """Flag spikes in per-millisecond ``raw_line`` counts, then train and evaluate a random forest on an 80/20 split.

    The report contains the line and level counts, a preview of the series, and the test accuracy and confusion
    matrix. A row is predicted to be a spike if its probability exceeds ``threshold``.
    """
    # Invalid lines are counted too, under a null timestamp or a non-standard level, so the text is parsed only once.
    counts = materialize(
        count_by_timestamp(parse_timestamp(parse_log_lines(lines), year)), "counts"
    )
    level_counts = dict(counts.groupBy("level").sum("line_count").collect())
    volume_sections = build_volume_sections(
        sum(level_counts.values()),
        {level: level_counts.get(level, 0) for level in LEVELS},
    )

    model, examples = fit_spike_forest(filter_levels(counts).dropna(subset="datetime"))
    test_predictions = predict_spikes(
        model, examples.filter(col("split") == TEST), threshold
    )
    confusion = materialize(confusion_counts(test_predictions, "anomaly"), "confusion")
    sections = {
        "series_preview": examples.orderBy(*SERIES_KEY).limit(PREVIEW_ROWS),
        "test_accuracy": accuracy(confusion),
        "test_confusion": confusion_by_prediction(confusion, [0, 1]).orderBy(
            "predicted"
        ),
    }
    report = {**volume_sections, **collect_sections(sections)}
    log_report(report)
    return TrainingRun(predict_spikes(model, examples, threshold), report)


def detect_anomalies_in_files(
    spark: SparkSession, paths: Paths, year: int, threshold: float = 0.5
) -> TrainingRun:
    """Run :func:`detect_anomalies` on any number of log text files."""
    return detect_anomalies(scan_log_text(spark, paths), year, threshold)


def backtest_spike_forest(
    lines: DataFrame,
    model_path: str,
    year: int,
    cutoff: datetime,
    overwrite: bool = False,
) -> TrainingRun:
    """Train a random forest on the series before ``cutoff``, save it, and score the rest with the reloaded model.

    Adjacent rows have largely overlapping windows, so a random split leaks data and inflates accuracy; a time-based
    split does not. The report gives the model's daily agreement with the spike rule from ``cutoff`` onwards.
    """
    spark = lines.sparkSession
    validate_save_path(spark, model_path, overwrite)
    series = materialize(
        build_spike_examples(
            count_by_timestamp(filter_timestamped_records(lines, year))
        ),
        "series",
    )
    is_before_cutoff = col("datetime") < lit(cutoff)
    save_model(
        spark,
        train_anomaly_classifier(series.filter(is_before_cutoff)),
        model_path,
        overwrite,
    )

    predictions = predict_spikes(
        load_model(spark, model_path), series.filter(~is_before_cutoff)
    )
    dated_predictions = predictions.withColumn("log_date", utc_date(col("datetime")))
    agreement = accuracy(
        confusion_counts(dated_predictions, "anomaly", by=["log_date"]), ["log_date"]
    )
    report = collect_sections({"daily_agreement": agreement.orderBy("log_date")})
    log_report(report)
    return TrainingRun(predictions, report)
