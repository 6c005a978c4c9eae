"""Queries that train, save, apply, compare and explain the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, forall, lit, map_values, map_zip_with

from loglantern.jobs.anomaly_detection import (
    backtest_spike_forest,
    detect_anomalies,
    fit_spike_forest,
)
from loglantern.jobs.level_classification import classify_levels, tune_level_model
from loglantern.jobs.report import log_report
from loglantern.ml import explain, selection
from loglantern.ml.level_features import MessageEncoder
from loglantern.ml.level_model import (
    fit_level_pipeline,
    get_level_probability,
    encode_and_split,
)
from loglantern.ml.spike_forest import predict_spikes, evaluate_probability_thresholds
from loglantern.ml.storage import load_level_model, save_model
from loglantern.ml.training import EmptyTrainingSetError
from loglantern.operators.metrics import compute_class_metrics, confusion_counts
from loglantern.operators.sampling import TEST
from loglantern.operators.series import count_by_timestamp
from loglantern.plans import inputs
from loglantern.scratch import new_scratch_path
from loglantern.session import create_small_df
from loglantern.sources.tables import read_stop_words

_SAME_PROBABILITY = 1e-9


def _load_encoded_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MessageEncoder]:
    encoder = MessageEncoder(read_stop_words(spark, data_dir))
    return encode_and_split(inputs.kept(spark, data_dir), encoder), encoder


def level_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the level model, and return predictions for the training and test sets."""
    result = classify_levels(
        inputs.lines(spark, data_dir),
        new_scratch_path(spark, "level-model"),
        inputs.LOG_YEAR,
        read_stop_words(spark, data_dir),
    )
    return result.predictions.select(
        "line_id", "level", "split", "predicted", "confidence"
    )


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag log volume spikes, train and evaluate the random forest, and return the series with predictions."""
    result = detect_anomalies(inputs.lines(spark, data_dir), inputs.LOG_YEAR)
    return result.predictions.select(
        "datetime",
        "level",
        "line_count",
        "anomaly",
        "split",
        "spike_probability",
        "predicted",
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the level model, and compare both models' predictions on unlabelled messages."""
    model, model_path = inputs.fit_and_save_level_model(spark, data_dir)
    messages = inputs.read_unlabeled_messages(spark, data_dir)
    original_predictions = model.transform(messages).select(
        *messages.columns,
        col("predicted").alias("predicted_before"),
        col("probabilities").alias("before"),
    )
    within_tolerance = map_zip_with(
        "before",
        "probabilities",
        lambda _, old, new: F.abs(old - new) <= _SAME_PROBABILITY,
    )
    probabilities_match = forall(
        map_values(within_tolerance), lambda is_close: is_close.eqNullSafe(True)
    )
    reloaded_predictions = load_level_model(spark, model_path).transform(
        original_predictions
    )
    return reloaded_predictions.select(
        "record_id",
        "predicted_before",
        col("predicted").alias("predicted_after"),
        probabilities_match.alias("same_probabilities"),
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three regularised classifiers on the same level features and rank them by accuracy and F1."""
    return selection.compare_classifiers(*_load_encoded_examples(spark, data_dir))


def tune_level_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the level model's regularisation by cross-validation, then refit on all records and save the model."""
    model_path = new_scratch_path(spark, "level-model")
    return tune_level_model(
        inputs.lines(spark, data_dir), model_path, read_stop_words(spark, data_dir)
    )


def level_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation on the level model for words, bigrams, numeric attributes and the component."""
    return selection.run_feature_ablation(*_load_encoded_examples(spark, data_dir))


def level_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level model's precision, recall and F1 per level on the test set."""
    model, examples = fit_level_pipeline(
        inputs.kept(spark, data_dir), read_stop_words(spark, data_dir)
    )
    test_predictions = model.score_encoded(examples.filter(col("split") == TEST))
    return compute_class_metrics(
        confusion_counts(test_predictions, "level")
    ).withColumnRenamed("class", "level")


def level_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the level model on data before the cutoff and report daily accuracy and macro F1 on later data."""
    encoder = MessageEncoder(read_stop_words(spark, data_dir))
    return selection.backtest_level_model(
        inputs.timed(spark, data_dir), encoder, inputs.CUTOFF
    )


def level_model_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the level classifier on term counts to convergence, and report mean true-label probability per level."""
    encoder = MessageEncoder(read_stop_words(spark, data_dir))
    try:
        predictions, objective_history = selection.fit_until_converged(
            inputs.modelled(spark, data_dir), encoder
        )
    except EmptyTrainingSetError:
        return create_small_df(
            spark, [], "level string, line_count bigint, mean_probability double"
        )
    log_report(
        {
            "objective": [
                {"iteration": i, "objective": value}
                for i, value in enumerate(objective_history)
            ]
        }
    )
    return predictions.groupBy("level").agg(
        count("*").alias("line_count"),
        avg(get_level_probability(col("level"))).alias("mean_probability"),
    )


def level_model_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved level model's twenty highest-weighted terms and attributes for each level."""
    model, examples = fit_level_pipeline(
        inputs.kept(spark, data_dir), read_stop_words(spark, data_dir)
    )
    model_path = new_scratch_path(spark, "level-model")
    save_model(spark, model, model_path)
    return explain.get_top_features_per_level(
        load_level_model(spark, model_path), inputs.modelled(spark, data_dir), examples
    )


def unexpected_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines whose logged level is unlikely given their text, such as failures logged as debug."""
    predictions = selection.find_unexpected_levels(
        *_load_encoded_examples(spark, data_dir)
    )
    return predictions.select(
        "line_id", "level", "predicted", "own_probability", "unexpected"
    )


def spike_forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spike forest on pre-cutoff data, and return later predictions with rule-based labels."""
    result = backtest_spike_forest(
        inputs.lines(spark, data_dir),
        new_scratch_path(spark, "spike-forest"),
        inputs.LOG_YEAR,
        inputs.CUTOFF,
    )
    return result.predictions.select(
        "datetime", "level", "line_count", "anomaly", "spike_probability", "predicted"
    )


def spike_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the spike forest: a row of kind ``rule`` per leaf, and one of kind ``importance`` per feature."""
    forest, examples = fit_spike_forest(
        count_by_timestamp(inputs.timed(spark, data_dir))
    )
    rules = explain.extract_forest_rules(forest, examples).select(
        lit("rule").alias("kind"), "*"
    )
    importances = explain.compute_feature_importances(spark, forest).selectExpr(
        "'importance' AS kind", "feature", "importance"
    )
    return rules.unionByName(importances, allowMissingColumns=True)


def spike_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the spike forest's seven time series features by importance."""
    forest, _ = fit_spike_forest(count_by_timestamp(inputs.timed(spark, data_dir)))
    return explain.compute_feature_importances(spark, forest)


def spike_forest_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spike forest's precision and recall per probability threshold, and select a decision threshold."""
    return evaluate_probability_thresholds(
        predict_spikes(
            *fit_spike_forest(count_by_timestamp(inputs.timed(spark, data_dir)))
        )
    )
