"""Jobs that train, evaluate and save a severity level classifier from raw log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, length, size, struct, when

from loglantern.jobs.report import (
    Report,
    TrainingRun,
    collect_sections,
    log_report,
    build_volume_sections,
)
from loglantern.ml.level_features import MessageEncoder
from loglantern.ml.level_model import LEVEL_SEED, fit_level_model
from loglantern.ml.selection import REG_PARAM_GRID, cross_validate_reg_params
from loglantern.ml.storage import validate_save_path, save_model
from loglantern.operators.attributes import extract_key_values, numeric_key_values
from loglantern.operators.metrics import (
    accuracy,
    compute_class_metrics,
    confusion_by_actual,
    confusion_counts,
)
from loglantern.operators.parsing import (
    LEVELS,
    filter_standard_records,
    parse_log_lines,
)
from loglantern.operators.profiling import content_length_aggs
from loglantern.operators.sampling import TEST, TRAIN, train_test_split
from loglantern.operators.text import (
    StopWords,
    load_english_stop_words,
    preprocess_logs,
)
from loglantern.scratch import materialize
from loglantern.session import run_concurrently, create_small_df
from loglantern.sources.text_files import Paths, read_log_text

PREVIEW_ROWS = 20

_PREVIEW_COLUMNS = (
    "datetime",
    "component",
    "content",
    "tokens",
    "words",
    "bigrams",
    "pairs",
)
_OUTCOME_COLUMNS = ("predicted", "confidence")


def classify_levels(
    lines: DataFrame,
    model_path: str,
    year: int,
    stop_words: StopWords | None = None,
    overwrite: bool = False,
) -> TrainingRun:
    """Train the level model on 80% of the records with a numeric key-value pair, test it on the rest, and save it.

    ``lines`` must have ``line_id`` and ``raw_line``. The report contains an input profile, previews of each
    stage, and the accuracy, confusion matrix and per-level metrics on the test set.
    """
    spark = lines.sparkSession
    validate_save_path(spark, model_path, overwrite)
    stop_words = load_english_stop_words() if stop_words is None else stop_words

    encoder = MessageEncoder(stop_words)
    encoded = _encode_lines(lines, encoder)
    examples = train_test_split(
        encoded.filter("modelled").drop("modelled", "content_length"), LEVEL_SEED
    )
    profile, previews, model = run_concurrently(
        spark,
        [
            lambda: _profile_lines(encoded),
            lambda: _collect_previews(
                record=preprocess_logs(
                    filter_standard_records(lines), year, stop_words
                ).select(*_PREVIEW_COLUMNS)
            ),
            lambda: fit_level_model(examples.filter(col("split") == TRAIN), encoder),
        ],
    )
    scored = model.score_encoded(examples.filter(col("split") == TEST))
    features, predictions = (
        scored.select("line_id", "level", *cols)
        for cols in (["features"], _OUTCOME_COLUMNS)
    )
    test_previews, metrics, _ = run_concurrently(
        spark,
        [
            lambda: _collect_previews(feature=features, prediction=predictions),
            lambda: _evaluate(scored),
            lambda: save_model(spark, model, model_path, overwrite),
        ],
    )
    report = {**profile, **previews, **test_previews, **metrics}
    log_report(report)
    return TrainingRun(model.score_encoded(examples), report)


def classify_log_files(
    spark: SparkSession,
    paths: Paths,
    model_path: str,
    year: int,
    stop_words: StopWords | None = None,
    overwrite: bool = False,
) -> TrainingRun:
    """Run :func:`classify_levels` on any number of log text files."""
    return classify_levels(
        read_log_text(spark, paths), model_path, year, stop_words, overwrite
    )


def tune_level_model(
    lines: DataFrame,
    model_path: str,
    stop_words: StopWords | None = None,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    overwrite: bool = False,
) -> DataFrame:
    """Cross-validate ``reg_params``, refit on all records with the best value, save the model and return the scores."""
    spark = lines.sparkSession
    validate_save_path(spark, model_path, overwrite)
    encoder = MessageEncoder(
        load_english_stop_words() if stop_words is None else stop_words
    )
    examples = encoder.examples(filter_standard_records(lines))
    scores = cross_validate_reg_params(examples, encoder, reg_params)
    best_model = fit_level_model(
        examples, encoder, penalty=scores.filter("chosen").first()["penalty"]
    )
    save_model(spark, best_model, model_path, overwrite)
    return scores


def _encode_lines(lines: DataFrame, encoder: MessageEncoder) -> DataFrame:
    """Extract each line's level and content length, and encode the ``modelled`` messages, in a single pass."""
    has_valid_level = col("level").isin(*LEVELS)
    has_pairs = size("pairs") > 0
    records = parse_log_lines(lines).withColumn(
        "content", when(has_valid_level, col("content"))
    )
    with_pairs = numeric_key_values(
        extract_key_values(records.select("line_id", "level", "component", "content"))
    )
    flagged = with_pairs.withColumns(
        {
            "content_length": length("content"),
            "modelled": has_pairs,
            "content": when(has_pairs, col("content")),
        }
    )
    return materialize(encoder.hash_terms(flagged).drop("content", "pairs"), "examples")


def _profile_lines(encoded: DataFrame) -> Report:
    """Report the line count, per-level counts and length statistics for messages with a valid level."""
    level_aggs = [count_if(col("level") == level).alias(level) for level in LEVELS]
    summary = encoded.agg(
        count("*"), struct(*level_aggs), struct(*content_length_aggs())
    )
    line_count, level_counts, length_stats = summary.first()
    return {
        **build_volume_sections(line_count, level_counts.asDict()),
        "content_lengths": [length_stats.asDict()],
    }


def _collect_previews(**stages: DataFrame) -> Report:
    return collect_sections(
        {f"{stage}_preview": df.limit(PREVIEW_ROWS) for stage, df in stages.items()}
    )


def _evaluate(predictions: DataFrame) -> Report:
    confusion = confusion_counts(predictions, "level", "predicted")
    counts = create_small_df(
        predictions.sparkSession, confusion.collect(), confusion.schema.toDDL()
    ).coalesce(1)
    return collect_sections(
        {
            "test_accuracy": accuracy(counts),
            "test_confusion": confusion_by_actual(counts, LEVELS).orderBy("actual"),
            "test_scores": compute_class_metrics(counts)
            .withColumnRenamed("class", "level")
            .orderBy("level"),
        }
    )
