"""Model selection for the level model: classifier comparison, feature ablation, regularization and convergence.

Experiments encode their input once and fit independent models concurrently. Each comparison trains all its models
on the same hash-based sample, capped at roughly ``max_fit_rows`` rows, and evaluates them on the full
holdout set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, OneVsRest, OneVsRestModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    lit,
    map_from_arrays,
)

from loglantern.functions.times import utc_date
from loglantern.ml.level_features import (
    ALL_FEATURE_GROUPS,
    DEFAULT_FEATURE_GROUPS,
    ENCODED_COLUMNS,
    MessageEncoder,
)
from loglantern.ml.level_model import (
    LEVEL_SEED,
    TrainingSetup,
    fit_level_model,
    get_level_probability,
    with_level_probabilities,
)
from loglantern.ml.training import (
    MAX_ITERATIONS,
    REG_PARAM,
    EmptyTrainingSetError,
    assemble_features,
    encode_level_label,
    get_levels_by_frequency,
    build_logistic_regression,
    build_random_forest,
    train_level_classifier,
    drop_training_summary,
)
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.metrics import confusion_counts, compute_overall_metrics
from loglantern.operators.parsing import LEVELS
from loglantern.operators.sampling import TEST, assign_folds, bounded_sample
from loglantern.scratch import cached, materialize
from loglantern.session import run_concurrently, create_small_df

NUM_FOLDS = 3
REG_PARAM_GRID = (0.01, 0.1, 1.0)
# A random forest uses about 9 KB per training row. The row cap also bounds the number of one-hot encoded components.
MAX_FIT_ROWS = 1_000_000
FEATURE_SETS = {
    **{group: (group,) for group in ALL_FEATURE_GROUPS},
    "all": DEFAULT_FEATURE_GROUPS,
}

# A logged level is flagged as unexpected when its predicted probability is below this threshold.
UNEXPECTED_PROBABILITY_THRESHOLD = 0.1

_CONVERGENCE_TOLERANCE = 1e-8
_CONVERGENCE_MAX_ITERATIONS = 10_000


def build_default_classifiers() -> dict[str, Estimator]:
    """Return a logistic regression and a one-vs-rest linear SVM with the same penalty, plus a small random forest."""
    return {
        "logistic": build_logistic_regression(),
        "linear_svm": OneVsRest(
            classifier=LinearSVC(maxIter=MAX_ITERATIONS, regParam=REG_PARAM),
            parallelism=len(LEVELS),
        ),
        "forest": build_random_forest(LEVEL_SEED),
    }


def predict(model: Model, features_df: DataFrame) -> DataFrame:
    """Add ``prediction``. One-vs-rest models are scored in the JVM because their ``transform`` uses a Python UDF."""
    if not isinstance(model, OneVsRestModel):
        return model.transform(features_df)
    margin_cols = [f"_margin_{i}" for i in range(len(model.models))]
    for name, binary_model in zip(margin_cols, model.models):
        features_df = binary_model.transform(
            features_df, {binary_model.rawPredictionCol: name}
        ).select(*features_df.columns, name)
    margins = array(*[vector_to_array(col(name))[1] for name in margin_cols])
    predicted_class = array_position(margins, array_max(margins)) - 1
    return features_df.withColumn("prediction", predicted_class.cast("double")).drop(
        *margin_cols
    )


def _evaluate_model(model: Model, features_df: DataFrame) -> Row:
    predictions = with_column_no_pushdown(
        predict(drop_training_summary(model), features_df),
        "predicted",
        col("prediction"),
    )
    return (
        compute_overall_metrics(confusion_counts(predictions, "label"))
        .fillna(0)
        .first()
    )


def _split_train_holdout(
    examples: DataFrame, is_holdout: Column, max_fit_rows: int
) -> tuple[DataFrame, DataFrame]:
    return bounded_sample(
        examples.filter(~is_holdout), max_fit_rows, LEVEL_SEED
    ), examples.filter(is_holdout)


def _map_concurrently(examples: DataFrame, function: Callable, items: Iterable) -> list:
    return run_concurrently(
        examples.sparkSession, [partial(function, item) for item in items]
    )


def compare_classifiers(
    examples: DataFrame,
    encoder: MessageEncoder,
    candidates: Mapping[str, Estimator] | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit each candidate on the same features and ``split``, and rank them by test accuracy, then macro F1."""
    candidates = candidates or build_default_classifiers()
    train_df, test_df = _split_train_holdout(
        examples, col("split") == TEST, max_fit_rows
    )
    setup = TrainingSetup.fit(train_df, encoder)
    test_vectors = materialize(setup.labelled_vectors(test_df), "held-out")
    with cached(setup.labelled_vectors(train_df)) as train_vectors:
        scores = _map_concurrently(
            examples,
            lambda estimator: _evaluate_model(
                estimator.fit(train_vectors), test_vectors
            ),
            candidates.values(),
        )
    ranking = sorted(
        zip(candidates, scores),
        key=lambda entry: (-entry[1].accuracy, -entry[1].macro_f1, entry[0]),
    )
    record_count = examples.count()
    return create_small_df(
        examples.sparkSession,
        [
            (
                name,
                record_count,
                score.result_count,
                score.accuracy,
                score.macro_f1,
                rank,
            )
            for rank, (name, score) in enumerate(ranking, 1)
        ],
        "candidate string, record_count bigint, test_rows bigint, accuracy double, macro_f1 double, position int",
    )


def run_feature_ablation(
    examples: DataFrame,
    encoder: MessageEncoder,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Return the level classifier's test accuracy for each subset of feature groups."""
    train_df, test_df = _split_train_holdout(
        examples, col("split") == TEST, max_fit_rows
    )
    base_setup = TrainingSetup.fit(train_df, encoder)

    def evaluate_feature_set(groups: Sequence[str]) -> Row:
        setup = replace(
            base_setup, features=replace(base_setup.features, groups=groups)
        )
        with cached(setup.labelled_vectors(train_df)) as train_vectors:
            classifier = train_level_classifier(train_vectors)
        return _evaluate_model(classifier, setup.labelled_vectors(test_df))

    scores = _map_concurrently(examples, evaluate_feature_set, feature_sets.values())
    record_count = examples.count()
    return create_small_df(
        examples.sparkSession,
        [
            (name, record_count, score.result_count, score.accuracy)
            for name, score in zip(feature_sets, scores)
        ],
        "feature_set string, record_count bigint, test_rows bigint, accuracy double",
    )


def cross_validate_reg_params(
    examples: DataFrame,
    encoder: MessageEncoder,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    num_folds: int = NUM_FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Cross-validate ``reg_params``. ``chosen`` marks the best mean accuracy, preferring the larger value on ties.

    Features are fitted once per fold and reused across the grid; ``CrossValidator`` would refit them for every
    value. Folds run sequentially, so only one fold's training vectors are cached at a time.
    """
    folds_df = assign_folds(examples, LEVEL_SEED, num_folds)

    def evaluate_fold(fold: int) -> list[float]:
        train_df, test_df = _split_train_holdout(
            folds_df, col("fold") == fold, max_fit_rows
        )
        setup = TrainingSetup.fit(train_df, encoder)
        test_vectors = materialize(setup.labelled_vectors(test_df), "held-out")
        with cached(setup.labelled_vectors(train_df)) as train_vectors:
            return _map_concurrently(
                examples,
                lambda reg: _evaluate_model(
                    train_level_classifier(train_vectors, reg=reg), test_vectors
                ).accuracy,
                reg_params,
            )

    accuracies_by_reg = dict(
        zip(reg_params, zip(*map(evaluate_fold, range(num_folds))))
    )
    mean_accuracies = {
        reg: sum(accuracies) / num_folds
        for reg, accuracies in accuracies_by_reg.items()
    }
    best_reg = max(reg_params, key=lambda reg: (mean_accuracies[reg], reg))
    record_count = examples.count()
    return create_small_df(
        examples.sparkSession,
        [
            (
                reg,
                record_count,
                mean_accuracies[reg],
                min(accuracies),
                max(accuracies),
                reg == best_reg,
            )
            for reg, accuracies in accuracies_by_reg.items()
        ],
        "penalty double, record_count bigint, mean_accuracy double, min_accuracy double, max_accuracy double, "
        "chosen boolean",
    )


def find_unexpected_levels(
    examples: DataFrame, encoder: MessageEncoder, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``own_probability``, the predicted probability of the logged level, and flag low values as ``unexpected``.

    Predictions are out-of-fold, so a mislabelled row cannot influence its own score. If the other folds are empty,
    no model can be fitted and the probabilities fall back to a uniform distribution.
    """
    folds_df = assign_folds(examples, LEVEL_SEED, num_folds)

    def score_fold(fold: int) -> DataFrame:
        holdout_df = folds_df.filter(col("fold") == fold)
        try:
            model = fit_level_model(folds_df.filter(col("fold") != fold), encoder)
        except EmptyTrainingSetError:
            uniform_probability = lit(1 / len(LEVELS))
            fallback_cols = {
                "predicted": lit(LEVELS[0]),
                "confidence": uniform_probability,
            }
            probabilities = map_from_arrays(
                lit(list(LEVELS)), array_repeat(uniform_probability, len(LEVELS))
            )
            return holdout_df.drop(*ENCODED_COLUMNS).withColumns(
                {"probabilities": probabilities, **fallback_cols}
            )
        return model.score_encoded(holdout_df).drop("features")

    level_probability = get_level_probability(col("level"))
    scored_df = reduce(
        DataFrame.unionByName, _map_concurrently(examples, score_fold, range(num_folds))
    )
    return scored_df.withColumns(
        {
            "own_probability": level_probability,
            "unexpected": level_probability < UNEXPECTED_PROBABILITY_THRESHOLD,
        }
    )


def backtest_level_model(
    records: DataFrame, encoder: MessageEncoder, cutoff: datetime
) -> DataFrame:
    """Fit the level model on timestamped records before ``cutoff`` and evaluate it on the rest, per ``log_date``.

    A random split leaks duplicate lines between train and test. A time-based split better reflects future performance.
    """
    examples = encoder.examples(records, keep=["datetime"])
    is_before_cutoff = col("datetime") < lit(cutoff)
    scored_df = fit_level_model(
        examples.filter(is_before_cutoff), encoder
    ).score_encoded(examples.filter(~is_before_cutoff))
    dated_df = scored_df.withColumn("log_date", utc_date(col("datetime")))
    return compute_overall_metrics(
        confusion_counts(dated_df, "level", by=["log_date"]), ["log_date"]
    )


def fit_until_converged(
    records: DataFrame,
    encoder: MessageEncoder,
    max_iter: int = _CONVERGENCE_MAX_ITERATIONS,
) -> tuple[DataFrame, list[float]]:
    """Fit the classifier on the term counts of all records until it converges.

    Returns each record's level with its scores, and the objective history (the initial value, then one per iteration).
    Raises ``RuntimeError`` if training reaches ``max_iter`` iterations.
    """
    term_counts_df = assemble_features(
        encoder.hash_terms(records), ["word_counts", "bigram_counts"]
    )
    features_df = materialize(term_counts_df.select("level", "features"), "vectors")
    levels = get_levels_by_frequency(features_df)
    estimator = build_logistic_regression(max_iter).setTol(_CONVERGENCE_TOLERANCE)
    classifier = estimator.fit(
        features_df.select("features", encode_level_label(levels))
    )
    objective_history = list(classifier.summary.objectiveHistory)
    if classifier.summary.totalIterations >= max_iter:
        raise RuntimeError(
            f"The fit has not converged in {max_iter} iterations; its objective is {objective_history[-1]}"
        )
    return (
        with_level_probabilities(
            features_df, drop_training_summary(classifier), levels
        ),
        objective_history,
    )
