"""Training utilities shared by all models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, log2, signum, when

from loglantern.operators.profiling import level_counts, sort_by_count

M = TypeVar("M", bound=Model)

# Default hyperparameters: L2 regularization and iteration limit for linear models, and random forest size.
REG_PARAM = 0.1
MAX_ITERATIONS = 10
NUM_TREES = 10
MAX_TREE_DEPTH = 5

# A feature value this many powers of two beyond the training range dominates the prediction.
_SATURATION_EXPONENT = 800


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""

    def __init__(self) -> None:
        super().__init__("There are no rows to train on")


def scale_factor(largest: float) -> float:
    """Return the power of two that scales magnitudes up to ``largest`` to at most 1.

    Logged values can span the full double range, so their sums of squares could overflow during training. Scaling
    by a power of two is exact, so it does not affect a fit on standardized features.
    """
    return math.ldexp(1.0, -max(math.frexp(largest)[1], -1022))


def rescale(value: Column, factor: Column) -> Column:
    """Multiply ``value`` by its :func:`scale_factor`, compressing extreme values.

    Values beyond 2**800 times the largest training value are compressed monotonically so that a model's weighted
    sums cannot overflow. Probabilities saturate at 0 or 1 well before that point.
    """
    excess_exponent = log2(F.abs(value)) + log2(factor) - _SATURATION_EXPONENT
    compressed = signum(value) * F.pow(2.0, _SATURATION_EXPONENT + excess_exponent / 16)
    return when(
        F.abs(value * factor) > 2.0**_SATURATION_EXPONENT, compressed
    ).otherwise(value * factor)


def assemble_features(
    df: DataFrame, cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Concatenate numeric and vector columns, in order, into a single feature vector.

    Filter rows before this step: Spark treats the assembler as non-deterministic, which blocks predicate pushdown.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=output_col).transform(df)


def get_levels_by_frequency(examples: DataFrame) -> tuple[str, ...]:
    """Return the levels in the training set, most frequent first. A level's position is its class index."""
    levels = tuple(row.level for row in sort_by_count(level_counts(examples)).collect())
    if not levels:
        raise EmptyTrainingSetError
    return levels


def as_label(class_index: Column, num_classes: int) -> Column:
    """Build a ``label`` column with the class count in its metadata, so Spark ML does not scan the data for it."""
    return class_index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def encode_level_label(levels: Sequence[str]) -> Column:
    """Encode ``level`` as a ``label`` column holding its index in ``levels``, or -1 if it is not listed."""
    return as_label(array_position(lit(list(levels)), col("level")) - 1, len(levels))


def drop_training_summary(model: M) -> M:
    """Drop a fitted model's training summary so that it is not serialized to every scoring task.

    A binary classification summary references the session. In Spark 4.1 that makes scoring fail with "Task not
    serializable" once ``DataFrame.observe`` has been used in that session.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def build_logistic_regression(
    max_iter: int = MAX_ITERATIONS, reg: float = REG_PARAM, elastic_net: float = 0.0
) -> LogisticRegression:
    """Build a multinomial estimator for ``features`` and ``label`` that regularizes standardized coefficients."""
    return LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
    )


def train_level_classifier(
    df: DataFrame,
    max_iter: int = MAX_ITERATIONS,
    reg: float = REG_PARAM,
    elastic_net: float = 0.0,
) -> LogisticRegressionModel:
    """Fit the estimator from :func:`build_logistic_regression` and drop its training summary."""
    return drop_training_summary(
        build_logistic_regression(max_iter, reg, elastic_net).fit(df)
    )


def build_random_forest(
    seed: int, num_trees: int = NUM_TREES, max_depth: int = MAX_TREE_DEPTH
) -> RandomForestClassifier:
    """Build a seeded random forest estimator that predicts ``label`` from ``features``."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)
