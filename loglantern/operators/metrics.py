"""Evaluating classifiers.

Only :func:`confusion_counts` and :func:`calibration` read the predictions. The other operators start from
confusion counts, which have one row per pair of classes. ``by`` evaluates many models, folds or days at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    row_number,
    try_divide,
    when,
)


def _filter_labelled_predictions(
    df: DataFrame, label: str, prediction: str
) -> DataFrame:
    return df.filter(col(label).isNotNull() & col(prediction).isNotNull())


def _safe_divide(part: Column, whole: Column) -> Column:
    return coalesce(try_divide(part, whole), lit(0.0))


def confusion_counts(
    df: DataFrame,
    label: str = "actual",
    prediction: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """The ``result_count`` of each pair of ``actual`` and ``predicted``; rows that lack either are left out."""
    return (
        _filter_labelled_predictions(df, label, prediction)
        .groupBy(*by, col(label).alias("actual"), col(prediction).alias("predicted"))
        .agg(count("*").alias("result_count"))
    )


def _pivot_confusion_matrix(
    counts: DataFrame,
    rows: str,
    columns: str,
    classes: Sequence | None,
    by: Sequence[str],
) -> DataFrame:
    matrix = (
        counts.groupBy(*by, rows)
        .pivot(columns, classes and list(classes))
        .sum("result_count")
    )
    cells = matrix.columns[len(by) + 1 :]
    return matrix.select(
        *by,
        rows,
        *[
            coalesce(col(f"`{cell}`"), lit(0)).alias(f"{columns}_{cell}")
            for cell in cells
        ],
    )


def confusion_by_actual(
    counts: DataFrame, classes: Sequence | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The matrix with a row per actual class and a column ``predicted_<class>`` for each of ``classes``.

    Empty cells are 0. Without ``classes``, an extra job finds those that occur.
    """
    return _pivot_confusion_matrix(counts, "actual", "predicted", classes, by)


def confusion_by_prediction(
    counts: DataFrame, classes: Sequence | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The transpose of :func:`confusion_by_actual`: a row per prediction and columns ``actual_<class>``."""
    return _pivot_confusion_matrix(counts, "predicted", "actual", classes, by)


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ``result_count`` and the share of it that was predicted correctly."""
    correct = when(col("actual") == col("predicted"), col("result_count")).otherwise(0)
    return counts.groupBy(*by).agg(
        F.sum("result_count").alias("result_count"),
        (F.sum(correct) / F.sum("result_count")).alias("accuracy"),
    )


def compute_class_outcomes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-versus-rest ``tp``, ``fp``, ``fn`` and ``tn`` for each ``class`` that is actual or predicted."""
    cells = counts.withColumn(
        "class", explode(array_distinct(array("actual", "predicted")))
    )
    is_actual = col("actual") == col("class")
    is_predicted = col("predicted") == col("class")

    def results(condition: Column) -> Column:
        return F.sum(when(condition, col("result_count")).otherwise(0))

    outcomes = cells.groupBy(*by, "class").agg(
        results(is_actual & is_predicted).alias("tp"),
        results(~is_actual).alias("fp"),
        results(~is_predicted).alias("fn"),
    )
    total = F.sum(col("tp") + col("fn")).over(Window.partitionBy(*by))
    return outcomes.withColumn("tn", total - col("tp") - col("fp") - col("fn"))


def compute_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The outcomes of each class with its ``precision``, ``recall`` and ``f1``; 0 where these are undefined."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return compute_class_outcomes(counts, by).withColumns(
        {
            "precision": _safe_divide(tp, tp + fp),
            "recall": _safe_divide(tp, tp + fn),
            "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_overall_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ``result_count``, ``accuracy`` and ``macro_f1``, which is the plain mean of F1 over the classes."""
    results = F.sum(col("tp") + col("fn"))
    return (
        compute_class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            results.alias("result_count"),
            (F.sum("tp") / results).alias("accuracy"),
            avg("f1").alias("macro_f1"),
        )
    )


def build_leaderboard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each model run with its scores and its ``position`` by accuracy within its task; null without results."""
    scores = compute_overall_metrics(
        confusion_counts(results, by=["run_id"]), ["run_id"]
    )
    rank = row_number().over(
        Window.partitionBy("task").orderBy(desc_nulls_last("accuracy"), "run_id")
    )
    return (
        runs.join(scores, "run_id", "left")
        .fillna({"result_count": 0})
        .withColumn("position", when(col("accuracy").isNotNull(), rank))
    )


def compute_calibration(
    results: DataFrame, by: Sequence[str] = (), bands: int = 10
) -> DataFrame:
    """Stated ``confidence`` against real accuracy, in equal bands from 0 to 1. Other confidences are left out."""
    band = least(floor(col("confidence") * bands), lit(bands - 1)).cast("int")
    return (
        _filter_labelled_predictions(results, "actual", "predicted")
        .filter(col("confidence").between(0, 1))
        .groupBy(*by, band.alias("band"))
        .agg(
            count("*").alias("result_count"),
            avg("confidence").alias("mean_confidence"),
            avg((col("actual") == col("predicted")).cast("double")).alias("accuracy"),
        )
    )
