import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from loglantern.operators import metrics
from loglantern.session import create_small_df
from tests.comparison import assert_rows


@pytest.fixture
def counts(spark):
    """Return confusion counts where class E is never predicted and class W is never the true label."""
    rows = [("D", "D", 6), ("D", "W", 2), ("E", "D", 4)]
    return create_small_df(
        spark, rows, "actual string, predicted string, result_count bigint"
    )


def test_undefined_metrics_default_to_zero(counts):
    assert_rows(
        metrics.compute_class_metrics(counts),
        [
            ("D", 6, 4, 2, 0, 0.6, 0.75, 2 / 3),
            ("E", 0, 0, 4, 8, 0.0, 0.0, 0.0),
            ("W", 0, 2, 0, 10, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows(metrics.compute_overall_metrics(counts), [(12, 0.5, 2 / 9)])


def test_confusion_matrices_by_actual_and_prediction_are_transposes(counts):
    by_actual = metrics.confusion_by_actual(counts)
    assert by_actual.columns == ["actual", "predicted_D", "predicted_W"]
    assert_rows(by_actual, [("D", 6, 2), ("E", 4, 0)])
    assert_rows(
        metrics.confusion_by_prediction(counts, ["D", "E", "V"]),
        [("D", 6, 4, 0), ("W", 2, 0, 0)],
    )


def test_metrics_match_spark_ml(spark):
    rng = random.Random(3)
    rows = [
        (float(actual), float(rng.choice([actual, rng.randrange(3)])))
        for actual in rng.choices(range(3), k=200)
    ]
    results = create_small_df(spark, rows, "label double, prediction double")
    counts = metrics.confusion_counts(results, "label", "prediction")

    def evaluate(name, label=0.0):
        return pytest.approx(
            MulticlassClassificationEvaluator(
                metricName=name, metricLabel=label
            ).evaluate(results)
        )

    assert metrics.accuracy(counts).first()["accuracy"] == evaluate("accuracy")
    for row in metrics.compute_class_metrics(counts).collect():
        assert row["precision"] == evaluate("precisionByLabel", row["class"])
        assert row["recall"] == evaluate("recallByLabel", row["class"])
        assert row["f1"] == evaluate("fMeasureByLabel", row["class"])
