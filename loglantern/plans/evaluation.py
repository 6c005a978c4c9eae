"""Queries that evaluate the holdout predictions logged by earlier model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglantern.operators import metrics
from loglantern.operators.baselines import evaluate_majority_baseline
from loglantern.operators.parsing import LEVELS
from loglantern.plans import inputs
from loglantern.plans.definitions import RECORDS_CTE
from loglantern.sources.tables import read_table

_RUN = ["run_id"]

_OUTCOMES = """
used AS (SELECT * FROM holdout_results WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT run_id, actual AS class_index FROM used UNION SELECT run_id, predicted FROM used),
outcomes AS (
    SELECT run_id, class_index,
        count(*) FILTER (actual = class_index AND predicted = class_index) AS tp,
        count(*) FILTER (actual <> class_index AND predicted = class_index) AS fp,
        count(*) FILTER (actual = class_index AND predicted <> class_index) AS fn,
        count(*) FILTER (actual <> class_index AND predicted <> class_index) AS tn
    FROM classes JOIN used USING (run_id) GROUP BY run_id, class_index)"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of actual and predicted class, for every model run."""
    return metrics.confusion_counts(
        read_table(spark, data_dir, "holdout_results"), by=_RUN
    )


CONFUSION_COUNTS_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, actual, predicted, count(*) AS result_count FROM used GROUP BY ALL"""


def _get_task_confusion_counts(
    spark: SparkSession, data_dir: str, task: str
) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs").filter(col("task") == task)
    return confusion_counts(spark, data_dir).join(runs, _RUN, "left_semi")


def confusion_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each level model's confusion matrix with actual classes as rows."""
    return metrics.confusion_by_actual(
        _get_task_confusion_counts(spark, data_dir, "level"), range(len(LEVELS)), _RUN
    )


CONFUSION_BY_ACTUAL_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, actual, count(*) FILTER (predicted = 0) AS predicted_0,
    count(*) FILTER (predicted = 1) AS predicted_1, count(*) FILTER (predicted = 2) AS predicted_2,
    count(*) FILTER (predicted = 3) AS predicted_3, count(*) FILTER (predicted = 4) AS predicted_4
FROM used JOIN model_runs USING (run_id) WHERE task = 'level' GROUP BY run_id, actual"""


def confusion_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each spike model's confusion matrix with predicted classes as rows."""
    return metrics.confusion_by_prediction(
        _get_task_confusion_counts(spark, data_dir, "spike"), (0, 1), _RUN
    )


CONFUSION_BY_PREDICTION_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, predicted, count(*) FILTER (actual = 0) AS actual_0, count(*) FILTER (actual = 1) AS actual_1
FROM used JOIN model_runs USING (run_id) WHERE task = 'spike' GROUP BY run_id, predicted"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest confusion counts, precision, recall and F1 per run and class."""
    return metrics.compute_class_metrics(
        confusion_counts(spark, data_dir), _RUN
    ).withColumnRenamed("class", "class_index")


CLASS_METRICS_SQL = f"""WITH {_OUTCOMES}
SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM outcomes)"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model runs by accuracy within their task, with their macro F1."""
    runs = read_table(spark, data_dir, "model_runs").select(
        "run_id", "task", "algorithm"
    )
    return metrics.build_leaderboard(
        runs, read_table(spark, data_dir, "holdout_results")
    )


RUN_LEADERBOARD_SQL = f"""WITH {_OUTCOMES},
shares AS (SELECT run_id, count(*) AS n, count(*) FILTER (actual = predicted) / n AS accuracy FROM used GROUP BY 1),
means AS (SELECT run_id, avg(2 * tp / (2 * tp + fp + fn)) AS macro_f1 FROM outcomes GROUP BY run_id)
SELECT run_id, task, algorithm, coalesce(n, 0) AS result_count, accuracy, macro_f1,
    CASE WHEN n > 0 THEN row_number() OVER (PARTITION BY task ORDER BY accuracy DESC NULLS LAST, run_id)::INT
        END AS position
FROM model_runs LEFT JOIN shares USING (run_id) LEFT JOIN means USING (run_id)"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed accuracy, to decide which predicted labels to trust."""
    return metrics.compute_calibration(
        read_table(spark, data_dir, "holdout_results"), _RUN
    )


CONFIDENCE_CALIBRATION_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, least(floor(confidence * 10), 9)::INT AS band, count(*) AS result_count,
    avg(confidence) AS mean_confidence, avg((actual = predicted)::INT) AS accuracy
FROM used WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL"""


def component_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class baseline for level models, which predicts each component's most frequent level."""
    return evaluate_majority_baseline(inputs.timed(spark, data_dir), inputs.CUTOFF)


COMPONENT_MAJORITY_BASELINE_SQL = f"""WITH {RECORDS_CTE},
history AS (SELECT * FROM timed WHERE datetime < TIMESTAMP '2024-03-04'),
usual AS (
    SELECT component, level AS usual_level FROM history GROUP BY component, level
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, level) = 1),
guesses AS (
    SELECT level AS actual,
        coalesce(usual_level, (SELECT level FROM history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS predicted
    FROM timed LEFT JOIN usual USING (component) WHERE datetime >= TIMESTAMP '2024-03-04')
SELECT actual, predicted, count(*) AS line_count FROM guesses WHERE predicted IS NOT NULL GROUP BY ALL"""
