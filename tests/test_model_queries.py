"""Tests for model queries on typical logs, covering held-out quality and parity with reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, desc

from loglantern.ml.spike_forest import (
    SPIKE_FEATURES,
    build_spike_examples,
    train_anomaly_classifier,
)
from loglantern.operators.parsing import LEVELS
from loglantern.operators.series import count_by_timestamp
from loglantern.plans import inputs, models, streams
from loglantern.plans.definitions import (
    LIVE_RECORDS_CTE,
    MODELLED_TERMS_CTE,
    PAIRS_CTE,
    build_pairs_cte,
)
from loglantern.plans.features import HASHING_TF_SQL
from loglantern.plans.spikes import FLAG_ANOMALIES_SQL
from loglantern.scratch import materialize
from tests.comparison import assert_matches_sql, connect, majority_class_accuracy

MODELLED_SQL = f"WITH {PAIRS_CTE} SELECT line_id, level FROM modelled ORDER BY line_id"
SERIES_COLUMNS = ["datetime", "level", "line_count", "anomaly"]
SERIES_SQL = f"SELECT {', '.join(SERIES_COLUMNS)} FROM ({FLAG_ANOMALIES_SQL}) WHERE anomaly IS NOT NULL"


@pytest.fixture(scope="module")
def levels(small_dir):
    return connect(small_dir).sql(MODELLED_SQL).df().level


def compute_roc_auc(rows: pd.DataFrame) -> float:
    is_spike = rows.anomaly == 1
    positives = is_spike.sum()
    negatives = (~is_spike).sum()
    return (
        rows.spike_probability.rank()[is_spike].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_level_model_beats_majority_class_baseline(spark, small_dir):
    result = models.level_classification_job(spark, small_dir)
    assert_matches_sql(result.select("line_id", "level"), MODELLED_SQL, small_dir)
    rows = result.toPandas()
    test_set = rows[rows.split == "test"]
    assert 0.15 <= len(test_set) / len(rows) <= 0.25
    assert (test_set.predicted == test_set.level).mean() >= majority_class_accuracy(
        test_set.level
    ) + 0.25

    recall = (
        models.level_model_scores(spark, small_dir).toPandas().set_index("level").recall
    )
    assert recall.to_dict() == pytest.approx(
        (test_set.predicted == test_set.level).groupby(test_set.level).mean().to_dict()
    )


def test_level_model_beats_baseline_in_backtest(spark, small_dir, levels):
    result = models.level_model_backtest(spark, small_dir)
    daily_counts_sql = f"""WITH {PAIRS_CTE} SELECT datetime::DATE AS log_date, count(*) AS result_count
        FROM modelled WHERE datetime >= '2024-03-04' GROUP BY 1"""
    assert_matches_sql(
        result.select("log_date", "result_count"), daily_counts_sql, small_dir
    )
    assert result.toPandas().accuracy.min() >= majority_class_accuracy(levels) + 0.25


def test_reloaded_model_gives_same_predictions_on_edge_cases(spark, awkward_dir):
    rows = models.model_save_reload(spark, awkward_dir).toPandas()
    assert rows.predicted_before.isin(LEVELS).all()
    assert (
        rows.predicted_before == rows.predicted_after
    ).all() and rows.same_probabilities.all()


def test_classifiers_are_ranked_on_same_test_set(spark, small_dir, levels):
    rows = (
        models.compare_classifiers(spark, small_dir)
        .toPandas()
        .set_index("candidate")
        .sort_values("position")
    )
    assert set(rows.index) == {"logistic", "linear_svm", "forest"}
    assert list(rows.position) == [1, 2, 3] and rows.accuracy.is_monotonic_decreasing
    assert set(rows.record_count) == {len(levels)} and rows.test_rows.nunique() == 1
    assert rows.accuracy["logistic"] >= majority_class_accuracy(levels) + 0.25
    assert rows.accuracy.min() > majority_class_accuracy(levels) - 0.15


def test_tuning_selects_penalty_with_highest_mean_accuracy(spark, small_dir, levels):
    rows = models.tune_level_penalty(spark, small_dir).toPandas()
    assert list(rows.penalty) == [0.01, 0.1, 1.0] and set(rows.record_count) == {
        len(levels)
    }
    assert rows.mean_accuracy.between(rows.min_accuracy, rows.max_accuracy).all()
    assert list(rows[rows.chosen].mean_accuracy) == [rows.mean_accuracy.max()]
    assert rows.mean_accuracy.max() >= majority_class_accuracy(levels) + 0.25


def test_word_features_alone_beat_baseline_in_ablation(spark, small_dir, levels):
    accuracy = (
        models.level_feature_ablation(spark, small_dir)
        .toPandas()
        .set_index("feature_set")
        .accuracy
    )
    assert set(accuracy.index) == {
        "words",
        "bigrams",
        "attributes",
        "component_rank",
        "component_one_hot",
        "all",
    }
    assert accuracy[["words", "all"]].min() >= majority_class_accuracy(levels) + 0.25
    assert accuracy.min() > majority_class_accuracy(levels) - 0.15


def test_converged_model_matches_reference_gradient_descent(spark, small_dir):
    database = connect(small_dir)
    records = database.sql(MODELLED_SQL).df().set_index("line_id")
    counts = (
        database.sql(HASHING_TF_SQL)
        .df()
        .pivot(index="line_id", columns=["kind", "bucket"], values="term_count")
    )
    counts = counts.reindex(records.index).fillna(0)
    nonconstant_counts = counts.loc[:, counts.std() > 0]
    features = (
        (nonconstant_counts - nonconstant_counts.mean()) / nonconstant_counts.std()
    ).to_numpy()
    one_hot_labels = pd.get_dummies(records.level).to_numpy(float)

    weights = np.zeros((features.shape[1], one_hot_labels.shape[1]))
    intercepts = np.zeros(one_hot_labels.shape[1])
    velocity = 0
    learning_rate = 1 / (np.linalg.norm(features, 2) ** 2 / len(features) / 2 + 0.1)
    for _ in range(1200):
        exp_logits = np.exp(features @ weights + intercepts)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = features.T @ (probs - one_hot_labels) / len(features) + 0.1 * weights
        velocity = 0.95 * velocity - learning_rate * gradient
        weights += velocity
        intercepts -= (probs - one_hot_labels).mean(axis=0)
    assert np.linalg.norm(gradient) < 1e-6

    expected = (
        records.assign(own=(probs * one_hot_labels).sum(axis=1))
        .groupby("level")
        .own.agg(["count", "mean"])
    )
    actual = (
        models.level_model_converged(spark, small_dir)
        .toPandas()
        .set_index("level")
        .sort_index()
    )
    np.testing.assert_allclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-4)


def test_top_words_are_overrepresented_in_their_level(spark, small_dir):
    rows = (
        models.level_model_top_features(spark, small_dir)
        .toPandas()
        .sort_values(["level", "position"])
    )
    assert rows.groupby("level").size().to_dict() == dict.fromkeys(LEVELS, 20)
    assert rows.groupby("level").influence.is_monotonic_decreasing.all()
    tokens = (
        connect(small_dir)
        .sql(
            f"WITH {MODELLED_TERMS_CTE} SELECT level, unnest(words) AS word FROM terms"
        )
        .df()
    )
    top_words = rows[(rows.feature_group == "words") & (rows.term_share == 1)]
    assert len(top_words) > 10
    for row in top_words.itertuples():
        assert (tokens[tokens.word == row.feature].level == row.level).mean() > (
            tokens.level == row.level
        ).mean()


def test_out_of_fold_scores_cover_every_record(spark, small_dir, levels):
    result = models.unexpected_levels(spark, small_dir)
    assert_matches_sql(result.select("line_id", "level"), MODELLED_SQL, small_dir)
    rows = result.toPandas()
    is_correct = rows.predicted == rows.level
    assert (rows.unexpected == (rows.own_probability < 0.1)).all()
    assert (
        is_correct[rows.own_probability > 0.5].all()
        and not is_correct[rows.unexpected].any()
    )
    assert is_correct.mean() >= majority_class_accuracy(levels) + 0.25


def test_streaming_predictions_beat_majority_class_baseline(spark, medium_dir):
    result = streams.stream_level_scoring(spark, medium_dir)
    records_sql = f"WITH {LIVE_RECORDS_CTE} SELECT message_id, level AS logged_level FROM parsed WHERE level <> ''"
    assert_matches_sql(
        result.select("message_id", "logged_level"), records_sql, medium_dir
    )
    ids_with_pairs_sql = f"WITH {LIVE_RECORDS_CTE}, {build_pairs_cte('kept', 'message_id')} SELECT DISTINCT message_id FROM pairs"
    rows = result.toPandas().merge(connect(medium_dir).sql(ids_with_pairs_sql).df())
    assert (rows.predicted == rows.logged_level).mean() >= majority_class_accuracy(
        rows.logged_level
    ) + 0.25


def test_random_forest_detects_spikes(spark, small_dir):
    result = models.anomaly_detection_job(spark, small_dir)
    assert_matches_sql(result.select(*SERIES_COLUMNS), SERIES_SQL, small_dir)
    rows = result.toPandas()
    test_set = rows[rows.split == "test"]
    assert (rows.predicted == (rows.spike_probability > 0.5)).all()
    assert compute_roc_auc(test_set) >= 0.6
    assert (test_set.predicted == test_set.anomaly).mean() >= majority_class_accuracy(
        test_set.anomaly
    ) - 0.05


def test_random_forest_scores_in_session_with_observed_metrics(spark, awkward_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        models.anomaly_detection_job(spark, awkward_dir)
        .toPandas()
        .spike_probability.between(0, 1)
        .all()
    )


def test_random_forest_meets_minimum_auc_in_backtest(spark, medium_dir):
    result = models.spike_forest_backtest(spark, medium_dir)
    assert_matches_sql(
        result.select(*SERIES_COLUMNS),
        f"{SERIES_SQL} AND datetime >= '2024-03-04'",
        medium_dir,
    )
    assert compute_roc_auc(result.toPandas()) >= 0.6


def test_random_forest_is_independent_of_row_order_and_partitioning(spark, small_dir):
    examples = materialize(
        build_spike_examples(count_by_timestamp(inputs.timed(spark, small_dir))),
        "series",
    )
    train_dfs = [examples, examples.orderBy(desc("datetime")).repartition(3)]
    first, second = [
        train_anomaly_classifier(df).stages[-1].toDebugString.splitlines()[1:]
        for df in train_dfs
    ]
    assert first == second


def test_each_decision_rule_matches_its_leaf_row_count(spark, small_dir):
    rows = models.spike_forest_rules(spark, small_dir).toPandas()
    importances = rows[rows.kind == "importance"]
    rules = rows[rows.kind == "rule"]
    assert sorted(importances.feature) == sorted(
        SPIKE_FEATURES
    ) and importances.importance.sum() == pytest.approx(1)
    series = build_spike_examples(
        count_by_timestamp(inputs.timed(spark, small_dir))
    ).toPandas()
    assert list(rules.groupby("tree").covered_rows.sum()) == [len(series)] * 10
    for rule in rules.itertuples():
        assert len(series.query(rule.rule.replace("AND", "and"))) == rule.covered_rows

    ranked = (
        models.spike_forest_importances(spark, small_dir)
        .toPandas()
        .sort_values("position")
    )
    assert (
        list(ranked.position) == list(range(1, 8))
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.split_count.sum() == len(rules) - 10
    assert list(ranked.split_count > 0) == list(ranked.importance > 0)


def test_selected_threshold_detects_spikes_and_all_confusion_counts_match(
    spark, medium_dir
):
    thresholds = models.spike_forest_cuts(spark, medium_dir).toPandas()
    scored_by_split = dict(
        iter(
            models.anomaly_detection_job(spark, medium_dir).toPandas().groupby("split")
        )
    )
    assert len(thresholds) == 202
    for row in thresholds.itertuples():
        actual = scored_by_split[row.split].anomaly == 1
        predicted = scored_by_split[row.split].spike_probability > row.cut_percent / 100
        outcomes = (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
        assert [row.tp, row.fp, row.fn, row.tn] == [
            outcome.sum() for outcome in outcomes
        ]
    test_metrics, train_metrics = (
        thresholds[thresholds.chosen].sort_values("split").itertuples()
    )
    assert train_metrics.f1 == thresholds[thresholds.split == "train"].f1.max()
    assert (
        test_metrics.recall >= 0.3
        and test_metrics.precision >= scored_by_split["test"].anomaly.mean() + 0.03
    )


def test_queries_without_saved_model_return_no_rows_for_empty_input(spark, empty_dir):
    assert models.level_model_converged(spark, empty_dir).collect() == []
    assert models.unexpected_levels(spark, empty_dir).collect() == []
