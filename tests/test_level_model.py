"""Tests for the level model and its persistence, using small synthetic logs whose text determines the level."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.sql.functions import col, lit

from loglantern.jobs.feature_sheets import score_feature_csv
from loglantern.jobs.scoring import label_message_csv, label_new_data
from loglantern.ml.level_features import LevelFeatures, MessageEncoder
from loglantern.ml.level_model import (
    fit_level_pipeline,
    get_level_probability,
    encode_and_split,
)
from loglantern.ml.numeric_model import fit_numeric_model, score_features
from loglantern.ml.selection import (
    compare_classifiers,
    run_feature_ablation,
    find_unexpected_levels,
    fit_until_converged,
    predict,
)
from loglantern.ml.storage import load_level_model, load_model, save_model
from loglantern.ml.training import assemble_features
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import filter_standard_records
from loglantern.operators.sampling import TEST
from loglantern.scratch import release_scratch
from loglantern.session import create_small_df
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import (
    CONTENT_BY_LEVEL,
    collect_column,
    generate_learnable_lines,
    make_log_lines_df,
    log_line,
    table,
)
from tests.comparison import assert_rows, collect_sorted_rows

STOP_WORDS = ["of", "the"]
LINES = generate_learnable_lines(240, levels="DDDIIE")
EXTREME_VALUES = [(1e110, 1e-110), (1e120, 1e-120), (1e308, 0), (1.7e308, 1.7e308)]
NUMERIC_SCHEMA = "line_id int, size double, level string"


def fit(spark, lines):
    return fit_level_pipeline(
        filter_standard_records(make_log_lines_df(spark, lines)), STOP_WORDS
    )


def make_messages_df(spark, *rows):
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    return create_small_df(
        spark, indexed_rows, "line_id int, component string, content string"
    )


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("level-model"))
    save_model(spark, fit(spark, LINES)[0], path)
    return path


@pytest.fixture
def model(spark, model_path):
    return load_level_model(spark, model_path)


@pytest.fixture(scope="module")
def numeric_path(spark, tmp_path_factory):
    rows = [(float(x), "DIE"[x // 30]) for x in range(90)] + [(None, "W"), (1.0, None)]
    path = str(tmp_path_factory.mktemp("numeric-model"))
    save_model(
        spark,
        fit_numeric_model(
            create_small_df(spark, rows, "col1 double, level string"), ["col1"]
        ),
        path,
    )
    return path


def test_predicts_level_from_text_without_key_value_pairs_or_known_component(
    spark, model
):
    scored = model.transform(
        make_messages_df(
            spark,
            ("Net", CONTENT_BY_LEVEL["D"]),
            ("Unseen", CONTENT_BY_LEVEL["E"]),
            (None, CONTENT_BY_LEVEL["I"]),
        )
    )
    assert collect_column(scored, "predicted") == ["D", "E", "I"]


def test_edge_case_messages_get_valid_probabilities(spark, model):
    rows = [
        *EDGE_CASE_TABLES["unlabeled_logs"],
        (-1, "Net", "n=1e308"),
        (-2, "Net", "n=-1.7e308"),
    ]
    scored = model.transform(table(spark, "unlabeled_logs", rows)).withColumn(
        "absent", get_level_probability(lit("V"))
    )
    assert scored.count() == len(rows)
    for row in scored.collect():
        assert sum(row.probabilities.values()) == pytest.approx(1)
        assert (
            row.confidence
            == row.probabilities[row.predicted]
            == max(row.probabilities.values())
        )
        assert row.absent == 0


def test_nulls_are_scored_as_empty_content_and_unseen_component(spark, model):
    scored = model.transform(
        make_messages_df(spark, (None, None), ("", ""), ("Unseen", None))
    )
    first, *others = collect_column(scored, "probabilities")
    assert others == [first, first]


def test_held_out_rows_do_not_leak_into_training(spark):
    model, examples = fit(spark, LINES)
    test_ids = {row.line_id for row in examples.filter(col("split") == TEST).collect()}
    modified = [
        log_line("alien words z=5", "W", "Alien") if i in test_ids else line
        for i, line in enumerate(LINES, 1)
    ]
    retrained, _ = fit(spark, modified)
    assert retrained.setup.levels == model.setup.levels
    np.testing.assert_allclose(
        retrained.classifier.coefficientMatrix.toArray(),
        model.classifier.coefficientMatrix.toArray(),
        atol=1e-9,
    )


def test_saved_model_does_not_depend_on_training_data(spark, tmp_path):
    unlabeled_df = table(spark, "unlabeled_logs", EDGE_CASE_TABLES["unlabeled_logs"])
    model, _ = fit(spark, LINES)
    expected = collect_sorted_rows(
        model.transform(unlabeled_df).select("record_id", "predicted", "confidence")
    )
    save_model(spark, model, str(tmp_path))
    release_scratch()
    assert_rows(
        label_new_data(str(tmp_path), unlabeled_df).select(
            "record_id", "predicted", "confidence"
        ),
        expected,
    )


def test_replacing_saved_model_requires_overwrite(spark, tmp_path, model, numeric_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(spark, load_model(spark, numeric_path), path)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="numeric features"):
        load_level_model(spark, path)
    save_model(spark, model, path, overwrite=True)
    assert load_level_model(spark, path).setup.levels == ("D", "I", "E")


def test_features_are_unchanged_when_component_lookup_is_not_broadcast(spark, model):
    features = model.setup.features
    shuffle_join_features = replace(
        features, components=replace(features.components, broadcast_bytes=0)
    )
    shuffle_join_model = replace(
        model, setup=replace(model.setup, features=shuffle_join_features)
    )
    df = make_messages_df(spark, ("Net", "a=1"), ("Disk", "a=1"), (None, "a=1"))
    assert collect_column(
        shuffle_join_model.transform(df), "features"
    ) == collect_column(model.transform(df), "features")


def test_fit_handles_single_class_and_extreme_values(spark):
    single_class_model, _ = fit(spark, generate_learnable_lines(20, levels="W"))
    assert_rows(
        single_class_model.transform(make_messages_df(spark, ("Net", "x"))).select(
            "predicted", "confidence"
        ),
        [("W", 1.0)],
    )
    extreme_value_model, _ = fit(
        spark, [f"{line} size={(-1) ** i}.7e308" for i, line in enumerate(LINES)]
    )
    assert collect_column(
        extreme_value_model.transform(
            make_messages_df(spark, ("Net", CONTENT_BY_LEVEL["E"]))
        ),
        "predicted",
    ) == ["E"]


def test_extreme_values_are_distinguished_without_overflow(spark):
    sizes = {"D": 1e110, "E": 1e120}
    model, _ = fit(
        spark,
        [
            log_line(f"size={sizes[level]} tiny={1 / sizes[level]}", level)
            for level in "DE" * 20
        ],
    )
    scored = model.transform(
        make_messages_df(
            spark,
            *((None, f"size={size} tiny={tiny}") for size, tiny in EXTREME_VALUES),
        )
    )
    assert collect_column(scored, "predicted")[:3] == ["D", "E", "E"]
    assert all(
        0.5 <= confidence <= 1 for confidence in collect_column(scored, "confidence")
    )

    train_df = create_small_df(
        spark,
        [(n, sizes[level], level) for n, level in enumerate("DE" * 5)],
        NUMERIC_SCHEMA,
    )
    unlabeled_df = create_small_df(
        spark,
        [(n, size, None) for n, (size, _) in enumerate(EXTREME_VALUES)],
        NUMERIC_SCHEMA,
    )
    assert collect_column(
        score_features(fit_numeric_model(train_df, ["size"]), unlabeled_df, ["size"]),
        "predicted",
    ) == list("DEEE")


def test_saved_model_preserves_stop_word_lookup_table(spark, tmp_path, model):
    stop_words = Lookup(
        create_small_df(spark, zip(STOP_WORDS), "word string"), ("word",)
    )
    save_model(
        spark,
        replace(model, setup=replace(model.setup, encoder=MessageEncoder(stop_words))),
        str(tmp_path),
    )
    df = make_messages_df(spark, ("Net", f"The {CONTENT_BY_LEVEL['E']} of the unit"))
    assert (
        label_new_data(str(tmp_path), df).first().features
        == model.transform(df).first().features
    )


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged in 2 iterations"):
        fit_until_converged(
            filter_standard_records(make_log_lines_df(spark, LINES)),
            MessageEncoder(STOP_WORDS),
            max_iter=2,
        )


def test_candidates_are_fitted_on_bounded_sample_and_scored_on_full_test_set(spark):
    encoder = MessageEncoder(STOP_WORDS)
    fit_row_counts = []

    class RowCountingClassifier(LogisticRegression):
        def fit(self, vectors):
            fit_row_counts.append(vectors.count())
            return super().fit(vectors)

    examples = encode_and_split(
        filter_standard_records(make_log_lines_df(spark, LINES)), encoder
    )
    (score,) = compare_classifiers(
        examples,
        encoder,
        {"counting": RowCountingClassifier(maxIter=3)},
        max_fit_rows=60,
    ).collect()
    assert 40 <= fit_row_counts[0] <= 80
    assert (score.record_count, score.test_rows) == (
        len(LINES),
        examples.filter(col("split") == TEST).count(),
    )


def test_feature_groups_are_configurable(spark):
    lines = [
        log_line("a=1", component="Net"),
        log_line("b=2", component="Net"),
        log_line("no pair", component="Disk"),
    ]
    encoder = MessageEncoder(STOP_WORDS)
    examples = encoder.examples(
        filter_standard_records(make_log_lines_df(spark, lines)), require_pairs=False
    )
    assert LevelFeatures.fit(examples, max_keys=0).size == 2001
    one_hot = LevelFeatures.fit(examples, groups=["attributes", "component_one_hot"])
    vectors = one_hot.transform(
        encoder.encode(make_messages_df(spark, ("Disk", "b=7 c=1"), ("Unseen", "")))
    )
    assert [list(vector) for vector in collect_column(vectors, "features")] == [
        [0, 7, 0, 1],
        [0, 0, 0, 0],
    ]


def test_ablation_handles_empty_feature_group(spark):
    _, examples = fit(spark, [line.replace("n=", "n=text") for line in LINES])
    (score,) = run_feature_ablation(
        examples, MessageEncoder(STOP_WORDS), {"attributes": ["attributes"]}
    ).collect()
    test_levels = [row.level for row in examples.filter(col("split") == TEST).collect()]
    assert score.accuracy == pytest.approx(test_levels.count("D") / len(test_levels))


def test_error_logged_as_verbose_is_flagged_as_unexpected(spark):
    encoder = MessageEncoder(STOP_WORDS)
    lines = [log_line(f"{CONTENT_BY_LEVEL['E']} of the unit n=1", "V", "Net"), *LINES]
    scored = find_unexpected_levels(
        encoder.examples(filter_standard_records(make_log_lines_df(spark, lines))),
        encoder,
    )
    assert_rows(
        scored.filter("unexpected").select("line_id", "predicted", "own_probability"),
        [(1, "E", 0.0)],
    )


def test_jvm_one_vs_rest_predictions_match_spark_ml(spark):
    rows = [
        (i, float(i % 3 == 0), float(i % 3 == 1) + i / 100, float(i % 3))
        for i in range(30)
    ]
    vectors = assemble_features(
        create_small_df(spark, rows, "line_id int, a double, b double, label double"),
        ["a", "b"],
    )
    model = OneVsRest(classifier=LinearSVC(maxIter=3), parallelism=3).fit(vectors)
    assert collect_column(predict(model, vectors), "prediction") == collect_column(
        model.transform(vectors), "prediction"
    )


def test_labels_messages_from_csv(spark, tmp_path, model_path):
    (tmp_path / "new.csv").write_text(
        f'content,ticket,component\n"{CONTENT_BY_LEVEL["E"]}\nat ""x"", y",007,Net\n,008,\n'
    )
    scored = label_message_csv(spark, model_path, tmp_path)
    assert {"features", "p_d", "p_e", "p_i", "p_v", "p_w"} <= set(scored.columns)
    assert dict(scored.select("ticket", "predicted").collect()).keys() == {"007", "008"}
    assert scored.filter("ticket = '007'").first()["predicted"] == "E"


def test_csv_scoring_predicts_null_for_missing_or_invalid_features(
    spark, tmp_path, numeric_path
):
    (tmp_path / "new.csv").write_text(
        "note,col1\nlow,2\nhigh,88\nhuge,1.7e308\ngap,\nword,n/a\n"
    )
    expected = [
        ("low", "D"),
        ("high", "E"),
        ("huge", "E"),
        ("gap", None),
        ("word", None),
    ]
    for schema in (None, "note string, col1 double"):
        scored = score_feature_csv(spark, numeric_path, tmp_path, ["col1"], schema)
        assert_rows(scored.select("note", "predicted"), expected)


def test_scoring_fails_fast_on_column_mismatch(
    spark, tmp_path, model_path, numeric_path
):
    (tmp_path / "new.csv").write_text("col1,col2,content\n1,2,x\n")
    with pytest.raises(ValueError, match="lacks the column.* component"):
        label_message_csv(spark, model_path, tmp_path)
    with pytest.raises(ValueError, match="expects 1 feature"):
        score_feature_csv(spark, numeric_path, tmp_path, ["col1", "col2"])
    with pytest.raises(ValueError, match="expects 2002 feature"):
        score_feature_csv(spark, model_path, tmp_path, ["col1"])


def test_loads_and_applies_native_spark_pipeline(spark, tmp_path):
    df = create_small_df(
        spark,
        [(x, float(x), float(x > 4)) for x in range(10)],
        "line_id int, x double, label double",
    )
    Pipeline(stages=[LogisticRegression(maxIter=5)]).fit(
        assemble_features(df, ["x"])
    ).save(str(tmp_path / "plain"))
    assert (
        collect_column(label_new_data(str(tmp_path / "plain"), df, ["x"]), "prediction")
        == [0.0] * 5 + [1.0] * 5
    )
