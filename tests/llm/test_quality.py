"""Tests for the quality rule ensemble, using synthetic prose and deliberately corrupted text."""

import random

import pytest
from pyspark.sql.functions import lit

from loglantern.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
)
from loglantern.llm.text_statistics import STATISTICS, with_statistics
from loglantern.session import create_small_df
from tests.comparison import assert_rows
from tests.llm.plain import generate_text

DOCS = "doc_id long, text string"
LABELS = "doc_id long, label int"
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: (text.split()[0] + " ") * 60,
]


def test_statistics_match_hand_computed_values(spark):
    docs_df = create_small_df(
        spark, [(1, "Él él 7%\n\nGo on.\nGo on."), (2, None), (3, "")], DOCS
    )
    text_stats, null_stats, empty_stats = (
        row.statistics.asDict() for row in sorted(with_statistics(docs_df).collect())
    )
    counts = {
        "lower": 9,
        "upper": 3,
        "digit": 1,
        "space": 7,
        "sentence_end": 2,
        "pause": 0,
        "symbol": 1,
    }
    assert text_stats == pytest.approx(
        {
            "chars": 23,
            "words": 7,
            "lines": 3,
            "chars_per_word": 16 / 7,
            "words_per_line": 7 / 3,
        }
        | {f"{name}_share": count / 23 for name, count in counts.items()}
        | {
            "distinct_word_share": 5 / 7,
            "top_word_share": 2 / 7,
            "stutter_share": 0,
            "distinct_trigram_share": 1,
        }
        | {"distinct_line_share": 2 / 3, "ended_line_share": 2 / 3}
    )
    assert null_stats == empty_stats == dict.fromkeys(STATISTICS, 0)


def test_small_ensemble_fit_on_bounded_sample_classifies_holdout(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(599)] + [
        generate_text(rng, 120_000)
    ]
    rows = [
        (doc_id, text if doc_id % 2 else rng.choice(CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_small_df(spark, rows, DOCS).withColumns(
        dict.fromkeys(["label", "statistics", "features"], lit("x"))
    )
    model = fit_quality_rules(
        docs_df,
        create_small_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS),
        250,
        trees=8,
    )
    assert 0 < len(model.rules) < 60
    assert RuleEnsemble.from_json(model.to_json()) == model
    holdout_scores = score_quality(
        docs_df.filter("doc_id >= 400"), model, keep=["doc_id"]
    ).collect()
    assert (
        sum((score >= 0.5) == doc_id % 2 for doc_id, score in holdout_scores)
        >= 0.98 * 200
    )


def test_compiled_rules_match_their_description(spark):
    rule = Condition("words", ">", 1.0), Condition("upper_share", "<=", 0.0)
    model = RuleEnsemble(0.0, ((rule, 1000.0),))
    assert model.describe() == ["+1000.00 if words > 1 and upper_share <= 0"]
    rows = [
        ("a b", 1.0),
        ("a b", 1.0),
        ("A b", 0.5),
        ("a", 0.5),
        ("", 0.5),
        (None, 0.5),
    ]
    docs_df = create_small_df(
        spark, [(text, "x") for text, _ in rows], "text string, quality_score string"
    )
    assert_rows(score_quality(docs_df, model), rows)


def test_falls_back_to_smoothed_prior_without_two_valid_classes(spark):
    docs_df = create_small_df(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
        DOCS,
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_rules(docs_df, create_small_df(spark, labels, LABELS))
    assert_rows(score_quality(docs_df, model, keep=[]), [(0.75,)] * 7)
