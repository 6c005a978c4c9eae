import math
from collections import Counter

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import IDF

from loglantern.operators import text, weighting
from loglantern.plans.definitions import KEPT_TERMS_CTE
from loglantern.plans.features import hashing_tf_dense
from loglantern.session import create_small_df
from loglantern.sources.tables import read_stop_words
from tests.builders import collect_column, make_contents_df, write_tables
from tests.comparison import assert_rows, connect


def documents(spark, word_lists):
    return create_small_df(
        spark, enumerate(word_lists), "line_id bigint, words array<string>"
    )


def test_bigrams_are_built_after_stop_word_removal(spark):
    terms_df = text.with_terms(
        make_contents_df(
            spark, ["Failed to open THE socket: eth0 café", "The screen is on", None]
        )
    )
    assert collect_column(terms_df, "words") == [
        ["Failed", "open", "café"],
        ["screen"],
        [],
    ]
    assert collect_column(terms_df, "bigrams") == [["Failed open", "open café"], [], []]


def test_empty_stop_word_list_removes_nothing(spark):
    assert collect_column(
        text.with_terms(make_contents_df(spark, ["the end"]), []), "words"
    ) == [["the", "end"]]


@given(
    st.lists(
        st.text("aÉ𐐀接1_: \t\u00a0\u3000\x1c🔋", max_size=15),
        min_size=100,
        max_size=150,
    )
)
def test_tokenizers_match_python_reference(spark, contents):
    df = make_contents_df(spark, contents)
    expected_alpha = [
        [token for token in regex.split(r"\p{White_Space}", content) if token.isalpha()]
        for content in contents
    ]
    assert collect_column(text.tokenize_alpha(df), "tokens") == expected_alpha
    expected_regex = [
        [token.lower() for token in regex.findall(r"[\p{L}\p{N}_]+", content)]
        for content in contents
    ]
    assert collect_column(text.tokenize_regex(df), "tokens") == expected_regex


def test_regex_tokens_are_lowercased_after_splitting(spark):
    df = make_contents_df(spark, ["aXbxc", "İSTANBUL ΟΔΟΣ"])
    assert collect_column(text.tokenize_regex(df, pattern="[X ]"), "tokens") == [
        ["a", "bxc"],
        ["İSTANBUL".lower(), "ΟΔΟΣ".lower()],
    ]


@pytest.mark.parametrize(
    ("words", "expected"),
    [(None, ["The", "up", "up"]), ([], ["The", "up", "up"]), (["up"], ["The", "the"])],
)
def test_custom_stop_words_are_case_sensitive_and_fall_back_to_defaults(
    spark, words, expected
):
    tokens_df = text.tokenize_alpha(make_contents_df(spark, ["The the up up"]))
    assert collect_column(text.remove_custom_stopwords(tokens_df, words), "words") == [
        expected
    ]


def test_component_tags_split_at_case_changes(spark):
    tags_df = make_contents_df(spark, ["KELXTo2Hub", "On_the__Net"]).withColumnRenamed(
        "content", "component"
    )
    terms_df = text.tokenize_component(tags_df)
    assert collect_column(terms_df, "tokens") == [
        ["KELX", "To2", "Hub"],
        ["On", "the", "Net"],
    ]
    assert collect_column(terms_df, "bigrams") == [["KELX To2", "To2 Hub"], []]


@given(
    st.lists(st.lists(st.sampled_from("abcé"), max_size=9), min_size=20, max_size=40)
)
def test_term_counts_match_python_counter(spark, word_lists):
    expected = [
        (i, term, n)
        for i, words in enumerate(word_lists)
        for term, n in Counter(words).items()
    ]
    assert_rows(
        text.explode_term_counts(documents(spark, word_lists), "words", ["line_id"]),
        expected,
    )


def test_word_hashes_to_expected_bucket(spark):
    (tf_vector,) = collect_column(
        weighting.hashing_tf(documents(spark, [["alpha", "alpha"]]), "words", "tf"),
        "tf",
    )
    assert (list(tf_vector.indices), list(tf_vector.values)) == ([856], [2.0])


def test_idf_matches_spark_ml_and_smoothing_adds_one(spark):
    tf_df = weighting.hashing_tf(
        documents(spark, [["red", "fox", "fox"], ["red", "hen"], ["red"]]),
        "words",
        "tf",
    )
    (idf_weights,) = weighting.fit_idf(tf_df, ["tf"])
    assert idf_weights == pytest.approx(IDF(inputCol="tf").fit(tf_df).idf.toArray())
    smoothed_vector = collect_column(
        weighting.tf_idf(tf_df, "tf", "weights", smooth=True), "weights"
    )[0]
    assert sorted(smoothed_vector.values) == pytest.approx([1, 2 * (1 + math.log(2))])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_dense_tf_sums_word_counts_per_bucket(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    words_by_file_sql = f"WITH {KEPT_TERMS_CTE} SELECT file_id, flatten(list(words)) FROM terms GROUP BY 1"
    words_by_file = dict(connect(data_dir).sql(words_by_file_sql).fetchall())
    vocabulary = sorted({word for words in words_by_file.values() for word in words})
    single_word_vectors = collect_column(
        weighting.hashing_tf(
            documents(spark, [[word] for word in vocabulary]), "words", "tf"
        ),
        "tf",
    )
    bucket_by_word = {
        word: vector.indices[0] for word, vector in zip(vocabulary, single_word_vectors)
    }

    def to_dense_counts(words):
        counts = Counter(bucket_by_word[word] for word in words)
        return [float(counts[bucket]) for bucket in range(weighting.NUM_HASH_BUCKETS)]

    assert_rows(
        hashing_tf_dense(spark, data_dir),
        [
            (file_id, len(words), to_dense_counts(words))
            for file_id, words in words_by_file.items()
        ],
    )


def test_dense_tf_returns_zero_vector_for_group_without_words(spark):
    dense_df = weighting.hashing_tf_dense(
        documents(spark, [[]]), "words", ["line_id"], num_features=3
    )
    assert_rows(dense_df, [(0, 0, [0.0, 0.0, 0.0])])


@pytest.mark.parametrize(
    "remove", [text.remove_stopwords, text.remove_custom_stopwords]
)
def test_stop_word_table_removes_same_words_as_inline_list(spark, tmp_path, remove):
    data_dir = write_tables(
        tmp_path,
        stop_words=[("english", word) for word in ("the", "the", "Über", "of")],
    )
    tokens_df = text.tokenize_alpha(
        make_contents_df(spark, ["The end of the end", "über Über", "", None, "a", "a"])
    )
    as_list, as_table = (
        read_stop_words(spark, data_dir, inline_words=limit) for limit in (4, 3)
    )
    assert as_list == ["of", "the", "Über"] != as_table
    assert collect_column(remove(tokens_df, as_table), "words") == collect_column(
        remove(tokens_df, as_list), "words"
    )
