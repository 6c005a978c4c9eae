"""Test that pruned top-k search returns the same results as brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from loglantern.llm.top_k import SEGMENT_LENGTHS, segment_statistics, top_k_search
from loglantern.session import create_small_df
from tests.comparison import assert_rows


def brute_force_top_k(queries, candidates, k, metric):
    sign = -1 if metric == "inner_product" else 1
    for query_id, query in queries:
        scores = (
            (
                (
                    np.dot(query, vector)
                    if sign < 0
                    else np.sum(np.subtract(query, vector) ** 2)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k = sorted(scores, key=lambda pair: (sign * pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score.item())
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_distance_lower_bounds_tighten_with_finer_segments():
    left, right = np.random.default_rng(1).normal(size=(2, 500, 64)).cumsum(axis=2)
    bounds = [
        ((segment_statistics(left, n) - segment_statistics(right, n)) ** 2).sum(axis=1)
        for n in SEGMENT_LENGTHS
    ]
    assert (np.diff([*bounds, ((left - right) ** 2).sum(axis=1)], axis=0) >= 0).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("number", ["long", "double"])
def test_search_matches_brute_force(spark, metric, number):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-1, 2, (400, 37))
        if number == "long"
        else rng.normal(size=(400, 37)).cumsum(axis=1)
    )
    vectors[100:160], vectors[200] = vectors[100], 0
    rows = list(zip(range(-40, 360), vectors.tolist()))
    df = create_small_df(
        spark, rows + rows[:30], f"vec_id long, embedding array<{number}>"
    )
    df = df.withColumn("score", lit(1))
    result_df = top_k_search(
        df.filter("vec_id % 20 = 0"), df, 5, metric, block_components=600
    )
    assert_rows(result_df, brute_force_top_k(rows[::20], rows, 5, metric))


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_small_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows(top_k_search(df, df, 5), expected)
    assert_rows(top_k_search(df, df.filter("vec_id > 3"), 5), [])


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 1]), (3, [2**31, 2]), (4, [2**33, 0])]
    df = create_small_df(spark, rows, "vec_id long, embedding array<long>")
    assert_rows(
        top_k_search(df.filter("vec_id = 1"), df.filter("vec_id < 4"), 1),
        [(1, 1, 3, 2**62 + 2)],
    )
    with pytest.raises(PythonException, match="too long"):
        top_k_search(df, df, 1).collect()
