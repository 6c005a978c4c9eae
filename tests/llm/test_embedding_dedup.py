"""Tests for embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loglantern.llm.embedding_dedup import embedding_components
from loglantern.llm.spill_forest import SpillForest, normalize_vectors
from loglantern.llm.tables import SCHEMAS
from loglantern.llm.tiles import assign_blocks, into_tiles
from loglantern.session import create_small_df
from tests.comparison import assert_rows
from tests.llm.plain import find_connected_components


def generate_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_small_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )


@pytest.mark.parametrize("sample_rows", [0, 100], ids=["in tiles", "as a core"])
def test_dense_cluster_in_oversized_leaves_matches_brute_force(spark, sample_rows):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.normal(size=(200, 24)))
    cluster = np.vstack(
        [
            generate_vectors_at_cosine(rng, unit_vectors[[0] * 120], 0.997),
            generate_vectors_at_cosine(rng, unit_vectors[[0] * 3], 0.975),
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                unit_vectors,
                cluster,
                cluster[[3] * 40],
                5 * generate_vectors_at_cosine(rng, unit_vectors[:50], 0.995),
            ]
        )
    )
    labels = rng.integers(0, 2, len(vectors))
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    result_df = embedding_components(
        embeddings_df,
        within=["label"],
        forest=SpillForest(leaf_rows=16),
        sample_rows=sample_rows,
    )
    assert_rows(result_df, brute_force_dedup(vectors, labels))


def test_core_members_are_not_replicated_across_tiles(spark):
    df = spark.range(1000).selectExpr("0 AS leaf", "id", "IF(id >= 5, 7, NULL) AS core")
    tiles_df = into_tiles(
        assign_blocks(df, ["leaf"], "id", "core", lit(1), block_rows=100)
    )
    assert_rows(tiles_df.groupBy("core").count(), [(7, 995), (None, 5 * 11)])


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            generate_vectors_at_cosine(rng, unit_vectors[:500], 0.9301),
            generate_vectors_at_cosine(rng, unit_vectors[500:], 0.9299),
        ]
    )
    labels = np.zeros(len(vectors), int)
    result_df = embedding_components(
        make_embeddings_df(spark, vectors, labels), forest=SpillForest(leaf_rows=64)
    )
    degrees = dict(result_df.select("vec_id", "n_links").collect())
    expected_degrees = [row[1] for row in brute_force_dedup(vectors, labels)]
    assert all(
        degrees[vec_id] <= degree for vec_id, degree in enumerate(expected_degrees)
    )
    assert sum(degrees.values()) >= 0.98 * sum(expected_degrees) == 980


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    similar_rows = [
        (30, [1e-40, 1e-40], 1),
        (31, [3e38, 3e38], 1),
        (31, [3e38, 3e38], 1),
        (None, [1.0, 1.0], 1),
    ]
    embeddings_df = create_small_df(
        spark, unmatched_rows + similar_rows, SCHEMAS["embeddings"]
    )
    result_df = embedding_components(
        embeddings_df.withColumns(dict.fromkeys(["group", "kept"], lit(1))),
        within=["label"],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows]
    assert_rows(
        result_df,
        [*expected, (30, 1, 30, True), (31, 1, 30, False), (31, 1, 30, False)],
    )
