"""Detect large, dense vector clusters whose members are known to match without pairwise comparison.

Vectors within half the threshold angle of a centroid are all within the threshold angle of each other. Such a *core*
is counted and merged as a unit, so even a cluster holding a third of all rows takes linear time. Centroids come from a
bounded sample and are only an optimization: clusters that the sample misses fall back to tiled comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from loglantern.llm.spill_forest import normalize_vectors
from loglantern.llm.vectors import as_matrix

SAMPLE_ROWS = 4096

_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_MARGIN = 1e-9

Centroids = list[tuple[str, np.ndarray]]


def find_centroids(
    vectors: DataFrame, threshold: float, sample_rows: int = SAMPLE_ROWS
) -> Centroids:
    """Return the ``group`` and normalized centroid of each cluster in a hash sample of ``sample_rows`` vectors."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .select("group", "embedding")
        .toArrow()
    )
    centroids = []
    for group in pc.unique(sample["group"]).to_pylist():
        unit_vectors = normalize_vectors(
            as_matrix(sample.filter(pc.field("group") == group)["embedding"])
        )
        is_similar = np.vstack(
            [
                unit_vectors[i : i + 256] @ unit_vectors.T >= threshold
                for i in range(0, len(unit_vectors), 256)
            ]
        )
        unassigned = np.ones(len(unit_vectors), bool)
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            if (members := is_similar[row] & unassigned).sum() >= _MIN_SAMPLED_MEMBERS:
                centroids.append(
                    (
                        group,
                        normalize_vectors(
                            unit_vectors[members].sum(axis=0, keepdims=True)
                        )[0],
                    )
                )
                unassigned &= ~members
    return centroids


def assign_cores(
    groups: pa.Array, unit_vectors: np.ndarray, centroids: Centroids, threshold: float
) -> pa.Array:
    """Return, per vector, the index of the first centroid in its group whose core contains it, or null if none."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    core_ids = np.full(len(unit_vectors), -1, np.int32)
    for core_id, (group, centroid) in enumerate(centroids):
        rows = np.flatnonzero(
            pc.equal(groups, group).to_numpy(zero_copy_only=False) & (core_ids < 0)
        )
        if len(rows):
            core_ids[
                rows[unit_vectors[rows, : len(centroid)] @ centroid >= min_cosine]
            ] = core_id
    return pa.array(core_ids, mask=core_ids < 0)
