"""A forest of random-projection trees that any task can traverse without a broadcast.

Each node splits its unit vectors by the sign of their projection onto a random direction derived from the seed, tree
ID and node ID. A vector within ``spill`` of the split is assigned to both children. Because the splits are
data-independent, the probability that two vectors share a leaf depends only on the angle between them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from loglantern.llm.batches import splitmix64

# Nodes draw their directions from a shared pool so that one matrix multiplication computes all projections.
NUM_DIRECTIONS = 512
# Leaf ID = tree ID * 2**NODE_BITS + node ID. The root is node 1, and node n has children 2n and 2n + 1.
NODE_BITS = 44


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow on very large components."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class SpillForest:
    """Spill forest configuration. ``spill`` is measured in standard deviations of a unit vector's projection.

    Tree depth is chosen so that a leaf holds about ``leaf_rows`` unrelated vectors. The tree count is chosen so that
    a pair exactly at the threshold shares a leaf with probability ``recall``; closer pairs have higher recall.
    """

    leaf_rows: int = 512
    spill: float = 0.1
    recall: float = 0.995
    seed: int = 1

    def _parting_chance(self, cosine: float) -> float:
        """Return the probability that two vectors with this cosine similarity share no child after a split."""
        normal = NormalDist()
        stddev = math.sqrt(max(1 - cosine**2, 1e-12))
        step = 0.005
        midpoints = self.spill + step * (np.arange(1200) + 0.5)
        return (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf((-self.spill - cosine * x) / stddev)
                for x in midpoints
            )
        )

    @property
    def shrinkage(self) -> float:
        """Expected fraction of a node's vectors assigned to each child."""
        return NormalDist().cdf(self.spill)

    def trees_by_depth(self, threshold: float) -> list[int]:
        """Return the number of trees needed to reach the target recall, indexed by tree depth."""
        collision_prob = 1 - self._parting_chance(threshold)
        miss_probs = (1 - collision_prob**depth for depth in range(NODE_BITS))
        return [
            math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
            for miss_prob in miss_probs
        ]

    def leaves(
        self, unit_vectors: np.ndarray, depths: np.ndarray, tree_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flattened array of leaf IDs and each unit vector's offsets into it."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], NUM_DIRECTIONS)
        )
        projections = unit_vectors @ directions
        rows, tree_ids = np.nonzero(np.arange(tree_counts.max()) < tree_counts[:, None])
        leaves = (tree_ids << NODE_BITS) + 1
        for level in range(depths.max()):
            projection = projections[
                rows, splitmix64(leaves.astype(np.uint64)) % np.uint64(NUM_DIRECTIONS)
            ]
            active = level < depths[rows]
            left = leaves + leaves % 2**NODE_BITS
            mask = np.stack(
                [
                    ~active,
                    active & (projection <= self.spill),
                    active & (projection > -self.spill),
                ],
                axis=1,
            )
            rows = np.repeat(rows, mask.sum(axis=1))
            leaves = np.stack([leaves, left, left + 1], axis=1)[mask]
        return leaves, np.searchsorted(rows, np.arange(len(unit_vectors) + 1))
