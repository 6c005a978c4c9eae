"""Exact k-nearest-neighbour search, pruned using per-segment means and standard deviations.

For two vectors split into segments of n components, the squared distance is at least the sum over all segments of
n * ((difference of means)**2 + (difference of standard deviations)**2), and finer segments give a tighter bound
(Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding"). Since the inner product is
(|q|**2 + |x|**2 - distance**2) / 2, this also gives an upper bound on it. A pair is scored exactly only if its bound
at every resolution shows that it could still beat the query's current k-th best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loglantern.llm.tiles import group_by_tile
from loglantern.llm.vectors import as_matrix, is_finite_vector

METRICS = ("inner_product", "euclidean")

# Target number of vector components per query or candidate block.
BLOCK_COMPONENTS = 512 * 1024
# Segment lengths, coarse to fine. Each must divide the previous one.
SEGMENT_LENGTHS = (32, 8, 2)

_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 64 * 1024
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_PRUNING_TOLERANCE = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Results are ranked by descending inner product, or by ascending
    squared distance for ``euclidean``, with ties broken by the smaller ``vec_id``. If both inputs have integer
    embeddings, scores are exact longs, and norms large enough to risk overflow raise an error. ``exclude_self``
    skips candidates with the same ``vec_id`` as the query.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded, rows are deduplicated, and other columns are ignored. An empty input produces no rows. Each query
    block is compared with each candidate block, and each such tile emits only its top ``k`` per query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"The metric must be one of {METRICS}, and k at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"

    def split_into_blocks(df: DataFrame, block_col: str) -> tuple[DataFrame, int]:
        num_components = df.agg(
            F.sum(greatest(size("embedding"), lit(SEGMENT_LENGTHS[0])))
        ).first()[0]
        num_blocks = max(1, math.ceil((num_components or 0) / block_components))
        valid_df = df.filter(
            col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
        )
        block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        columns = (
            col("vec_id").cast("long"),
            col("embedding").cast(f"array<{numeric_type}>"),
            block,
        )
        return (
            valid_df.select(*columns).toDF("vec_id", "embedding", block_col),
            num_blocks,
        )

    def replicate(df: DataFrame, block_col: str, num_blocks: int) -> GroupedData:
        replicated_df = df.withColumn(
            block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return group_by_tile(replicated_df, "query_block", "candidate_block")

    (left, query_blocks), (right, candidate_blocks) = split_into_blocks(
        queries, "query_block"
    ), split_into_blocks(candidates, "candidate_block")
    tiles = replicate(left, "candidate_block", candidate_blocks).cogroup(
        replicate(right, "query_block", query_blocks)
    )
    scored_df = tiles.applyInArrow(
        lambda tile_queries, tile_candidates: _search_tile(
            tile_queries, tile_candidates, k, metric, exclude_self
        ),
        f"query_id long, vec_id long, score {numeric_type}",
    )
    score_order = desc("score") if metric == "inner_product" else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so that row distances lower-bound the true distances."""
    segments = vectors.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _Block:
    """Vectors for one side of a tile, deduplicated and sorted by ID, with segment statistics at every resolution."""

    def __init__(self, rows: pa.Table, width: int):
        self.ids, first_idx = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        self.vectors = as_matrix(rows["embedding"], width)[first_idx]
        float_vectors = self.vectors.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", float_vectors, float_vectors)
        self.statistics = [
            segment_statistics(float_vectors, length) for length in SEGMENT_LENGTHS
        ]


def _prune_candidates(
    queries: _Block,
    rows: np.ndarray,
    candidates: _Block,
    columns: np.ndarray,
    max_costs: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose cost lower bound is at most their query's ``max_costs``, pruning coarse to fine."""
    mask = np.ones((len(rows), len(columns)), bool)
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        squared_norms = queries.squares[rows, None] + candidates.squares[columns]
        lower_bound = (1 - _PRUNING_TOLERANCE) * squared_norms - 2 * (
            query_stats[rows] @ candidate_stats[columns].T
        )
        mask &= (
            lower_bound if metric == "euclidean" else (lower_bound - squared_norms) / 2
        ) <= max_costs[:, None]
        active_rows = mask.any(axis=1)
        active_columns = mask.any(axis=0)
        rows = rows[active_rows]
        max_costs = max_costs[active_rows]
        columns = columns[active_columns]
        mask = mask[active_rows][:, active_columns]
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _exact_costs(
    queries: _Block,
    rows: np.ndarray,
    candidates: _Block,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Compute the squared distance or negated inner product for each query-candidate pair."""
    costs = np.empty(len(rows), candidates.vectors.dtype)
    step = max(1, _COMPONENTS_PER_BATCH // candidates.vectors.shape[1])
    for start in range(0, len(rows), step):
        left = queries.vectors[rows[start : start + step]]
        right = candidates.vectors[columns[start : start + step]]
        if metric == "euclidean":
            left = right = left - right
        costs[start : start + step] = np.einsum("ij,ij->i", left, right)
    return costs if metric == "euclidean" else -costs


def _top_k_in_block(
    queries: _Block,
    rows: np.ndarray,
    candidates: _Block,
    k: int,
    metric: str,
    exclude_self: bool,
) -> tuple[np.ndarray, ...]:
    """Return the top-k query indices, candidate indices and costs. Candidate batches start small to prune early."""
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, candidates.vectors.dtype),
    )
    max_costs = np.full(len(queries.ids), np.inf)
    start = 0
    while start < len(candidates.ids):
        end = min(
            len(candidates.ids), start + min(start + 4 * k, _CANDIDATES_PER_BATCH)
        )
        query_idx, candidate_idx = _prune_candidates(
            queries, rows, candidates, np.arange(start, end), max_costs[rows], metric
        )
        costs = _exact_costs(queries, query_idx, candidates, candidate_idx, metric)
        eligible = (costs <= max_costs[query_idx]) & ~(
            exclude_self & (queries.ids[query_idx] == candidates.ids[candidate_idx])
        )
        query_idx, candidate_idx, costs = (
            np.append(old, new[eligible])
            for old, new in zip(top_k, (query_idx, candidate_idx, costs))
        )
        order = np.lexsort((candidate_idx, costs, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = tuple(
            values[order[rank < k]] for values in (query_idx, candidate_idx, costs)
        )
        max_costs[query_idx[order[rank == k - 1]]] = costs[order[rank == k - 1]]
        start = end
    return top_k


def _search_tile(
    query_rows: pa.Table, rows: pa.Table, k: int, metric: str, exclude_self: bool
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": rows["embedding"].type.value_type,
        }
    )
    if not query_rows.num_rows or not rows.num_rows:
        return schema.empty_table()
    max_dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (query_rows, rows)
        ),
    )
    width = SEGMENT_LENGTHS[0] * math.ceil(max_dim / SEGMENT_LENGTHS[0])
    queries = _Block(query_rows, width)
    candidates = _Block(rows, width)
    max_norms = math.sqrt(queries.squares.max()), math.sqrt(candidates.squares.max())
    score_bound = sum(max_norms) ** 2 if metric == "euclidean" else math.prod(max_norms)
    if not score_bound < (
        2.0**63 if candidates.vectors.dtype == np.int64 else math.inf
    ):
        raise OverflowError(
            "The vectors are too long for their scores to be represented"
        )

    results = []
    for batch in np.array_split(
        np.arange(len(queries.ids)), math.ceil(len(queries.ids) / _QUERIES_PER_BATCH)
    ):
        query_idx, candidate_idx, costs = _top_k_in_block(
            queries, batch, candidates, k, metric, exclude_self
        )
        scores = costs if metric == "euclidean" else -costs
        results.append(
            pa.table(
                [queries.ids[query_idx], candidates.ids[candidate_idx], scores],
                schema=schema,
            )
        )
    return pa.concat_tables(results)
