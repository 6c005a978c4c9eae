"""Deterministic splits for training and validation.

``randomSplit`` depends on partitioning and row order, so a retried task or a larger cluster can move rows
between splits. Here a row's split depends only on a hash of its key and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

TRAIN = "train"
TEST = "test"

_NUM_SAMPLE_BUCKETS = 1_000_000


def _hash_to_bucket(key: Sequence[str], seed: int, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(seed), *key), lit(num_buckets)).cast("int")


def train_test_split(
    df: DataFrame,
    seed: int,
    train_fraction: float = 0.8,
    key: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Add ``split``: ``train`` for approximately ``train_fraction`` of the keys and ``test`` for the rest."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, got {train_fraction}"
        )
    return df.withColumn(
        "split",
        when(
            _hash_to_bucket(key, seed, _NUM_SAMPLE_BUCKETS)
            < train_fraction * _NUM_SAMPLE_BUCKETS,
            TRAIN,
        ).otherwise(TEST),
    )


def assign_folds(
    df: DataFrame, seed: int, num_folds: int = 3, key: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Add a zero-based ``fold`` by hashing the keys into ``num_folds`` folds of roughly equal size."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {num_folds}")
    return df.withColumn("fold", _hash_to_bucket(key, seed, num_folds))


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, key: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Downsample to about ``max_rows`` rows, independently of splits and folds. Smaller inputs are unchanged."""
    row_count = df.count()
    return (
        df
        if row_count <= max_rows
        else df.filter(pmod(xxhash64(*key, lit(seed)), lit(row_count)) < max_rows)
    )
