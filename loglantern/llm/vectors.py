"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from loglantern.llm.batches import flatten


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector.cast("array<double>"), lambda x: F.abs(x) < float("inf")),
        lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is greater."""
    values, bounds = flatten(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
