"""Helpers for running NumPy code over DataFrames in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so limit how much text a task processes at a time.
SLICE_BYTES = 512 * 1024


def to_valid_utf8(col_name: str) -> Column:
    """Return the column as valid UTF-8 for Python, replacing null with an empty string and bad bytes with U+FFFD."""
    return make_valid_utf8(coalesce(F.col(col_name), lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
        )
        for start, end in pairwise(run_bounds(slice_ids)):
            yield batch.slice(start, end - start)


def append_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to the string or array column ``input_col``.

    The columns in ``keep`` (default: all) come first. A new column replaces an existing one with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(*added_schema.names).columns
    kept_fields = [
        df.schema[name]
        for name in (passthrough_cols if keep is None else keep)
        if name in passthrough_cols
    ]
    output_schema = StructType(kept_fields + added_schema.fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(kept_fields)):
            *columns, values = batch.columns
            yield pa.record_batch(
                [*columns, *compute(values)], names=output_schema.names
            )

    inputs = [
        *(F.col(f"`{field.name.replace('`', '``')}`") for field in kept_fields),
        input_col,
    ]
    return df.select(*(col.alias(f"c{i}") for i, col in enumerate(inputs))).mapInArrow(
        process_batches, output_schema
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their boundary offsets. ``texts`` must have no nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of ``lists`` and their boundary offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. The inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
