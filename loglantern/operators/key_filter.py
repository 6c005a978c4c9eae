"""A Bloom filter built and probed with DataFrame functions to prune non-matching rows without shuffling them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    least,
    lit,
    pmod,
    shiftright,
    substring,
)

# The filter is a table of fixed-size Spark bitmaps. Each key sets _NUM_HASHES bits in a single bitmap.
_BITMAP_BITS = 32_768
_NUM_HASHES = 3
# The false positive rate is about 1 in 200 at the target size and 1 in 7 at the minimum.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4


def choose_bitmap_count(key_count: int, max_bytes: int) -> int:
    """Return the bitmap count for a filter capped at roughly ``max_bytes``, or 0 if it would prune too few rows."""
    num_bitmaps = max(
        1,
        math.ceil(min(key_count * _TARGET_BITS_PER_KEY, 8 * max_bytes) / _BITMAP_BITS),
    )
    return (
        num_bitmaps
        if num_bitmaps * _BITMAP_BITS >= key_count * _MIN_BITS_PER_KEY
        else 0
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, num_bitmaps: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_hash`` may occur in ``lookup_df`` and the rest, without shuffling ``df``."""
    bitmap_index = pmod(key_hash, lit(num_bitmaps))
    bit_positions = [
        pmod(F.hash(key_hash, lit(seed)), lit(_BITMAP_BITS))
        for seed in range(_NUM_HASHES)
    ]

    # Repartition by bitmap first; otherwise every task would build and shuffle a full-size filter.
    bloom_df = (
        lookup_df.select(
            bitmap_index.alias("_bitmap_number"),
            explode(array(*bit_positions)).alias("place"),
        )
        .repartition("_bitmap_number")
        .groupBy("_bitmap_number")
        .agg(bitmap_construct_agg("place").alias("_bitmap"))
    )

    def get_bit(position: Column) -> Column:
        byte = substring("_bitmap", shiftright(position, 3) + 1, 1)
        return bit_get(conv(F.hex(byte), 16, 10).cast("int"), position % 8)

    joined_df = df.join(
        broadcast(bloom_df), bitmap_index == col("_bitmap_number"), "left"
    )
    might_match = least(*map(get_bit, bit_positions)).eqNullSafe(1)
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)
