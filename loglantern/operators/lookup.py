"""Many-to-one lookup joins that adapt to table size and join key skew."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from loglantern.functions.arrays import constant_array
from loglantern.operators.key_filter import choose_bitmap_count, split_by_bloom_filter

# Default broadcast size limit per lookup, and the session config key that overrides it.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
BROADCAST_CONFIG_KEY = "spark.loglantern.broadcastBytes"
_BYTES_PER_CELL = 24


def _estimate_cell_bytes(field: StructField) -> Column:
    """Conservatively estimate a value's in-memory size. Each nested element takes at least two characters in JSON."""
    if isinstance(field.dataType, StringType | BinaryType):
        return _BYTES_PER_CELL + coalesce(octet_length(field.name).cast("long"), lit(0))
    if isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_CELL)
    return _BYTES_PER_CELL // 2 * octet_length(to_json(array(field.name))).cast("long")


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on ``keys``, such as a vocabulary. It should be cheap to rescan.

    Lookup tables grow with log volume, so the table is broadcast only if its estimated size fits ``broadcast_bytes``
    (default: the session's limit). Larger tables use a shuffle join, with hot keys salted to mitigate skew.
    """

    table: DataFrame
    keys: tuple[str, ...]
    broadcast_bytes: int | None = None

    @cached_property
    def _size(self) -> Row:
        row_bytes = sum(map(_estimate_cell_bytes, self.table.schema))
        return self.table.agg(
            F.count("*").alias("rows"),
            coalesce(F.sum(row_bytes), lit(0)).alias("bytes"),
        ).first()

    @property
    def _limit(self) -> int:
        if self.broadcast_bytes is not None:
            return self.broadcast_bytes
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_CONFIG_KEY, str(BROADCAST_THRESHOLD_BYTES)
            )
        )

    @property
    def _key_hash(self) -> Column:
        """Hash of the join keys, cast to the table's types because equal int and long values hash differently."""
        return xxhash64(
            *(col(key).try_cast(self.table.schema[key].dataType) for key in self.keys)
        )

    @property
    def row_count(self) -> int:
        """Number of rows in the lookup table, one per key."""
        return self._size["rows"]

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot make a {how!r} join")
        if self._size["bytes"] <= self._limit:
            return df.join(broadcast(self.table), list(self.keys), how)
        return self._salted_join(df, how)

    def attach_to_few(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like :meth:`attach`, optimized for wide rows with a low match rate. ``df`` should be cheap to rescan.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast within the same limit, and only
        candidate matches are shuffled. The filter holds up to two keys per byte; beyond that, all rows are shuffled.
        """
        num_bitmaps = choose_bitmap_count(self.row_count, self._limit)
        if self._size["bytes"] <= self._limit or not num_bitmaps:
            return self.attach(df, how)
        candidates_df, unmatched_df = split_by_bloom_filter(
            df, self.table, self._key_hash, num_bitmaps
        )
        joined_df = self.attach(candidates_df, how)
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined_df
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys_df = broadcast(self._hot_keys(df))

        def with_salt_count(input_df: DataFrame) -> DataFrame:
            hashed_df = input_df.withColumn("_key_hash", self._key_hash)
            return (
                hashed_df.join(hot_keys_df, "_key_hash", "left")
                .drop("_key_hash")
                .fillna({"_salts": 1})
            )

        salted_df = with_salt_count(df).withColumn(
            "_salt", spark_partition_id() % col("_salts")
        )
        replicated_df = with_salt_count(self.table).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        joined_df = salted_df.drop("_salts").join(
            replicated_df.drop("_salts").hint("merge"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the salt count for each of the most frequent keys, with at most as many rows as shuffle partitions."""
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        counts_df = (
            df.select(self._key_hash.alias("key_hash")).rollup("key_hash").count()
        )
        top_key_counts = dict(
            counts_df.orderBy(desc("count"), "key_hash")
            .limit(num_partitions + 1)
            .collect()
        )
        total_rows = top_key_counts.pop(None, 0)
        salt_counts = [
            math.ceil(num_partitions * count / total_rows)
            for count in top_key_counts.values()
        ]
        pairs = arrays_zip(
            constant_array(list(top_key_counts), "bigint"),
            constant_array(salt_counts, "int"),
        )
        return (
            spark.range(0, 1, numPartitions=1)
            .select(inline(pairs))
            .toDF("_key_hash", "_salts")
        )
