"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, count, count_if, xxhash64

from loglantern.operators.key_filter import choose_bitmap_count, split_by_bloom_filter
from loglantern.operators.lookup import BROADCAST_CONFIG_KEY, Lookup
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_lookup_matches_plain_join(spark, configure, how):
    configure(BROADCAST_CONFIG_KEY, "0")
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "string(id) AS value")
    df = spark.range(3000).selectExpr(
        "id AS `row.id`", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    actual_df = Lookup(lookup_df, ("key",)).attach_to_few(df, how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_skewed_join_key_with_narrower_type_keeps_all_matches(spark):
    lookup_df = spark.range(10).selectExpr("id AS key")
    df = spark.range(0, 1000, numPartitions=4).selectExpr("int(7) AS key")
    assert (
        Lookup(lookup_df, ("key",), broadcast_bytes=0).attach(df, "inner").count()
        == 1000
    )


def test_prefiltered_lookup_returns_no_rows_for_empty_input(spark):
    lookup = Lookup(spark.range(10), ("id",), broadcast_bytes=0)
    assert_rows(lookup.attach_to_few(spark.range(0)), [])


@pytest.mark.parametrize(("max_bytes", "most_passing"), [(2**20, 0.01), (8192, 0.16)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_passing
):
    num_keys, num_absent_keys = 16_384, 50_000
    num_bitmaps = choose_bitmap_count(num_keys, max_bytes)
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(num_keys + num_absent_keys),
        spark.range(num_keys),
        xxhash64("id"),
        num_bitmaps,
    )
    num_candidates, true_positives = candidates_df.agg(
        count("*"), count_if(col("id") < num_keys)
    ).first()
    assert true_positives == num_keys
    assert num_candidates - num_keys <= most_passing * num_absent_keys
    assert num_candidates + rejected_df.count() == num_keys + num_absent_keys


def test_bloom_filter_fits_size_limit_or_is_disabled():
    assert choose_bitmap_count(2**21, max_bytes=2**20) * 4096 == 2**20
    assert choose_bitmap_count(2**21 + 1, max_bytes=2**20) == 0
