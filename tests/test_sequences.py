import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from loglantern.operators.indexing import index_by_frequency, index_alphabetically
from loglantern.operators.lookup import Lookup
from loglantern.operators.sampling import TRAIN, assign_folds, train_test_split
from loglantern.operators.sequences import number_rows, with_history, with_range_blocks
from loglantern.plans import features
from loglantern.scratch import materialize
from loglantern.session import create_small_df
from tests.builders import collect_column, make_contents_df
from tests.comparison import assert_rows, collect_sorted_rows

sequences = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(0, 90)),
    st.none() | st.integers(0, 9),
    min_size=25,
    max_size=70,
)


def reference_history(sequence, depth):
    for (key, time), value in sequence.items():
        history = [
            prev_value
            for position, prev_value in sorted(sequence.items())
            if (key, 0) <= position < (key, time)
        ]
        yield key, time, value, (history[::-1] + [None] * depth)[:depth]


def make_sequence_df(spark, sequence):
    return create_small_df(
        spark,
        [(*key, value) for key, value in sequence.items()],
        "key string, time int, value int",
    )


@pytest.mark.parametrize("span", [1, 4, 15, 1000])
@given(sequences, st.integers(1, 7))
def test_history_matches_reference_for_any_block_size(spark, span, sequence, depth):
    block = floor(col("time") / span)
    result_df = with_history(
        make_sequence_df(spark, sequence),
        "value",
        depth,
        order_by=["time"],
        by=["key"],
        block=block,
    )
    assert_rows(result_df, reference_history(sequence, depth))


def test_range_blocks_split_a_hot_key(spark, many_partitions):
    sequence = {("hot" if time % 10 else "rare", time): time for time in range(400)}
    blocked_df = with_range_blocks(make_sequence_df(spark, sequence), ["key", "time"])
    assert blocked_df.groupBy("block").count().agg(F.max("count")).first()[0] < 100
    result_df = with_history(
        blocked_df, "value", 3, order_by=["time"], by=["key"], block=col("block")
    )
    assert_rows(result_df.drop("block"), reference_history(sequence, 3))


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = number_rows(
        spark.range(0, 1500, 3, numPartitions=5), [desc("id")], "number"
    )
    assert_rows(
        numbered_df,
        [(value, number) for number, value in enumerate(range(1497, -1, -3))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = spark.range(0, 600, numPartitions=6).withColumn(
        "key",
        when(col("id") % 3 > 0, "hot").when(
            col("id") % 50 > 0, (col("id") % 40).cast("string")
        ),
    )
    lookup_df = create_small_df(
        spark, [("hot", -1), *((str(n), n) for n in range(30))], "key string, value int"
    )
    assert_rows(
        Lookup(lookup_df, ("key",), broadcast_bytes=0).attach(skewed_df, how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 3200, numPartitions=16).withColumn("key", skewed_key)
    lookup_df = materialize(
        spark.range(3200).select(col("id").alias("key"), col("id").alias("value")),
        "table",
    )
    joined_df = Lookup(lookup_df, ("key",), broadcast_bytes=0).attach(skewed_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 3200 / 3


@pytest.mark.parametrize(
    "value",
    ["repeat('x', n)", "binary(repeat('x', n))", "sequence(1, n)", "struct(space(n))"],
)
def test_lookup_with_large_values_of_any_type_is_not_broadcast(spark, capsys, value):
    def get_join_plan(length: int) -> str:
        lookup_df = (
            spark.range(3)
            .selectExpr("id", f"{length} AS n")
            .selectExpr("id", f"IF(id > 0, {value}, NULL) AS v")
        )
        Lookup(lookup_df, ("id",), broadcast_bytes=2000).attach(
            spark.range(5)
        ).explain()
        return capsys.readouterr().out

    assert "SortMergeJoin" not in get_join_plan(1)
    assert "SortMergeJoin" in get_join_plan(2000)


def test_lookup_rejects_joins_where_salting_would_duplicate_rows(spark):
    with pytest.raises(ValueError, match="full"):
        Lookup(spark.range(1), ("id",)).attach(spark.range(1), "full")


@pytest.mark.parametrize("short_index", [3, 4], ids=["sorted by Spark", "short"])
def test_frequency_index_breaks_ties_by_code_point(spark, monkeypatch, short_index):
    monkeypatch.setattr("loglantern.operators.indexing.SHORT_INDEX", short_index)
    indexed_df = index_by_frequency(
        make_contents_df(spark, ["b", "z", "z", "B", None, "é"]), "content"
    )
    assert collect_column(indexed_df, "content_index") == [2, 0, 0, 1, None, 3]


def test_strict_index_raises_on_unseen_value(spark):
    reference_df = make_contents_df(spark, ["b", "a", "b"])
    new_df = make_contents_df(spark, ["b", "c"])
    assert collect_column(
        index_alphabetically(new_df, "content", reference_df), "content_index"
    ) == [1, None]
    assert collect_column(
        index_alphabetically(reference_df, "content", strict=True), "content_index"
    ) == [1, 0, 1]
    with pytest.raises(PySparkException, match="Unseen content: c"):
        index_alphabetically(new_df, "content", reference_df, strict=True).collect()


def test_split_depends_only_on_key_and_seed(spark):
    df = spark.range(3000).toDF("line_id")
    split_rows = collect_sorted_rows(train_test_split(df, seed=1))
    assert split_rows == collect_sorted_rows(
        train_test_split(df.orderBy(desc("line_id")).repartition(7), seed=1)
    )
    assert split_rows != collect_sorted_rows(train_test_split(df, seed=2))
    assert all(
        900 < row["count"] < 1100
        for row in assign_folds(df, seed=1).groupBy("fold").count().collect()
    )


def test_split_ratio_holds_within_each_level_and_dataset_half(spark, medium_dir):
    rows = sorted(features.train_test_split(spark, medium_dir).collect())
    midpoint = len(rows) // 2
    rows_by_level = [[row for row in rows if row.level == level] for level in "DEIVW"]
    for group in [rows, rows[:midpoint], rows[midpoint:], *rows_by_level]:
        train_fraction = sum(row.split == TRAIN for row in group) / len(group)
        assert abs(train_fraction - 0.8) <= 2 / len(group) ** 0.5
