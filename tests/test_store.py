from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loglantern import scratch
from loglantern.plans.loading import DAILY_RECORDS_SQL, record_store_compaction
from loglantern.session import create_small_df
from loglantern.sources.store import TableStore
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import stop_before_commit


def make_amounts_df(spark, *rows):
    return create_small_df(spark, rows, "day string, amount bigint")


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.upsert(
            "totals",
            make_amounts_df(spark, ("mon", 1), ("mon", 2), ("tue", 5)),
            add_up,
            col("day"),
        )
    snapshot_df = store.read("totals")
    monday_folders = store.live_folders("totals", ["mon"])
    with store.commit() as commit:
        commit.upsert(
            "totals", make_amounts_df(spark, ("tue", 1), ("wed", 9)), add_up, col("day")
        )

    assert store.live_folders("totals", ["mon"]) == monday_folders
    assert_rows(
        TableStore(spark, tmp_path).read("totals"), [("mon", 3), ("tue", 6), ("wed", 9)]
    )
    assert_rows(snapshot_df, [("mon", 3), ("tue", 5)])


def test_repeated_appends_respect_max_folders(spark, tmp_path):
    store = TableStore(spark, tmp_path, max_folders=3)
    for batch in range(8):
        with store.commit() as commit:
            commit.append(
                "sales", make_amounts_df(spark, ("mon 9:30", batch)), col("day")
            )
        assert len(store.live_folders("sales")) <= 3
    assert_rows(
        TableStore(spark, tmp_path).read("sales"),
        [("mon 9:30", batch) for batch in range(8)],
    )


def test_partition_file_count_is_independent_of_task_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.append("numbers", spark.range(0, 320, numPartitions=32), col("id") % 3)
    assert list(map(len, store.file_sizes("numbers").values())) == [1, 1, 1]


def test_upsert_keeps_latest_rows_without_rewriting_other_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path, max_folders=2)

    def upsert(*rows):
        with store.commit() as commit:
            commit.upsert_latest(
                "peaks", make_amounts_df(spark, *rows), ["day"], ["amount"]
            )
        return store.live_folders("peaks")

    (first_folder,) = upsert(("mon", 5), ("tue", 1))
    assert first_folder in upsert(("tue", 7))
    assert_rows(store.read("peaks"), [("mon", 5), ("tue", 7)])
    assert_rows(spark.read.parquet(*upsert(("mon", 2))), [("mon", 5), ("tue", 7)])


def test_compaction_preserves_rows_and_skips_compact_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)

    def append_batch(day, start_amount):
        with store.commit() as commit:
            commit.append(
                "sales",
                make_amounts_df(spark, *((day, start_amount + n) for n in range(500))),
                col("day"),
            )

    for batch, day in enumerate(["mon", "mon", "mon", "mon", "tue"]):
        append_batch(day, 500 * batch)
    rows = collect_sorted_rows(store.read("sales"))
    tuesday_folders = store.live_folders("sales", ["tue"])
    with stop_before_commit():
        store.compact("sales")
    store.compact("sales", file_bytes=sum(store.file_sizes("sales")["mon"]) // 2 + 1)
    assert len(store.file_sizes("sales")["mon"]) == 2
    assert store.live_folders("sales", ["tue"]) == tuesday_folders
    append_batch("mon", -500)
    assert_rows(
        TableStore(spark, tmp_path).read("sales"),
        [*rows, *(("mon", n) for n in range(-500, 0))],
    )


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_compacted_record_table_has_one_file_per_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_df = record_store_compaction(spark, data_dir)
    assert_matches_sql(
        daily_df.drop("files_before", "files_after"), DAILY_RECORDS_SQL, data_dir
    )
    file_counts = collect_sorted_rows(daily_df.select("files_before", "files_after"))
    assert all(before >= after == 1 for before, after in file_counts)
    assert not file_counts or max(file_counts) > (1, 1)


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.append("first", make_amounts_df(spark, ("mon", 1)))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.append("first", make_amounts_df(spark, ("tue", 2)))
        commit.replace("second", make_amounts_df(spark, ("tue", 2)))
        commit.set_mark("progress", 1)
        raise InterruptedError

    for reader in (store, TableStore(spark, tmp_path)):
        assert_rows(reader.read("first"), [("mon", 1)])
        assert "second" not in reader
        assert reader.mark("progress") is None


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.set_mark("writer", 1)
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.set_mark("writer", 2)
    assert TableStore(spark, tmp_path).mark("writer") == 1


def test_empty_table_keeps_schema_and_unknown_table_raises(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.append("nothing", make_amounts_df(spark), col("day"))
    assert store.read("nothing").dtypes == [("day", "string"), ("amount", "bigint")]
    with pytest.raises(KeyError, match="missing"):
        store.read("missing")


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_CONFIG_KEY))
    other_job_dir = checkpoint_dir / "another-job"
    other_job_dir.mkdir()
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(checkpoint_dir) in path for path in files)
    scratch.release_scratch()
    assert other_job_dir.exists()
    assert not list(checkpoint_dir.glob("loglantern-*"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/warehouse"}, sparkContext=context
    )
    assert scratch.get_shared_root(session) == "file:/data/warehouse/scratch"
