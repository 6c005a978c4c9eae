"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, and a commit log entry then lists the folders that make up each partition of
each table. A job that fails before committing changes nothing, so it is safe to retry. Nothing is overwritten
or deleted; :meth:`TableStore.live_folders` tells a retention job what to keep. A store supports a single writer.
"""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loglantern.operators.lookup import Lookup
from loglantern.sources.filesystem import CommitLog, Folder

# A commit that leaves a partition with more than this many folders compacts the smaller ones.
MAX_FOLDERS = 16
TARGET_FILE_BYTES = 128 * 1024 * 1024

_UNPARTITIONED = "all"


def latest_rows(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest values in the ``order`` columns."""
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest_df = rows.groupBy(*key).agg(
        F.max(struct(*order, *value_cols)).alias("winner")
    )
    return latest_df.select(*key, "winner.*").select(*rows.columns)


def _deduplicate_if_keyed(rows: DataFrame, table_metadata: dict) -> DataFrame:
    return (
        latest_rows(rows, **table_metadata["latest"])
        if "latest" in table_metadata
        else rows
    )


class TableStore:
    """A snapshot of the tables under ``path``, taken when it is opened and advanced by its own commits."""

    def __init__(self, spark: SparkSession, path: str, max_folders: int = MAX_FOLDERS):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._max_folders = max_folders
        self._log = CommitLog(spark, self.path)

    @property
    def _state(self) -> dict:
        return self._log.latest or {"marks": {}, "tables": {}}

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def _table(self, table: str) -> dict:
        if table not in self:
            raise KeyError(f"No table {table!r} has been committed under {self.path}")
        return self._state["tables"][table]

    def mark(self, name: str) -> int | None:
        """Return a progress marker committed along with the tables, such as the last batch ID."""
        return self._state["marks"].get(name)

    def live_folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the Parquet folders that currently make up the table or the given partitions."""
        return [
            f"{self.path}/{folder}"
            for partition, folders in self._table(table)["partitions"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def file_sizes(self, table: str) -> dict[str, list[int]]:
        """Return the size in bytes of every live data file, grouped by partition."""
        return {
            partition: [
                size
                for folder in folders
                for size in Folder(self.spark, f"{self.path}/{folder}").file_sizes()
            ]
            for partition, folders in self._table(table)["partitions"].items()
        }

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not change the result."""
        metadata = self._table(table)
        folders = self.live_folders(table, partitions)
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *folders
        )
        return _deduplicate_if_keyed(df, metadata)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and commit them atomically if the block exits without an error."""
        pending = Commit(self, copy.deepcopy(self._state))
        yield pending
        pending.limit_folders(self._max_folders)
        self._log.add(pending.state)

    def compact(self, table: str, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have more files than their size requires into files of about ``file_bytes``."""
        if file_bytes < 1:
            raise ValueError(f"Files need a positive size, got {file_bytes}")
        fragmented_partitions = {
            partition: self._table(table)["partitions"][partition]
            for partition, sizes in self.file_sizes(table).items()
            if len(sizes) > math.ceil(sum(sizes) / file_bytes)
        }
        if fragmented_partitions:
            with self.commit() as commit:
                commit.merge_folders(table, fragmented_partitions, file_bytes)


class Commit:
    """Staged changes to a store, written but not yet visible to readers.

    A ``partition`` argument is a column expression, such as a date, whose string value names each row's folder.
    """

    def __init__(self, store: TableStore, state: dict):
        self.store = store
        self.state = state

    def mark(self, name: str) -> int | None:
        """Return a progress marker, including any update staged in this commit."""
        return self.state["marks"].get(name)

    def set_mark(self, name: str, value: int) -> None:
        """Set a progress marker to be committed atomically with the changes."""
        self.state["marks"][name] = value

    def read(self, table: str) -> DataFrame:
        """Read a table, including the changes staged in this commit."""
        df = self._read(
            table,
            [
                folder
                for folders in self._partitions(table).values()
                for folder in folders
            ],
        )
        return _deduplicate_if_keyed(df, self.state["tables"][table])

    def append(
        self, table: str, rows: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append rows to a table and return them, read back from the written files."""
        return self.route(rows, lit(table), {table: rows.columns}, partition)[table]

    def route(
        self,
        rows: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        partition: Column | None = None,
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by the ``table`` expression, in a single pass.

        ``columns`` maps each table to its columns. Returns each table's new rows, read back from the written files.
        """
        written_folders = self._write(_rebalance_by_partition(rows, table, partition))
        appended_dfs = {}
        for name, table_cols in columns.items():
            folders = written_folders.get(name, {})
            partitions = self._partitions(name, rows.select(*table_cols).schema)
            for value, folder in folders.items():
                partitions.setdefault(value, []).append(folder)
            appended_dfs[name] = self._read(name, folders.values())
        return appended_dfs

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows`` and return them, read back from the written files."""
        self.state["tables"].pop(table, None)
        return self.append(table, rows)

    def upsert(
        self,
        table: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition: Column,
    ) -> None:
        """Upsert ``changes`` into a table, rewriting only the affected partitions.

        ``merge_fn`` must return one row per key with the same columns. A key must not move between partitions.
        """
        changes = merge_fn(changes)
        folders = self._write(
            _rebalance_by_partition(changes, lit(table), partition)
        ).get(table, {})
        partitions = self._partitions(table, changes.schema)
        if overlap := folders.keys() & partitions.keys():
            df = self._read(
                table,
                [
                    folder
                    for value in overlap
                    for folder in (*partitions[value], folders[value])
                ],
            )
            folders.update(
                self._write(
                    _rebalance_by_partition(merge_fn(df), lit(table), partition)
                )[table]
            )
        partitions.update({value: [folder] for value, folder in folders.items()})

    def upsert_latest(
        self, table: str, changes: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert using merge-on-read, for batches whose keys are spread across the whole table.

        Only the batch's :func:`latest_rows` are written. Superseded rows are dropped on read and during compaction.
        """
        self.append(table, latest_rows(changes, key, order))
        self.state["tables"][table]["latest"] = {"key": list(key), "order": list(order)}

    def take_out(
        self, table: str, lookup: Lookup, partitions: Collection[str]
    ) -> DataFrame:
        """Delete and return the rows in the given partitions that match a key in ``lookup``.

        Only folders that contain a matching row are rewritten.
        """
        candidates = {
            value: paths
            for value, paths in self._partitions(table).items()
            if value in partitions
        }
        df = self._read(
            table, [folder for paths in candidates.values() for folder in paths]
        )
        if not candidates:
            return df
        matched_df = lookup.attach(
            df.select(*lookup.keys, col("_metadata.file_path").alias("_file")),
            "left_semi",
        )
        folder = regexp_extract("_file", r"([^/]+/[^/]+/[^/]+)/[^/]+$", 1)
        matched_paths = {
            unquote(name) for (name,) in matched_df.select(folder).distinct().collect()
        }
        to_rewrite = {
            value: [p for p in paths if p in matched_paths]
            for value, paths in candidates.items()
            if matched_paths.intersection(paths)
        }
        if to_rewrite:
            self._swap(
                table,
                to_rewrite,
                lookup.attach(self._read_placed(table, to_rewrite), "left_anti"),
            )
        return lookup.attach(self._read(table, matched_paths), "left_semi")

    def merge_folders(
        self,
        table: str,
        folders: Mapping[str, Sequence[str]],
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact each partition's given folders into one, with files of about ``file_bytes``, in a single job."""
        file_counts = [
            math.ceil(sum(map(self._bytes, paths)) / file_bytes)
            for paths in folders.values()
        ]
        *file_offsets, total_files = accumulate(file_counts, initial=0)
        df = _deduplicate_if_keyed(
            self._read_placed(table, folders), self.state["tables"][table]
        )
        partition_index = (
            array_position(lit(list(map(unquote, folders))), col("partition")) - 1
        ).cast("int")
        row_hash = xxhash64(
            *[f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
        )
        file_index = lit(file_offsets)[partition_index] + pmod(
            row_hash, lit(file_counts)[partition_index]
        )
        self._swap(
            table, folders, df.repartitionById(total_files, file_index.cast("int"))
        )

    def limit_folders(self, max_folders: int) -> None:
        """Compact the smaller half of the folders in each partition that has more than ``max_folders``.

        A larger folder is included only if it does not exceed their combined size, which limits write amplification.
        """
        for table in self.state["tables"]:
            to_compact = {}
            for value, folders in self._partitions(table).items():
                if len(folders) > max_folders:
                    sizes, names = zip(
                        *sorted((self._bytes(folder), folder) for folder in folders)
                    )
                    count = len(folders) - max_folders // 2
                    while count < len(folders) and sizes[count] <= sum(sizes[:count]):
                        count += 1
                    to_compact[value] = names[:count]
            if to_compact:
                self.merge_folders(table, to_compact)

    def _partitions(
        self, table: str, schema: StructType | None = None
    ) -> dict[str, list[str]]:
        if schema is not None:
            self.state["tables"].setdefault(
                table, {"schema": schema.jsonValue(), "partitions": {}}
            )
        return self.state["tables"][table]["partitions"]

    def _bytes(self, folder: str) -> int:
        return sum(Folder(self.store.spark, f"{self.store.path}/{folder}").file_sizes())

    def _read(self, table: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self.state["tables"][table]["schema"])
        return self.store.spark.read.schema(schema).parquet(
            *[f"{self.store.path}/{name}" for name in folders]
        )

    def _read_placed(
        self, table: str, folders: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        dfs = (
            self._read(table, paths).withColumn("partition", lit(unquote(name)))
            for name, paths in folders.items()
        )
        return reduce(DataFrame.unionByName, dfs).withColumn("table", lit(table))

    def _swap(
        self, table: str, old_folders: Mapping[str, Sequence[str]], df: DataFrame
    ) -> None:
        """Write ``df`` and replace each partition's ``old_folders`` with the result."""
        written = self._write(df).get(table, {})
        partitions = self._partitions(table)
        for value, folders in old_folders.items():
            if remaining := [
                p
                for p in (*partitions.pop(value), written.get(value))
                if p and p not in folders
            ]:
                partitions[value] = remaining

    def _write(self, df: DataFrame) -> dict[str, dict[str, str]]:
        """Write to a new folder and return the subfolder of each non-empty ``table`` and ``partition``."""
        root = f"data-{uuid.uuid4().hex}"
        df.write.partitionBy("table", "partition").parquet(f"{self.store.path}/{root}")
        return {
            name: self._subfolders(folder, "partition=")
            for name, folder in self._subfolders(root, "table=").items()
        }

    def _subfolders(self, parent: str, prefix: str) -> dict[str, str]:
        names = Folder(self.store.spark, f"{self.store.path}/{parent}").names()
        return {
            name.removeprefix(prefix): f"{parent}/{name}"
            for name in names
            if name.startswith(prefix)
        }


def partition_name(partition: Column) -> Column:
    """Convert a partition expression to the partition name used by the store."""
    return coalesce(partition.cast("string"), lit(_UNPARTITIONED))


def _rebalance_by_partition(
    rows: DataFrame, table: Column, partition: Column | None
) -> DataFrame:
    """Add the ``table`` and ``partition`` columns, and rebalance by them if a partition expression is given.

    Rebalancing makes a partition's file count depend on its size rather than on the number of upstream tasks.
    """
    if partition is None:
        return rows.withColumns({"table": table, "partition": lit(_UNPARTITIONED)})
    df = rows.withColumns({"table": table, "partition": partition_name(partition)})
    return df.hint("rebalance", "table", "partition")
