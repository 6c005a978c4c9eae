"""Read and write log files as plain UTF-8 text.

A logical *file* is either a regular file or a folder of numbered parts, ``text_part=<n>/<any name>``. The parts of a
large file can be written in parallel, and are read back in order under the folder's path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize
from loglantern.session import read_with_defaults
from loglantern.sources.filesystem import Folder

Paths = str | os.PathLike | Sequence[str | os.PathLike]

LINES_PER_PART = 1_000_000

# Files are sharded across this many parent folders, so file listing takes one task per shard instead of per file.
_NUM_SHARDS = 64

# Spark's default file open cost of 4 MB limits a task to 32 log files, however small they are.
_SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "32k"}

_PART_COL = "text_part"
_PARTITION_COLS = ("shard", "file", _PART_COL)
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\ufeff"


def to_path_list(paths: Paths) -> list[str]:
    """Normalize paths to a deduplicated list. Empty input raises rather than producing an empty table."""
    path_list = [paths] if isinstance(paths, (str, os.PathLike)) else list(paths)
    if not path_list:
        raise ValueError("At least one input path is needed")
    return list(dict.fromkeys(map(str, path_list)))


def _scan_lines(spark: SparkSession, paths: Paths, line_sep: str | None) -> DataFrame:
    """Read each line with its ``file_path`` and the ``part`` and ``split_start`` of its input split."""
    source_path = col("_metadata.file_path")
    marker = f"/{_PART_COL}="
    part = substring_index(substring_index(source_path, marker, -1), "/", 1).try_cast(
        "bigint"
    )
    columns = (
        substring_index(source_path, marker, 1).alias("file_path"),
        coalesce(when(source_path.contains(marker), part), lit(0)).alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )

    def read_lines(session: SparkSession) -> DataFrame:
        return session.read.text(
            to_path_list(paths), lineSep=line_sep, recursiveFileLookup=True
        ).select(*columns)

    return read_with_defaults(spark, _SCAN_DEFAULTS, read_lines)


def scan_log_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or globs as one table of ``file_path`` and ``raw_line``, for jobs that need no IDs."""
    return _scan_lines(spark, paths, None).select("file_path", "raw_line")


def read_log_text(
    spark: SparkSession, paths: Paths, line_sep: str | None = None
) -> DataFrame:
    """Read files, folders or globs as ``file_path``, ``file_id``, ``line_id``, ``line_no`` and ``raw_line``.

    ``line_no`` starts at 1 in each file. ``file_id`` is a 64-bit hash of the full path, and ``line_id`` of the path
    and ``line_no``; none of them depends on how Spark splits the files. Each task numbers the lines of its splits,
    so the per-file sort covers only one row per split. The files are eagerly materialized to a scratch table, so
    later appends do not change the result. ``line_sep`` is the line separator, by default LF, CR or CRLF.
    """
    # Join lines to their split on two numeric keys, because a path is often longer than the line itself.
    split_cols = ("file_path", "part", "split_start")
    join_keys = ("task", "split_id")
    lines = _scan_lines(spark, paths, line_sep).withColumns(
        {"task": spark_partition_id(), "split_id": xxhash64(*split_cols)}
    )
    lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id()), "text"
    )
    splits = lines.groupBy(*join_keys, *split_cols).agg(
        F.max("serial").alias("last_serial"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("part", "split_start")
    )
    offsets = splits.select(
        *join_keys, "file_path", (last_line_no - col("last_serial")).alias("shift")
    )
    joined_df = Lookup(materialize(offsets, "splits"), join_keys).attach(
        lines.drop(*split_cols), "inner"
    )
    numbered_df = joined_df.withColumn("line_no", col("serial") + col("shift"))
    return with_file_and_line_ids(numbered_df, "file_path").select(
        "file_path", "file_id", "line_id", "line_no", "raw_line"
    )


def with_file_and_line_ids(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``file_id``, a hash of the file's ``key_cols``, and ``line_id``, a hash of those and ``line_no``."""
    return lines.withColumns(
        {"file_id": xxhash64(*key_cols), "line_id": xxhash64(*key_cols, "line_no")}
    )


def write_text_files(
    lines: DataFrame,
    path: str,
    key_col: str,
    header: str | None = None,
    line_sep: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write ``raw_line`` as one file per integer ``key_col`` value, ordered by ``line_no``, then any ``line_id``.

    Regardless of size, each file is a folder ``shard=<n>/file=<key>`` with one part per ``lines_per_part`` line
    numbers. ``header``, if given, is its first line. Null lines are written as empty lines. Embedded line separators
    (``line_sep`` if given, otherwise CR and LF) are replaced with spaces. ``path`` must not exist yet and must be
    accessible from every executor.
    """
    text = regexp_replace(
        "raw_line", r"[\r\n]" if line_sep is None else rf"\Q{line_sep}\E", " "
    )
    df = lines.select(
        col(key_col).alias("file"),
        call_function("div", "line_no", lit(lines_per_part)).alias(_PART_COL),
        struct(
            *[name for name in ("line_no", "line_id") if name in lines.columns]
        ).alias("place"),
        coalesce(text, lit("")).alias("text"),
    )
    if header is not None:
        headers = (
            df.groupBy("file")
            .agg(F.min(_PART_COL).alias(_PART_COL))
            .withColumn("text", lit(header))
        )
        df = df.unionByName(headers, allowMissingColumns=True)
    df = df.repartition(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "file",
        _PART_COL,
    )
    df = df.withColumn("shard", pmod(xxhash64("file"), lit(_NUM_SHARDS)))
    if mounted_path := Folder(lines.sparkSession, path).mounted_path:
        _write_to_disk(
            _sort_and_mark_parts(df, "file", _PART_COL), mounted_path, line_sep or "\n"
        )
    else:
        _sort_and_mark_parts(df, *_PARTITION_COLS).drop("is_first").write.partitionBy(
            *_PARTITION_COLS
        ).text(path, lineSep=line_sep)


def _sort_and_mark_parts(df: DataFrame, *part_cols: str) -> DataFrame:
    """Sort within partitions by ``part_cols`` and ``place``, and flag each part's first row with ``is_first``."""
    is_first = row_number().over(Window.partitionBy(*part_cols).orderBy("place")) == 1
    # Readers strip a leading byte order mark from each part, so double it when it belongs to the first line.
    extra_bom = when(
        col("is_first") & col("text").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    flagged_df = df.withColumn("is_first", is_first).withColumn(
        "text", concat_ws("", extra_bom, "text")
    )
    return flagged_df.sortWithinPartitions(*part_cols, "place").drop("place")


def _iter_part_buffers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the folder and concatenated ``text`` of each part in each batch. A non-null ``opens`` starts a part."""
    folder = None
    for batch in batches:
        part_folders = batch["opens"]
        offsets = sorted(
            {0, *pc.indices_nonzero(part_folders.is_valid()).to_pylist(), len(batch)}
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.binary())), b""
        )
        for start, chunk in zip(offsets, chunks):
            folder = part_folders[start].as_py() or folder
            yield folder, chunk.as_buffer()


def _write_to_disk(df: DataFrame, path: str, line_sep: str) -> None:
    """Write parts directly from each task to a shared disk, in the same layout as Spark's built-in writer.

    On such a disk the built-in writer adds a checksum file to every part, may spawn a process per file and folder,
    and moves the files one by one on the driver. Here each part is renamed into place once complete, so task retries
    are idempotent, and the staging folder is renamed once all tasks have finished.
    """
    if os.path.lexists(path):
        raise FileExistsError(f"{path} already exists")
    staging_dir = os.path.join(os.path.dirname(path), f"_draft-{uuid.uuid4().hex}")

    def write_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f"_attempt-{uuid.uuid4().hex}"
        for folder, chunks in groupby(_iter_part_buffers(batches), itemgetter(0)):
            os.makedirs(part_dir := f"{staging_dir}/{folder}", exist_ok=True)
            with open(f"{part_dir}/{temp_name}", "wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            os.replace(file.name, f"{part_dir}/part-00000.txt")
        yield from ()

    segments = (
        concat(lit(f"{name}="), nvl(col(name).cast("string"), lit(_NULL_FOLDER)))
        for name in _PARTITION_COLS
    )
    part_folder = when(col("is_first"), concat_ws("/", *segments))
    text = concat("text", lit(line_sep)).cast("binary")
    os.makedirs(staging_dir)
    df.select(part_folder.alias("opens"), text.alias("text")).mapInArrow(
        write_parts, "unused int"
    ).collect()
    os.rename(staging_dir, path)


def extract_key_from_path(file_path: Column) -> Column:
    """Extract the key from the path of a file written by :func:`write_text_files`."""
    return substring_index(file_path, "/file=", -1).cast("bigint")
