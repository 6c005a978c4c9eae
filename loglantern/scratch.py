"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Parsing text is the dearest step of most jobs. A job that needs parsed rows twice writes the few columns
it wants to Parquet and reads them back. Unlike a cache, such a table survives the loss of executors.
"""

from __future__ import annotations

import atexit
import contextlib
import threading
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from loglantern.sources.filesystem import TemporaryFolder

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, TemporaryFolder] = {}
_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. If unset, local mode falls back to the warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONFIG_KEY} to a folder that every executor can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch directory under the shared root."""
    root = get_shared_root(spark)
    with _lock:
        if root not in _run_folders:
            _run_folders[root] = TemporaryFolder(spark, root)
        return f"{_run_folders[root].path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back, truncating its lineage."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def release_scratch() -> None:
    """Delete the scratch directories created by this process. DataFrames that read from them become unusable.

    Runs automatically at exit; long-lived sessions should call it between jobs.
    """
    with _lock:
        while _run_folders:
            _, folder = _run_folders.popitem()
            folder.remove()


@atexit.register
def _release_scratch_if_jvm_alive() -> None:
    with contextlib.suppress(Py4JError, ConnectionError):
        release_scratch()
