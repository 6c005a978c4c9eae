"""Schemas and readers for a fleet's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglantern.operators.lookup import Lookup

SCHEMAS = {
    "log_lines": "line_id bigint, file_id bigint, line_no bigint, device_id bigint, raw_line string",
    "log_files": "file_id bigint, file_path string, uploaded_at timestamp",
    "live_lines": "message_id bigint, device_id bigint, received_at timestamp, raw_line string",
    "unlabeled_logs": "record_id bigint, component string, content string",
    "csv_lines": "row_id bigint, sheet_id bigint, line_no bigint, raw_line string",
    "holdout_results": (
        "result_id bigint, run_id bigint, actual int, predicted int, confidence double, scored_at timestamp"
    ),
    "model_runs": "run_id bigint, task string, algorithm string, penalty double",
    "stop_words": "list_name string, word string",
}

# Stop word lists up to this size are inlined in every task. Longer ones use a lookup table, with identical results.
MAX_INLINE_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``SCHEMAS`` tables from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stop_words(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "english",
    inline_words: int = MAX_INLINE_STOP_WORDS,
) -> list[str] | Lookup:
    """Read a ``stop_words`` list as sorted, distinct words, or as a ``Lookup`` if it exceeds ``inline_words`` rows."""
    words_df = (
        read_table(spark, data_dir, "stop_words")
        .filter(col("list_name") == list_name)
        .select("word")
    )
    rows = words_df.limit(inline_words + 1).collect()
    return (
        Lookup(words_df, ("word",))
        if len(rows) > inline_words
        else sorted({row.word for row in rows})
    )
