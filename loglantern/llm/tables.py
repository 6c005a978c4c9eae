"""Corpus input tables (one Parquet file or directory each) and the tokenizer vocabulary location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, selecting and casting its ``SCHEMAS`` columns. ``array<double>`` is preserved."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    types = {field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])}
    types |= {
        column: dtype
        for column, dtype in raw_df.dtypes
        if column in types and dtype == "array<double>"
    }
    return raw_df.select(
        *(raw_df[column].cast(dtype) for column, dtype in types.items())
    )


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the multilingual BPE rank file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
