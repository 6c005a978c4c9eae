"""Convert raw documents to token ids for training: filter, deduplicate, sanitise, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the columns of ``documents``. ``sf_dir`` is the directory of the corpus tables. Stages accept nulls,
empty and very long texts, duplicate rows and empty input, as documented by their operators in ``loglantern.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, size, when

from loglantern.llm.bpe import encode_texts
from loglantern.llm.jaccard_join import drop_near_duplicates
from loglantern.llm.mixing import mix_sources, round_robin_weights
from loglantern.llm.pii import sanitize
from loglantern.llm.quality import score_quality
from loglantern.llm.queries import SOURCE_WEIGHTS, train_quality_model
from loglantern.llm.tables import ranks_path, read_table
from loglantern.llm.words import word_count
from loglantern.scratch import materialize
from loglantern.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the quality labels and drop documents scoring below 0.5. Keep all if there are no labels."""
    scored = score_quality(docs, train_quality_model(spark, docs, sf_dir), keep=COLUMNS)
    return scored.filter(col("quality_score") >= 0.5).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it. Keep every row and recompute ``n_chars`` for modified texts."""
    sanitized = col("sanitized_text")
    n_chars = when(size("pii_spans") > 0, length(sanitized)).otherwise(col("n_chars"))
    return (
        sanitize(docs.select(COLUMNS))
        .withColumns({"text": sanitized, "n_chars": n_chars})
        .select(COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to split the total word count across sources by weight. Each document appears zero to three times."""
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return mix_sources(
        docs.select(COLUMNS), array("source"), word_count(col("text")), weights
    ).repeated()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and ``token_starts``.

    ``token_starts`` holds UTF-8 byte offsets into this stage's input text, that is, the sanitised text.
    """
    passthrough_cols = ["doc_id", "lang", "source"]
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encode_texts(docs, ranks_path(), keep=passthrough_cols).select(
        *passthrough_cols, "token_ids", n_tokens, "token_starts"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
