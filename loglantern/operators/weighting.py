"""Term frequencies and TF-IDF weights, with each record as one document."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    log,
    min_by,
    sort_array,
    struct,
    when,
)

from loglantern.functions.arrays import densify
from loglantern.functions.vectors import vector_entries
from loglantern.operators.lookup import Lookup
from loglantern.operators.sequences import top_n_per_group
from loglantern.operators.text import count_terms, explode_term_counts
from loglantern.scratch import materialize

NUM_HASH_BUCKETS = 1000


def _unpivot_columns(
    df: DataFrame, columns: Mapping[str, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` (kind to column name) into rows of ``keep_cols``, ``kind`` and the value as ``stacked``."""
    structs = [
        struct(lit(kind).alias("kind"), F.col(col).alias("stacked"))
        for kind, col in columns.items()
    ]
    return df.select(*keep_cols, inline(array(*structs)))


def _compute_idf(num_documents: int, document_frequency: Column) -> Column:
    return log((num_documents + 1) / (document_frequency + 1))


def hashing_tf(
    df: DataFrame, col: str, output_col: str, num_features: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Add a sparse vector that counts the terms of ``col`` in MurmurHash3 buckets."""
    return HashingTF(
        inputCol=col, outputCol=output_col, numFeatures=num_features
    ).transform(df)


def hashing_tf_dense(
    df: DataFrame,
    col: str,
    group_cols: Sequence[str],
    num_features: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Return each group's ``term_total`` for ``col`` and its hashed ``term_counts`` as a fixed-length array.

    Group by a row id for one array per row. Buckets match :func:`hashing_tf`. Counts are pre-aggregated
    per bucket, so even the largest group collects at most ``num_features`` values.
    """
    hashed = hashing_tf(df, col, "_counts", num_features)
    entries = hashed.select(*group_cols, inline_outer(vector_entries(F.col("_counts"))))
    bucket_counts = entries.groupBy(*group_cols, "position").agg(
        F.sum("value").alias("value")
    )
    entry = when(F.col("position").isNotNull(), struct("position", "value"))
    return bucket_counts.groupBy(*group_cols).agg(
        coalesce(F.sum("value"), lit(0)).cast("bigint").alias("term_total"),
        densify(sort_array(collect_list(entry)), num_features).alias("term_counts"),
    )


def compute_document_frequencies(
    df: DataFrame, cols: Sequence[str], group_col: Column | str
) -> list[Row]:
    """Collect each group's ``line_count`` and the document frequencies of each vector column in one pass."""
    nonzero_counts = [Summarizer.numNonZeros(F.col(col)).alias(col) for col in cols]
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias("line_count"), *nonzero_counts)
        .collect()
    )


def compute_idf_weights(
    frequencies: Sequence[Row], col: str, num_features: int, smooth: bool = False
) -> list[float]:
    """Return ``ln((N + 1) / (df + 1))`` per feature. ``smooth`` adds 1, so a term in every row has nonzero weight."""
    num_documents = sum(row.line_count for row in frequencies)
    document_frequencies = sum(
        (row[col].toArray() for row in frequencies), np.zeros(num_features)
    )
    return [
        smooth + math.log((num_documents + 1) / (count + 1))
        for count in document_frequencies.tolist()
    ]


def fit_idf(
    df: DataFrame,
    cols: Sequence[str],
    num_features: int = NUM_HASH_BUCKETS,
    smooth: bool = False,
) -> list[list[float]]:
    """Run :func:`compute_idf_weights` per count vector column. Unlike Spark ML's ``IDF``, this accepts empty input."""
    frequencies = compute_document_frequencies(df, cols, lit("all"))
    return [compute_idf_weights(frequencies, col, num_features, smooth) for col in cols]


def apply_weights(
    df: DataFrame, col: str, output_col: str, weights: Sequence[float]
) -> DataFrame:
    """Add the element-wise product of the vectors in ``col`` and ``weights`` as ``output_col``."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=col, outputCol=output_col
    ).transform(df)


def tf_idf(
    df: DataFrame,
    col: str,
    output_col: str,
    num_features: int = NUM_HASH_BUCKETS,
    smooth: bool = False,
) -> DataFrame:
    """Add TF-IDF vectors for the count vectors in ``col``. IDF is fitted on ``df``, so it is read twice."""
    return apply_weights(df, col, output_col, *fit_idf(df, [col], num_features, smooth))


def explode_buckets(
    df: DataFrame, vector_cols: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode vector columns, keyed by kind, into rows of ``keep_cols``, ``kind``, ``bucket`` and ``value``."""
    entries = inline(vector_entries(F.col("stacked"))).alias("bucket", "value")
    return _unpivot_columns(df, vector_cols, keep_cols).select(
        *keep_cols, "kind", entries
    )


def tf_idf_smooth(df: DataFrame, col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per document and distinct unhashed ``term`` in ``col``, with its smoothed TF-IDF ``weight``."""
    documents = materialize(df.select(*keep_cols, col), "documents")
    frequencies = (
        documents.select(explode(array_distinct(col)).alias("term"))
        .groupBy("term")
        .count()
    )
    idf_weights = frequencies.select(
        "term", (_compute_idf(documents.count(), F.col("count")) + 1).alias("rarity")
    )
    vocabulary = Lookup(materialize(idf_weights, "vocabulary"), ("term",))
    weighted = vocabulary.attach(
        explode_term_counts(documents, col, keep_cols), "inner"
    )
    return weighted.select(
        *keep_cols, "term", (F.col("repeats") * F.col("rarity")).alias("weight")
    )


def top_terms_by_level(records: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` terms per level by ``score``: occurrences at that level times corpus-wide IDF."""
    documents = materialize(records.select("level", col), "documents")
    # After aggregation, a term has one row per level, so each window partition is small.
    document_frequency = F.sum("line_count").over(Window.partitionBy("term"))
    scored = count_terms(documents, col, by=["level"]).withColumn(
        "score",
        F.col("occurrences") * _compute_idf(documents.count(), document_frequency),
    )
    return top_n_per_group(
        scored.drop("line_count"), ["level"], [desc("score"), "term"], n
    )


def profile_hash_buckets(
    df: DataFrame, term_cols: Mapping[str, str], num_features: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Profile hash collisions per bucket: distinct terms, total occurrences and the most frequent term.

    ``term_cols`` maps each kind of term to its array column. Each distinct term is hashed once.
    """
    occurrences = _unpivot_columns(df, term_cols).select(
        "kind", explode("stacked").alias("term")
    )
    counts = (
        occurrences.groupBy("kind", "term").count().withColumn("_alone", array("term"))
    )
    bucket = vector_entries(F.col("_hashed"))[0]["position"].alias("bucket")
    return (
        hashing_tf(counts, "_alone", "_hashed", num_features)
        .groupBy("kind", bucket)
        .agg(
            F.count("*").alias("distinct_terms"),
            F.sum("count").alias("occurrences"),
            min_by("term", struct(-F.col("count"), "term")).alias("top_term"),
            F.max("count").alias("top_term_occurrences"),
        )
    )


def count_unseen_terms(new_df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Per ``key`` in ``new_df``, count ``words`` absent from ``known_df`` and flag if the ``component`` is known."""
    term_cols = {"component": "_component", "word": "words"}

    def explode_terms(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        unpivoted = _unpivot_columns(
            df.withColumn("_component", array("component")), term_cols, keep_cols
        )
        return unpivoted.select(*keep_cols, "kind", explode("stacked").alias("term"))

    vocabulary = materialize(
        explode_terms(known_df, []).distinct().withColumn("seen", lit(True)),
        "vocabulary",
    )
    is_word = F.col("kind") == "word"
    is_known = F.col("seen").isNotNull()
    return (
        Lookup(vocabulary, ("kind", "term"))
        .attach(explode_terms(new_df, [key]))
        .groupBy(key)
        .agg(
            bool_or(~is_word & is_known).alias("component_seen"),
            count_if(is_word).cast("int").alias("word_count"),
            count_if(is_word & ~is_known).cast("int").alias("unseen_words"),
        )
    )
