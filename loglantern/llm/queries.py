"""Queries that apply each operator to a full corpus table, as functions of ``(spark, data_dir)``.

Large outputs, such as token ids and payloads, are reported as counts and digests so that runs can be compared.
Where possible, a query is followed by a constant with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from loglantern.llm.bpe import encode_texts
from loglantern.llm.embedding_dedup import embedding_components
from loglantern.llm.html_extraction import extract_main_text
from loglantern.llm.jaccard_join import jaccard_components
from loglantern.llm.mixing import mix_sources, round_robin_weights
from loglantern.llm.pii import ENTITY_KINDS, TERM_KIND, sanitize
from loglantern.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from loglantern.llm.tables import ranks_path, read_table
from loglantern.llm.top_k import top_k_search
from loglantern.llm.warc import REVISIT_KEYS, read_records, write_archive
from loglantern.llm.words import word_count
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize, new_scratch_path

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the total word count across sources by ``SOURCE_WEIGHTS`` and report words ``taken`` per document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size")), "sizes"
    )
    mix = mix_sources(
        doc_sizes, array("source"), col("size"), round_robin_weights(SOURCE_WEIGHTS)
    )
    join_key = to_json(array("source"))
    num_copies = size("drawn_for")
    targets = Lookup(
        mix.sources.select(join_key.alias("key"), "source_size", "target"), ("key",)
    )
    return targets.attach(mix.documents.withColumn("key", join_key)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (num_copies * col("size")).alias("taken"),
        "source",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, after quantizing to ``floor(256 * x)``."""

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(256 * x.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings")
    quantized = materialize(
        vectors.select("vec_id", transform("embedding", quantize).alias("embedding")),
        "vectors",
    )
    return top_k_search(quantized.filter(col("vec_id") % 50 == 0), quantized, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def trigram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts, a digest of the ``ENTITY_KINDS`` spans, and all spans as ``kind:start:end``."""
    base_kinds = [kind.name for kind in ENTITY_KINDS]

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(
            format_spans(
                F.filter("pii_spans", lambda span: span["kind"].isin(base_kinds))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third of documents excluded from training."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Train a rule ensemble on the quality labels of ``docs``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return fit_quality_rules(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = col("quality_score")
    return score_quality(
        docs, train_quality_model(spark, docs, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids, decoded bytes and token offsets."""

    def hash_array(col_name: str) -> Column:
        return sha2(array_join(col(col_name).cast("array<string>"), ","), 256)

    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, ranks_path(), keep=["doc_id"], with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_array("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        hash_array("token_starts").alias("starts_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity of at least 0.93 and pick one representative per cluster."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within=["label"]
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each record's payload size and digest, resolving revisits."""
    path = new_scratch_path(spark, "archive")
    records = read_records(
        write_archive(read_table(spark, data_dir, "pages"), path), path
    ).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    records = materialize(records, "records-read")
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload_bytes"
    )
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    referenced_payloads = payloads.join(
        revisits.select(*REVISIT_KEYS).distinct(), list(REVISIT_KEYS)
    ).distinct()
    return responses.unionByName(
        Lookup(materialize(referenced_payloads, "revisited"), REVISIT_KEYS).attach(
            revisits
        )
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
