"""Test the built-in queries against reference implementations on the sample tables, and on empty tables."""

import html
import re
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglantern.llm import queries
from loglantern.llm.batches import arrow_schema
from loglantern.llm.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.llm.plain import brute_force_jaccard_components, sha256, split_words
from tests.llm.test_pii import REFERENCE_PII_RULES, plain_spans

QUERIES = [
    queries.main_texts,
    queries.source_mix,
    queries.top_inner_products,
    queries.trigram_components,
    queries.personal_data,
    queries.quality_scores,
    queries.token_round_trip,
    queries.embedding_duplicates,
    queries.archive_round_trip,
]


def sql(data_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(query).fetchall()


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet corpus tables. Unspecified tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(small_dir) -> list[tuple[int, str]]:
    return sql(small_dir, "SELECT doc_id, text FROM documents")


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
    ],
    ids=["search", "archive"],
)
def test_query_matches_reference_sql(spark, small_dir, query, definition):
    assert_rows(query(spark, small_dir), sql(small_dir, definition))


def test_main_texts_extracts_article_content(spark, medium_dir):
    def build_expected_row(page_id, url, markup):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    pages = sql(medium_dir, "FROM pages")
    assert_rows(
        queries.main_texts(spark, medium_dir).drop("by_consensus"),
        [build_expected_row(*page) for page in pages],
    )


def test_source_mix_meets_targets_within_tolerance(spark, small_dir, texts):
    mix = queries.source_mix(spark, small_dir).toPandas()
    assert dict(zip(mix["doc_id"], mix["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    assert (mix["taken"] <= 3 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"target": "first", "source_size": "first", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["size"] / 2 + 1
    ).all()
    target_per_weight = (sources["target"] / ([5, 2, 1] * 7)[:20])[
        sources["target"] < 3 * sources["source_size"]
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


def test_trigram_components_match_brute_force(spark, small_dir, texts):
    assert_rows(
        queries.trigram_components(spark, small_dir),
        brute_force_jaccard_components(texts, 3, "0.9"),
    )


def test_personal_data_includes_reference_spans(spark, small_dir, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_dir).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, text in texts:
        base_spans, row = ",".join(plain_spans(text)), rows_by_id[doc_id]
        assert row[1:6] == (
            *map(base_spans.count, REFERENCE_PII_RULES),
            sha256(base_spans),
        )
        assert re.fullmatch(rf"{base_spans}(,(number|term):\d+:\d+)*", row.spans)


def test_base_digest_excludes_additional_spans(spark, tmp_path):
    # A synthetic email address, followed by synthetic phone and card numbers with an ambiguous boundary.
    text = "a@b.example +1 (555) 010-0199 4111111111111111"
    result_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=[(1, text), (2, None)])
    )
    expected = [
        (1, sha256("email:0:11"), "email:0:11,number:12:29,number:30:46"),
        (2, sha256(""), ""),
    ]
    assert_rows(result_df.select("doc_id", "base_sha256", "spans"), expected)


def test_revisits_of_recrawled_page_resolve_to_correct_payload(spark, tmp_path):
    old_html, new_html = "old " * 30, "newer " * 30
    data_dir = write_corpus(
        tmp_path,
        pages=[
            (1, None, old_html),
            (1, None, new_html),
            (2, None, old_html),
            (3, None, new_html),
        ],
    )
    assert_rows(
        queries.archive_round_trip(spark, data_dir),
        sql(data_dir, queries.ARCHIVE_ROUND_TRIP_SQL),
    )


def test_quality_scores_meet_per_class_recall_on_holdout(spark, medium_dir):
    rows = queries.quality_scores(spark, medium_dir).collect()
    labels = dict(sql(medium_dir, "SELECT doc_id, quality FROM labels"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_token_digests_match_reference_tokenizer(
    spark, small_dir, texts, library_encoding
):
    def build_expected_row(doc_id, text):
        token_ids = library_encoding.encode_ordinary(text)
        offsets = [
            0,
            *accumulate(map(len, library_encoding.decode_tokens_bytes(token_ids))),
        ][:-1]
        return (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
            sha256(",".join(map(str, offsets))),
        )

    assert_rows(
        queries.token_round_trip(spark, small_dir),
        [build_expected_row(*doc) for doc in texts],
    )
