"""End-to-end tests for the corpus pipeline. The documents and the email address are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from loglantern.llm.tables import SCHEMAS, read_table
from loglantern.session import create_small_df
from tests.llm.plain import apply_random_edits, generate_text


def write_corpus(
    spark, data_dir, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    docs = [
        (doc_id, text, None, "rare" if doc_id >= 1000 else None, None)
        for doc_id, text in texts.items()
    ]
    rows_by_table = {
        "documents": docs + docs[-1:],
        "labels": [(doc_id, label, None) for doc_id, label in labels.items()],
    }
    for name in rows_by_table:
        create_small_df(spark, rows_by_table[name], SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_filters_deduplicates_redacts_and_keeps_clean_documents(
    spark, tmp_path, library_encoding
):
    rng = random.Random(1)
    labels = {doc_id: int(doc_id % 4 > 0) for doc_id in range(200)}
    texts = {doc_id: generate_text(rng, rng.randint(60, 400)) for doc_id in labels}
    texts |= {
        doc_id: texts[doc_id].replace(" ", "$$ ")
        for doc_id, is_high_quality in labels.items()
        if not is_high_quality
    }
    original, pii_doc_body, clean = (generate_text(rng, 200) for _ in range(3))
    texts |= {500: None, 501: "", 502: generate_text(rng, 20_000)}
    texts |= {
        1000: original,
        1001: original,
        1002: apply_random_edits(rng, original, 2),
        1003: clean.replace(" ", "$$ "),
    }
    texts |= {1004: f"Write to someone@mail.example now. {pii_doc_body}", 1005: clean}
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels)
    ).collect()

    rare_doc_counts = Counter(
        (row.doc_id, library_encoding.decode(row.token_ids))
        for row in result
        if row.source == "rare"
    )
    assert rare_doc_counts == {
        (1000, original): 3,
        (1004, f"Write to [EMAIL] now. {pii_doc_body}"): 3,
        (1005, clean): 3,
    }
    assert all(
        labels.get(row.doc_id, 1) and row.n_tokens == len(row.token_ids)
        for row in result
    )


def test_encode_returns_token_byte_offsets(spark, tmp_path, library_encoding):
    text = "Grüße to [EMAIL] 🙂"
    docs_df = create_small_df(
        spark, [(1, text, None, None, None)], SCHEMAS["documents"]
    )
    row = corpus_pipeline.encode(spark, docs_df, str(tmp_path)).first()
    token_bytes = [
        text.encode()[start:end]
        for start, end in zip(row.token_starts, [*row.token_starts[1:], None])
    ]
    assert token_bytes == library_encoding.decode_tokens_bytes(
        library_encoding.encode_ordinary(text)
    )


def test_stages_preserve_document_schema_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, {}, {})
    docs_df = read_table(spark, data_dir, "documents")
    name_collision_df = docs_df.selectExpr(
        "*", "1 AS quality_score", "1 AS pii_spans", "1 AS drawn_for", "1 AS token_ids"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, name_collision_df, data_dir)
        assert result_df.collect() == []
        assert name == "encoding" or result_df.dtypes == docs_df.dtypes
