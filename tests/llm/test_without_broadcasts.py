"""Test that results are unchanged without broadcast joins, as a large corpus's lookup tables are too big for them."""

import pytest

from loglantern.llm import queries
from loglantern.llm.jaccard_join import drop_near_duplicates
from loglantern.llm.tables import read_table
from loglantern.operators.lookup import BROADCAST_CONFIG_KEY
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.plain import brute_force_jaccard_components


def disable_auto_broadcast(configure) -> None:
    configure(BROADCAST_CONFIG_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.source_mix,
        queries.personal_data,
        queries.embedding_duplicates,
        queries.archive_round_trip,
    ],
)
def test_query_returns_same_rows_without_broadcast(spark, small_dir, configure, query):
    expected = collect_sorted_rows(query(spark, small_dir))
    disable_auto_broadcast(configure)
    assert_rows(query(spark, small_dir), expected)


def test_drop_near_duplicates_keeps_first_document_per_component(
    spark, small_dir, configure
):
    docs_df = read_table(spark, small_dir, "documents").select("doc_id", "text")
    expected_ids = {
        (component,)
        for _, _, component in brute_force_jaccard_components(
            collect_sorted_rows(docs_df), 5, "0.8"
        )
    }
    assert len(expected_ids) < docs_df.count()
    disable_auto_broadcast(configure)
    assert_rows(
        drop_near_duplicates(docs_df.union(docs_df.filter("doc_id < 20"))).select(
            "doc_id"
        ),
        expected_ids,
    )
