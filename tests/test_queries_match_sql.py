"""Tests that each query with a SQL definition returns the same rows as that SQL on typical, edge-case and empty tables."""

import pytest

from loglantern.plans.catalog import QUERIES, get_sql_definition
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_definition(name)])
def test_query_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_sql_definition(name), data_dir
    )
