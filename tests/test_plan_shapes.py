"""Tests for physical plan properties required to scale to very large inputs."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loglantern.functions.arrays import index_range
from loglantern.functions.vectors import sparse_vector
from loglantern.plans.catalog import QUERIES

NARROW_QUERIES = [
    "parse_log_lines",
    "parse_timestamps",
    "coerce_values",
    "numeric_key_values",
    "attribute_columns",
    "preprocess_logs",
    "remove_stopwords",
    "hashing_tf",
    "train_test_split",
]

# A fragment of each expensive regex: log format, key-value pairs and tokens.
PATTERNS = [r"(\d{2}-\d{2})", "(?>[^:=]+)", r"(?<!\S)"]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Disable the repartition applied only to small inputs, and print plans without truncation."""
    monkeypatch.setattr("loglantern.plans.inputs.use_all_cores", lambda df, key: df)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.fixture
def final_plan(spark, small_dir, capsys):
    def run_and_explain(name):
        result = QUERIES[name](spark, small_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_top_terms_applies_window_group_limit_before_shuffle(final_plan):
    nodes = final_plan("top_terms_by_level").splitlines()
    assert any("WindowGroupLimit" in node and "Partial" in node for node in nodes)


def test_sparse_vectors_preserve_precision_without_to_json(spark, capsys):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 2e23]
    count = col("id").cast("int")
    vectors = spark.range(6).select(
        sparse_vector(9, index_range(count), F.slice(lit(values), 1, count)).alias("v")
    )
    assert [row.v for row in vectors.collect()] == [
        SparseVector(9, range(n), values[:n]) for n in range(6)
    ]
    vectors.explain()
    assert "StructsToJson" not in capsys.readouterr().out
