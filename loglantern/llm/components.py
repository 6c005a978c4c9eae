"""Connected components, computed on Spark for a full graph or in memory for a task-local subgraph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``component_id``, given undirected edges between ``id`` and ``other``.

    A component is labelled with its smallest id, which is itself omitted from the output. In each iteration, every
    node takes its smallest neighbour as its parent. The edge to the parent is then redirected to the grandparent, and
    all other edges to the parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). The edge count never grows, and each iteration halves the tree height. Each iteration is
    materialized to shared storage, so a lost executor costs at most one iteration.
    """
    endpoints = greatest("id", "other").alias("id"), least("id", "other").alias("other")
    edges = edges.filter(col("id") != col("other")).select(*endpoints)
    while True:
        parents = materialize(
            edges.groupBy("id").agg(
                F.min("other").alias("parent"), F.max("other").alias("farthest")
            ),
            "parents",
        )
        parent_lookup = Lookup(parents.select("id", "parent"), ("id",))
        other_parent_lookup = Lookup(
            parents.select(col("id").alias("other"), col("parent").alias("next")),
            ("other",),
        )
        grandparents = other_parent_lookup.attach(
            parents.select(col("parent").alias("other"), "farthest")
        )
        if (
            grandparents.filter(
                col("next").isNotNull() | (col("other") != col("farthest"))
            ).count()
            == 0
        ):
            return parents.select("id", col("parent").alias("component_id"))
        updated_edges = other_parent_lookup.attach(parent_lookup.attach(edges)).select(
            when(col("other") == col("parent"), col("id"))
            .otherwise(col("parent"))
            .alias("id"),
            coalesce("next", "other").alias("other"),
        )
        edges = materialize(
            updated_edges.filter(col("id") != col("other"))
            .select(*endpoints)
            .distinct(),
            "links",
        )


def with_component_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` for ``id_col``. An isolated node is its own component."""
    labelled_df = Lookup(components.withColumnRenamed("id", id_col), (id_col,)).attach(
        df
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", id_col))


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``n_nodes`` - 1 to the smallest node in their component, given edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
