"""Feature importances and decision rules that explain fitted models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, posexplode

from loglantern.ml.level_model import LevelModel
from loglantern.ml.spike_forest import SPIKE_FEATURES
from loglantern.operators.text import with_terms
from loglantern.operators.weighting import profile_hash_buckets
from loglantern.session import create_small_df

_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (.+)\)")
_LEAF_PATTERN = re.compile(r"( +)Predict: (\S+)")


def get_top_features_per_level(
    model: LevelModel, records: DataFrame, examples: DataFrame, n: int = 20
) -> DataFrame:
    """Return the ``n`` features with the largest positive influence on each level.

    Coefficients of features on different scales are not comparable, so they are ranked by ``influence``: the
    coefficient times the feature's standard deviation over the encoded ``examples``. A hashed feature is named
    after the most frequent term in its bucket in ``records``. ``term_share`` is that term's fraction of the
    bucket's occurrences, which indicates how reliable the name is.
    """
    setup = model.setup
    features = setup.features
    slots = features.slots
    stddevs = (
        setup.vectorize(examples)
        .agg(Summarizer.std(col("features")))
        .first()[0]
        .toArray()
    )

    top_features = []
    for level, weights in zip(
        setup.levels, model.classifier.coefficientMatrix.toArray()
    ):
        influences = weights * stddevs
        top_indices = [
            i for i in np.argsort(-influences, kind="stable")[:n] if influences[i] > 0
        ]
        for rank, i in enumerate(top_indices, 1):
            group, index_in_group = slots[i]
            name = (
                features.attribute_keys[index_in_group]
                if group == "attributes"
                else None
            )
            top_features.append(
                (
                    level,
                    rank,
                    group,
                    index_in_group,
                    name,
                    float(weights[i]),
                    float(influences[i]),
                )
            )
    ranking = create_small_df(
        records.sparkSession,
        top_features,
        "level string, position int, kind string, bucket int, name string, weight double, influence double",
    )

    terms = with_terms(records, setup.encoder.stop_words)
    bucket_stats = profile_hash_buckets(
        terms, {"words": "words", "bigrams": "bigrams"}, setup.encoder.buckets
    )
    return ranking.join(bucket_stats, ["kind", "bucket"], "left").select(
        "level",
        "position",
        col("kind").alias("feature_group"),
        coalesce("name", "top_term", "kind").alias("feature"),
        (col("top_term_occurrences") / col("occurrences")).alias("term_share"),
        "weight",
        "influence",
    )


def _iter_leaf_rules(
    tree: DecisionTreeClassificationModel,
) -> Iterator[tuple[str, int]]:
    """Yield each leaf's decision path, as a SQL predicate, and its prediction, from left to right."""
    conditions: dict[int, str] = {}
    for line in tree.toDebugString.splitlines():
        if branch := _BRANCH_PATTERN.fullmatch(line):
            conditions[len(branch[1])] = f"{SPIKE_FEATURES[int(branch[2])]} {branch[3]}"
        elif leaf := _LEAF_PATTERN.fullmatch(line):
            path = [
                condition
                for indent, condition in sorted(conditions.items())
                if indent < len(leaf[1])
            ]
            yield " AND ".join(path) or "true", int(float(leaf[2]))


def extract_forest_rules(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return one row per leaf of the spike forest, with its rule, prediction and coverage of ``examples``."""
    assembler, forest = model.stages
    leaves = [
        (tree_index, leaf_index, rule, prediction)
        for tree_index, tree in enumerate(forest.trees)
        for leaf_index, (rule, prediction) in enumerate(_iter_leaf_rules(tree))
    ]
    rules = create_small_df(
        examples.sparkSession, leaves, "tree int, leaf int, rule string, predicted int"
    )
    scored = forest.transform(assembler.transform(examples), {forest.leafCol: "leaves"})
    leaf_per_tree = vector_to_array(col("leaves")).cast("array<int>")
    coverage = (
        scored.select("anomaly", posexplode(leaf_per_tree).alias("tree", "leaf"))
        .groupBy("tree", "leaf")
        .agg(count("*").alias("covered_rows"), avg("anomaly").alias("spike_share"))
    )
    return rules.join(coverage, ["tree", "leaf"], "left").fillna({"covered_rows": 0})


def compute_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each time series feature's normalized mean decrease in impurity, split count and 1-based rank."""
    forest = model.stages[-1]
    split_counts = Counter(
        SPIKE_FEATURES[int(i)]
        for i in re.findall(r"If \(feature (\d+) ", forest.toDebugString)
    )
    importances = dict(
        zip(SPIKE_FEATURES, forest.featureImportances.toArray().tolist())
    )
    ranking = enumerate(
        sorted(importances, key=lambda name: (-importances[name], name)), 1
    )
    return create_small_df(
        spark,
        [(name, importances[name], split_counts[name], rank) for rank, name in ranking],
        "feature string, importance double, split_count int, position int",
    )
