"""Document quality classifier based on a small ensemble of weighted rules over text statistics.

A small random forest generates candidate rules: each path from a root to another node is a conjunction of threshold
conditions. Logistic regression with a lasso penalty then weights the rules and drops most of them (Friedman and
Popescu, "Predictive Learning via Rule Ensembles"). The resulting model is interpretable and compiles to a single
Spark expression.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count_if, exp, expr, lit, xxhash64

from loglantern.llm.text_statistics import STATISTICS, with_statistics
from loglantern.ml.training import as_label
from loglantern.operators.lookup import Lookup
from loglantern.scratch import cached, materialize

MAX_TRAINING_ROWS = 50_000
TREES = 24
TREE_DEPTH = 3
LASSO_PENALTY = 0.002
SEED = 1

_TRAINING_PARTITIONS = 4
_LASSO_ITERATIONS = 50
_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A comparison of a statistic against a threshold, using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule, stats_col: str) -> str:
    """Render the rule as a SQL predicate on the struct column ``stats_col``."""
    return " AND ".join(
        f"{stats_col}.{name} {comparison} {threshold!r}D"
        for name, comparison, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, stats_col: str = "statistics") -> Column:
        """Return the probability of good quality as an expression over a struct column of text statistics."""
        terms = (
            f"IF({_rule_to_sql(rule, stats_col)}, {weight!r}D, 0D)"
            for rule, weight in self.rules
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        ranked = sorted(self.rules, key=lambda weighted_rule: -abs(weighted_rule[1]))
        return [
            f"{weight:+.2f} if {' and '.join('%s %s %.4g' % condition for condition in rule)}"
            for rule, weight in ranked
        ]

    def to_json(self) -> str:
        """Serialize the model to JSON for :meth:`from_json`."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize a model written by :meth:`to_json`."""
        data = json.loads(text)
        rules = tuple(
            (tuple(Condition(*condition) for condition in rule), weight)
            for rule, weight in data["rules"]
        )
        if any(
            name not in STATISTICS or op not in ("<=", ">")
            for rule, _ in rules
            for name, op, _ in rule
        ):
            raise ValueError(
                "The model has a rule on an unknown statistic or with an unknown comparison"
            )
        return cls(data["intercept"], rules)


def _extract_tree_rules(tree: DecisionTreeClassificationModel) -> Iterator[Rule]:
    """Yield a rule for the path to each non-root node.

    If a path bounds a statistic twice in the same direction, only the later, tighter bound is kept.
    """
    path: dict[int, Condition] = {}
    for line in tree.toDebugString.splitlines():
        if branch := _BRANCH_PATTERN.fullmatch(line):
            path = {
                indent: condition
                for indent, condition in path.items()
                if indent < len(branch[1])
            }
            path[len(branch[1])] = Condition(
                STATISTICS[int(branch[2])], branch[3], float(branch[4])
            )
            yield tuple(
                sorted(
                    {condition[:2]: condition for condition in path.values()}.values()
                )
            )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample ``statistics`` and ``label`` rows, with partitioning and ordering independent of the input's."""
    labels_by_doc = labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("label").alias("label")).filter(
        col("label").isin(0, 1)
    )
    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id"
    label_lookup = Lookup(
        materialize(consistent_labels.orderBy(*sort_keys).limit(max_rows), "labels"),
        ("doc_id",),
    )
    labelled = label_lookup.attach(docs.select("doc_id", "text"), "inner")
    examples = materialize(
        with_statistics(labelled, keep=["doc_id", "label"]), "examples"
    ).distinct()
    sample = (
        examples.orderBy(*sort_keys).limit(max_rows).repartition(_TRAINING_PARTITIONS)
    )
    return sample.sortWithinPartitions("doc_id").select(
        "statistics", as_label(col("label"), 2)
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = TREES,
    max_depth: int = TREE_DEPTH,
    penalty: float = LASSO_PENALTY,
    seed: int = SEED,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``label`` (0 or 1) from ``text``, joining the inputs on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by a seeded hash of ``doc_id``. Null, non-binary, conflicting
    and unmatched labels are ignored, and rows are deduplicated. If fewer than two classes remain, or no rule
    separates them, the model is intercept-only and predicts the smoothed positive rate, which is 0.5 when there are
    no labels.
    """
    with cached(_sample_training_rows(docs, labels, max_rows, seed)) as examples:
        num_positive, num_negative = examples.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        rules = []
        if num_positive and num_negative:
            estimator = RandomForestClassifier(
                numTrees=trees,
                maxDepth=max_depth,
                maxBins=128,
                featureSubsetStrategy="0.5",
                seed=seed,
            )
            forest = estimator.fit(
                examples.withColumn("features", array_to_vector(array("statistics.*")))
            )
            rules = sorted(
                {rule for tree in forest.trees for rule in _extract_tree_rules(tree)}
            )
        if not rules:
            return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)))
        rule_matches = expr(
            f"array({', '.join(_rule_to_sql(rule, 'statistics') for rule in rules)})"
        ).alias("fired")
        patterns = materialize(
            examples.select(rule_matches, "label").groupBy("fired", "label").count(),
            "rule-patterns",
        )

    # Documents with the same rule matches and label collapse into one weighted row. The matches are materialized so
    # that rules are not re-evaluated on each iteration.
    features = array_to_vector(col("fired").cast("array<double>"))
    lasso = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=_LASSO_ITERATIONS,
    ).fit(patterns.coalesce(_TRAINING_PARTITIONS).withColumn("features", features))
    weighted_rules = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept,
        tuple((rule, weight) for rule, weight in weighted_rules if weight),
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1 for each row's full ``text``, without a shuffle.

    The score depends only on the text, and null text is treated as empty. The columns in ``keep`` (all by default)
    are retained, and an existing ``quality_score`` is overwritten. Empty input produces empty output.
    """
    return with_statistics(docs, "quality_score", keep).withColumn(
        "quality_score", model.probability("quality_score")
    )
