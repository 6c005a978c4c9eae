"""Feature engineering for the level model, which predicts a message's severity.

Features are built in two steps. *Encoding* converts text to hashed term counts and numeric key-value pairs; it is
expensive but stateless, so it runs once. *Fitting* learns IDF weights, attribute keys and component ranks from
encoded training rows; it is cheap, so it is repeated for every split and fold and never sees held-out rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    count,
    desc,
    explode,
    lit,
    map_entries,
    sort_array,
    struct,
)

from loglantern.functions.arrays import bind, constant_array
from loglantern.functions.vectors import size_metadata, sparse_vector
from loglantern.ml.training import assemble_features, rescale, scale_factor
from loglantern.operators.attributes import (
    MAX_KEYS,
    extract_key_values,
    filter_has_pairs,
    numeric_key_values,
)
from loglantern.operators.indexing import apply_index, fit_frequency_index
from loglantern.operators.lookup import Lookup
from loglantern.operators.text import (
    StopWords,
    with_ngrams,
    remove_stopwords,
    tokenize_alpha,
)
from loglantern.operators.weighting import (
    NUM_HASH_BUCKETS,
    apply_weights,
    compute_document_frequencies,
    hashing_tf,
    compute_idf_weights,
)
from loglantern.scratch import materialize
from loglantern.session import run_concurrently

DEFAULT_FEATURE_GROUPS = ("words", "bigrams", "attributes", "component_rank")
ALL_FEATURE_GROUPS = (*DEFAULT_FEATURE_GROUPS, "component_one_hot")
ENCODED_COLUMNS = ("word_counts", "bigram_counts", "numeric_pairs")


@dataclass(frozen=True)
class MessageEncoder:
    """Encodes ``content`` as ``word_counts``, ``bigram_counts`` and ``numeric_pairs``."""

    stop_words: StopWords
    buckets: int = NUM_HASH_BUCKETS

    def hash_terms(self, messages: DataFrame) -> DataFrame:
        """Add the sparse vectors ``word_counts`` and ``bigram_counts``."""
        terms = tokenize_alpha(messages, output="_tokens")
        terms = with_ngrams(
            remove_stopwords(terms, self.stop_words, "_tokens", "_words"),
            "_words",
            "_bigrams",
        )
        terms = hashing_tf(terms, "_words", "word_counts", self.buckets)
        return hashing_tf(terms, "_bigrams", "bigram_counts", self.buckets).drop(
            "_tokens", "_words", "_bigrams"
        )

    def encode(self, messages: DataFrame, require_pairs: bool = False) -> DataFrame:
        """Add ``ENCODED_COLUMNS``. With ``require_pairs``, messages without a key-value pair are dropped first."""
        parsed = extract_key_values(messages)
        if require_pairs:
            parsed = filter_has_pairs(parsed)
        return self.hash_terms(numeric_key_values(parsed).drop("pairs"))

    def examples(
        self,
        records: DataFrame,
        require_pairs: bool = True,
        keep: Sequence[str] = ("line_id",),
    ) -> DataFrame:
        """Encode valid records and materialize them as a narrow scratch table, so fitting never rereads the text."""
        encoded = self.encode(
            records.select(*keep, "level", "component", "content"), require_pairs
        )
        return materialize(encoded.drop("content"), "examples")


def _fit_attribute_scales(examples: DataFrame, max_keys: int) -> dict[str, float]:
    """Return scale factors for the most frequent keys, by descending row count with ties in code point order."""
    per_key = examples.select(explode("numeric_pairs")).groupBy("key")
    key_stats = per_key.agg(
        count("*").alias("line_count"), F.max(F.abs("value")).alias("largest")
    )
    top_keys = key_stats.orderBy(desc("line_count"), "key").limit(max_keys)
    return {row.key: scale_factor(row.largest) for row in top_keys.collect()}


@dataclass(frozen=True)
class LevelFeatures:
    """A fitted feature vector layout that concatenates the selected ``groups`` in the order given:

    - ``words`` and ``bigrams``: TF-IDF per hash bucket.
    - ``attributes``: the value of each of ``attribute_keys``, or 0 if missing. For classifiers, it is scaled
      by the key's entry in ``attribute_factors``, a power of two.
    - ``component_rank``: the component's frequency rank. Unseen components rank after all known ones.
    - ``component_one_hot``: one indicator per known component.
    """

    word_weights: Sequence[float]
    bigram_weights: Sequence[float]
    attribute_keys: Sequence[str]
    attribute_factors: Sequence[float]
    components: Lookup
    groups: Sequence[str] = DEFAULT_FEATURE_GROUPS

    def __post_init__(self) -> None:
        if unknown := set(self.groups) - set(ALL_FEATURE_GROUPS):
            raise ValueError(
                f"Unknown feature group(s) {sorted(unknown)}; choose from {', '.join(ALL_FEATURE_GROUPS)}"
            )

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_buckets: int = NUM_HASH_BUCKETS,
        max_keys: int = MAX_KEYS,
        groups: Sequence[str] = DEFAULT_FEATURE_GROUPS,
    ) -> LevelFeatures:
        """Fit the feature layout on encoded rows."""
        return cls.fit_with_levels(examples, num_buckets, max_keys, groups)[0]

    @classmethod
    def fit_with_levels(
        cls, examples: DataFrame, num_buckets: int, max_keys: int, groups: Sequence[str]
    ) -> tuple[LevelFeatures, tuple[str, ...]]:
        """Fit the layout and list the levels by descending frequency. Three concurrent jobs read each column once."""
        tf_cols = ("word_counts", "bigram_counts")
        level_stats, scale_factors, component_ranks = run_concurrently(
            examples.sparkSession,
            [
                lambda: compute_document_frequencies(examples, tf_cols, "level"),
                lambda: _fit_attribute_scales(examples, max_keys),
                lambda: fit_frequency_index(examples, "component"),
            ],
        )
        idf_weights = [
            compute_idf_weights(level_stats, col, num_buckets) for col in tf_cols
        ]
        levels = tuple(
            row.level
            for row in sorted(level_stats, key=lambda row: (-row.line_count, row.level))
        )
        return (
            cls(
                *idf_weights,
                list(scale_factors),
                list(scale_factors.values()),
                component_ranks,
                groups,
            ),
            levels,
        )

    @property
    def slots(self) -> list[tuple[str, int]]:
        """The (group, index within the group) pair for each position of the feature vector."""
        return [
            (group, index)
            for group in self.groups
            for index in range(len(self._weights(group)))
        ]

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(self.slots)

    def transform(self, encoded: DataFrame, scaled: bool = False) -> DataFrame:
        """Add ``features`` to encoded rows. With ``scaled``, attribute values are rescaled for a classifier."""
        feature_cols, weights = {}, []
        for group in self.groups:
            if group_weights := self._weights(group):
                metadata = (
                    {}
                    if group == "component_rank"
                    else size_metadata(len(group_weights))
                )
                feature_cols[f"_{group}"] = self._column(group, scaled).alias(
                    f"_{group}", metadata=metadata
                )
                weights += group_weights
        if not feature_cols:
            # Spark ML cannot fit an empty vector, so use a constant feature to get an intercept-only model.
            feature_cols = {"_constant": lit(0.0).alias("_constant")}
            weights = [1.0]

        uses_component = any(group.startswith("component") for group in self.groups)
        df = apply_index(encoded, self.components) if uses_component else encoded
        assembled = assemble_features(
            df.select("*", *feature_cols.values()), list(feature_cols), "_unweighted"
        )
        weighted = apply_weights(assembled, "_unweighted", "features", weights)
        return weighted.drop("component_index", "_unweighted", *feature_cols)

    def _weights(self, group: str) -> Sequence[float]:
        """Return the weight of each feature in a group."""
        if group == "attributes":
            return [1.0] * len(self.attribute_keys)
        if group == "component_one_hot":
            return [1.0] * self.components.row_count
        return {
            "words": self.word_weights,
            "bigrams": self.bigram_weights,
            "component_rank": [1.0],
        }[group]

    def _column(self, group: str, scaled: bool) -> Column:
        if group == "attributes":
            return self._attribute_vector(scaled)
        if group == "component_rank":
            return coalesce("component_index", lit(self.components.row_count)).cast(
                "double"
            )
        if group == "component_one_hot":
            indices = array_compact(array("component_index"))
            return sparse_vector(
                self.components.row_count,
                indices,
                array_repeat(lit(1.0), F.size(indices)),
            )
        return F.col({"words": "word_counts", "bigrams": "bigram_counts"}[group])

    def _attribute_vector(self, scaled: bool) -> Column:
        keys = constant_array(self.attribute_keys, "string")
        factors = constant_array(self.attribute_factors, "double")
        indexed_entries = F.transform(
            map_entries("numeric_pairs"),
            lambda pair: struct(
                (array_position(keys, pair["key"]) - 1).cast("int").alias("position"),
                pair["value"].alias("value"),
            ),
        )

        def build_vector(entries: Column) -> Column:
            rescaled = F.transform(
                entries,
                lambda entry: rescale(entry["value"], factors[entry["position"]]),
            )
            values = rescaled if scaled else entries["value"]
            return sparse_vector(len(self.attribute_keys), entries["position"], values)

        return bind(
            sort_array(F.filter(indexed_entries, lambda entry: entry["position"] >= 0)),
            build_vector,
        )
