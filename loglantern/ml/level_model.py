"""The level model, which predicts a message's severity level from its component and content."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
)

from loglantern.ml.level_features import (
    DEFAULT_FEATURE_GROUPS,
    ENCODED_COLUMNS,
    LevelFeatures,
    MessageEncoder,
)
from loglantern.ml.training import (
    MAX_ITERATIONS,
    REG_PARAM,
    EmptyTrainingSetError,
    encode_level_label,
    train_level_classifier,
)
from loglantern.operators.attributes import MAX_KEYS
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.lookup import Lookup
from loglantern.operators.sampling import TRAIN, train_test_split
from loglantern.operators.text import StopWords
from loglantern.scratch import cached
from loglantern.session import run_concurrently
from loglantern.sources.filesystem import Folder

LEVEL_SEED = 1234


def with_level_probabilities(
    features_df: DataFrame, classifier: LogisticRegressionModel, levels: Sequence[str]
) -> DataFrame:
    """Score ``features``, adding a ``probabilities`` map, the ``predicted`` level and its ``confidence``."""
    probability_only_params = {
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    scored = classifier.transform(features_df, probability_only_params)
    probs = col("probability")
    level_names = lit(list(levels))
    return (
        with_column_no_pushdown(scored, "probability", vector_to_array(probs))
        .withColumns(
            {
                "probabilities": map_from_arrays(level_names, probs),
                "predicted": level_names[
                    (array_position(probs, array_max(probs)) - 1).cast("int")
                ],
                "confidence": array_max(probs),
            }
        )
        .drop("probability")
    )


def get_level_probability(level: Column) -> Column:
    """Return a scored row's predicted probability of ``level``, or 0 if the level was not seen in training."""
    return coalesce(try_element_at("probabilities", level), lit(0.0))


@dataclass(frozen=True)
class TrainingSetup:
    """Preprocessing state fitted on training rows before the classifier: the features and the label indices."""

    encoder: MessageEncoder
    features: LevelFeatures
    levels: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        encoder: MessageEncoder,
        max_keys: int = MAX_KEYS,
        groups: Sequence[str] = DEFAULT_FEATURE_GROUPS,
    ) -> TrainingSetup:
        """Fit the features and label indices on rows encoded by ``encoder``."""
        features, levels = LevelFeatures.fit_with_levels(
            examples, encoder.buckets, max_keys, groups
        )
        if not levels:
            raise EmptyTrainingSetError
        return cls(encoder, features, levels)

    def vectorize(self, encoded: DataFrame) -> DataFrame:
        """Add ``features`` to encoded rows."""
        return self.features.transform(encoded, scaled=True)

    def labelled_vectors(self, examples: DataFrame) -> DataFrame:
        """Convert encoded rows to the ``features`` and ``label`` columns that Spark ML classifiers expect."""
        return self.vectorize(examples).select(
            "features", encode_level_label(self.levels)
        )


@dataclass(frozen=True)
class LevelModel:
    """A classifier bundled with its fitted features and level names, so that it can score raw messages."""

    setup: TrainingSetup
    classifier: LogisticRegressionModel

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add ``features``, ``probabilities``, ``predicted`` and ``confidence`` to encoded rows."""
        scored = with_level_probabilities(
            self.setup.vectorize(encoded), self.classifier, self.setup.levels
        )
        return scored.drop(*ENCODED_COLUMNS)

    def transform(self, messages: DataFrame) -> DataFrame:
        """Score raw messages without dropping rows. Null ``content`` counts as empty, null ``component`` as unseen."""
        return self.score_encoded(self.setup.encoder.encode(messages))

    def save(self, path: str) -> None:
        """Save the model to a new directory. Use :func:`loglantern.ml.storage.save_model` for an atomic write."""
        encoder = self.setup.encoder
        features = self.setup.features
        components = features.components.table
        spark = components.sparkSession
        run_concurrently(
            spark,
            [
                lambda: self.classifier.save(f"{path}/classifier"),
                lambda: components.write.parquet(f"{path}/components"),
            ],
        )
        if is_lookup := isinstance(encoder.stop_words, Lookup):
            encoder.stop_words.table.write.parquet(f"{path}/stop_words")
        settings = {
            "levels": list(self.setup.levels),
            "encoder": {
                "stop_words": None if is_lookup else list(encoder.stop_words),
                "buckets": encoder.buckets,
            },
            "features": {
                "word_weights": list(features.word_weights),
                "bigram_weights": list(features.bigram_weights),
                "attribute_keys": list(features.attribute_keys),
                "attribute_factors": list(features.attribute_factors),
                "groups": list(features.groups),
            },
        }
        Folder(spark, path).publish_json("setup.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelModel:
        """Load a model from a directory written by :meth:`save`. The training data is not needed."""
        settings = Folder(spark, path).read_json("setup.json")
        component_ranks = spark.read.schema(
            "component string, component_index int"
        ).parquet(f"{path}/components")
        if settings["encoder"]["stop_words"] is None:
            settings["encoder"]["stop_words"] = Lookup(
                spark.read.parquet(f"{path}/stop_words"), ("word",)
            )
        settings["features"].setdefault(
            "attribute_factors", [1.0] * len(settings["features"]["attribute_keys"])
        )
        features = LevelFeatures(
            components=Lookup(component_ranks, ("component",)), **settings["features"]
        )
        setup = TrainingSetup(
            MessageEncoder(**settings["encoder"]), features, tuple(settings["levels"])
        )
        return cls(setup, LogisticRegressionModel.load(f"{path}/classifier"))


def fit_level_model(
    examples: DataFrame,
    encoder: MessageEncoder,
    penalty: float = REG_PARAM,
    max_iter: int = MAX_ITERATIONS,
    max_keys: int = MAX_KEYS,
    groups: Sequence[str] = DEFAULT_FEATURE_GROUPS,
) -> LevelModel:
    """Fit the features and classifier on rows encoded by ``encoder``."""
    setup = TrainingSetup.fit(examples, encoder, max_keys, groups)
    with cached(setup.labelled_vectors(examples)) as train_df:
        return LevelModel(setup, train_level_classifier(train_df, max_iter, penalty))


def encode_and_split(
    records: DataFrame, encoder: MessageEncoder, require_pairs: bool = True
) -> DataFrame:
    """Encode valid records and add a ``split`` column with an 80/20 train/test assignment."""
    return train_test_split(encoder.examples(records, require_pairs), LEVEL_SEED)


def fit_level_pipeline(
    records: DataFrame, stop_words: StopWords
) -> tuple[LevelModel, DataFrame]:
    """Fit the level model on the training split of valid records. Return it with the encoded rows of both splits."""
    encoder = MessageEncoder(stop_words)
    examples = encode_and_split(records, encoder)
    return fit_level_model(examples.filter(col("split") == TRAIN), encoder), examples
