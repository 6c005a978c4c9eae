"""Batch inference with saved models. These jobs never fit a model or drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglantern.ml.level_model import LevelModel, get_level_probability
from loglantern.ml.numeric_model import add_label_decoder, score_features
from loglantern.ml.storage import load_level_model, load_model
from loglantern.operators.parsing import LEVELS
from loglantern.sources.csv_files import read_csv, require_columns
from loglantern.sources.text_files import Paths

MESSAGE_COLUMNS = ("component", "content")


def label_new_data(
    model_path: str, df: DataFrame, feature_cols: Sequence[str] | None = None
) -> DataFrame:
    """Score ``df`` with the model saved at ``model_path``.

    If ``feature_cols`` is given, those columns form the feature vector. Otherwise the rows are scored as log messages
    by the level model. A missing column or a wrong number of features raises an error before any row is scored.
    """
    if feature_cols is None:
        require_columns(df, MESSAGE_COLUMNS)
        return load_level_model(df.sparkSession, model_path).transform(df)
    model = load_model(df.sparkSession, model_path)
    if isinstance(model, LevelModel):
        model = add_label_decoder(model.classifier, model.setup.levels)
    return score_features(model, df, feature_cols)


def label_message_csv(
    spark: SparkSession, model_path: str, csv_paths: Paths, multiline: bool = True
) -> DataFrame:
    """Predict levels from the ``component`` and ``content`` of CSV files. Other columns pass through as strings.

    Adds ``features``, the ``predicted`` level, its ``confidence``, and the per-level probabilities
    ``p_d`` to ``p_w``. Column order may differ between files. Disable ``multiline`` if no message
    contains a line break; Spark can then split large files on read, which avoids a shuffle.
    """
    messages = read_csv(
        spark, csv_paths, infer=False, multiline=multiline, required=MESSAGE_COLUMNS
    )
    predictions = label_new_data(model_path, messages)
    probability_cols = {
        f"p_{level.lower()}": get_level_probability(lit(level)) for level in LEVELS
    }
    return predictions.withColumns(probability_cols).drop("probabilities")
