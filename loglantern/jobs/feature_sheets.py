"""Training on, and scoring, CSV files of ready-made numeric features.

With a ``schema`` the files are read strictly, and each row says whether it is ``well_formed``; ``line_end`` may
then name what ends a line. Without one, the column types are inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglantern.jobs.scoring import label_new_data
from loglantern.ml.numeric_model import fit_numeric_model
from loglantern.ml.storage import validate_save_path, save_model
from loglantern.operators.parsing import filter_levels
from loglantern.sources.csv_files import read_csv, read_csv_strict, require_columns
from loglantern.sources.text_files import Paths


def train_on_feature_csv(
    spark: SparkSession,
    model_path: str,
    csv_paths: Paths,
    feature_cols: Sequence[str],
    schema: str,
    overwrite: bool = False,
    line_sep: str | None = None,
) -> None:
    """Fit and save a model that predicts ``level`` from ``feature_cols``, on well-formed rows with a standard level."""
    validate_save_path(spark, model_path, overwrite)
    df = read_csv_strict(spark, csv_paths, schema, line_sep)
    require_columns(df, [*feature_cols, "level"])
    model = fit_numeric_model(filter_levels(df.filter("well_formed")), feature_cols)
    save_model(spark, model, model_path, overwrite)


def score_feature_csv(
    spark: SparkSession,
    model_path: str,
    csv_paths: Paths,
    feature_cols: Sequence[str],
    schema: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Score the ``feature_cols`` of every row with a saved model, without refitting."""
    if schema is None:
        return label_new_data(
            model_path, read_csv(spark, csv_paths, required=feature_cols), feature_cols
        )
    return label_new_data(
        model_path, read_csv_strict(spark, csv_paths, schema, line_sep), feature_cols
    )
