"""Level models over ready-made numeric features, such as the columns of a CSV file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, IndexToString, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, lit, when

from loglantern.functions.vectors import size_metadata
from loglantern.ml.training import (
    assemble_features,
    encode_level_label,
    get_levels_by_frequency,
    rescale,
    scale_factor,
    train_level_classifier,
)
from loglantern.scratch import cached
from loglantern.sources.csv_files import require_columns

_SCALED_FEATURES_COL = "_scaled_features"


def add_label_decoder(classifier: Model, levels: Sequence[str]) -> PipelineModel:
    """Chain a fitted classifier with a stage that decodes its label index to a level name in ``predicted``."""
    return PipelineModel(
        [
            classifier,
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=list(levels)
            ),
        ]
    )


def _cast_features(feature_cols: Sequence[str]) -> dict[str, Column]:
    """Cast the feature columns to double, keyed by temporary name. Non-numeric and non-finite values become null."""
    double_cols = [F.col(f"`{name}`").try_cast("double") for name in feature_cols]
    return {
        f"_value_{i}": when(F.abs(col) < float("inf"), col)
        for i, col in enumerate(double_cols)
    }


def fit_numeric_model(df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression that predicts ``level`` from ``feature_cols``, skipping rows with missing values.

    The model's first stage scales each column by a power of two, so that values of any magnitude can be fitted.
    """
    cast_cols = _cast_features(feature_cols)
    with cached(
        df.withColumns(cast_cols).select(*cast_cols, "level").dropna()
    ) as train_df:
        levels = get_levels_by_frequency(train_df)
        factors = map(
            scale_factor,
            train_df.agg(*[F.max(F.abs(name)) for name in cast_cols]).first(),
        )
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(list(factors)),
            inputCol="features",
            outputCol=_SCALED_FEATURES_COL,
        )
        scaled_df = scaler.transform(assemble_features(train_df, list(cast_cols)))
        classifier = train_level_classifier(
            scaled_df.select(
                F.col(_SCALED_FEATURES_COL).alias("features"),
                encode_level_label(levels),
            )
        )
        return PipelineModel(
            [
                scaler,
                *add_label_decoder(
                    classifier.setFeaturesCol(_SCALED_FEATURES_COL), levels
                ).stages,
            ]
        )


def score_features(
    model: PipelineModel, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``features``, the model's outputs and ``confidence``. Rows with missing values are kept, with null outputs.

    The model must start with a classifier that reads ``features``, or come from :func:`fit_numeric_model`.
    """
    require_columns(df, feature_cols)
    has_scaler = isinstance(model.stages[0], ElementwiseProduct)
    scaler, model = (
        (model.stages[0], PipelineModel(model.stages[1:]))
        if has_scaler
        else (None, model)
    )
    num_features = getattr(model.stages[0], "numFeatures", None)
    if num_features is None:
        raise ValueError(
            f"The model starts with {type(model.stages[0]).__name__}, not with a classifier"
        )
    if num_features != len(feature_cols):
        raise ValueError(
            f"The model expects {num_features} feature(s), but {len(feature_cols)} were named"
        )

    cast_cols = _cast_features(feature_cols)
    assembler = VectorAssembler(
        inputCols=list(cast_cols), outputCol="features", handleInvalid="keep"
    )
    features_df = assembler.transform(df.withColumns(cast_cols)).withMetadata(
        "features", size_metadata(num_features)
    )
    if scaler:
        factors = scaler.getScalingVec().toArray().tolist()
        scaled = [
            coalesce(rescale(F.col(name), lit(factor)), lit(0.0))
            for name, factor in zip(cast_cols, factors)
        ]
        features_df = features_df.withColumn(
            scaler.getOutputCol(), array_to_vector(array(*scaled))
        )
    scored = model.transform(features_df).drop("rawPrediction")
    scored = scored.withColumn(
        "confidence", array_max(vector_to_array(F.col("probability")))
    )

    is_complete = reduce(and_, (F.col(name).isNotNull() for name in cast_cols))
    output_cols = [name for name in scored.columns if name not in features_df.columns]
    return scored.withColumns(
        {name: when(is_complete, F.col(name)) for name in output_cols}
    ).drop(*cast_cols, _SCALED_FEATURES_COL)
