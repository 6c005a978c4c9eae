"""Versioned model persistence.

Each save writes a new version directory and then commits it, so readers never see a partially written model and
a failed save leaves the previous version in place. Earlier versions are retained.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from loglantern.ml.level_model import LevelModel
from loglantern.sources.filesystem import CommitLog, Folder


def _has_pipeline_metadata(spark: SparkSession, path: str) -> bool:
    return "metadata" in Folder(spark, path).names()


def validate_save_path(spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Raise if a model exists at ``path`` and ``overwrite`` is not set. Jobs call this before training to fail fast."""
    if not overwrite and (
        CommitLog(spark, path).latest or _has_pipeline_metadata(spark, path)
    ):
        raise FileExistsError(
            f"{path} already holds a model; ask for overwrite to supersede it"
        )


def save_model(
    spark: SparkSession,
    model: LevelModel | PipelineModel,
    path: str,
    overwrite: bool = False,
) -> None:
    """Save a level model or any Spark ML pipeline as the latest version under ``path``."""
    validate_save_path(spark, path, overwrite)
    commit_log = CommitLog(spark, path)
    version_dir = f"version-{uuid.uuid4().hex}"
    model.save(f"{path}/{version_dir}")
    commit_log.add(
        {
            "kind": "level" if isinstance(model, LevelModel) else "pipeline",
            "folder": version_dir,
        }
    )


def load_model(spark: SparkSession, path: str) -> LevelModel | PipelineModel:
    """Load the latest model under ``path``. Directories written directly by ``PipelineModel.save`` are also supported."""
    latest_commit = CommitLog(spark, path).latest
    if latest_commit is None:
        if not _has_pipeline_metadata(spark, path):
            raise FileNotFoundError(f"No saved model under {path}")
        return PipelineModel.load(str(path))
    version_path = f"{path}/{latest_commit['folder']}"
    return (
        LevelModel.load(spark, version_path)
        if latest_commit["kind"] == "level"
        else PipelineModel.load(version_path)
    )


def load_level_model(spark: SparkSession, path: str) -> LevelModel:
    """Load the latest model under ``path``, raising ``ValueError`` if it is not a ``LevelModel``."""
    model = load_model(spark, path)
    if not isinstance(model, LevelModel):
        raise ValueError(
            f"The model under {path} takes numeric features, not log messages"
        )
    return model
