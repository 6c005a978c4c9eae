"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loglantern.ml.level_model import LevelModel, fit_level_pipeline
from loglantern.ml.storage import save_model
from loglantern.operators.attributes import filter_has_pairs
from loglantern.operators.layout import use_all_cores
from loglantern.operators.parsing import (
    filter_standard_records,
    filter_timestamped_records,
)
from loglantern.scratch import new_scratch_path
from loglantern.sources.store import TableStore
from loglantern.sources.tables import read_stop_words, read_table

# Log timestamps omit the year. Time-based splits use records before the cutoff as training data.
LOG_YEAR = 2024
CUTOFF = datetime(2024, 3, 4, tzinfo=timezone.utc)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all uploaded log files."""
    return use_all_cores(read_table(spark, data_dir, "log_lines"), "line_id")


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records at the five standard log levels."""
    return filter_standard_records(lines(spark, data_dir))


def timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard-level records that have a valid timestamp."""
    return filter_timestamped_records(lines(spark, data_dir), LOG_YEAR)


def modelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level model's input: standard-level records with at least one key-value pair."""
    return filter_has_pairs(kept(spark, data_dir))


def read_unlabeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabeled messages to classify."""
    return use_all_cores(read_table(spark, data_dir, "unlabeled_logs"), "record_id")


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store in scratch space."""
    return TableStore(spark, new_scratch_path(spark, label))


def fit_and_save_level_model(
    spark: SparkSession, data_dir: str
) -> tuple[LevelModel, str]:
    """Fit the level model on the uploaded logs and save it in scratch space. Returns the model and its path."""
    model, _ = fit_level_pipeline(
        kept(spark, data_dir), read_stop_words(spark, data_dir)
    )
    path = new_scratch_path(spark, "level-model")
    save_model(spark, model, path)
    return model, path
