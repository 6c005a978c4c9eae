"""Log profiling summaries. Each one parses the input once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    least,
    length,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from loglantern.functions.text import alpha_tokens, has_key_value_pair
from loglantern.functions.times import log_timestamp
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import ERROR, FATAL, LEVELS, parse_log_lines
from loglantern.operators.sequences import preview_rows, with_history
from loglantern.scratch import materialize

LINES_PER_BLOCK = 100_000


def _level_count_aggs() -> list[Column]:
    return [
        count_if(F.col("level") == level).alias(_level_count_col_name(level))
        for level in LEVELS
    ]


def _level_count_col_name(level: str) -> str:
    return f"count_{level.lower()}"


def _message_pattern_col() -> Column:
    return array_join(alpha_tokens(F.col("content")), " ").alias("pattern")


def count_lines(lines: DataFrame, year: int) -> DataFrame:
    """Return one row with the raw line count and the count remaining after each parsing and filtering step."""
    is_standard = F.col("level").isin(*LEVELS)
    return parse_log_lines(lines).agg(
        count("*").alias("line_count"),
        count_if(F.col("level") != "").alias("records"),
        count_if(is_standard).alias("kept"),
        count(
            when(is_standard, log_timestamp(F.col("date"), F.col("time"), year))
        ).alias("timed"),
        count(when(is_standard & has_key_value_pair(F.col("content")), True)).alias(
            "with_pairs"
        ),
    )


def sort_by_count(counts: DataFrame, key: str = "level") -> DataFrame:
    """Sort groups by descending ``line_count``, breaking ties by ``key``."""
    return counts.orderBy(desc("line_count"), key)


def level_counts(records: DataFrame) -> DataFrame:
    """Return the ``line_count`` for each level."""
    return records.groupBy("level").agg(count("*").alias("line_count"))


def content_length(df: DataFrame, col: str = "content") -> DataFrame:
    """Add ``content_length``, in code points."""
    return df.withColumn("content_length", length(col))


def content_length_aggs() -> list[Column]:
    """Return aggregate expressions for ``content_length``: count, mean, sample standard deviation, min and max."""
    return [
        count("content_length").alias("line_count"),
        avg("content_length").alias("mean_length"),
        stddev_samp("content_length").alias("stddev_length"),
        F.min("content_length").alias("min_length"),
        F.max("content_length").alias("max_length"),
    ]


def compute_content_length_stats(records: DataFrame) -> DataFrame:
    """Return one row of summary statistics for message length."""
    return content_length(records).agg(*content_length_aggs())


def get_longest_messages(records: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` records with the longest messages, breaking ties by ``line_id``."""
    return preview_rows(content_length(records), [desc("content_length"), "line_id"], n)


def profile_component_levels(records: DataFrame) -> DataFrame:
    """Summarize each component: line counts by level, error rate, mean message length and devices with errors."""
    is_error = F.col("level") == ERROR
    return records.groupBy("component").agg(
        count("*").alias("line_count"),
        *_level_count_aggs(),
        avg(is_error.cast("double")).alias("error_share"),
        avg(length("content")).alias("mean_length"),
        count_distinct(when(is_error, F.col("device_id"))).alias("error_devices"),
    )


def summarize_message_patterns(records: DataFrame) -> DataFrame:
    """Group standard records by component and message pattern, and find each group's most frequent level.

    A message's ``pattern`` is its alphabetic tokens, which excludes variable ids and values. Identical messages
    are pre-aggregated, so duplicates are tokenized only once.
    """
    messages = records.groupBy("component", "content").agg(
        count("*").alias("copies"), *_level_count_aggs()
    )
    top_level = least(
        *[
            struct(
                (-F.sum(_level_count_col_name(level))).alias("negated"),
                lit(level).alias("level"),
            )
            for level in LEVELS
        ]
    )
    return messages.groupBy("component", _message_pattern_col()).agg(
        F.sum("copies").alias("line_count"),
        count("*").alias("distinct_contents"),
        top_level["level"].alias("top_level"),
        (-top_level["negated"]).alias("top_level_count"),
    )


def find_new_message_patterns(records: DataFrame, since: datetime) -> DataFrame:
    """Return the component and pattern pairs in timestamped records that are first seen at or after ``since``.

    A new message pattern is an anomaly that count-based detection misses, and often the first sign of a new fault.
    """
    return (
        records.groupBy("component", _message_pattern_col())
        .agg(
            F.min("datetime").alias("first_seen"),
            count("*").alias("line_count"),
            count_if(F.col("level") == ERROR).alias("error_lines"),
        )
        .filter(F.col("first_seen") >= lit(since))
    )


def get_fatal_line_context(
    records: DataFrame, num_preceding: int = 5, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return each fatal record and the ``num_preceding`` records before it in its file, with ``steps_back`` from 0.

    A look-ahead window finds the fatal records that follow each record. Only ids are shuffled and sorted; the other
    columns are joined back to the few matching rows. Long files are split into blocks of ``lines_per_block`` lines.
    """
    records = materialize(records, "records")
    fatal_id = when(F.col("level") == FATAL, F.col("line_id")).alias("_fatal_id")
    line_keys = records.select("file_id", "line_no", "line_id", fatal_id)
    lookahead = with_history(
        line_keys,
        "_fatal_id",
        num_preceding,
        by=["file_id"],
        order_by=[desc("line_no"), desc("line_id")],
        block=floor(F.col("line_no") / lines_per_block),
    )
    fatal_ids = concat(array("_fatal_id"), F.col("history"))
    context_ids = lookahead.select(
        posexplode(fatal_ids).alias("steps_back", "fatal_line_id"), "line_id"
    )
    context_ids = materialize(
        context_ids.filter(F.col("fatal_line_id").isNotNull()), "context"
    )
    context = Lookup(context_ids, ("line_id",)).attach_to_few(records, "inner")
    return context.select("steps_back", "fatal_line_id", *records.columns)
