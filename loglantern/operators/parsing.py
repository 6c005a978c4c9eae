"""Parse raw log lines into typed records.

A line such as ``02-27 09:41:07.250  4042  4049 W KelpStore: slow lease retry=2`` parses to a *record*.
A *standard record* has one of the five standard levels, and a *timestamped record* also has a valid timestamp.
All operators here work row by row and support both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    length,
    month,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from loglantern.functions.times import log_timestamp, utc_date, utc_minute
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

# The logcat "threadtime" line format, with one capture group for each of FIELDS. The wide format also accepts
# dotted, padded and non-ASCII tags, and a message that follows the colon directly.
FIELDS = ("date", "time", "pid", "tid", "level", "component", "content")
LOG_FORMAT = (
    r"(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+(\w+):\s+(.*)"
)
WIDE_LOG_FORMAT = r"(\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+(\w)\s+([^:\s][^:]*?)\s*:\s*(.*)"

# The standard severity levels: debug, error, info, verbose and warning.
LEVELS = ("D", "E", "I", "V", "W")
ERROR = "E"
FATAL = "F"

LOADED = "loaded"


def parse_log_lines(
    df: DataFrame,
    col: str = "raw_line",
    pattern: str = LOG_FORMAT,
    ids_as_written: bool = False,
) -> DataFrame:
    """Add the seven ``FIELDS`` from the leftmost match of ``pattern``, which needs one capture group per field.

    No rows are dropped: unmatched lines yield empty strings and null lines yield nulls. ``pid`` and ``tid`` are
    cast to integers (null if missing or on 32-bit overflow) unless ``ids_as_written`` keeps them as strings.
    """
    groups = range(1, len(FIELDS) + 1)
    if pattern == LOG_FORMAT:
        # Only the last field can contain a space, so one match can extract all seven as a space-delimited string.
        full_line_pattern = rf"\A(?:(?s:.*?){pattern})?(?s:.*)"
        replacement = " ".join(f"${group}" for group in groups)
        df = with_column_no_pushdown(
            df, "_record", regexp_replace(col, full_line_pattern, replacement)
        )
        values = _split_on_spaces(F.col("_record"), len(FIELDS))
    else:
        values = [regexp_extract(col, pattern, group) for group in groups]
    fields = dict(zip(FIELDS, values))
    for name in () if ids_as_written else ("pid", "tid"):
        fields[name] = when(fields[name] != "", fields[name].try_cast("int"))
    return df.withColumns(fields).drop("_record")


def _split_on_spaces(text: Column, num_parts: int) -> list[Column]:
    """Split like ``split`` with a limit, but return separate columns so that unused parts are never computed."""
    prefixes = [substring_index(text, " ", count) for count in range(1, num_parts)]
    return [
        *(substring_index(prefix, " ", -1) for prefix in prefixes),
        substr(text, length(prefixes[-1]) + 2),
    ]


def recover_wide_tags(
    lines: DataFrame, pattern: str = WIDE_LOG_FORMAT, col: str = "raw_line"
) -> DataFrame:
    """Parse the lines that match ``pattern`` but not the strict ``LOG_FORMAT``."""
    recoverable_lines = lines.filter(
        ~F.col(col).rlike(LOG_FORMAT) & F.col(col).rlike(pattern)
    )
    return parse_log_lines(recoverable_lines, col, pattern)


def filter_levels(df: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Keep the records whose level is exactly one of ``levels``."""
    return df.filter(F.col("level").isin(*levels))


def parse_timestamp(df: DataFrame, year: int) -> DataFrame:
    """Add ``datetime``, the UTC timestamp built from ``year`` and the record's date and time; null if invalid."""
    return with_column_no_pushdown(
        df, "datetime", log_timestamp(F.col("date"), F.col("time"), year)
    )


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add the ``minute`` of the hour, ``day`` of the month and ``month`` of ``datetime``, in UTC."""
    date = utc_date(F.col("datetime"))
    return df.withColumns(
        {
            "minute": utc_minute(F.col("datetime")),
            "day": dayofmonth(date),
            "month": month(date),
        }
    )


def filter_matching_uploads(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep all lines of uploads that have a line matching ``pattern``, to avoid parsing the other uploads."""
    uploads = (
        lines.filter(F.col("raw_line").rlike(pattern)).select("file_id").distinct()
    )
    return Lookup(materialize(uploads, "uploads"), ("file_id",)).attach_to_few(
        lines, "left_semi"
    )


def filter_parsed_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that match the log format, at any level."""
    return parse_log_lines(lines).filter(F.col("level") != "")


def filter_standard_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep the records with a standard level."""
    return filter_levels(parse_log_lines(lines))


def filter_timestamped_records(lines: DataFrame, year: int) -> DataFrame:
    """Parse the lines and keep the standard records with a valid ``datetime``."""
    return parse_timestamp(filter_standard_records(lines), year).filter(
        F.col("datetime").isNotNull()
    )


def triage_lines(lines: DataFrame, year: int) -> DataFrame:
    """Parse every line and add its ``status``: the rejection reason, or ``loaded`` for a timestamped record."""
    status = (
        when(F.col("raw_line").isNull() | (F.col("raw_line") == ""), "blank")
        .when(F.col("level") == "", "unparsed")
        .when(~F.col("level").isin(*LEVELS), "other_level")
        .when(F.col("datetime").isNull(), "bad_time")
        .otherwise(LOADED)
    )
    return parse_timestamp(parse_log_lines(lines), year).withColumn("status", status)


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    if not logs:
        raise ValueError("union_logs needs at least one input")
    return reduce(DataFrame.unionByName, logs)
