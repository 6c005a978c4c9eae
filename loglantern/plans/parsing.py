"""Queries that parse raw log lines into structured records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loglantern.operators import parsing
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    HEADER_PATTERN,
    LINE_PATTERN,
    RECORDS_CTE,
    REST_OF_LINE_PATTERN,
    SPACE_PATTERN,
    build_records_cte,
)
from loglantern.sources.tables import read_table


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into date, time, process id, thread id, level, component and message."""
    return parsing.parse_log_lines(inputs.lines(spark, data_dir)).select(
        "line_id", *parsing.FIELDS
    )


PARSE_LOG_LINES_SQL = f"""WITH {RECORDS_CTE}
SELECT line_id, date, time, try_cast(pid AS INT) AS pid, try_cast(tid AS INT) AS tid, level, component, content
FROM parsed"""


def parse_wide_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines that fail strict parsing, such as those with dotted or padded tags."""
    recovered = parsing.recover_wide_tags(inputs.lines(spark, data_dir))
    return recovered.select("line_id", "level", "component", "content")


_WIDE_LINE = rf"{HEADER_PATTERN}([^: \t\n\v\f\r][^:]*?){SPACE_PATTERN}*:{SPACE_PATTERN}*{REST_OF_LINE_PATTERN}"
PARSE_WIDE_TAGS_SQL = f"""
SELECT line_id, regexp_extract(raw_line, '{_WIDE_LINE}', 5) AS level,
    regexp_extract(raw_line, '{_WIDE_LINE}', 6) AS component,
    regexp_extract(raw_line, '{_WIDE_LINE}', 7) AS content
FROM log_lines WHERE NOT regexp_matches(raw_line, '{LINE_PATTERN}') AND regexp_matches(raw_line, '{_WIDE_LINE}')"""


def filter_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records to the five standard log levels."""
    return inputs.kept(spark, data_dir).select(
        "line_id", "level", "component", "content"
    )


FILTER_LEVELS_SQL = (
    f"WITH {RECORDS_CTE} SELECT line_id, level, component, content FROM kept"
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, minute, day and month of each standard-level record; all null for an invalid timestamp."""
    timestamped = parsing.parse_timestamp(inputs.kept(spark, data_dir), inputs.LOG_YEAR)
    return parsing.with_calendar_parts(timestamped).select(
        "line_id", "datetime", "minute", "day", "month"
    )


PARSE_TIMESTAMPS_SQL = f"""WITH {RECORDS_CTE}
SELECT line_id, datetime, minute(datetime)::INT AS minute, day(datetime)::INT AS day, month(datetime)::INT AS month
FROM kept"""


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the standard-level records from the uploaded files and the live feed, without deduplicating."""

    def parse_source(source: str, lines: DataFrame, id_column: str) -> DataFrame:
        timestamped = parsing.parse_timestamp(
            parsing.filter_standard_records(lines), inputs.LOG_YEAR
        )
        source_columns = [
            lit(source).alias("source"),
            col(id_column).alias("source_id"),
        ]
        return timestamped.select(
            *source_columns, "datetime", "level", "component", "content"
        )

    return parsing.union_logs(
        parse_source("file", inputs.lines(spark, data_dir), "line_id"),
        parse_source("live", read_table(spark, data_dir, "live_lines"), "message_id"),
    )


_BOTH_SOURCES = """(SELECT 'file' AS source, line_id AS source_id, raw_line FROM log_lines
    UNION ALL SELECT 'live', message_id, raw_line FROM live_lines)"""
UNION_LOGS_SQL = f"""WITH {build_records_cte(_BOTH_SOURCES)}
SELECT source, source_id, datetime, level, component, content FROM kept"""
