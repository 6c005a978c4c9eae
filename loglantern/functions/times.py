"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def log_timestamp(date: Column, time: Column, year: int) -> Column:
    """Parse an ``MM-dd`` date and an ``HH:mm:ss.SSS`` time in ``year`` as a UTC timestamp; null if invalid."""
    iso_string = concat(lit(f"{year:04d}-"), date, lit("T"), time, lit("Z"))
    return when(date != "", iso_string.try_cast("timestamp"))


def bucket_number(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the number of complete buckets of ``bucket_seconds`` since the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned bucket of ``bucket_seconds``."""
    return timestamp_seconds(bucket_number(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def utc_minute(timestamp: Column) -> Column:
    """Return the minute of the hour in UTC."""
    return pmod(bucket_number(timestamp, MINUTE), lit(60)).cast("int")
