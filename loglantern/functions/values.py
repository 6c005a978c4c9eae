"""Strict parsing of strings as booleans and numbers.

Spark's casts are too permissive for logged values: they accept ``10d``, ``0x1p3``, ``nan`` and ``yes``.
Each cast here is guarded by a regex, because a single NaN or infinity corrupts a model fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, when

# Full-string matches for an integer and for a decimal number with an optional exponent.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (ASCII case-insensitive) as a boolean; null otherwise."""
    length = octet_length(text)
    return when(
        length.between(4, 5) & text.rlike(r"(?i)\A(?:true|false)\z"),
        length == len("true"),
    )


def as_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def as_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; null otherwise."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN), when(F.abs(number) < float("inf"), number))


def as_numeric(text: Column) -> Column:
    """Parse a number or boolean as a numeric feature (1 for true, 0 for false); null otherwise."""
    return coalesce(as_number(text), as_boolean(text).cast("double"))
