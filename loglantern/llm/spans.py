"""Finding and replacing spans of text with built-in expressions alone.

Positions count code points from 0, and an end is exclusive. The expressions stay near linear in a text with very
many spans, where ``substring`` and appending to an array would each be quadratic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from loglantern.functions.arrays import bind

_SCAN_BLOCK_SIZE = 256
_CHUNK_CHARS = 512


def _floor_div(dividend: Column, divisor: int) -> Column:
    return floor(dividend / divisor).cast("int")


def _last(values: Column) -> Column:
    return element_at(values, -1)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, and then what an associative ``combine`` gives over the first one, two, ... non-negative ``values``."""
    zero = lit([0]).cast("array<int>")

    def scan(block: Column) -> Column:
        scanned = aggregate(
            block, zero, lambda done, x: concat(done, array(combine(_last(done), x)))
        )
        return F.slice(scanned, 2, _SCAN_BLOCK_SIZE)

    def extend(done: Column, block: Column) -> Column:
        return concat(done, transform(block, lambda x: combine(_last(done), x)))

    def in_blocks(bound: Column) -> Column:
        firsts = sequence(lit(1), size(bound) + 1, lit(_SCAN_BLOCK_SIZE))
        return aggregate(
            transform(firsts, lambda at: scan(F.slice(bound, at, _SCAN_BLOCK_SIZE))),
            zero,
            extend,
        )

    return bind(values, in_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping, non-empty matches as ``array<struct<start, end, value>>``."""

    def locate(values: Column) -> Column:
        def spans(ends: Column) -> Column:
            return transform(
                values,
                lambda value, at: struct(
                    (ends[at + 1] - F.length(value)).alias("start"),
                    ends[at + 1].alias("end"),
                    value.alias("value"),
                ),
            )

        steps = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: F.length(concat_ws("", gap, value)),
        )
        return when(
            size(values) > 0, bind(prefix_scan(steps, lambda a, b: a + b), spans)
        ).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate)


def split_into_chunks(text: Column) -> Column:
    """The text in pieces of equal length, from which :func:`text_between` cuts without walking from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``; empty unless ``end`` is the greater."""
    skipped = start % _CHUNK_CHARS
    length = greatest(end - start, lit(0))
    needed = F.slice(
        chunks,
        _floor_div(start, _CHUNK_CHARS) + 1,
        _floor_div(skipped + length, _CHUNK_CHARS) + 1,
    )
    return substring(array_join(needed, ""), skipped + 1, length)


def drop_nested_spans(spans: Column) -> Column:
    """The spans in order of position, less those that lie wholly within others. Of equal ones the first stays."""

    def uncovered(ordered: Column) -> Column:
        reaches = prefix_scan(ordered["end"], greatest)
        return bind(
            reaches,
            lambda reach: F.filter(ordered, lambda span, at: span["end"] > reach[at]),
        )

    keyed = transform(
        spans,
        lambda span, at: struct(span["start"], -span["end"], at, span.alias("span")),
    )
    return bind(sort_array(keyed)["span"], uncovered)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place. No character under any span stays."""

    def rebuild(chunks: Column, ordered: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            resume = coalesce(get(ordered, at - 1)["end"], lit(0))
            return concat(
                substring_from_chunks(chunks, resume, span["start"]),
                span["replacement"],
            )

        return concat(
            array_join(transform(ordered, up_to), ""),
            substr(text, _last(ordered)["end"] + 1),
        )

    rebuilt = bind(
        split_into_chunks(text),
        lambda chunks: bind(
            drop_nested_spans(spans), lambda ordered: rebuild(chunks, ordered)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
