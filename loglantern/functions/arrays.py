"""Array expressions that run in near-linear time, even for very long messages."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression used inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single plan node; ``F.lit`` would create one node per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_range(length: Column) -> Column:
    """Return the integers 0 to ``length`` - 1, or an empty array if ``length`` is 0."""
    return F.slice(sequence(lit(0), length), 1, length)


def value_counts(values: Column) -> Column:
    """Count the occurrences of each distinct element in a null-free array, as ``array<struct<value, repeats>>``."""

    def make_entry(value: Column, count: Column) -> Column:
        return struct(value.alias("value"), count.alias("repeats"))

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.filter(
            index_range(F.size(sorted_values)),
            lambda i: ~sorted_values[i].eqNullSafe(get(sorted_values, i + 1)),
        )
        return bind(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: make_entry(
                    sorted_values[end], end - coalesce(get(ends, i - 1), lit(-1))
                ),
            ),
        )

    def count_values(arr: Column) -> Column:
        all_distinct = F.size(array_distinct(arr)) == F.size(arr)
        unit_counts = transform(arr, lambda value: make_entry(value, lit(1)))
        return when(all_distinct, unit_counts).otherwise(
            bind(sort_array(arr), run_length_encode)
        )

    return bind(values, count_values)


def densify(entries: Column, size: int) -> Column:
    """Expand ``array<struct<position, value>>``, sorted by position, into a dense array of ``size`` doubles."""

    def expand(bound_entries: Column) -> Column:
        def zeros_before(position: Column, entry_index: Column) -> Column:
            prev_position = coalesce(
                get(bound_entries, entry_index - 1)["position"], lit(-1)
            )
            return array_repeat(lit(0.0), position - prev_position - 1)

        segments = transform(
            bound_entries,
            lambda entry, i: array_append(
                zeros_before(entry["position"], i), entry["value"].cast("double")
            ),
        )
        return concat(flatten(segments), zeros_before(lit(size), F.size(bound_entries)))

    return bind(entries, expand)
