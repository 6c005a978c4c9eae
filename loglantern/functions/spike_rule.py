"""The spike rule: a value is a spike if it is strictly greater than ``mean + k * sample standard deviation``.

Small counts often equal that threshold exactly, so rounding error in the square root would determine the result.
For ``n`` values with sum ``S`` and sum of squares ``Q``, the rule is therefore evaluated without the square root::

    excess = n * value - S        spread = n * Q - S * S
    excess > 0  and  (n - 1) * excess ** 2 > k ** 2 * n * spread
"""

from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    pandas_udf,
    shiftright,
    sqrt,
    struct,
    when,
)

from loglantern.functions.arrays import bind

# Wide enough for the squares of line counts in the trillions.
WIDE_INTEGER = "decimal(38,0)"

# Doubles represent every integer below this exactly.
_MAX_EXACT_DOUBLE_INT = 2.0**53

# More decimal places in k would overflow WIDE_INTEGER.
_K_DECIMALS = 4

_LOW_BITS = 20


def _squared(k: float) -> Fraction:
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    if Fraction(str(k)).denominator > 10**_K_DECIMALS:
        raise ValueError(f"k may have at most {_K_DECIMALS} decimal places, got {k}")
    return Fraction(str(k)) ** 2


def compute_moments(
    value: Column, size: Column, total: Column, sum_squares: Column
) -> Column:
    """Return a struct of the ``size``, ``excess`` and ``spread`` used by the spike rule."""
    return struct(
        size.alias("size"),
        (value * size - total).alias("excess"),
        (sum_squares * size - total * total).alias("spread"),
    )


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    size = moments["size"]
    return when(size > 1, sqrt(moments["spread"].cast("double") / size / (size - 1)))


def exceeds_threshold(moments: Column, k: float) -> Column:
    """Evaluate the spike rule at the precision of the moments' data type. Return false for a single value."""
    k_squared = _squared(k)
    size, excess = moments["size"], moments["excess"]
    scaled_excess_sq = excess * excess * (size - 1) * k_squared.denominator
    return (excess > 0) & (
        scaled_excess_sq > moments["spread"] * size * k_squared.numerator
    )


def square_parts(count: Column) -> dict[str, Column]:
    """Split a count's square into three partial products of its high and low bits, so their sums cannot overflow."""
    long_count = count.cast("bigint")
    high = shiftright(long_count, _LOW_BITS)
    low = long_count.bitwiseAND(2**_LOW_BITS - 1)
    return {"_high": high * high, "_cross": 2 * high * low, "_low": low * low}


def window_sums(count: Column, window: WindowSpec) -> Column:
    """Return a struct of the sample size and the sums of the counts and their :func:`square_parts` over a window."""
    part_sums = [
        F.sum(name).over(window).alias(name) for name in ("_high", "_cross", "_low")
    ]
    return struct(
        F.count(count).over(window).alias("size"),
        F.sum(count).over(window).alias("total"),
        *part_sums,
    )


def _evaluate_with_exact_moments(
    count: Column, sums: Column, func: Callable[[Column], Column], headroom: int = 1
) -> Column:
    """Apply ``func`` to the moments, using doubles when exact and much slower decimals for very large counts."""
    size = sums["size"]

    def sum_squares(data_type: str) -> Column:
        return (
            sums["_high"].cast(data_type) * 2**_LOW_BITS + sums["_cross"]
        ) * 2**_LOW_BITS + sums["_low"]

    def build_moments(data_type: str) -> Column:
        return compute_moments(
            count.cast(data_type),
            size,
            sums["total"].cast(data_type),
            sum_squares(data_type),
        )

    fits_in_double = (
        sum_squares("double") * size * size * size * headroom < _MAX_EXACT_DOUBLE_INT
    )
    return when(fits_in_double, func(build_moments("double"))).otherwise(
        bind(build_moments(WIDE_INTEGER), func)
    )


def count_stddev(count: Column, sums: Column) -> Column:
    """Compute the sample standard deviation of the counts from their :func:`window_sums`."""
    return _evaluate_with_exact_moments(count, sums, sample_stddev)


def is_count_spike(count: Column, sums: Column, k: float) -> Column:
    """Evaluate the spike rule exactly for a count, given the :func:`window_sums` of a window that includes it."""
    k_squared = _squared(k)
    headroom = max(k_squared.numerator, k_squared.denominator)
    return _evaluate_with_exact_moments(
        count, sums, lambda moments: exceeds_threshold(moments, k), headroom
    )


def measurement_moments(values: Column, scale: Column) -> Column:
    """Compute floating-point moments for the first element of a double array, multiplying all values by ``scale``.

    Values are centred on the first element to avoid catastrophic cancellation when they are large and close together.
    """
    zero, size = lit(0.0), F.size(values)

    def accumulate(acc: Column, value: Column) -> Column:
        delta = value * scale - values[0] * scale
        return array(acc[0] + delta, acc[1] + delta * delta)

    return aggregate(
        values,
        array(zero, zero),
        accumulate,
        lambda acc: compute_moments(zero, size, acc[0], acc[1]),
    )


def is_first_value_spike_exact(values: Column, k: float) -> Column:
    """Evaluate the spike rule for the first element of a double array, treating logged decimals as exact fractions.

    No SQL type represents every double exactly, so this uses a pandas UDF. It is intended for the rare windows where
    floating point is inconclusive; a null array skips the computation and returns false.
    """
    k_squared = _squared(k)

    def is_spike(window_values) -> bool:
        exact_values = [Fraction(repr(float(value))) for value in window_values]
        size, total = len(exact_values), sum(exact_values)
        excess = size * exact_values[0] - total
        spread = size * sum(value * value for value in exact_values) - total * total
        return excess > 0 and (size - 1) * excess * excess > k_squared * size * spread

    @pandas_udf("boolean")
    def is_spike_udf(windows: pd.Series) -> pd.Series:
        return windows.map(is_spike, na_action="ignore").eq(True)

    return is_spike_udf(values)
