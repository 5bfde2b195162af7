"""Exact decimal rounding of measures.

Means of one-decimal readings often land exactly on a half, and floating-point averages make
such ties engine-dependent. Every value is therefore first taken as a whole number of
millionths, means are formed from integer sums, and rounding to one decimal is done in
integers, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
MICROS_PER_TENTH = 100_000


def finite(x: Column) -> Column:
    """The value, or null when it is NaN or infinite."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def micros(x: Column) -> Column:
    """The value as its nearest whole number of millionths (bigint); null if not finite."""
    return F.round(finite(x) * F.lit(MICROS_PER_UNIT)).try_cast("bigint")


def tenths_half_away(total_micros: Column, count: Column) -> Column:
    """total_micros / count in tenths, rounded half away from zero, as a double; null if count is 0."""
    den = count.cast("bigint") * F.lit(MICROS_PER_TENTH)
    half = F.call_function("div", den, F.lit(2))
    mag = F.call_function("div", F.abs(total_micros) + half, den)
    tenths = F.signum(total_micros).cast("bigint") * mag
    return F.when(count > 0, tenths.cast("double") / F.lit(10.0))


def round1(x: Column) -> Column:
    """One value rounded to one decimal, halves away from zero; null if not finite."""
    return F.round(finite(x), 1)


def max1(x: Column) -> Column:
    """Aggregate: the largest finite value, rounded to one decimal."""
    return round1(F.max(finite(x)))


def min1(x: Column) -> Column:
    """Aggregate: the smallest finite value, rounded to one decimal."""
    return round1(F.min(finite(x)))


def mean1(x: Column) -> Column:
    """Aggregate: the exact mean of the finite values in millionths, rounded to one decimal.

    Where values or their sum are too large for whole millionths, it is the floating-point mean.
    """
    m = micros(x)
    exact = tenths_half_away(F.try_sum(m), F.count(m))
    return F.coalesce(F.when(F.count(m) == F.count(finite(x)), exact), round1(F.avg(finite(x))))


def fmt1(x: Column) -> Column:
    """Text of a one-decimal number, such as 35.0 or -2.5; null for null."""
    return F.when(x.isNotNull(), F.format_string("%.1f", x))
