"""Numeric expressions whose edge cases Spark's defaults get wrong.

Spark runs with ANSI mode on, where a division by zero fails the job, so every
ratio here spells out its zero branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

POS_INF = float("inf")
NEG_INF = float("-inf")


def round_half_even(col, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding of NumPy and pandas.

    ``F.round`` rounds half up and ``F.bround`` rounds the decimal text, which
    differ from this for values such as 1.015.
    """
    scale = float(10**digits)
    return F.rint(as_column(col) * F.lit(scale)) / F.lit(scale)


def rate_per_hour(amount, minutes) -> Column:
    """amount / (minutes / 60); over zero minutes +inf, -inf or null for 0/0."""
    a, m = as_column(amount), as_column(minutes)
    return (
        F.when(m != 0, a / (m / F.lit(60.0)))
        .when(a > 0, F.lit(POS_INF))
        .when(a < 0, F.lit(NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def rate_per_hour_or_null(amount, minutes) -> Column:
    """As ``rate_per_hour`` but null wherever the result would be infinite."""
    a, m = as_column(amount), as_column(minutes)
    return F.when(m != 0, a / (m / F.lit(60.0)))


def per_unit(amount, units) -> Column:
    """amount / units when units > 0, else amount itself (division by one)."""
    a, u = as_column(amount), as_column(units)
    return F.when(u > 0, a / u).otherwise(a)


def scaled_ratio(numerator, denominator, scale: float) -> Column:
    """numerator * scale / denominator; null when either is null or the denominator is 0."""
    n, d = as_column(numerator), as_column(denominator)
    return F.when(d != 0, n * F.lit(float(scale)) / d)


def finite_or_null(col) -> Column:
    """Null in place of +/-infinity, for stores that cannot hold it."""
    c = as_column(col)
    return F.when(F.abs(c) != F.lit(POS_INF), c)
