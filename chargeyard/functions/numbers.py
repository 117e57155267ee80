"""Exact summation, rounding and comparison of decimal readings at floating-point speed.

A meter reading of 0.1 has no exact binary representation, so a plain sum depends on row order and a
value exactly at a threshold can compare as above or below it. Spark's decimal type avoids both
problems, but is many times slower and overflows on corrupt readings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from chargeyard.functions import ColumnOrName, as_column

# Larger than the relative error of a few floating-point operations, and smaller than the relative
# difference between two numbers with 14 significant digits.
_FLOAT_TOLERANCE = 2.0**-49


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither infinite nor NaN; null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def round_half_away(value: ColumnOrName, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimal places, tolerating floating-point error."""
    rounded = rint(as_column(value) * (10**scale * (1 + _FLOAT_TOLERANCE)))
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / 10**scale + 0.0


def exceeds(value: Column, limit: Column) -> Column:
    """Return whether ``value`` is strictly above ``limit``, ignoring floating-point error."""
    return value - limit > F.abs(limit) * _FLOAT_TOLERANCE


def decimal_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum readings with up to nine decimal places in fixed point."""
    integer_part = rint(value)
    scaled_fraction = rint((as_column(value) - integer_part) * 1e9)
    return (F.sum(integer_part) * 1e9 + F.sum(scaled_fraction)) / 1e9


def stable_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum arbitrary doubles reproducibly, regardless of row order.

    Each term is split into high and low parts, both quantized to fixed binary precision, so the
    parts sum without rounding (Demmel and Nguyen, "Fast Reproducible Floating-Point Summation").
    This holds for millions of terms of typical magnitude; beyond that it is as good as a plain sum.
    """
    value = as_column(value)
    high = rint(value * 2.0**20) * 2.0**-20
    low = rint((value - high) * 2.0**50) * 2.0**-50
    return F.sum(high) + F.sum(low)
