"""Arithmetic helpers that safely handle dirty or empty data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts without overflow or rounding."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def high_precision_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide row counts to 25 decimal places, enough to distinguish any two ratios for up to 10^12 rows."""
    return try_divide(
        numerator.cast("decimal(13,0)"), denominator.cast("decimal(24,0)")
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
