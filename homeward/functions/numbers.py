"""Numeric helpers for ratios, rounding, and null, NaN and infinity handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expm1,
    isnan,
    lit,
    log1p,
    nullifzero,
    try_divide,
    when,
)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(number), number)


def to_number(value: Column) -> Column:
    """Cast a value to double. Return null if the cast fails or the result is not finite."""
    number = value.try_cast("double")
    return when(is_finite(number), number)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two non-negative integers with exact half-up rounding. Return null for a zero denominator.

    Integer arithmetic avoids floating-point rounding errors in cases like 201/200.
    """
    scale = 10**decimals
    scaled_numerator = numerator.cast("decimal(20,0)") * (2 * scale) + denominator
    return call_function("div", scaled_numerator, nullifzero(denominator * 2)) / float(
        scale
    )


def log_days(days: Column) -> Column:
    """Log-transform wait times as ln(1 + days) to compress their long tail for modelling."""
    return log1p(days)


def days_from_log(value: Column) -> Column:
    """Invert ``log_days``, clamping negative wait times to 0. Nulls are preserved."""
    return when(value < 0, 0.0).otherwise(expm1(value))
