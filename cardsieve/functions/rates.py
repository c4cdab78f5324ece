"""Ratios of counts, computed with integer arithmetic so that ties round consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(column: Column | str) -> Column:
    """Cast to `decimal(38,0)`, for products of counts that would overflow a bigint."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null when the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a count and round to the nearest integer, with ties away from zero."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(
        2 * to_wide_decimal(dividend) + rounding_offset, 2 * to_wide_decimal(divisor)
    )


def rate_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded half up to four decimal places, or null when `denominator` is 0."""
    return (
        divide_half_up(
            to_wide_decimal(numerator) * 1_000_000, to_wide_decimal(denominator)
        )
        / 10_000
    )


def unrounded_pct(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null when `denominator` is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def count_total(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))
