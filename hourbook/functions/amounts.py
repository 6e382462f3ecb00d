"""Decimal types and null-safe sums for hours and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

AMOUNT_TYPE = "decimal(10,2)"
HOURS_TOTAL_TYPE = "decimal(20,2)"
REVENUE_TYPE = "decimal(28,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def sum_hours(hours: Column | str = "hours") -> Column:
    """Sum hours, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(hours)).cast(HOURS_TOTAL_TYPE)


def sum_revenue(revenue: Column | str) -> Column:
    """Sum revenue without rounding to cents, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(revenue)).cast(REVENUE_TYPE)
