"""Numeric column expressions for values that may be missing (null or NaN)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, stddev_pop, when


def present(value: Column | str) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons never match it."""
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Sum the non-missing values in a group, returning 0 if there are none."""
    return coalesce(F.sum(present(value)), lit(0.0))


def hours(seconds: Column | str) -> Column:
    """Sum a group's durations in seconds and convert the total to hours."""
    return total(seconds) / 3600


def deviation(value: Column | str) -> Column:
    """Return a group's population standard deviation, which is exactly 0 if all values are equal.

    Merging partial aggregates can introduce rounding error that would change the result of a strict outlier test.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def is_within_tolerance(
    value: Column, mean: Column, std: Column, tolerance: Column | float
) -> Column:
    """Return whether a value is strictly within `tolerance` standard deviations of the mean."""
    return F.abs(value - mean) < std * tolerance


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without losing precision on 64-bit values."""
    return call_function("div", dividend, lit(divisor))
