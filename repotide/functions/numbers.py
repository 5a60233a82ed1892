"""Null-safe helpers for sums and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def total(count: Column | str) -> Column:
    """Sum a group's counts, returning 0 if they are all null."""
    return zero_if_null(F.sum(count))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(lit(100.0) * numerator, denominator)
