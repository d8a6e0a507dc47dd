"""Aggregate functions with well-defined results for empty groups and ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def max_by_weight(value: str, weight: str) -> Column:
    """Return the non-null value with the greatest weight, breaking ties by smallest value."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(-F.col(weight), value)))
