"""Ratios and percentages that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a percentage, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, treating 0/0 as 0 as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
