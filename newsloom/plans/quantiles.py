"""Exact quantiles computed without buffering a whole group in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.plans.ranking import range_bucket, with_running_totals


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a column for each named quantile, interpolated linearly between ranks.

    Spark's `percentile` holds every distinct value of a group in one buffer. This counts each distinct
    value first and ranks them by range bucket, so continuous scores stay distributed.
    """
    non_null = df.filter(F.col(column).isNotNull())
    counts = non_null.groupBy(*group_cols, column).count()
    ranked = with_running_totals(
        counts,
        group_cols,
        [column],
        range_bucket(non_null, column),
        {"seen": F.col("count")},
    )

    def quantile(probability: float) -> Column:
        position = (F.col("seen_total") - 1) * probability
        lower = F.min(F.when(F.col("seen") > F.floor(position), F.col(column)))
        upper = F.min(F.when(F.col("seen") > F.ceil(position), F.col(column)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*group_cols).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )


def median_from_counts(value_col: str, frequency_col: str = "count") -> Column:
    """Return the exact median from a frequency table of a low-cardinality integer column, such as a year."""
    return F.percentile(value_col, 0.5, F.col(frequency_col))
