"""Shared helpers for operators whose input is a DataFrame with an integer `doc_id` and a `text` column.

Operators that compare or sort documents require unique ids. They drop rows with a null id and
deduplicate by id, keeping the row whose text sorts first (nulls last).
Row-wise operators return a result for every input row.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.ranking import range_bucket
from newsloom.plans.sizing import (
    collect_small,
    num_shuffle_partitions,
    ensure_parallelism,
)
from newsloom.plans.staging import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEVELS_PER_DOUBLING = 16


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", *order_by: str
) -> DataFrame:
    """Keep the first row for each non-null id, ordered by `order_by` (default: `text`) with nulls last.

    Only the id column is shuffled unless there are duplicates.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    if (
        valid_df.groupBy(F.col(id_col).alias("id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return valid_df
    sort_keys = [
        key for name in order_by or ["text"] for key in (F.isnull(name), F.col(name))
    ]
    row_struct = F.struct("*")
    nested = valid_df.select(
        F.col(id_col).alias("id"),
        row_struct.alias("row"),
        F.struct(*sort_keys).alias("rank"),
    )
    first_row = F.min_by(
        "row", F.struct("rank", F.xxhash64(F.col("row").cast("string")))
    )
    return nested.groupBy("id").agg(first_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, partitioned across the available cores. Null text becomes an empty string."""
    return ensure_parallelism(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but deduplicated by `doc_id`."""
    return select_texts(deduplicate_by_id(docs.select("doc_id", "text")))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_range(docs: DataFrame) -> Column:
    """Return a range partition id that is non-decreasing in `doc_id` and less than the shuffle partition count."""
    return range_bucket(docs, "doc_id", num_shuffle_partitions(docs.sparkSession))


def partition_by_id_range(docs: DataFrame, *order_by: str) -> DataFrame:
    """Repartition using `id_range` as the partition id, then sort each partition by `order_by` and `doc_id`."""
    partitioned = docs.repartitionById(
        num_shuffle_partitions(docs.sparkSession), F.col("id_range")
    )
    return partitioned.sortWithinPartitions(*order_by, "doc_id")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are no longer needed afterwards, so eager shuffle cleanup is enabled.
    """
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df, name, compression="zstd")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `groupBy(key).agg(...)` for joining back to a DataFrame whose join key may be skewed.

    Spark's skew join optimization only applies when both sides come directly from a shuffle. Returning
    the key as an aggregate hides this side's existing partitioning, which forces that shuffle.
    """
    return (
        df.groupBy(F.col(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_group")
    )


def collect_largest(df: DataFrame, value: Column, max_rows: int) -> pa.Table:
    """Collect all rows whose positive `value` meets the lowest threshold that yields at most `max_rows` rows.

    The threshold comes from a histogram, which avoids merging large top-N lists in a single task.
    """
    binned = stage(
        df.withColumn("level", F.floor(F.log2(value) * _LEVELS_PER_DOUBLING)), "levels"
    )
    histogram = sorted(
        collect_small(binned.groupBy("level").count(), "levels"), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_rows
    ]
    return (
        binned.filter(F.col("level") >= min(levels, default=math.inf))
        .drop("level")
        .toArrow()
    )
