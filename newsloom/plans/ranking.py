"""First row per key, top-N, row numbers and running totals, without sorting a whole group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.literals import literal
from newsloom.plans.sizing import estimated_task_count, num_shuffle_partitions

Order = Sequence[Column | str]

_MAX_MERGED_ROWS = 2_000_000
# Buckets are hash-partitioned, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 4


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Order, *aggregates: Column
) -> DataFrame:
    """Return the first row per key in ascending `order`, with `aggregates` computed over the key's rows.

    Partial aggregation means that a key with millions of duplicates shuffles only one row per task.
    """
    value_cols = [f"`{name}`" for name in frame.columns if name not in keys]
    grouped = frame.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first"), *aggregates
    )
    agg_cols = grouped.columns[len(keys) + 1 :]
    row_cols = [
        name if name in keys else f"_first.`{name}`"
        for name in frame.columns
        if name not in agg_cols
    ]
    return grouped.select(*row_cols, *agg_cols)


def top_n_rows(frame: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first `n` rows in `order`.

    Each task sends its local top `n` to a single final merge. If that would be too many rows in total,
    they are first merged in about sqrt(tasks) groups, as in a two-level tree reduction.
    """
    n_tasks = estimated_task_count(frame)
    if n * n_tasks > _MAX_MERGED_ROWS:
        merge_groups = frame.withColumn(
            "_lane", F.spark_partition_id() % math.isqrt(n_tasks)
        )
        frame = top_rows_per_group(merge_groups, ["_lane"], order, n, "_rank").drop(
            "_lane", "_rank"
        )
    return frame.orderBy(*order).limit(n)


def top_rows(
    frame: DataFrame, order: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows in `order`, ranked from 1."""
    return top_n_rows(frame, order, n).withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order))
    )


def top_rows_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group in `order`, ranked from 1.

    For `n` up to `windowGroupLimitThreshold`, Spark limits each group within every task before the
    shuffle. For larger `n`, the same limit is applied explicitly with a window per input partition.
    """

    def limit_per_group(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        frame = limit_per_group(
            frame.withColumn("_task", F.spark_partition_id()), *group_cols, "_task"
        ).drop("_task")
    return limit_per_group(frame, *group_cols)


def range_bucket(frame: DataFrame, column: str, n_buckets: int | None = None) -> Column:
    """Return a bucket id that is non-decreasing in the numeric `column`, with roughly equal rows per bucket.

    The boundaries are estimated once and embedded as literals, so a recomputed task assigns the same buckets.
    """
    default_buckets = _BUCKETS_PER_TASK * num_shuffle_partitions(frame.sparkSession)
    n_buckets = n_buckets or default_buckets
    probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
    boundaries = sorted(
        set(frame.approxQuantile(column, probabilities, 0.5 / default_buckets))
    )
    boundary_array = literal(boundaries, "array<double>")
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def binary_search(bucket: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, bucket + stride - 1) <= F.col(column), bucket + stride
        ).otherwise(bucket)

    return F.aggregate(literal(strides, "array<int>"), F.lit(0), binary_search)


def hash_bucket(frame: DataFrame, key: Column) -> Column:
    """Like `range_bucket` for a uniform 64-bit key, whose leading bits give balanced buckets without estimation."""
    return F.shiftright(
        key,
        63
        - (_BUCKETS_PER_TASK * num_shuffle_partitions(frame.sparkSession)).bit_length(),
    )


def with_running_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum in `order` as `<name>` and its group total as `<name>_total`.

    `bucket` must be non-decreasing in `order`, and group keys must not be null. Each bucket of a group
    is sorted independently, and its running sums are offset by the totals of the preceding buckets.
    """
    # A non-nullable bucket avoids an inferred null filter that would prevent shuffle reuse between the join sides.
    bucketed = frame.withColumn("_band", F.coalesce(bucket, F.lit(0)))
    keys = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    bucket_sums = bucketed.groupBy(*keys).agg(
        *[F.sum(col).alias(name) for name, col in measures.items()]
    )
    offsets = bucket_sums.select(
        *keys,
        F.struct(
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in measures
            ]
        ).alias("_before"),
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    running_sums = {
        name: F.col(f"_before.{name}") + F.sum(col).over(bucket_window)
        for name, col in measures.items()
    }
    return (
        bucketed.join(offsets, keys).withColumns(running_sums).drop("_band", "_before")
    )


def with_row_number(
    frame: DataFrame, group_cols: Sequence[str], order: Order, bucket: Column
) -> DataFrame:
    """Add a 1-based row number within each group as `position` and the group size as `position_total`."""
    return with_running_totals(frame, group_cols, order, bucket, {"position": F.lit(1)})
