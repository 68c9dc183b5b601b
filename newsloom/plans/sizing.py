"""Size estimates and checks for collect, broadcast and partitioning decisions."""

import math
import statistics
from collections.abc import Iterable, Sequence, Sized
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.errors import InvalidInputError

Rows = TypeVar("Rows", bound=Sized)

MAX_LOOKUP_ROWS = 100_000
# Below this much compressed input, the overhead of another task outweighs the gain.
_MIN_BYTES_PER_TASK = 512 * 1024
_MAX_SAMPLED_FILES = 16


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as a list of classes, raising an error if it exceeds `max_rows`."""
    return _check_row_limit(df.limit(max_rows + 1).collect(), description, max_rows)


def _check_row_limit(rows: Rows, description: str, max_rows: int) -> Rows:
    if len(rows) > max_rows:
        raise InvalidInputError(
            f"Expected at most {max_rows:,} {description}, but there are more"
        )
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert a few Python rows to a local relation, which has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small_arrow(df: DataFrame, description: str) -> pa.Table:
    """Like `collect_small`, but return an Arrow table."""
    return _check_row_limit(
        df.limit(MAX_LOOKUP_ROWS + 1).toArrow(), description, MAX_LOOKUP_ROWS
    )


def materialize_local(df: DataFrame, description: str) -> DataFrame:
    """Materialize a small result as a local relation for reuse or broadcast, enforcing the row limit."""
    return df.sparkSession.createDataFrame(
        collect_small_arrow(df, description), df.schema
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it broadcasts nothing."""
    return _sql_conf(spark).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _sql_conf(spark).numShufflePartitions()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return _sql_conf(spark).filesMaxPartitionBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a plan's source tables; unlike Catalyst's estimate, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    unknown_size = _sql_conf(df.sparkSession).defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)


def estimated_task_count(df: DataFrame) -> int:
    """Estimate the task count as the number of input splits or shuffle partitions, whichever is larger."""
    spark = df.sparkSession
    return max(
        input_bytes(df) // max_partition_bytes(spark), num_shuffle_partitions(spark)
    )


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether `df` is large enough to give every core a full input split."""
    spark = df.sparkSession
    return estimated_bytes(
        df
    ) >= spark.sparkContext.defaultParallelism * max_partition_bytes(spark)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files have too few splits to use the cores.

    A Parquet row group or a multi-line CSV file is read by one task, regardless of its size. An input
    that already has enough splits is returned unchanged.
    """
    spark = df.sparkSession
    n_bytes = min(estimated_bytes(df), input_bytes(df))
    cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _MIN_BYTES_PER_TASK)
    )
    if cores <= 1 or _estimate_scan_tasks(df) > cores / 2:
        return df
    return df.repartition(max(cores, n_bytes // max_partition_bytes(spark)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, avoiding stragglers in passes far costlier than a shuffle."""
    spark = df.sparkSession
    n_bytes = input_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    if n_bytes < cores * _MIN_BYTES_PER_TASK:
        return df
    return df.repartition(
        cores * math.ceil(n_bytes / (cores * max_partition_bytes(spark)))
    )


def _estimate_scan_tasks(df: DataFrame) -> float:
    """Estimate the number of non-empty scan tasks from a sample of the input files."""
    paths = sorted(df.inputFiles())
    if not paths:
        return df.rdd.getNumPartitions()
    if len(paths) >= df.sparkSession.sparkContext.defaultParallelism:
        return len(paths)
    sampled_paths = paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    return len(paths) * statistics.fmean(
        _count_file_splits(df.sparkSession, path) for path in sampled_paths
    )


def _count_file_splits(spark: SparkSession, path: str) -> int:
    """Return the number of tasks that can read one file in parallel."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(path))
    n_bytes = hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path).getLen()
    max_splits = math.ceil(n_bytes / max(1, _sql_conf(spark).filesOpenCostInBytes()))
    if max_splits <= 1 or not path.endswith(".parquet"):
        return 1
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, hadoop_path
    )
    return min(max_splits, footer.getBlocks().size())
