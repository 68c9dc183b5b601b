"""Staging of intermediate results that survive executor loss, and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from newsloom.errors import InvalidInputError
from newsloom.plans.sizing import saturates_cluster, fits_broadcast

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="newsloom-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder for the life of the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise InvalidInputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_local_temp_dir().name).as_uri()


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, name: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it as Parquet under the shared directory and reading it back.

    The output is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = work_folder(spark, name)
    frame.write.partitionBy(*partition_by).parquet(path, compression=compression)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(frame.schema).parquet(path)


def with_accurate_stats(frame: DataFrame, name: str) -> DataFrame:
    """Materialize an aggregate that looks too large to broadcast; Catalyst assumes it has as many rows as its input."""
    return frame if fits_broadcast(frame) else materialize(frame, name)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context; lost blocks are recomputed."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_fits(examples: DataFrame, fits: Iterable[Callable[[], Result]]) -> list[Result]:
    """Fit models on `examples` concurrently if one fit would leave cores idle, else sequentially to limit caching."""
    return (
        [fit() for fit in fits]
        if saturates_cluster(examples)
        else run_concurrently(examples.sparkSession, fits)
    )
