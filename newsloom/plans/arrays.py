"""Sum fixed-size arrays across partitions, which iterative models use to aggregate their statistics."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import lists_to_matrix, matrix_to_lists
from newsloom.plans.sizing import estimated_task_count

_CHUNK_SIZE = 4096
_MAX_ARRAYS_PER_SUM = 1_000


def sum_over_tasks(
    frame: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `aggregate_partition` to each partition and return the element-wise sum of the resulting arrays.

    The arrays are split into chunks and summed through a shuffle, in two stages if there are many tasks, so
    only the final sum is collected to the driver.
    """
    size = math.prod(shape)
    n_chunks = size // _CHUNK_SIZE + 1

    def aggregate_to_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        padded = np.zeros((n_chunks, _CHUNK_SIZE))
        padded.reshape(-1)[:size] = aggregate_partition(batches).ravel()
        yield pa.record_batch(
            {"chunk": np.arange(n_chunks), "values": matrix_to_lists(padded)}
        )

    sum_expr = Summarizer.sum(F.col("values")).alias("values")
    partials = frame.mapInArrow(
        aggregate_to_chunks, "chunk bigint, values array<double>"
    )
    partials = partials.withColumn("values", array_to_vector(F.col("values")))
    if (n_tasks := estimated_task_count(frame)) > _MAX_ARRAYS_PER_SUM:
        partials = (
            partials.withColumn("lane", F.spark_partition_id() % math.isqrt(n_tasks))
            .groupBy("chunk", "lane")
            .agg(sum_expr)
        )
    sums = (
        partials.groupBy("chunk")
        .agg(sum_expr)
        .withColumn("values", vector_to_array(F.col("values")))
        .toArrow()
    )
    total = np.zeros((n_chunks, _CHUNK_SIZE))
    total[sums["chunk"].to_numpy()] = lists_to_matrix(
        sums["values"].combine_chunks(), _CHUNK_SIZE
    )
    return total.ravel()[:size].reshape(shape)
