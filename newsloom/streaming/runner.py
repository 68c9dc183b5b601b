"""Helpers for reading file streams and writing their micro-batches to tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources import files

# Called with the micro-batch DataFrame, the job's output directory and the batch ID.
BatchWriter = Callable[[DataFrame, str, int], None]

# IDs are kept in state without a watermark, so the state needs off-heap storage and changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available files once, or run until stopped if `poll_every` is set (e.g. "1 minute")."""

    poll_every: str | None = None
    files_per_batch: int = 1000


def read_stream(
    spark: SparkSession, path: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_file(spark, files.find_first_existing_path(spark, path)):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_stream(
    stream: DataFrame, store: BatchWriter, output: str, pace: TriggerConfig
) -> None:
    """Start a query with `running_stream` and block until it terminates."""
    with running_stream(stream, store, output, pace) as query:
        query.awaitTermination()


@contextmanager
def running_stream(
    stream: DataFrame, store: BatchWriter, output: str, pace: TriggerConfig
) -> Iterator[StreamingQuery]:
    """Pass each micro-batch to `store`, resuming from the checkpoint in `output`, and stop the query on exit.

    On restart, Spark replays the unfinished batch with the same batch ID, which overwrites anything that
    batch had already written to a `BatchTable`.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: store(batch_df, output, batch_id)
    )
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    with _temporary_session_defaults(
        spark, _STATE_STORE_SETTINGS | _get_state_partition_settings(spark)
    ):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    try:
        yield query
    finally:
        query.stop()


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Use one state partition per core if the core count is fixed, since every batch opens every state partition."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
