"""Deduplication of redelivered rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.plans.sizing import broadcast_limit, fits_broadcast

# Spark's bitmaps have a fixed size and do not expand when broadcast. The session's broadcast threshold
# assumes tables that grow many times over in memory, so the bitmaps may exceed it by this factor.
_BITMAP_BYTES = 4096
_BROADCAST_FACTOR = 16


def drop_duplicates_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate identical rows by id, in a batch DataFrame or over the lifetime of a stream.

    In batch mode, Spark deduplicates within each task before the shuffle. In streaming mode it would
    send every duplicate of an id to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([id_col])


def drop_duplicate_payloads(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate large rows by id, reading them once and, for a plain Parquet table, without shuffling them.

    The position of each id's first occurrence is computed from the id column alone. The positions are
    stored in an exact bitmap, with one bit per row regardless of the number of duplicates, which then
    filters the payload scan. By default this supports 1.3 billion rows. Larger tables fall back to the
    shuffle in `drop_duplicates_by_id`, as do tables too small to justify the two extra jobs.
    """
    rows_per_bitmap = 8 * _BITMAP_BYTES
    max_bitmaps = _BROADCAST_FACTOR * broadcast_limit(df.sparkSession) // _BITMAP_BYTES
    is_large_parquet = _is_parquet_table(df) and not fits_broadcast(df)
    if (
        not is_large_parquet
        or len(df.inputFiles()) + df.count() // rows_per_bitmap > max_bitmaps
    ):
        return drop_duplicates_by_id(df, id_col)
    row_index = F.col("_metadata.row_index")
    block = F.xxhash64("_metadata.file_path", F.floor(row_index / rows_per_bitmap))
    bit = row_index % rows_per_bitmap
    indexed = df.select("*", block.alias("_block"), bit.alias("_bit"))
    first_positions = (
        indexed.groupBy(id_col)
        .agg(F.min(F.struct("_block", "_bit")).alias("place"))
        .select("place.*")
    )
    bitmaps = first_positions.groupBy("_block").agg(
        F.bitmap_construct_agg("_bit").alias("_bitmap")
    )
    byte = F.conv(
        F.hex(F.substr("_bitmap", F.shiftright("_bit", 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    deduplicated = indexed.join(F.broadcast(bitmaps), "_block").filter(
        F.bit_get(byte, F.col("_bit") % 8) == 1
    )
    return deduplicated.select(*[f"`{name}`" for name in df.columns])


def _is_parquet_table(df: DataFrame) -> bool:
    """Return whether `df` is a direct Parquet scan, whose row positions are stable across reads."""
    if (
        df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation"
        or not df.inputFiles()
    ):
        return False
    return "row_index" in df.select("_metadata.*").columns
