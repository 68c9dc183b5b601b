"""Find the document hash keys that occur more than once in the corpus.

There is a key for every few bytes of text, and most are unique. As Spark rows they would be several times
larger than the corpus, so they are shuffled in compressed blocks: records are bucketed by key for
counting, then those with duplicate keys are bucketed by document.

Records are the columns of an int64 matrix. Its first row holds uniformly distributed keys of `KEY_BITS`
bits and its second holds the document ids; any other rows are passed through unchanged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import split_batches_by_size, gathered
from newsloom.llm.corpus import collect_largest
from newsloom.llm.ragged import find, mix64, find_run_offsets
from newsloom.plans.sizing import num_shuffle_partitions

KEY_BITS = 56

_RECORDS_PER_BUCKET = 1_000_000
_FLUSH_BYTES = 16 << 20
# Maximum output buckets per task, to avoid tiny blocks. Larger bucket counts use multiple shuffle rounds.
_FAN_OUT = 4096
# This sampling fraction is enough to detect a key that occurs in about 2,000 documents.
_SAMPLE_SHARE = 1 / 64
_MIN_SAMPLED = 32
_MAX_HOT_KEYS = 1 << 18
_BLOCKS_SCHEMA = "bucket long, n_records long, block binary"

Extractor = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that are too frequent for a single task, in ascending order, with their estimated counts."""

    keys: np.ndarray
    counts: np.ndarray

    def count_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is not a hot key."""
        return np.append(self.counts, 0)[find(self.keys, keys)]


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert arbitrary unsigned 64-bit hashes to uniformly distributed keys."""
    return (mix64(hashes) >> np.uint64(64 - KEY_BITS)).view(np.int64)


def find_hot_keys(
    documents: DataFrame,
    extractor: Extractor,
    agg_func: Callable[[str], Column] = F.count,
) -> HotKeys:
    """Estimate from a sample which keys have the most records, or the largest `agg_func` over the second row.

    The list is capped in size and only affects partitioning: results are the same with any list.
    """

    def extract_key_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": records[0], "value": records[1]})
            for records in _extract_records(batches, extractor)
        )

    sampled = documents.sample(_SAMPLE_SHARE, seed=0).mapInArrow(
        extract_key_values, "key long, value long"
    )
    counts = (
        sampled.groupBy("key")
        .agg(agg_func("value").alias("n"))
        .filter(F.col("n") >= _MIN_SAMPLED)
    )
    top_keys = collect_largest(counts, F.col("n"), _MAX_HOT_KEYS).sort_by("key")
    return HotKeys(
        top_keys["key"].to_numpy(),
        (top_keys["n"].to_numpy() / _SAMPLE_SHARE).astype(np.int64),
    )


def map_shared_key_records(
    documents: DataFrame,
    extractor: Extractor,
    bytes_per_key: int,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to the records with duplicate keys, passing all of a document's records in the same call.

    Records are unordered and have an extra row holding the key's count. For a hot key this is an estimate,
    but is consistent across tasks. `bytes_per_key` is the approximate number of text bytes per record.
    """
    hot_keys = find_hot_keys(documents, extractor)
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        num_shuffle_partitions(documents.sparkSession),
        n_bytes // (bytes_per_key * _RECORDS_PER_BUCKET),
    )

    def document_key(records: np.ndarray) -> np.ndarray:
        return hashes_to_keys(records[1].view(np.uint64))

    def skew_aware_key(records: np.ndarray) -> np.ndarray:
        return np.where(
            hot_keys.count_of(records[0]) > 0, document_key(records), records[0]
        )

    key_route = _Route.over(n_buckets, skew_aware_key)
    document_route = _Route.over(n_buckets, document_key)

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in gathered(_extract_records(batches, extractor), _FLUSH_BYTES):
            yield from key_route.pack(np.hstack(chunks)).to_batches()

    def filter_shared_keys(records: np.ndarray) -> pa.Table:
        order = np.argsort(records[0])
        run_offsets = find_run_offsets(records[0, order])
        estimates = hot_keys.count_of(records[0, order[run_offsets[:-1]]])
        counts = np.empty(len(order), np.int64)
        counts[order] = np.repeat(
            np.where(estimates > 0, estimates, np.diff(run_offsets)),
            np.diff(run_offsets),
        )
        return document_route.pack(
            np.vstack([records[:, counts > 1], counts[counts > 1]])
        )

    return document_route.deliver(
        key_route.deliver(
            documents.mapInArrow(extract_and_pack, _BLOCKS_SCHEMA),
            filter_shared_keys,
            _BLOCKS_SCHEMA,
        ),
        func,
        schema,
    )


def _extract_records(
    batches: Iterator[pa.RecordBatch], extractor: Extractor
) -> Iterator[np.ndarray]:
    return (
        records
        for batch in split_batches_by_size(batches, "text")
        for records in extractor(batch)
    )


@dataclass(frozen=True)
class _Route:
    """Shuffles records by the partition key from `address`; round `i` narrows the target to `strides[i]` buckets."""

    n_buckets: int
    address: Callable[[np.ndarray], np.ndarray]
    strides: tuple[int, ...]

    @classmethod
    def over(
        cls, n_buckets: int, key_func: Callable[[np.ndarray], np.ndarray]
    ) -> "_Route":
        n_rounds = max(1, math.ceil(math.log(n_buckets, _FAN_OUT)))
        fan_out = math.ceil(n_buckets ** (1 / n_rounds))
        return cls(
            n_buckets,
            key_func,
            tuple(fan_out**rounds_left for rounds_left in reversed(range(n_rounds))),
        )

    def pack(self, records: np.ndarray) -> pa.Table:
        """Serialize records into one compressed block per bucket for the first shuffle round."""
        buckets = (self.address(records) >> (KEY_BITS - 31)) * self.n_buckets >> 31
        buckets = (
            buckets // self.strides[0] * self.strides[0]
            + TaskContext.get().partitionId() % self.strides[0]
        )
        order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
        run_offsets = find_run_offsets(buckets[order])
        compress = zstandard.ZstdCompressor(1).compress
        # Group bytes by significance (byte shuffling) so that ids and counts compress well.
        chunks = (
            records.take(order[start:end], axis=1)
            for start, end in zip(run_offsets, run_offsets[1:])
        )
        blocks = [
            compress(chunk[..., None].view(np.uint8).swapaxes(1, 2).tobytes())
            for chunk in chunks
        ]
        columns = {
            "bucket": buckets[order[run_offsets[:-1]]],
            "n_records": np.diff(run_offsets),
        }
        return pa.table(columns | {"block": pa.array(blocks, pa.binary())})

    def deliver(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle records to their final buckets and apply `func` to each bucket."""
        if len(self.strides) == 1:
            return _apply_per_bucket(blocks, func, schema)
        next_route = _Route(self.n_buckets, self.address, self.strides[1:])
        return next_route.deliver(
            _apply_per_bucket(blocks, next_route.pack, _BLOCKS_SCHEMA), func, schema
        )


def _apply_per_bucket(
    blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
) -> DataFrame:
    def unpack_and_apply(bucket: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = (
            np.frombuffer(decompress(block.as_py()), np.uint8).reshape(
                -1, 8, n_records.as_py()
            )
            for n_records, block in zip(bucket["n_records"], bucket["block"])
        )
        return func(
            np.hstack(
                [
                    chunk.swapaxes(1, 2).copy().view(np.int64)[..., 0]
                    for chunk in byte_planes
                ]
            )
        )

    return blocks.groupBy("bucket").applyInArrow(unpack_and_apply, schema)
