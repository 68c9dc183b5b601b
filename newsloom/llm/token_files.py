"""Read and write a tokenized corpus, Huffman-encoded using its own token frequencies.

A token directory contains two Parquet tables. `code` holds `id, n_bits`, which define the canonical code.
`blocks` holds one independently decodable block per document, in ascending id order:

    doc_id            the document id
    start, n_tokens   its offset and length in the corpus token stream
    payload           its codewords, most significant bit first
    checkpoints       the bit offset in the payload of every 256th token
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.literals import literal
from newsloom.llm.batches import split_batches_by_size
from newsloom.llm.corpus import (
    select_unique_documents,
    id_range,
    partition_by_id_range,
    stage,
)
from newsloom.llm.huffman import MAX_CODE_BITS, CanonicalCode, code_lengths
from newsloom.llm.ragged import (
    Ragged,
    cut,
    lengths_to_offsets,
    concat_ranges,
    gather_slices,
)
from newsloom.llm.tokenizing import DocumentTokenizer, coalesce_small_partitions
from newsloom.plans.arrays import sum_over_tasks
from newsloom.plans.sizing import (
    collect_small,
    num_shuffle_partitions,
    create_local_frame,
)

CHECKPOINT_TOKENS = 256

_CODE_SCHEMA = "id int, n_bits int"
_ENCODED_BLOCKS_SCHEMA = (
    "doc_id long, n_tokens long, payload binary, checkpoints array<long>"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, path: str, max_bits: int = 20
) -> None:
    """Tokenize documents and write them to a new token directory at `path`. Encoding happens before sorting.

    Null or empty text yields only the end-of-document id. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    n_ids = tokenizer.n_ids()
    id_dtype = np.min_scalar_type(n_ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in tokenizer.encode(batches):
            packed_ids = Ragged(ids.values.astype(id_dtype), ids.offsets).to_binary()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, "ids": packed_ids}
            )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            Ragged.from_binary(batch["ids"], id_dtype).values
            for batch in split_batches_by_size(batches, "ids")
        )
        return sum(
            (np.bincount(ids, minlength=n_ids) for ids in chunks), np.zeros(n_ids)
        )

    documents = coalesce_small_partitions(select_unique_documents(docs))
    tokens = stage(
        documents.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary"),
        "tokens",
    )
    bit_lengths = code_lengths(
        np.rint(sum_over_tasks(tokens.select("ids"), count_tokens, (n_ids,))), max_bits
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalCode(bit_lengths)
        for batch in split_batches_by_size(batches, "ids"):
            ids = Ragged.from_binary(batch["ids"], id_dtype)
            payloads, bit_offsets = codec.encode(ids)
            rows, token_offsets, _ = cut(ids.lengths, CHECKPOINT_TOKENS)
            checkpoints = (
                bit_offsets[ids.offsets[rows] + token_offsets]
                - 8 * payloads.offsets[rows]
            )
            encoded = batch.drop_columns("ids").append_column(
                "payload", payloads.to_binary()
            )
            yield encoded.append_column(
                "checkpoints",
                Ragged(checkpoints, lengths_to_offsets(np.bincount(rows))).to_lists(),
            )

    _assign_stream_offsets(
        tokens.mapInArrow(encode, _ENCODED_BLOCKS_SCHEMA), tokens
    ).write.parquet(f"{path}/blocks", compression="none")
    # Write the code table last: readers require it, so an incomplete directory cannot be read.
    used_ids = np.flatnonzero(bit_lengths)
    create_local_frame(
        spark, zip(used_ids.tolist(), bit_lengths[used_ids].tolist()), _CODE_SCHEMA
    ).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read a token directory as `doc_id, start, n_tokens, ids` (little-endian unsigned 32-bit integers).

    Documents are clipped to the token stream range `[start, end)` and decoded from the nearest checkpoints.
    """
    bits_by_id = dict(
        collect_small(
            spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code"),
            "code words",
            1 << MAX_CODE_BITS,
        )
    )
    bit_lengths = np.zeros(max(bits_by_id, default=0) + 1, np.uint8)
    bit_lengths[list(bits_by_id)] = list(bits_by_id.values())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalCode(bit_lengths)
        for batch in split_batches_by_size(batches, "payload"):
            payloads = Ragged.from_binary(batch["payload"])
            checkpoints = Ragged.from_lists(batch["checkpoints"])
            doc_starts = batch["start"].to_numpy()
            doc_lengths = batch["n_tokens"].to_numpy()
            lower = np.maximum(start - doc_starts, 0)
            upper = np.minimum(end - doc_starts, doc_lengths)
            first_checkpoint, n_skipped = np.divmod(lower, CHECKPOINT_TOKENS)
            rows, _, counts = cut(upper - lower + n_skipped, CHECKPOINT_TOKENS)
            bit_offsets = (
                checkpoints.values[
                    concat_ranges(
                        checkpoints.offsets[:-1] + first_checkpoint, np.bincount(rows)
                    )
                ]
                + 8 * payloads.offsets[rows]
            )
            ids = codec.decode(payloads.values, bit_offsets, counts)
            ids_in_range = gather_slices(
                ids,
                lengths_to_offsets(upper - lower + n_skipped)[:-1] + n_skipped,
                upper - lower,
            ).to_binary()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": doc_starts + lower,
                    "n_tokens": upper - lower,
                    "ids": ids_in_range,
                }
            )

    blocks = spark.read.schema(f"{_ENCODED_BLOCKS_SCHEMA}, start long").parquet(
        f"{path}/blocks"
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(end)
    )
    return blocks.filter(overlaps).mapInArrow(decode, _DOCUMENTS_SCHEMA)


def _assign_stream_offsets(blocks: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Sort blocks by id and add `start`: the running token count within an id range plus the total of earlier ranges."""
    range_col = id_range(token_counts)
    n_ranges = num_shuffle_partitions(token_counts.sparkSession)
    totals = dict(
        collect_small(
            token_counts.groupBy(range_col).sum("n_tokens"), "id ranges", n_ranges
        )
    )
    range_offsets = literal(
        list(
            accumulate((totals.get(index, 0) for index in range(n_ranges)), initial=0)
        ),
        "array<bigint>",
    )
    preceding_rows = (
        Window.partitionBy("id_range")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.get(range_offsets, "id_range") + F.zeroifnull(
        F.sum("n_tokens").over(preceding_rows)
    )
    return (
        partition_by_id_range(blocks.withColumn("id_range", range_col), "id_range")
        .withColumn("start", start)
        .drop("id_range")
    )
