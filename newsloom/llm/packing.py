"""Pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two chunks longer than a third of its capacity. These are paired greedily,
the longest with the longest that still fits. Smaller chunks are then placed, longest first, in the
sequence with the least remaining capacity that fits them.

Chunks of equal length are interchangeable, so packing is planned for the whole corpus from its length
histogram. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.llm.corpus import select_unique_documents, stage
from newsloom.llm.ragged import Ragged, cut, lengths_to_offsets
from newsloom.llm.tokenizing import DocumentTokenizer, coalesce_small_partitions
from newsloom.plans.ranking import hash_bucket, with_row_number
from newsloom.plans.sizing import collect_small, create_local_frame

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
_GAP_SORT_KEY = attrgetter("gap")


@dataclass(frozen=True)
class Layout:
    """Packing pattern shared by `count` sequences: ordered (length, chunk count) pairs and `gap` unused tokens."""

    count: int
    gap: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, n_chunks: int) -> "Layout":
        """Return a layout for `count` sequences, each with `n_chunks` chunks of `length` tokens appended."""
        added = ((length, n_chunks),) if n_chunks else ()
        return Layout(count, self.gap - length * n_chunks, self.contents + added)


def chunk_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = 2048
) -> DataFrame:
    """Tokenise documents and split those longer than `capacity` tokens into full chunks plus a remainder.

    Returns `doc_id, piece, start, length, ids`, with token ids as little-endian unsigned 32-bit integers.
    A null or empty text yields one chunk containing the end token. Rows with a null `doc_id` are dropped,
    the rest are deduplicated by `doc_id`, and other columns are ignored.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in tokenizer.encode(batches):
            rows, starts, lengths = cut(token_ids.lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": Ragged(
                        token_ids.values, lengths_to_offsets(lengths)
                    ).to_binary(),
                }
            )

    return coalesce_small_partitions(select_unique_documents(docs)).mapInArrow(
        tokenize_and_chunk, _CHUNKS_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are assigned in hash
    order, so the result does not depend on partitioning. Empty input produces no sequences.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    staged = stage(
        unassigned.select("doc_id", "piece", "length", F.struct("*").alias("row")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(
        collect_small(
            staged.groupBy(valid_length).count(), "piece lengths", capacity + 1
        )
    )
    if None in counts:
        raise InvalidInputError(
            f"{counts[None]:,} pieces do not have between 1 and {capacity} tokens"
        )

    # Safe to broadcast: with few layouts per length and few lengths per layout, size depends on capacity, not the corpus.
    slots = F.broadcast(
        create_local_frame(
            chunks.sparkSession,
            _iter_slots(plan_layouts(counts, capacity)),
            _SLOTS_SCHEMA,
        )
    )
    chunk_hash = F.xxhash64("doc_id", "piece")
    ranked = with_row_number(
        staged,
        ["length"],
        [chunk_hash, "doc_id", "piece"],
        hash_bucket(staged, chunk_hash),
    )
    rank = F.col("position") - 1
    assigned = ranked.join(slots, "length").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    index = rank - F.col("first_rank")
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", index, F.col("per_sequence"))
        ).alias("sequence_id"),
        (F.col("first_offset") + index % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus chunk `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute the sequence layouts that pack `counts[length]` chunks of each length."""
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    layouts = sorted(_pair_large_chunks(large_counts, capacity), key=_GAP_SORT_KEY)
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(layouts, length, counts[length], capacity)
    return layouts


def _pair_large_chunks(counts: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    remaining = dict(counts)
    lengths = sorted(counts)
    empty = Layout(0, capacity)
    while lengths:
        longest = lengths.pop()
        n_unpaired = remaining[longest]
        if 2 * longest <= capacity and n_unpaired > 1:
            yield empty.adding(n_unpaired // 2, longest, 2)
            n_unpaired %= 2
        while n_unpaired and (
            n_candidates := bisect_right(lengths, capacity - longest)
        ):
            match_length = lengths[n_candidates - 1]
            n_pairs = min(n_unpaired, remaining[match_length])
            yield empty.adding(n_pairs, longest, 1).adding(n_pairs, match_length, 1)
            n_unpaired -= n_pairs
            remaining[match_length] -= n_pairs
            if not remaining[match_length]:
                del lengths[n_candidates - 1]
        if n_unpaired:
            yield empty.adding(n_unpaired, longest, 1)


def _place_best_fit(
    layouts: list[Layout], length: int, n_chunks: int, capacity: int
) -> None:
    """Place equal-length chunks. A gap remains the best fit until it is too small, so it is filled in bulk."""
    while n_chunks:
        best_idx = bisect_left(layouts, length, key=_GAP_SORT_KEY)
        needs_new = best_idx == len(layouts)
        layout = (
            Layout(-(-n_chunks // (capacity // length)), capacity)
            if needs_new
            else layouts.pop(best_idx)
        )
        per_sequence = layout.gap // length
        n_placed = min(n_chunks, per_sequence * layout.count)
        n_full, remainder = divmod(n_placed, per_sequence)
        n_partial = 1 if remainder else 0
        for count, n_added in (
            (n_full, per_sequence),
            (n_partial, remainder),
            (layout.count - n_full - n_partial, 0),
        ):
            if count:
                insort(
                    layouts, layout.adding(count, length, n_added), key=_GAP_SORT_KEY
                )
        n_chunks -= n_placed


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield rows that map rank ranges of each chunk length to sequence ids and offsets."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_chunks in layout.contents:
            end_rank = next_rank[length] + layout.count * n_chunks
            yield length, next_rank[length], end_rank, n_chunks, sequence_id, offset
            next_rank[length] = end_rank
            offset += length * n_chunks
        sequence_id += layout.count
