"""Exact substring deduplication using suffix arrays.

A window is a fixed-length byte string within one document. A byte is removed if it is in a window that
also occurs earlier in the corpus: in a document with a smaller id, or at a lower offset in the same one.

Identical windows must end up in the same suffix array, so the corpus is sharded by content. A window's
key is its minimizer: the minimum hash of its substrings of about a third of its length. Consecutive
windows with the same key form a segment.

1. Count the keys. A segment whose key occurs once cannot be a duplicate and is never shuffled.
2. Deduplicate the other segments and partition them by key. Near-duplicates and boilerplate create hot
   keys with many distinct segments. Split those segments again using a longer substring, into about
   three parts each, until no hot keys remain.
3. Use each shard's suffix array and longest common prefixes (LCP) to find each window's first occurrence.
4. Mark the remaining windows of those segments as duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.llm.batches import (
    MAX_CHUNK_BYTES,
    split_batches_by_size,
    gathered,
    rebatch_by_key,
)
from newsloom.llm.corpus import select_unique_documents, deduplicate_by_id, stage
from newsloom.llm.ragged import (
    Ragged,
    cut,
    mix64,
    lengths_to_offsets,
    iter_chunk_slices,
    find_run_offsets,
    gather_slices,
)
from newsloom.llm.shared_keys import map_shared_key_records, hashes_to_keys
from newsloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from newsloom.plans.joins import skew_aware_join

_SHARD_BYTES = 3 << 19
# Hash this many windows at a time so the hashes fit in the CPU cache.
_HASHED_WINDOWS = 1 << 16
_MAX_SEGMENT_WINDOWS = 128
# A key with at least this many distinct segments is a hot key.
_CROWD = 2_048
# Bytes of segments that each task buffers for map-side deduplication.
_MAX_MERGE_BYTES = 16 << 20
# Ranges are flattened to [start, end, start, end, ...], with exclusive ends.
_BOUNDS_SCHEMA = "doc_id long, bounds array<long>"


class _Segments(NamedTuple):
    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    may_repeat_itself: np.ndarray


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments by the minimum hash of each window's `width`-byte substrings."""

    window: int
    width: int

    def finer(self) -> "_Segmenter":
        """Return a segmenter with longer substrings, halving the gap between `width` and `window`."""
        return _Segmenter(self.window, (self.window + self.width + 1) // 2)

    def of_texts(self, texts: Ragged) -> Iterator[_Segments]:
        """Yield the segments of entire texts."""
        rows = np.arange(len(texts))
        return self.of_ranges(
            texts,
            rows,
            np.zeros_like(rows),
            np.maximum(texts.lengths - self.window + 1, 0),
        )

    def of_ranges(
        self, texts: Ragged, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[_Segments]:
        """Yield the segments of the given window ranges."""
        range_indices, chunk_offsets, sizes = cut(sizes, _HASHED_WINDOWS)
        rows = rows[range_indices]
        starts = starts[range_indices] + chunk_offsets
        for chunk in iter_chunk_slices(sizes + self.window, _HASHED_WINDOWS):
            byte_offsets, lengths = (
                texts.offsets[rows[chunk]] + starts[chunk],
                sizes[chunk] + self.window - 1,
            )
            data = np.concatenate(
                [
                    texts.values[pos : pos + n]
                    for pos, n in zip(byte_offsets.tolist(), lengths.tolist())
                ]
            )
            segments = self._cut(Ragged(data, lengths_to_offsets(lengths)))
            yield segments._replace(
                row=rows[chunk][segments.row],
                start=starts[chunk][segments.row] + segments.start,
            )

    def _cut(self, texts: Ragged) -> _Segments:
        hashes = _hash_substrings(texts.values, self.width)
        last_offset = self.window - self.width
        minimizers = _sliding_minimum(hashes, last_offset + 1)
        is_window_start = _mark_window_starts(texts, self.window)[: len(minimizers)]
        run_offsets = find_run_offsets(minimizers, is_window_start)
        run_indices, chunk_offsets, sizes = cut(
            np.diff(run_offsets) * is_window_start[run_offsets[:-1]],
            _MAX_SEGMENT_WINDOWS,
        )
        starts = run_offsets[run_indices] + chunk_offsets
        # A segment can contain duplicate windows only if its minimizer occurs again after the first window.
        entry_positions = np.flatnonzero(hashes[last_offset:] == minimizers)
        may_repeat = np.searchsorted(entry_positions, starts + sizes) > np.searchsorted(
            entry_positions, starts + 1
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        return _Segments(
            hashes_to_keys(minimizers[starts]),
            rows,
            starts - texts.offsets[rows],
            sizes,
            may_repeat,
        )


def repeated_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """Return `doc_id, spans` for documents with duplicate text. Spans are the maximal UTF-8 byte ranges to remove.

    Each span has a `start` and an exclusive `end`. Windows are compared against the original input, may
    overlap their earlier occurrence, and never cross documents. Null texts and texts shorter than a window
    have no spans; very long texts are searched in full, in segments. Rows with a null id are dropped, the
    rest are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise InvalidInputError("A window must have at least 2 bytes")
    documents = select_unique_documents(docs)
    segmenter = _Segmenter(window, _floor_power_of_two(max(1, window // 3)))
    candidate_ranges = stage(
        _find_candidate_ranges(documents, segmenter), "suspect-windows"
    )
    passages = documents.join(candidate_ranges, "doc_id").withColumn("start", F.lit(0))
    first_occurrences = _first_ranges(
        reduce(DataFrame.union, _iter_balanced_segments(passages, segmenter)), window
    )

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Candidate ranges contain the first occurrences, so the sorted bounds of both delimit only the duplicates.
            bounds = Ragged.from_lists(batch["bounds"])
            starts = bounds.values[::2]
            ends = bounds.values[1::2]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), bounds.lengths // 2)
            is_nonempty = starts < ends
            doc_ids, merged = _merge_ranges(
                doc_ids[is_nonempty],
                starts[is_nonempty],
                ends[is_nonempty] + window - 1,
            )
            span_structs = pa.StructArray.from_arrays(
                [merged.values[::2], merged.values[1::2]], ["start", "end"]
            )
            span_lists = pa.ListArray.from_arrays(
                (merged.offsets // 2).astype(np.int32), span_structs
            )
            yield pa.record_batch({"doc_id": doc_ids, "spans": span_lists})

    all_bounds = F.sort_array(F.flatten(F.collect_list("bounds")))
    bounds_by_doc = (
        candidate_ranges.union(first_occurrences)
        .groupBy("doc_id")
        .agg(all_bounds.alias("bounds"))
    )
    return stage(
        bounds_by_doc.mapInArrow(
            build_spans, "doc_id long, spans array<struct<start long, end long>>"
        ),
        "repeated-spans",
    )


def remove_spans_as_bytes(text: Column | str, spans: Column | str) -> Column:
    """Return the bytes of `text` with `spans` removed. Null spans remove nothing; null text is treated as empty."""
    return _remove_spans(text, spans, b"".join, "binary")


def remove_spans_as_text(text: Column | str, spans: Column | str) -> Column:
    """Like `remove_spans_as_bytes`, but return a string. Partially removed characters are dropped entirely."""
    return _remove_spans(
        text,
        spans,
        lambda parts: "".join(part.decode(errors="ignore") for part in parts),
        "string",
    )


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Deduplicate documents by id and remove their repeated spans, dropping fully duplicated documents.

    `n_chars` is recomputed if the column exists. All other columns, and all texts without
    repeated spans (including null and empty ones), are unchanged.
    """
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    with_spans = rows.join(repeated_spans(docs, window), "doc_id", "left")
    has_repeats = F.col("spans").isNotNull()
    cleaned = with_spans.withColumn(
        "rest", remove_spans_as_text(F.when(has_repeats, F.col("row.text")), "spans")
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    first_span = F.col("spans")[0]
    remaining = cleaned.filter(
        ~has_repeats
        | (first_span["end"] - first_span["start"] < F.octet_length("row.text"))
    )
    return remaining.select(
        F.when(has_repeats, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _find_candidate_ranges(documents: DataFrame, segmenter: _Segmenter) -> DataFrame:
    def iter_segment_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for segments in segmenter.of_texts(Ragged.from_binary(batch["text"])):
            records = np.stack(
                [
                    segments.key,
                    batch["doc_id"].to_numpy()[segments.row],
                    segments.start,
                    segments.n_windows,
                ]
            )
            yield np.hstack([records, records[:, segments.may_repeat_itself]])

    def to_ranges(records: np.ndarray) -> pa.Table:
        _, doc_ids, starts, sizes, _ = records[:, np.lexsort((records[2], records[1]))]
        doc_ids, bounds = _merge_ranges(doc_ids, starts, starts + sizes)
        return pa.table({"doc_id": doc_ids, "bounds": bounds.to_lists()})

    return map_shared_key_records(
        documents,
        iter_segment_records,
        max(1, segmenter.window // 6),
        to_ranges,
        _BOUNDS_SCHEMA,
    )


def _iter_balanced_segments(
    passages: DataFrame, segmenter: _Segmenter
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments covering every window in `passages`, splitting hot keys to limit skew.

    Identical windows have the same key at every width, so they are always kept or re-split together.
    """
    while segmenter.width < segmenter.window:
        segments = stage(_distinct_segments(passages, segmenter), "segments")
        hot_keys = stage(
            segments.groupBy("key")
            .count()
            .filter(F.col("count") >= _CROWD)
            .select("key"),
            "crowded-keys",
        )
        if hot_keys.isEmpty():
            yield segments
            return
        yield skew_aware_join(segments, hot_keys, "key", "left_anti", id_col="bytes")
        all_windows = F.array(F.lit(0), F.length("bytes") - segmenter.window + 1)
        passages = skew_aware_join(
            segments, hot_keys, "key", "left_semi", id_col="bytes"
        )
        passages = passages.select(
            "doc_id", "start", F.col("bytes").alias("text"), all_windows.alias("bounds")
        )
        segmenter = segmenter.finer()
    yield _distinct_segments(passages, segmenter)


def _distinct_segments(passages: DataFrame, segmenter: _Segmenter) -> DataFrame:
    """Return the bytes and earliest position of each distinct segment within the passages' `bounds`.

    A passage's `start` is its byte offset in the document.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            texts = Ragged.from_binary(batch["text"])
            bounds = Ragged.from_lists(batch["bounds"])
            rows = np.repeat(np.arange(len(batch)), bounds.lengths // 2)
            starts = bounds.values[::2]
            for segments in segmenter.of_ranges(
                texts, rows, starts, bounds.values[1::2] - starts
            ):
                byte_offsets = texts.offsets[segments.row] + segments.start
                lengths = segments.n_windows + segmenter.window - 1
                doc_offsets = batch["start"].to_numpy()[segments.row] + segments.start
                columns = {
                    "key": segments.key,
                    "doc_id": batch["doc_id"].take(segments.row),
                    "start": doc_offsets,
                }
                for chunk in iter_chunk_slices(lengths, MAX_CHUNK_BYTES):
                    segment_bytes = gather_slices(
                        texts.values, byte_offsets[chunk], lengths[chunk]
                    ).to_binary()
                    yield pa.record_batch(columns)[chunk].append_column(
                        "bytes", segment_bytes
                    )

    def extract_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, gathered(extract_segments(batches), _MAX_MERGE_BYTES)
        ):
            content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
            order = np.lexsort(
                (batch["start"].to_numpy(), batch["doc_id"].to_numpy(), content_ids)
            )
            yield from split_batches_by_size(
                [batch.take(order[find_run_offsets(content_ids[order])[:-1]])], "bytes"
            )

    all_segments = passages.mapInArrow(
        extract_and_deduplicate, "key long, doc_id long, start long, bytes binary"
    )
    deduplicated = all_segments.groupBy("key", "bytes").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return deduplicated.select("key", "bytes", "place.*")


def _first_ranges(segments: DataFrame, window: int) -> DataFrame:
    """Return the ranges of windows in `segments` that are first occurrences in the corpus."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "key", _SHARD_BYTES):
            # Sort so that window order within the shard matches corpus order.
            shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            texts = Ragged.from_binary(shard["bytes"])
            bounds = np.flatnonzero(
                np.diff(_mark_first_windows(texts, window), prepend=False, append=False)
            )
            rows = np.searchsorted(texts.offsets, bounds[::2], "right") - 1
            bounds += np.repeat(
                shard["start"].to_numpy()[rows] - texts.offsets[rows], 2
            )
            doc_ids, merged = _merge_ranges(
                shard["doc_id"].to_numpy()[rows], bounds[::2], bounds[1::2]
            )
            yield pa.record_batch({"doc_id": doc_ids, "bounds": merged.to_lists()})

    return (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_first_occurrences, _BOUNDS_SCHEMA)
    )


def _mark_first_windows(texts: Ragged, window: int) -> np.ndarray:
    """Mark the first occurrence in each group of identical windows, which are adjacent in the suffix array."""
    size = len(texts.values)
    suffix_array = build_suffix_array(texts.values)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(texts.values, suffix_array) < window)[suffix_array]
    )
    is_first = np.zeros(size + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(
                _mark_window_starts(texts, window)[suffix_array], suffix_array, size
            ),
            group_starts,
        )
    ] = True
    return is_first[:size]


def _mark_window_starts(texts: Ragged, window: int) -> np.ndarray:
    """Mark the byte positions where a window starts. Each text must contain at least one full window."""
    sizes = np.stack(
        [texts.lengths - window + 1, np.full(len(texts), window - 1)], axis=1
    )
    return np.repeat(np.tile([True, False], len(texts)), sizes.ravel())


def _floor_power_of_two(limit: int) -> int:
    return 1 << limit.bit_length() - 1


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-byte substring by combining the hashes of two shorter, possibly overlapping ones."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).take(data)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * (
            mix64(np.array([current_width], np.uint64)) | np.uint64(1)
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Merge overlapping or adjacent ranges, which must be sorted per document. Return document ids and bounds."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    doc_ids = doc_ids[is_boundary[:-1]]
    bounds = np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]], axis=1)
    run_offsets = find_run_offsets(doc_ids)
    return doc_ids[run_offsets[:-1]], Ragged(bounds.ravel(), 2 * run_offsets)


def _remove_spans(
    text: Column | str,
    spans: Column | str,
    join_parts: Callable[[list[bytes]], bytes | str],
    kind: str,
) -> Column:
    @F.arrow_udf(kind)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def rebuild_text(data: np.ndarray, span_list: pa.ListScalar) -> bytes | str:
            bounds = [
                0,
                *(
                    pos
                    for span in span_list.as_py() or []
                    for pos in (span["start"], span["end"])
                ),
                len(data),
            ]
            return join_parts(
                [
                    data[start:end].tobytes()
                    for start, end in zip(bounds[::2], bounds[1::2])
                ]
            )

        return pa.array(
            map(rebuild_text, Ragged.from_binary(texts), span_lists),
            pa.type_for_alias(kind),
        )

    return remove_spans_udf(text, spans)
