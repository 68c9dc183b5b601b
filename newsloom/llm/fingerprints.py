"""Document fingerprints based on polynomial prefix hashes.

A single pass stores the hash of every prefix of a text, modulo two primes. Any span can then be
hashed in constant time, so spans are compared without rescanning the text, and the longest common
extension of two positions is found by binary search.

A fingerprint has the format `length-hash-sketch`, in hexadecimal. The hash covers the whole text.
The sketch is a one-permutation MinHash: it assigns the hashes of all character shingles to bins and
keeps 16 bits of each bin's minimum, so the fraction of matching bins estimates Jaccard similarity.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.batches import split_batches_by_size, byte_lengths
from newsloom.llm.corpus import select_unique_documents, id_range, partition_by_id_range
from newsloom.llm.ragged import mix64, lengths_to_offsets, iter_chunk_slices
from newsloom.plans.sizing import (
    collect_small,
    num_shuffle_partitions,
    create_local_frame,
)

# Two primes below 2^31, so that products fit in 64 bits, each with an arbitrary base.
MODULI_AND_BASES = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))
SPAN_CHARS = 16
SKETCH_BINS = 128

_MAX_CHUNK_BYTES = 1 << 19
# Hash code points in blocks of this size so that long texts need little memory beyond their prefix arrays.
_BLOCK_CHARS = 15_000
_NO_HASH = np.iinfo(np.uint64).max
_EMPTY_BIN = 0xFFFF
_POWERS_CACHE: dict[int, np.ndarray] = {}


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. Positions are in code points; null texts are treated as empty."""

    def __init__(self, texts: list[str | None]):
        texts = [text or "" for text in texts]
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self._tables = []
        for modulus, base in MODULI_AND_BASES:
            powers, inverse_powers = _get_powers(base, modulus, len(code_points) + 1)
            prefixes = np.zeros(len(code_points) + 1, np.uint32)
            for start, end in self._blocks():
                terms = _fast_mod(
                    (code_points[start:end] + np.uint64(1)) * powers[start:end], modulus
                )
                terms[0] += prefixes[start]
                prefixes[start + 1 : end + 1] = _fast_mod(np.cumsum(terms), modulus)
            self._tables.append((modulus, prefixes, inverse_powers))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return a position-independent 62-bit hash of each span."""
        hashes = np.uint64(0)
        for modulus, prefixes, inverse_powers in self._tables:
            prefix_diffs = (
                prefixes[ends] + np.uint32(modulus) - prefixes[starts]
            ).astype(np.uint64)
            hashes = hashes << np.uint64(31) | _fast_mod(
                prefix_diffs * inverse_powers[starts], modulus
            )
        return hashes

    def common_extensions(
        self,
        texts: np.ndarray,
        others: np.ndarray,
        starts: np.ndarray | int = 0,
        other_starts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return the longest common extension, in code points, for each pair of text indices and start positions."""
        (pos, remaining), (other_pos, other_remaining) = self._place(
            texts, starts
        ), self._place(others, other_starts)
        low = np.zeros_like(pos)
        high = np.minimum(remaining, other_remaining)
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self.spans(pos, pos + middle) == self.spans(
                other_pos, other_pos + middle
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    @cached_property
    def sketches(self) -> np.ndarray:
        """MinHash sketches, one row per text. A shingle ends at each code point, truncated at the start of the text."""
        bin_offsets = np.arange(len(self.offsets) - 1) * SKETCH_BINS
        minima = np.full(len(bin_offsets) * SKETCH_BINS, _NO_HASH, np.uint64)
        for start, end in self._blocks():
            n_chars = np.diff(np.clip(self.offsets, start, end))
            starts = np.maximum(
                np.arange(start + 1, end + 1) - SPAN_CHARS,
                np.repeat(self.offsets[:-1], n_chars),
            )
            hashes = mix64(self.spans(starts, slice(start + 1, end + 1)))
            bins = (hashes & np.uint64(SKETCH_BINS - 1)).view(np.int64)
            np.minimum.at(minima, np.repeat(bin_offsets, n_chars) + bins, hashes)
        return (
            np.where(minima == _NO_HASH, _EMPTY_BIN, minima % _EMPTY_BIN)
            .astype(">u2")
            .reshape(-1, SKETCH_BINS)
        )

    def fingerprints(self) -> list[str]:
        """Return the fingerprint of each text."""
        text_hashes = self.spans(self.offsets[:-1], self.offsets[1:])
        return [
            f"{length:x}-{text_hash:016x}-{sketch.tobytes().hex()}"
            for length, text_hash, sketch in zip(
                np.diff(self.offsets).tolist(), text_hashes.tolist(), self.sketches
            )
        ]

    def _blocks(self) -> Iterator[tuple[int, int]]:
        n_chars = int(self.offsets[-1])
        return (
            (start, min(start + _BLOCK_CHARS, n_chars))
            for start in range(0, n_chars, _BLOCK_CHARS)
        )

    def _place(
        self, texts: np.ndarray, positions: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the global offset of each per-text position and the remaining length of its text."""
        text_starts = self.offsets[texts]
        text_ends = self.offsets[texts + 1]
        starts = text_starts + np.clip(positions, 0, text_ends - text_starts)
        return starts, text_ends - starts


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute `values % modulus` via division by a constant, which is several times faster in NumPy."""
    return values - values // np.uint64(modulus) * np.uint64(modulus)


def _get_powers(base: int, modulus: int, count: int) -> np.ndarray:
    """Return at least the first `count` powers of the base and of its modular inverse, cached within a task."""
    powers = _POWERS_CACHE.get(modulus, np.ones((2, 1), np.uint32))
    while powers.shape[1] < count:
        factors = np.array(
            [[pow(base, sign * powers.shape[1], modulus)] for sign in (1, -1)],
            np.uint64,
        )
        powers = _POWERS_CACHE[modulus] = np.hstack(
            [powers, _fast_mod(powers * factors, modulus).astype(np.uint32)]
        )
    return powers


def _parse_sketches(fingerprints: list[str]) -> np.ndarray:
    hex_digits = "".join(fingerprint.rpartition("-")[2] for fingerprint in fingerprints)
    return np.frombuffer(bytes.fromhex(hex_digits), ">u2").reshape(
        len(fingerprints), SKETCH_BINS
    )


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_used = (left != _EMPTY_BIN) | (right != _EMPTY_BIN)
    n_used = is_used.sum(axis=1)
    n_equal = (is_used & (left == right)).sum(axis=1)
    return np.where(n_used > 0, 2 * n_equal / np.maximum(n_used + n_equal, 1), 1.0)


def _iter_prefix_hashes(
    *columns: pa.Array,
) -> Iterator[tuple[slice, PrefixHashes, np.ndarray]]:
    """Yield each chunk's row slice, the prefix hashes of its distinct texts, and the text index of each cell."""
    sizes = (
        np.maximum.reduce([byte_lengths(column) for column in columns]) + SKETCH_BINS
    )
    for rows in iter_chunk_slices(sizes, _MAX_CHUNK_BYTES):
        lookup = {}
        indices = [
            [lookup.setdefault(text, len(lookup)) for text in column[rows].to_pylist()]
            for column in columns
        ]
        yield rows, PrefixHashes(list(lookup)), np.transpose(indices)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a whole text of any length. Equal texts get equal fingerprints; null is treated as empty."""

    @F.arrow_udf("string")
    def text_fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(hashes.fingerprints()).take(idx.ravel())
            for _, hashes, idx in _iter_prefix_hashes(texts)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return text_fingerprint(text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate the Dice similarity of two texts' character shingles from their fingerprints.

    Returns 1 for equal texts, including two empty ones, and null if either fingerprint is null.
    """

    @F.arrow_udf("double")
    def fingerprint_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        (empty_fingerprint,) = PrefixHashes([""]).fingerprints()
        is_null = np.logical_or(
            *(side.is_null().to_numpy(zero_copy_only=False) for side in (left, right))
        )
        sketches = (
            _parse_sketches(side.fill_null(empty_fingerprint).to_pylist())
            for side in (left, right)
        )
        return pa.array(_estimate_similarity(*sketches), mask=is_null)

    return fingerprint_similarity(first, second)


def common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Return the longest common extension, in code points, of two texts from the given zero-based positions.

    Two spans are equal if and only if the result is at least their length. Null or negative positions count as 0.
    """

    @F.arrow_udf("long")
    def extension_length(
        texts: pa.Array, starts: pa.Array, others: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        positions = starts.fill_null(0).to_numpy()
        other_positions = other_starts.fill_null(0).to_numpy()
        lengths = np.zeros(len(texts), np.int64)
        for rows, hashes, indices in _iter_prefix_hashes(texts, others):
            lengths[rows] = hashes.common_extensions(
                *indices.T, positions[rows], other_positions[rows]
            )
        return pa.array(lengths)

    return extension_length(text, start.cast("long"), other, other_start.cast("long"))


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Compare `text` with itself and then each of `others`, giving `fingerprint`, `likeness` and `common_prefix`.

    Returns an array of structs. Duplicate texts within a chunk are hashed once; null texts are treated as empty.
    """
    struct_type = pa.struct(
        {
            "fingerprint": pa.string(),
            "likeness": pa.float64(),
            "common_prefix": pa.int64(),
        }
    )

    @F.arrow_udf(
        "array<struct<fingerprint string, likeness double, common_prefix long>>"
    )
    def comparison(*columns: pa.Array) -> pa.Array:
        chunks = []
        for _, hashes, indices in _iter_prefix_hashes(*columns):
            text_indices = indices.ravel()
            reference_indices = np.repeat(indices[:, 0], len(columns))
            field_arrays = [
                pa.array(hashes.fingerprints()).take(text_indices),
                _estimate_similarity(
                    hashes.sketches[reference_indices], hashes.sketches[text_indices]
                ),
                hashes.common_extensions(reference_indices, text_indices),
            ]
            chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(struct_type))
            )
        offsets = np.arange(len(columns[0]) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(
            offsets, pa.chunked_array(chunks, struct_type).combine_chunks()
        )

    return comparison(text, *others)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id, text, next_text`, pairing each document with the next by id and the last with the first.

    Id ranges are sorted in separate tasks, and each range gets a copy of the next range's first document.
    Null texts are treated as empty. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    documents = select_unique_documents(docs)
    ranged = documents.withColumn("id_range", id_range(documents))
    starts = sorted(
        collect_small(
            ranged.groupBy("id_range").min("doc_id"),
            "id ranges",
            num_shuffle_partitions(spark),
        )
    )
    copies = [
        (first_id, starts[index - 1][0]) for index, (_, first_id) in enumerate(starts)
    ]
    tagged = ranged.join(
        F.broadcast(create_local_frame(spark, copies, "doc_id long, lent_to int")),
        "doc_id",
        "left",
    )
    target_ranges = F.posexplode(F.array_compact(F.array("id_range", "lent_to"))).alias(
        "is_lent", "id_range"
    )

    def append_next_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in split_batches_by_size(batches, "text"):
            rows = pa.concat_batches([*carryover, batch])
            carryover = [rows[-1:]]
            yield rows[:-1].select(["doc_id", "text"]).append_column(
                "next_text", rows["text"][1:]
            )

    ordered = partition_by_id_range(
        tagged.select("doc_id", "text", target_ranges), "is_lent"
    )
    return ordered.mapInArrow(
        append_next_text, "doc_id long, text string, next_text string"
    )
