"""Fill-in-the-middle examples (Bavarian et al., 2022), assembled with a secondary sort.

Text is split into units: a word with its leading whitespace, or the text's trailing whitespace. Two split
points at unit boundaries define a prefix, middle and suffix. An example emits each section after its
marker, with the middle last. The split points and form depend only on the seed and document id, so task
retries are deterministic.

Sections are emitted as chunks with a bounded number of units, keyed by document and output position.
The shuffle partitions by document and sorts by the full key, so each example is streamed in order and
can be hashed without holding it in memory. Restoring parses the markers in that stream, rekeys each
chunk by section and sorts again, without a second shuffle.
"""

import hashlib
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.llm.corpus import select_unique_documents, deduplicate_by_id
from newsloom.plans.sizing import input_bytes, num_shuffle_partitions

PLAIN = "plain"
# Markers for the prefix, middle and suffix, and the section order for each form.
MARKERS = (b"<P>", b"<M>", b"<S>")
SECTIONS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_MARKER = re.compile(b"(%b)" % b"|".join(MARKERS))
_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Target on-disk input size per partition, chosen so that the sort rarely spills.
_SORT_PARTITION_BYTES = 32 << 20
# Sort position of a document's metadata record, which precedes all its chunks.
_METADATA_INDEX = -1
_METADATA_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long"
)

Record = tuple[tuple[int, ...], bytes | tuple]


@dataclass(frozen=True)
class FillInMiddle:
    """Applies fill-in-the-middle to `percent` of the documents, `spm_percent` of those in suffix-prefix-middle order.

    Text that is empty or contains a marker stays plain, and null text is treated as empty. There is no length
    limit. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input yields empty output. `piece_units` sets the chunk size and does not affect the result.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    piece_units: int = 512

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent <= 100
            and 0 <= self.spm_percent <= 100
            and self.piece_units > 0
        ):
            raise InvalidInputError(
                "Percentages must be between 0 and 100, and a piece needs at least one unit"
            )

    def examples(self, docs: DataFrame) -> DataFrame:
        """Return each document's unit count `n`, `form`, `output` and, unless plain, `prefix_chars` and `middle_chars`."""
        rows = _apply_per_document(
            self._assembled(docs, _estimate_num_partitions(docs)), _concat_chunks
        )
        return _table(docs, rows, f"{_METADATA_SCHEMA}, output binary").withColumn(
            "output", F.col("output").cast("string")
        )

    def digests(self, docs: DataFrame) -> DataFrame:
        """Like `examples`, but replace `output` with `output_sha256` and add `restored_sha256` for the restored text."""
        n_partitions = _estimate_num_partitions(docs)
        restored = _repartition_and_sort(
            _apply_per_document(
                self._assembled(docs, n_partitions), _hash_and_rekey_chunks
            ),
            n_partitions,
        )
        return _table(
            docs,
            _apply_per_document(restored, _hash_chunks),
            f"{_METADATA_SCHEMA}, output_sha256 string, restored_sha256 string",
        )

    def _assembled(self, docs: DataFrame, n_partitions: int) -> RDD:
        texts = select_unique_documents(docs).select(
            "doc_id", F.col("text").cast("binary")
        )
        return _repartition_and_sort(
            texts.rdd.flatMap(lambda row: self._pieces(row[0], bytes(row[1]))),
            n_partitions,
        )

    def _pieces(self, doc_id: int, text: bytes) -> Iterator[Record]:
        """Yield a document's metadata, then its chunks in source order, keyed by id and output byte offset."""
        data = np.frombuffer(text, np.uint8)
        unit_offsets = _find_unit_offsets(data)
        n_units = len(unit_offsets) - 1
        *split_hashes, sample_hash, form_hash = struct.unpack_from(
            ">4I", hashlib.sha256(b"%d:%d" % (self.seed, doc_id)).digest()
        )

        def iter_chunks(
            start_unit: int, end_unit: int, offset: int
        ) -> Iterator[Record]:
            bounds = [
                *unit_offsets[start_unit : end_unit : self.piece_units].tolist(),
                int(unit_offsets[end_unit]),
            ]
            return (
                ((doc_id, offset + start - bounds[0]), text[start:end])
                for start, end in pairwise(bounds)
            )

        if not text or sample_hash % 100 >= self.percent or _MARKER.search(text):
            yield (doc_id, _METADATA_INDEX), (n_units, PLAIN, None, None)
            yield from iter_chunks(0, n_units, 0)
            return

        form = "spm" if form_hash % 100 < self.spm_percent else "psm"
        section_bounds = [
            0,
            *sorted(split_hash % (n_units + 1) for split_hash in split_hashes),
            n_units,
        ]
        parts = [
            data[start:end]
            for start, end in pairwise(unit_offsets[section_bounds].tolist())
        ]
        yield (doc_id, _METADATA_INDEX), (
            n_units,
            form,
            _count_utf8_chars(parts[0]),
            _count_utf8_chars(parts[1]),
        )
        for section, marker in enumerate(MARKERS):
            preceding_sections = SECTIONS[form][: SECTIONS[form].index(section)]
            offset = sum(len(MARKERS[i]) + len(parts[i]) for i in preceding_sections)
            yield (doc_id, offset), marker
            yield from iter_chunks(
                section_bounds[section],
                section_bounds[section + 1],
                offset + len(marker),
            )


def restore_documents(examples: DataFrame) -> DataFrame:
    """Reconstruct each example's text from only its `form` and `output`, returning `doc_id, text`.

    If the form is neither `psm` nor `spm`, the output is returned unchanged. Null output is treated as empty.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the output that sorts first.
    """

    def to_records(row: tuple) -> Iterator[Record]:
        doc_id, form, output = row
        yield (doc_id, _METADATA_INDEX), ()
        yield from _key_by_section(doc_id, form, [bytes(output or b"")])

    input_df = examples.select(
        F.col("doc_id").cast("long"), "form", F.col("output").cast("binary")
    )
    sorted_records = _repartition_and_sort(
        deduplicate_by_id(input_df, "doc_id", "output").rdd.flatMap(to_records),
        _estimate_num_partitions(examples),
    )
    texts = _table(
        examples,
        _apply_per_document(sorted_records, _concat_chunks),
        "doc_id long, text binary",
    )
    return texts.withColumn("text", F.col("text").cast("string"))


def _find_unit_offsets(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each unit, followed by the end offset of the last one."""
    is_space = _WHITESPACE_MASK.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    return np.flatnonzero(is_boundary)


def _count_utf8_chars(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def _estimate_num_partitions(docs: DataFrame) -> int:
    return max(
        num_shuffle_partitions(docs.sparkSession),
        input_bytes(docs) // _SORT_PARTITION_BYTES,
    )


def _document_hash(key: tuple[int, ...]) -> int:
    return zlib.crc32(b"%d" % key[0])


def _repartition_and_sort(records: RDD, n_partitions: int) -> RDD:
    """Partition by document and sort by key. Spark skips the shuffle if the RDD already has the same partitioning."""
    return records.repartitionAndSortWithinPartitions(n_partitions, _document_hash)


def _apply_per_document(
    records: RDD, func: Callable[[int, tuple, Iterator[bytes]], Iterable]
) -> RDD:
    """Apply `func` to each document's id, metadata and chunk iterator, and flatten the results."""

    def process_partition(sorted_records: Iterable[Record]) -> Iterator:
        for doc_id, doc_records in groupby(sorted_records, lambda record: record[0][0]):
            values = (value for _, value in doc_records)
            yield from func(doc_id, next(values), values)

    return records.mapPartitions(process_partition, preservesPartitioning=True)


def _key_by_section(
    doc_id: int, form: str | None, output: Iterable[bytes]
) -> Iterator[Record]:
    """Strip markers and key the output so that it sorts into the original text. Markers must not span chunks."""
    section = 0
    parts = (
        (part for chunk in output for part in _MARKER.split(chunk))
        if form in SECTIONS
        else output
    )
    for position, part in enumerate(filter(None, parts)):
        if form in SECTIONS and part in MARKERS:
            section = MARKERS.index(part)
        else:
            yield (doc_id, section, position), part


def _hash_and_rekey_chunks(
    doc_id: int, facts: tuple, pieces: Iterator[bytes]
) -> Iterator[Record]:
    digest = hashlib.sha256()

    def hash_and_yield_chunks() -> Iterator[bytes]:
        for chunk in pieces:
            digest.update(chunk)
            yield chunk

    _, form, *_ = facts
    yield from _key_by_section(doc_id, form, hash_and_yield_chunks())
    yield (doc_id, _METADATA_INDEX), (*facts, digest.hexdigest())


def _hash_chunks(doc_id: int, facts: tuple, pieces: Iterator[bytes]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for chunk in pieces:
        digest.update(chunk)
    yield doc_id, *facts, digest.hexdigest()


def _concat_chunks(
    doc_id: int, facts: tuple, pieces: Iterator[bytes]
) -> Iterator[tuple]:
    yield doc_id, *facts, b"".join(pieces)


def _table(source_df: DataFrame, rows: RDD, schema: str) -> DataFrame:
    return source_df.sparkSession.createDataFrame(rows, schema, verifySchema=False)
