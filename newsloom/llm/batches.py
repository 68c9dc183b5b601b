"""Rebatch the Arrow input of a Spark task so that memory usage depends on byte size rather than row count."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.ragged import Ragged, iter_chunk_slices, find_run_offsets

MAX_CHUNK_BYTES = 1 << 20


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[Ragged]:
    """Yield UTF-8 encoded texts in chunks of about `max_bytes`, without splitting any text."""
    return (
        Ragged.from_binary(texts[row_slice])
        for row_slice in iter_chunk_slices(byte_lengths(texts), max_bytes)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with at most `max_bytes` in `column`; an oversized row gets its own batch."""
    for batch in batches:
        for row_slice in iter_chunk_slices(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def gathered[Part](parts: Iterable[Part], target_bytes: int) -> Iterator[list[Part]]:
    """Buffer consecutive batches or arrays into lists, flushing on reaching `target_bytes` or the end of input."""
    buffer, n_bytes = [], 0
    for part in parts:
        buffer.append(part)
        n_bytes += part.nbytes
        if n_bytes >= target_bytes:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `target_bytes`, keeping rows with the same key in one batch.

    The input must be sorted by the integer column `key`.
    """
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_offsets = find_run_offsets(buffer[key].to_numpy())
        *complete_slices, last_slice = iter_chunk_slices(
            np.diff(group_offsets), target_bytes * len(buffer) // buffer.nbytes
        )
        for group_slice in complete_slices:
            yield buffer[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
        buffer = buffer[group_offsets[last_slice.start] :]
    if buffer is not None:
        yield buffer
