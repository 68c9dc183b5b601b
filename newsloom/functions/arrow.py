"""Executor-side helpers for chunking Arrow batches and converting between Arrow list arrays and NumPy."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses many times the input size in memory, and a Spark batch holds thousands of texts.
MAX_CHUNK_BYTES = 512 * 1024


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield one or more slices that cover the batch, each under `max_bytes` excluding its last text.

    Release unused Arrow memory to the OS afterwards, so that idle workers do not retain their peak allocation.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(offsets // max_bytes)) + 1
    yield from starmap(slice, pairwise([0, *boundaries.tolist(), len(texts)]))
    pa.default_memory_pool().release_unused()


def by_portions(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap an element-wise function to run on each chunk from `iter_chunk_slices` and concatenate the results."""

    @wraps(function)
    def wrapper(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
        )

    return wrapper


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each record batch into chunks by applying `iter_chunk_slices` to its first column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch.column(0), max_bytes)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Every list must be non-null and contain `width` numbers."""
    return lists.flatten().to_numpy().reshape(len(lists), width)
