"""Ragged arrays as flat NumPy values plus offsets, with conversions to and from Arrow and Spark."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes or list elements a task processes at a time, regardless of Spark's batch size.
SLICE_SIZE = 4 * 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    cumulative = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[offsets])


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each run of `values`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list column into slices of at most `SLICE_SIZE` plus one value."""
    is_list = pa.types.is_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    starts = run_starts(
        sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_SIZE
    )
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(column)]))


def map_slices(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function, built once per task by `func_factory`, to bounded slices of a column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for batch_slice in bounded_slices(batch):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply, return_type)(column)
