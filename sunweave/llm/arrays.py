"""Vectorized Arrow and NumPy helpers for use on executors, avoiding per-value Python objects."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` delimited by ``offsets``. Empty segments yield 0."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``n_bytes`` of text each, to bound task memory. Individual texts are never split."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // n_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size stays within ``max_bytes``."""
    pending = []
    for batch in batches:
        if (
            pending
            and sum(buffered.nbytes for buffered in pending) + batch.nbytes > max_bytes
        ):
            combined, pending = pa.concat_batches(pending), []
            yield combined
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary array with one element per row of ``values``, or per row segment delimited by ``offsets``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = (
        np.arange(len(values) + 1) if offsets is None else offsets
    ) * row_bytes
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_byte_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a binary column whose values are all ``width`` bytes long to a matrix with one row per value."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        get_bytes_and_offsets(array)[0].reshape(-1, width)
        if len(array)
        else np.zeros((0, width), np.uint8)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the segments of ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
