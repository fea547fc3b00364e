"""NumPy and Arrow helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def get_element_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    sequence_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        sequence_indices,
        np.arange(len(sequence_indices)) - sizes_to_offsets(sizes)[sequence_indices],
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per sequence, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Concatenate all binary values into one NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
