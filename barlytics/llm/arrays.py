"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each row's values with ``operation``. Empty rows reduce to 0."""
    non_empty = np.diff(bounds) > 0
    reduced = operation.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def sort_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a copy of the values with each row sorted in ascending order."""
    result = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        result[start:end].sort()
    return result


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so Spark can transfer it without per-element processing."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into values and bounds. The array must not contain nulls."""
    binary = array.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
