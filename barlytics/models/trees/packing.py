"""Lossless array compression for the binary columns that tree training stores and shuffles."""

import numpy as np
import pyarrow as pa

_LENGTH_BYTES = 4
# At or above this many bytes, copying one byte plane at a time is faster than transposing.
_MIN_BYTE_SHUFFLE_SIZE = 32_768


def pack(values: np.ndarray) -> bytes:
    """Flatten, byte-shuffle and compress an array. Grouping bytes by their position in each value compresses far better."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(_LENGTH_BYTES) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(data: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Decode the output of :func:`pack` into a flat array."""
    planes = np.frombuffer(
        pa.decompress(
            data[_LENGTH_BYTES:], int.from_bytes(data[:_LENGTH_BYTES]), "zstd"
        ),
        np.uint8,
    )
    planes = planes.reshape(np.dtype(dtype).itemsize, -1)
    return (
        (
            planes.T.copy()
            if planes.size < _MIN_BYTE_SHUFFLE_SIZE
            else np.column_stack(list(planes))
        )
        .ravel()
        .view(dtype)
    )


def pack_dictionary(values: np.ndarray) -> bytes:
    """Dictionary-encode low-cardinality floats as the distinct values plus an index for each element."""
    encoded = pa.array(values.astype("<f8").view("<i8")).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    indices = rank[encoded.indices.to_numpy()]
    dictionary = pack(np.diff(distinct, prepend=0).astype("<i8"))
    return (
        len(dictionary).to_bytes(_LENGTH_BYTES)
        + dictionary
        + pack(indices.astype("<i4"))
    )


def unpack_dictionary(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_dictionary`."""
    dictionary_end = _LENGTH_BYTES + int.from_bytes(data[:_LENGTH_BYTES])
    return (
        unpack(data[_LENGTH_BYTES:dictionary_end], "<i8")
        .cumsum()
        .view(float)
        .take(unpack(data[dictionary_end:], "<i4"))
    )


def pack_bitmap(row_indices: np.ndarray) -> bytes:
    """Encode distinct row indices within a block as a compressed bitmap with one bit per row."""
    mask = np.zeros(int(row_indices.max(initial=0)) + 1, bool)
    mask[row_indices] = True
    return pack(np.packbits(mask))


def unpack_bitmap(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_bitmap` into row indices in ascending order."""
    return np.flatnonzero(np.unpackbits(unpack(data, np.uint8)).view(bool))
