"""Vectorized byte and word operations on batches of text. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    ranges,
    splitmix64_finalize,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in slices of this size to bound task memory and keep the arrays in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 256


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within the size limits. A text larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def sliced(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes, max_rows)
    )


def encode_with_markers(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in the given markers and return the UTF-8 bytes and offsets. Nulls are treated as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    return from_binary(wrapped, np.uint8)


def byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the sliding window at each byte offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, with each word's byte span and each text's range of words."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. Each text is newline-terminated in ``data``."""
        data, byte_offsets = encode_with_markers(texts, after=b"\n")
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        return cls(
            data,
            byte_offsets,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        windows = byte_windows(self.data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            word_bytes = windows[starts] << (64 - 8 * np.minimum(remaining, 8)).astype(
                np.uint64
            )
            return splitmix64_finalize(
                word_bytes + remaining.astype(np.uint64) * GOLDEN_GAMMA
            )

        result = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        result[long_words] = splitmix64_finalize(
            result[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_bounds(n_tail_blocks)[:-1])
        )
        return result
