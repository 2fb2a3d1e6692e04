"""Encode text to SentencePiece ids with byte spans, and decode ids to text. Neither requires a shuffle."""

from array import array
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from barlytics.llm.arrays import lengths_to_bounds, from_binary, to_binary
from barlytics.llm.pieces.normalizing import (
    AlignedTexts,
    Normalizer,
    build_normalizer,
    find_character_offsets,
)
from barlytics.llm.tables import select_id_and_text
from barlytics.llm.texts import sliced

_ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_MAX_CACHE_BYTES = 1 << 21


def encode_pieces(
    docs: DataFrame, model_path: str, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Encode each full text to the same ``ids`` as SentencePiece, with UTF-8 byte spans in ``starts`` and ``ends``.

    Spans are contiguous and refer to the original text, before normalization. If one character produces several
    pieces, the last piece covers it and the others have empty spans. BOS and EOS tokens also have empty spans.

    Returns one row with its ``doc_id`` per input row, including duplicates and null ids. Null text is treated as
    empty and has no pieces. Invalid UTF-8 is replaced with U+FFFD before encoding. Other columns are not read. The
    model is serialized with the task, so executors do not need access to the model file.
    """
    encoder = load_encoder(Path(model_path).read_bytes(), add_begin, add_end)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, starts, ends = encoder.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "starts": starts, "ends": ends}
            )

    return (
        select_id_and_text(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(encode, _ENCODED_SCHEMA)
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of ids to text. Returns null if the array is null or contains a null or out-of-range id."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)

        def decode_row(row_ids: np.ndarray | None) -> str | None:
            if (
                row_ids is None
                or not ((row_ids >= 0) & (row_ids < processor.vocab_size())).all()
            ):
                return None
            return processor.decode(row_ids.astype(np.int32)) if row_ids.size else ""

        for batch in batches:
            yield pa.array(
                map(decode_row, batch.to_numpy(zero_copy_only=False)), pa.string()
            )

    return decode(ids)


class WordBoundary(NamedTuple):
    """A boundary that no vocabulary piece crosses, either before or after each run of spaces."""

    space: bytes
    follows_spaces: bool

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets in the normalized bytes."""
        spaces = find_character_offsets(self.space, data)
        width = len(self.space)
        if self.follows_spaces:
            return spaces[np.diff(spaces, append=0) != width] + width
        return spaces[np.diff(spaces, prepend=data.size) != width]


class PieceEncoder:
    """Normalizes text, segments it with SentencePiece, and maps the pieces back to source offsets.

    BPE merges cannot cross a word boundary if no vocabulary piece does. For such models, each distinct word is
    segmented once and cached. Other models segment the full text.
    """

    def __init__(
        self,
        normalizer: Normalizer,
        segmenter: SentencePieceProcessor,
        piece_bytes: np.ndarray,
        word_boundary: WordBoundary | None,
        special_ids: tuple[int | None, int | None],
    ):
        self._normalizer = normalizer
        self._segmenter = segmenter
        self._piece_bytes = piece_bytes
        self._border = word_boundary
        self._begin_id, self._end_id = special_ids
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode texts into list arrays of token ids, start offsets and end offsets."""
        aligned = self._normalizer.normalize(texts)
        ids, bounds = self._segment(aligned)
        starts = aligned.origin[
            lengths_to_bounds(self._lengths(aligned, ids, bounds))[:-1]
        ]
        has_pieces = np.diff(bounds) > 0
        ends = np.roll(starts, -1)
        ends[bounds[1:][has_pieces] - 1] = aligned.stops[has_pieces]
        columns = ids, starts, ends
        if self._end_id is not None:
            columns, bounds = _insert_special_token(
                columns, bounds, bounds[1:], self._end_id, aligned.stops
            )
        if self._begin_id is not None:
            begin_offsets = np.where(
                has_pieces, np.r_[aligned.origin, 0][aligned.bounds[:-1]], aligned.stops
            )
            columns, bounds = _insert_special_token(
                columns, bounds, bounds[:-1], self._begin_id, begin_offsets
            )
        return [
            pa.ListArray.from_arrays(bounds.astype(np.int32), values)
            for values in columns
        ]

    def _segment(self, aligned: AlignedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the bounds of each text within it."""
        is_split_point = np.zeros(aligned.data.size + 1, bool)
        is_split_point[aligned.bounds] = True
        if self._border:
            is_split_point[self._border.positions(aligned.data)] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary(aligned.data, split_points).dictionary_encode()
        segmented = pa.array(
            self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, word_bounds = from_binary(segmented.take(words.indices), np.int32)
        return ids, word_bounds[np.searchsorted(split_points, aligned.bounds)]

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        encoded = list(map(self._remembered.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        uncached = [words[index] for index in miss_indices]
        for index, word, ids in zip(
            miss_indices,
            uncached,
            self._segmenter.encode(uncached, num_threads=1),
            strict=True,
        ):
            encoded[index] = self._remembered[word] = array("i", ids).tobytes()
        self._remembered_bytes += sum(map(len, uncached))
        return encoded

    def _lengths(
        self, aligned: AlignedTexts, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each piece's length in normalized bytes. The id determines it, except for the unknown token."""
        lengths = self._piece_bytes[ids]
        unknown_positions = np.flatnonzero(ids == self._segmenter.unk_id())
        for row in np.unique(
            np.searchsorted(bounds, unknown_positions, "right") - 1
        ).tolist():
            normalized = (
                aligned.data[aligned.bounds[row] : aligned.bounds[row + 1]]
                .tobytes()
                .decode()
            )
            pieces = self._segmenter.encode_as_pieces(normalized)
            lengths[bounds[row] : bounds[row + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return lengths


def load_encoder(
    serialized_model: bytes, add_begin: bool = False, add_end: bool = False
) -> PieceEncoder:
    """Build an encoder from a serialized model. Raises ``ValueError`` if a requested BOS or EOS id is missing."""
    model = ModelProto.FromString(serialized_model)
    normalizer = build_normalizer(model)
    identity_spec = NormalizerSpec(
        add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False
    )
    model.normalizer_spec.CopyFrom(identity_spec)
    segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
    special_ids = segmenter.bos_id() if add_begin else None, (
        segmenter.eos_id() if add_end else None
    )
    if -1 in special_ids:
        raise ValueError("The model lacks the begin or end id that is to be added")

    piece_bytes = np.array(
        [
            1 if entry.type == entry.BYTE else len(entry.piece.encode())
            for entry in model.pieces
        ],
        np.int32,
    )
    return PieceEncoder(
        normalizer,
        segmenter,
        piece_bytes,
        detect_word_boundary(model, normalizer.space),
        special_ids,
    )


def detect_word_boundary(model: ModelProto, space: bytes) -> WordBoundary | None:
    """Return the word boundary that no piece of a BPE model crosses, or ``None`` if there is none."""
    space_char = space.decode()
    pieces = [entry.piece for entry in model.pieces]
    if (
        model.trainer_spec.model_type != model.trainer_spec.BPE
        or space_char not in pieces
    ):
        return None
    for follows_spaces, strip in ((False, str.lstrip), (True, str.rstrip)):
        if not any(space_char in strip(piece, space_char) for piece in pieces):
            return WordBoundary(space, follows_spaces)
    return None


def _insert_special_token(
    columns: tuple[np.ndarray, ...],
    bounds: np.ndarray,
    positions: np.ndarray,
    token_id: int,
    offsets: np.ndarray,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Insert ``token_id`` once per text, with an empty span at that text's entry in ``offsets``."""
    inserted = (
        np.insert(old, positions, new)
        for old, new in zip(columns, (token_id, offsets, offsets), strict=True)
    )
    return tuple(inserted), bounds + np.arange(bounds.size)
