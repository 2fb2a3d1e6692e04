"""Vectorized SentencePiece normalization that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from barlytics.llm.arrays import lengths_to_bounds, ranges
from barlytics.llm.texts import encode_with_markers

# The symbol SentencePiece uses to escape a space.
SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
# Sentinel bytes that never occur in UTF-8. _CLOSER terminates each text so that no rule matches across texts, and
# _REMOVED is a placeholder for content deleted by a rule.
_CLOSER, _REMOVED = 0xFF, 0xFE


@dataclass(frozen=True)
class AlignedTexts:
    """Normalized texts. ``origin`` maps each byte of ``data`` to its offset in the corresponding source text.

    ``stops`` holds the source offset at which each normalized text ends.
    """

    data: np.ndarray
    bounds: np.ndarray
    origin: np.ndarray
    stops: np.ndarray


class CharacterMap:
    """A model's compiled rules: a double-array trie of byte strings and a pool of null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self.pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._pool_ends = np.flatnonzero(self.pool == 0)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._offset = units >> 10 << (units >> 6 & 8)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length (0 if none) and replacement pool offset of the longest match at each start."""
        match_lengths, pool_offsets = np.zeros((2, starts.size), np.int64)
        active = np.arange(starts.size)
        node = np.full(starts.size, self._offset[0])
        depth = 0
        while active.size:
            byte = data[starts[active] + depth]
            has_transition = self._label[node ^ byte] == byte
            active = active[has_transition]
            unit = (node ^ byte)[has_transition]
            depth = depth + 1
            node = unit ^ self._offset[unit]
            is_rule = self._ends_rule[unit]
            match_lengths[active[is_rule]], pool_offsets[active[is_rule]] = (
                depth,
                self._value[node[is_rule]],
            )
        return match_lengths, pool_offsets

    def lengths(self, pool_offsets: np.ndarray) -> np.ndarray:
        """Return the byte length of the replacement at each pool offset."""
        return (
            self._pool_ends[np.searchsorted(self._pool_ends, pool_offsets)]
            - pool_offsets
        )


@dataclass(frozen=True)
class Normalizer:
    """Applies ``rules`` by longest match, skipping ``protected`` symbols, and replaces spaces with ``space``."""

    rules: CharacterMap | None
    protected: re.Pattern | None
    space: bytes
    squeezes_spaces: bool
    adds_leading_space: bool
    adds_trailing_space: bool

    def normalize(self, texts: pa.Array) -> AlignedTexts:
        """Normalize each full text, treating null as empty."""
        data, bounds = encode_with_markers(texts, after=bytes([_CLOSER]))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = char_starts - np.repeat(
            bounds[:-1], np.diff(np.searchsorted(char_starts, bounds))
        )
        origin = np.repeat(
            offsets.astype(np.int32), np.diff(char_starts, append=data.size)
        )
        if self.rules:
            data, origin = self._apply_rules(data, origin, char_starts)
        if self.squeezes_spaces:
            data, origin = _collapse_spaces(data, origin)
        has_content = np.diff(np.flatnonzero(data == _CLOSER), prepend=-1) > 1
        if self.adds_leading_space:
            data, origin = _prepend_space(data, origin)
        if self.rules:
            data, origin = data[data != _REMOVED], origin[data != _REMOVED]
        aligned = self._cut_apart(*_replace_spaces(self.space, data, origin))
        return (
            _append_suffix(aligned, self.space, has_content)
            if self.adds_trailing_space
            else aligned
        )

    def _cut_apart(self, data: np.ndarray, origin: np.ndarray) -> AlignedTexts:
        terminators = np.flatnonzero(data == _CLOSER)
        ends = (
            _find_trimmed_ends(self.space, data, terminators)
            if self.squeezes_spaces
            else terminators
        )
        dropped = ranges(ends, terminators + 1 - ends)
        lengths = ends - np.r_[0, terminators[:-1] + 1]
        return AlignedTexts(
            np.delete(data, dropped),
            lengths_to_bounds(lengths),
            np.delete(origin, dropped),
            origin[ends],
        )

    def _apply_rules(
        self, data: np.ndarray, origin: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        match_lengths, pool_offsets = self.rules.longest_rules(data, starts)
        is_rule = match_lengths > 0
        for symbol_match in (
            self.protected.finditer(data.tobytes()) if self.protected else ()
        ):
            char_index = np.searchsorted(starts, symbol_match.start())
            match_lengths[char_index], is_rule[char_index] = len(symbol_match[1]), False
        # A multi-character match consumes its characters, unless it starts inside an earlier match.
        consumed_until = 0
        for char_index in np.flatnonzero(
            match_lengths > np.diff(starts, append=data.size)
        ).tolist():
            if char_index >= consumed_until:
                consumed_until = np.searchsorted(
                    starts, starts[char_index] + match_lengths[char_index]
                )
                is_rule[char_index + 1 : consumed_until] = False

        starts = starts[is_rule]
        match_lengths = match_lengths[is_rule]
        pool_offsets = pool_offsets[is_rule]
        repeats = np.ones(data.size, np.int64)
        lengths = self.rules.lengths(pool_offsets)
        repeats[ranges(starts, match_lengths)] = 0
        repeats[starts] = np.maximum(lengths, 1)
        rewritten = np.repeat(data, repeats)
        output_starts = lengths_to_bounds(repeats)[starts]
        rewritten[output_starts] = _REMOVED
        rewritten[ranges(output_starts, lengths)] = self.rules.pool[
            ranges(pool_offsets, lengths)
        ]
        return rewritten, np.repeat(origin, repeats)


def build_normalizer(model: ModelProto) -> Normalizer:
    """Build a normalizer with the settings the model was trained with."""
    spec = model.normalizer_spec
    space_as_suffix = model.trainer_spec.treat_whitespace_as_suffix
    symbols = [
        entry.piece.encode()
        for entry in model.pieces
        if entry.type == entry.USER_DEFINED
    ]
    symbol_pattern = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
    return Normalizer(
        rules=(
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        ),
        protected=re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None,
        space=SPACE_MARK if spec.escape_whitespaces else b" ",
        squeezes_spaces=spec.remove_extra_whitespaces,
        adds_leading_space=spec.add_dummy_prefix and not space_as_suffix,
        adds_trailing_space=spec.add_dummy_prefix and space_as_suffix,
    )


def _collapse_spaces(
    data: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from each text and collapse consecutive spaces into one."""
    retained = np.flatnonzero(data != _REMOVED)
    extra_spaces = retained[
        (data[retained] == _SPACE)
        & np.isin(np.roll(data[retained], 1), [_SPACE, _CLOSER])
    ]
    return np.delete(data, extra_spaces), np.delete(origin, extra_spaces)


def _prepend_space(
    data: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_terminator = data == _CLOSER
    text_starts = np.flatnonzero(np.roll(is_terminator, 1) & ~is_terminator)
    return np.insert(data, text_starts, _SPACE), np.insert(
        origin, text_starts, origin[text_starts]
    )


def _replace_spaces(
    space: bytes, data: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rewritten = np.frombuffer(data.tobytes().replace(b" ", space), np.uint8)
    return rewritten, np.repeat(origin, np.where(data == _SPACE, len(space), 1))


def _append_suffix(
    aligned: AlignedTexts, suffix: bytes, mask: np.ndarray
) -> AlignedTexts:
    """Append ``suffix`` to the texts selected by ``mask``, mapping it to an empty span at each text's end offset."""
    positions, stops = (
        offsets[mask].repeat(len(suffix))
        for offsets in (aligned.bounds[1:], aligned.stops)
    )
    data = np.insert(
        aligned.data, positions, np.tile(np.frombuffer(suffix, np.uint8), mask.sum())
    )
    bounds = aligned.bounds + lengths_to_bounds(mask * len(suffix))
    return AlignedTexts(
        data, bounds, np.insert(aligned.origin, positions, stops), aligned.stops
    )


def _find_trimmed_ends(
    space: bytes, data: np.ndarray, terminators: np.ndarray
) -> np.ndarray:
    """Return the end offset of each text, excluding trailing spaces."""
    spaces = find_character_offsets(space, data)
    non_spaces = np.r_[
        -1,
        np.delete(
            np.arange(data.size), ranges(spaces, np.full(spaces.size, len(space)))
        ),
    ]
    return non_spaces[np.searchsorted(non_spaces, terminators) - 1] + 1


def find_character_offsets(character: bytes, data: np.ndarray) -> np.ndarray:
    """Return the start offset of every occurrence of ``character`` in UTF-8 ``data``."""
    starts = np.flatnonzero(data == character[0])
    for offset, byte in enumerate(character[1:], 1):
        starts = starts[data[starts + offset] == byte]
    return starts
