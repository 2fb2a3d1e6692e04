"""Encode texts as token ids using a ``tokenizers`` file."""

import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlytics.llm.arrays import from_binary, to_binary
from barlytics.llm.texts import encode_with_markers, is_space

TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 1_000

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NONPRINTABLE_CODE_POINTS = {
    byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
# Below this code point, all Unicode versions in use agree on which characters are letters.
_STABLE_LETTERS_END = "\u0800"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file. Its contents are sent to the executors, so they do not need access to the file."""
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation.

    Plain byte-level tokenizers never merge a word with trailing whitespace or punctuation, so each distinct word is
    encoded once and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._merges = self._keeps_words_apart(), self._tokenizer.model
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Nulls are treated as empty."""
        data, text_offsets = encode_with_markers(texts)
        if not self._by_word:
            whole_texts = to_binary(data, text_offsets).cast(pa.string()).to_pylist()
            return from_binary(
                pa.array(self._encode_each(whole_texts), pa.large_binary()), TOKEN_ID
            )
        is_boundary = np.append(_word_end_mask(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        encoded = self._recall(
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = from_binary(
            pa.array(encoded, pa.large_binary()).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _recall(self, words: list[str]) -> list[bytes]:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, words))
        fallback_indices = []
        for index in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            if word.removeprefix(" ").isalpha() and (
                word.isascii() or max(word) < _STABLE_LETTERS_END
            ):
                encoded[index] = self._remembered[word] = self._encode_letters(word)
            else:
                fallback_indices.append(index)
        for start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch_indices = fallback_indices[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._encode_each([words[i] for i in batch_indices]),
                strict=True,
            ):
                encoded[index] = self._remembered[words[index]] = ids
        return encoded

    def _encode_letters(self, word: str) -> bytes:
        """Encode an alphabetic word directly with the model, since the pre-tokenizer would not split it."""
        byte_level_word = (
            word.replace(" ", "Ġ")
            if word.isascii()
            else word.encode().decode("latin-1").translate(_NONPRINTABLE_CODE_POINTS)
        )
        return array(
            "I", [token.id for token in self._merges.tokenize(byte_level_word)]
        ).tobytes()

    def _encode_each(self, strings: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(strings) + 1))
        return (
            to_binary(np.array(encoding.ids, TOKEN_ID), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and settings.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and not any(
                token.lstrip or token.rstrip or token.content.strip().isalpha()
                for token in added_tokens
            )
            and not any(
                _word_end_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
                for token in added_tokens
            )
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends: a period or comma after a letter, or ASCII whitespace after known non-whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    space_mask = is_space(data)
    is_end = space_mask.copy()
    is_end[1:] &= ~space_mask[:-1] & (data[:-1] > 0x20)
    is_end[2:] &= data[:-2] != 0xC2
    is_end[3:] &= data[:-3] - np.uint8(0xE1) > 2
    is_end[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    )
    return is_end
