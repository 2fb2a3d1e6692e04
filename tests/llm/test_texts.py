"""Tests that the vectorized word tokenizer matches a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.texts import WORD_PATTERN, Words, iter_text_slices

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \t\n\x0b\x1c ", max_size=40), min_size=1, max_size=8
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert list(words.bounds[1:] - words.bounds[:-1]) == [
        len(text_words) for text_words in expected
    ]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_long_words_differing_by_one_byte_or_order_have_distinct_hashes():
    words = [
        "a" * position + "b" + "a" * (99 - position) for position in range(100)
    ] + ["a" * n for n in range(1, 101)]
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes())) == len(words)


def test_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(["aaa", None, "bb", "c" * 50, "", "", "", "d"])
    assert list(iter_text_slices(texts, max_bytes=5, max_rows=3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 8),
    ]
