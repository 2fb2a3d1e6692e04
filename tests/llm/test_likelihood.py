"""Test likelihood scores against reference PPM and unigram implementations."""

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest

from barlytics.llm import queries
from barlytics.llm.likelihood import score_texts
from barlytics.llm.ppm import fit_ppm
from barlytics.llm.unigrams import fit_unigrams
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read,
    tokenize,
)
from tests.support import to_pandas


class ReferencePpm:
    """PPM model using escape method D and an explicit set of excluded symbols."""

    def __init__(self, texts, order):
        self._order = order
        self._followers = defaultdict(Counter)
        for (context, symbol), count in (
            event for text in texts for event in self._events(text).items()
        ):
            for start in range(order + 1):
                self._followers[context[start:]][symbol] += count

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self._order + 1):
            if counts := self._followers.get(context[start:]):
                weights = {
                    candidate: count - 0.5
                    for candidate, count in counts.items()
                    if candidate not in excluded
                }
                total = sum(weights.values()) + len(counts) / 2
                if symbol in weights:
                    return escape_prob * weights[symbol] / total
                escape_prob *= len(counts) / 2 / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def log_probability(self, text):
        return sum(
            count * log10(self.probability(*event))
            for event, count in self._events(text).items()
        )

    def _events(self, text):
        data = b"\xff" * self._order + " ".join(tokenize(text)).encode() + b"\xff"
        return Counter(
            (data[index - self._order : index], data[index])
            for index in range(self._order, len(data))
        )


def reference_unigram_stats(train_texts, texts):
    token_counts = Counter(
        token for text in train_texts for token in (*tokenize(text), None)
    )
    denominator = token_counts.total() + len(token_counts) + 1
    counts_by_text = [
        [token_counts[token] for token in (*tokenize(text), None)] for text in texts
    ]
    return np.array(
        [
            (
                len(counts),
                np.count_nonzero(counts),
                np.log10((np.array(counts) + 1) / denominator).sum(),
            )
            for counts in counts_by_text
        ]
    )


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm(["abracadabra", "a bra"], 2)
    for context in (b"ab", b"zb", b"zz", b"\xff\xff"):
        assert sum(
            reference.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "n_broadcast"), [(0, 1_000), (3, 0), (6, 300)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, odd_docs, order, n_broadcast
):
    train_texts = [
        generate_text(np.random.default_rng(5), 400),
        "Abracadabra",
        "",
        None,
        "x" * 9,
        "Ünï ΣΟΦΊΑ",
    ]
    train_df = documents(spark, train_texts)
    models = {"bytes": fit_ppm(train_df, order), "words": fit_unigrams(train_df)}
    scored = score_texts(odd_docs, models, n_broadcast).collect()
    assert len(scored) == len(make_edge_case_rows())
    text_by_id = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
    reference = ReferencePpm(train_texts, order)
    texts = [text_by_id[row.doc_id] for row in scored]
    expected = [reference.log_probability(text) for text in texts]
    np.testing.assert_allclose(
        [row.bytes.log_prob for row in scored], expected, rtol=1e-9
    )
    np.testing.assert_allclose(
        [row.words for row in scored],
        reference_unigram_stats(train_texts, texts),
        rtol=1e-9,
    )


def test_empty_training_set_gives_uniform_byte_probabilities(spark, no_docs):
    models = {"bytes": fit_ppm(no_docs), "words": fit_unigrams(no_docs)}
    row = score_texts(documents(spark, ["ab  c"]), models).first()
    assert row.bytes == pytest.approx((5, 0, -5 * log10(256))) and row.words == (
        3,
        0,
        0,
    )
    assert score_texts(no_docs, models).collect() == []


def test_corpus_scoring_excludes_held_out_documents_from_training(spark, small_dir):
    result = to_pandas(queries.document_likelihoods(spark, small_dir)).merge(
        read(small_dir, "documents"), how="outer"
    )
    assert list(result.held_out) == [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in result.doc_id
    ]
    train_texts = list(result.text[~result.held_out])
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]],
        reference_unigram_stats(train_texts, result.text),
    )
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    np.testing.assert_allclose(
        result.score,
        result.text.map(ReferencePpm(train_texts, 5).log_probability),
        rtol=1e-9,
    )


def test_rejects_order_exceeding_key_capacity(no_docs):
    with pytest.raises(ValueError):
        fit_ppm(no_docs, order=7)
