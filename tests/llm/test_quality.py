"""Tests that boosted trees detect low-quality text and that array-based inference matches tree traversal."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import quality, queries
from barlytics.llm.boosting import BoostingSettings, fit_boosted_trees
from barlytics.session import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, read
from tests.support import to_pandas

LABEL_SCHEMA = "doc_id long, quality int"


def generate_clean_and_corrupted_pairs(seed, n_pairs):
    """Return synthetic texts, each followed by a corrupted copy."""
    rng, texts = np.random.default_rng(seed), []
    for i in range(n_pairs):
        words = generate_text(rng, rng.integers(20, 200)).split()
        corruptions = (
            "### ".join(words),
            " ".join(words[:2] * 30),
            "!! ".join(words).upper(),
        )
        texts += [" ".join(words), corruptions[i % 3]]
    return texts


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    labels += [*labels[:9], (3, None), (None, 1), (999, 0)]
    return documents(
        spark, generate_clean_and_corrupted_pairs(0, 100)
    ), create_local_dataframe(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality(*training, max_training_rows=120)


def test_computes_statistics_for_short_text():
    texts = pa.array(["b", "Ab Ab Ab\n#1 é.", None])
    actual = {
        name: values[1]
        for name, values in quality.compute_text_statistics(texts).items()
    }
    expected = {
        "n_bytes": 15,
        "n_words": 5,
        "words_per_line": 2.5,
        "upper_case": 3 / 15,
        "symbols": 1 / 15,
    }
    expected |= {
        "beyond_ascii": 2 / 15,
        "mean_word_length": 2.2,
        "longest_word": 3,
        "words_starting_with_letter": 0.8,
    }
    expected |= {
        "lines_ending_sentence": 1 / 2,
        "words_repeating_previous": 2 / 5,
        "repeated_words": 2 / 5,
    }
    expected |= {"repeats_of_top_word": 2 / 5, "repeated_word_pairs": 1 / 5}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (800, 3)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + 5 * features[:, 2] + rng.normal(0, 30, 800)
        > 60
    ).astype(float)

    def compute_newton_steps(node_mask, residual, hessian, depth):
        def score_node(mask):
            return residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        splits = [
            (node_mask & (feature <= threshold), node_mask & (feature > threshold))
            for feature in features.T
            for threshold in range(11)
            if depth
        ]
        valid_splits = [masks for masks in splits if min(map(np.sum, masks)) >= 2]
        best_split = max(
            [(node_mask,), *valid_splits], key=lambda masks: sum(map(score_node, masks))
        )
        if len(best_split) == 1:
            return (
                node_mask * residual[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        return sum(
            compute_newton_steps(mask, residual, hessian, depth - 1)
            for mask in best_split
        )

    model = fit_boosted_trees(features, labels, BoostingSettings(5, 3, feature_share=1))
    logits = np.full(len(features), model.prior)
    for _ in range(5):
        probabilities = 1 / (1 + np.exp(-logits))
        logits += 0.1 * compute_newton_steps(
            np.ones(len(features), bool),
            labels - probabilities,
            probabilities * (1 - probabilities),
            3,
        )
    np.testing.assert_allclose(model.probabilities(features), 1 / (1 + np.exp(-logits)))


def test_trees_learn_interaction_and_match_row_by_row_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(float)
    model = fit_boosted_trees(
        features[:2_500],
        labels[:2_500],
        BoostingSettings(20, 3, learning_rate=0.2, feature_share=1),
    )
    actual = model.probabilities(features[2_500:])
    assert ((actual > 0.5) == labels[2_500:]).mean() > 0.95

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    logits = np.array(
        [
            model.prior + sum(get_leaf_value(tree, row) for tree in range(20))
            for row in features[2_500:]
        ]
    )
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-logits)))


def test_filter_keeps_clean_documents_with_all_columns(spark, model):
    docs = documents(spark, generate_clean_and_corrupted_pairs(1, 60)).selectExpr(
        "*", "'mine' AS score"
    )
    filtered_docs = quality.filter_by_quality(docs, model)
    assert (
        filtered_docs.orderBy("doc_id").collect()
        == docs.where("doc_id % 2 = 0").collect()
    )


def test_training_sample_is_independent_of_partitioning_and_duplicates(training, model):
    docs, labels = training
    refitted_model = quality.fit_quality(
        docs.union(docs).repartition(5), labels.repartition(3), max_training_rows=120
    )
    np.testing.assert_array_equal(refitted_model.leaves, model.leaves)


def test_scores_all_edge_case_rows(odd_docs, no_docs, model):
    scores = quality.score_quality(odd_docs, model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[0] == dict(scores)[1]
        and quality.score_quality(no_docs, model).collect() == []
    )


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [([], 0.5, 0.5), ([(6, 1), (0, 1)], 0.8, 1), ([(6, 0)], 0, 0.25)],
)
def test_too_few_labels_produce_constant_score(
    spark, odd_docs, labels, lowest, highest
):
    model = quality.fit_quality(
        odd_docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    (score,) = {row.score for row in quality.score_quality(odd_docs, model).collect()}
    assert lowest <= score <= highest


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    result = to_pandas(queries.document_quality(spark, medium_dir))
    assert sorted(result.doc_id) == sorted(read(medium_dir, "documents").doc_id)
    assert list(result.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(read(medium_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
