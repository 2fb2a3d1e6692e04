"""Tests that presorted and histogram-based training produce the same trees, including tie-breaking."""

import numpy as np
import pytest

from barlytics.models.trees import growth, splits
from barlytics.models.trees.recipe import TreeParams

RECIPES = [
    TreeParams(),
    TreeParams(n_trees=4, bootstrap=True),
    TreeParams(n_trees=4, learning_rate=0.3, l2=1.0),
]


@pytest.mark.parametrize("recipe", RECIPES)
@pytest.mark.parametrize("n_rows", [0, 1, 900, 45_000])
@pytest.mark.parametrize("price", [0, 600_000])
def test_presorted_splits_match_histogram_splits(recipe, n_rows, price):
    rng = np.random.default_rng(n_rows)
    root_ids = rng.choice([0, 2, 3], n_rows)
    bins = rng.integers(0, [40, 300, 1, 3], (n_rows, 4)).astype(np.uint16)
    labels = price + (bins[:, 0] + rng.integers(-30, 30, n_rows)) / 100
    weights = rng.integers(1, 4 if recipe.bootstrap else 2, n_rows, np.uint8)
    args = root_ids, bins, labels, weights, np.array([np.inf, 5, 0, 6, 2]), recipe
    actual, (expected, _) = growth.grow_trees(*args), growth._grow_by_histograms(
        *args, max_leaf_rows=1
    )
    for name in ("roots", "feature", "threshold", "left"):
        np.testing.assert_array_equal(getattr(actual, name), getattr(expected, name))
    is_leaf = np.isinf(expected.threshold)
    np.testing.assert_array_equal(actual.value[is_leaf], expected.value[is_leaf])
    np.testing.assert_allclose(actual.value, expected.value, atol=1e-12)


def test_small_nodes_are_not_sorted_again_at_every_level(monkeypatch):
    rng = np.random.default_rng(0)
    sort_sizes = []
    original_sort = splits.stable_sort
    monkeypatch.setattr(
        splits,
        "stable_sort",
        lambda key: sort_sizes.append(key.size) or original_sort(key),
    )
    bins = rng.integers(0, 1_000, (5_000, 4))
    labels = rng.normal(size=5_000)
    tree = growth.grow_trees(
        np.zeros(5_000, int),
        bins,
        labels,
        np.ones(5_000),
        np.array([np.inf]),
        TreeParams(),
    )
    np.testing.assert_array_equal(tree.predict(bins)[0], labels)
    assert sum(sort_sizes) < bins.size
