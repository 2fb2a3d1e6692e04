"""Tests that traversal cost depends on each row's leaf depth rather than the maximum tree depth."""

import numpy as np

from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.growth import grow_trees
from barlytics.models.trees.recipe import TreeParams


def test_traversal_skips_rows_that_reached_a_leaf(monkeypatch):
    bins = np.arange(60)[:, None]
    label = 4.0 ** np.arange(60)
    unbalanced_tree = grow_trees(
        np.zeros(60, int), bins, label, np.ones(60), np.array([np.inf]), TreeParams()
    )
    row_indices = np.r_[0, np.full(999, 59)]
    step_counts = []
    original_children = TreeEnsemble._children
    monkeypatch.setattr(
        TreeEnsemble,
        "_children",
        lambda *args: step_counts.append(args[1].size) or original_children(*args),
    )
    np.testing.assert_array_equal(
        unbalanced_tree.predict(bins[row_indices])[0], label[row_indices]
    )
    assert sum(step_counts) < 5 * row_indices.size
    assert unbalanced_tree.predict(bins[:0]).shape == (1, 0)
