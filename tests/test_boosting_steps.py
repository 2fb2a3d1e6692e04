"""Tests that the fast paths for boosted-tree histograms and prediction give bit-identical results."""

import numpy as np

from barlytics.models.trees import residuals
from barlytics.models.trees.blocks import Block
from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.growth import grow_trees
from barlytics.models.trees.recipe import TreeChain, FitSpec, TreeParams


def test_root_weights_and_counts_are_reused_without_subsampling(monkeypatch):
    rng = np.random.default_rng(0)
    params = TreeParams(n_trees=2, learning_rate=0.5, n_bins=8)
    bins = rng.integers(0, 8, (3, 5_000), np.uint16)
    label = rng.normal(size=5_000)
    block = Block(0, np.arange(label.size), np.zeros(label.size, np.int32), bins, label)
    block_residuals = residuals.BlockResiduals(
        block, block.cells(8), [TreeChain(FitSpec(params), 0)], np.array([label])
    )
    block_residuals.plant(0)
    block_residuals.subtract(np.array([2.0]))
    monkeypatch.delattr(residuals, "training_weights")
    block_residuals.plant(1)
    ((_, (_, counts, residual_sums)),) = block_residuals.tallies(np.array([True]))
    np.testing.assert_array_equal(
        counts, np.concatenate([np.bincount(feature_bins) for feature_bins in bins])
    )
    np.testing.assert_array_equal(
        residual_sums,
        np.concatenate([np.bincount(feature_bins, label - 1) for feature_bins in bins]),
    )


def test_columnar_prediction_on_large_batch_matches_small_batches(monkeypatch):
    rng, sizes = np.random.default_rng(0), [6, 1, 4]
    bins = rng.integers(0, 20, (5_000, 3))
    label = rng.normal(size=5_000)
    trees = grow_trees(
        np.arange(5_000) % 6,
        bins,
        label,
        np.ones(5_000),
        np.array([0, 1, 2, 3, 4, 6]),
        TreeParams(),
    )
    features = np.where(bins == 0, np.nan, bins)
    expected = np.hstack(
        [trees.predict(batch, sizes) for batch in np.split(features, 10)]
    )
    monkeypatch.delattr(TreeEnsemble, "leaves")
    np.testing.assert_array_equal(trees.predict(features, sizes), expected)
