"""Tests for per-symbol cross-validation, which retains no boosted trees and evaluates few splits in double precision."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from barlytics.models.trees import growth, lineup
from barlytics.models.trees.recipe import TreeParams


@pytest.mark.parametrize("l2", [0.0, 0.25, 1.0, 30.0])
def test_screening_prunes_candidates_and_keeps_best_split(l2, monkeypatch):
    rng = np.random.default_rng(0)
    candidate_counts = []
    original_first_maxima = lineup._first_maxima
    monkeypatch.setattr(
        lineup,
        "_first_maxima",
        lambda *args: candidate_counts.append(args[0].size)
        or original_first_maxima(*args),
    )
    bins = rng.integers(0, 1_000, (1_500, 4))
    label = bins[:, 0] / 300 + rng.normal(size=1_500)
    params = TreeParams(learning_rate=0.1, l2=l2)
    grow_args = np.zeros(1_500, int), bins, label, np.ones(1_500), np.array([5]), params
    actual, (expected, _) = growth.grow_trees(*grow_args), growth._grow_by_histograms(
        *grow_args, max_leaf_rows=1
    )
    np.testing.assert_equal(
        (actual.feature, actual.threshold), (expected.feature, expected.threshold)
    )
    assert sum(candidate_counts) < 4 * actual.left.size
