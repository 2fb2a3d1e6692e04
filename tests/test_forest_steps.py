"""Tests that the per-tree steps of pooled forest training avoid unnecessary copies and sorts."""

import tracemalloc

import numpy as np

from barlytics.models.trees import packing, tallies
from barlytics.models.trees.blocks import Block

N_ROWS, N_FEATURES, N_BINS = 50_000, 8, 64


def test_build_histogram_does_not_copy_rows_per_feature():
    rng = np.random.default_rng(0)
    row_ids = np.arange(N_ROWS)
    bins = rng.integers(0, N_BINS, (N_FEATURES, N_ROWS), np.uint16)
    weights = rng.integers(1, 4, N_ROWS, np.uint8)
    block = Block(0, row_ids, row_ids % 3, bins, rng.normal(size=N_ROWS))
    tracemalloc.start()
    try:
        histogram = tallies.build_histogram(block, weights, N_BINS)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected_sums = (
        np.concatenate([np.bincount(feature_bins, values) for feature_bins in bins])
        for values in (weights, weights * block.label)
    )
    np.testing.assert_equal(
        tallies._unpack_histogram(histogram),
        (np.arange(N_FEATURES * N_BINS), *expected_sums),
    )
    assert peak_bytes < 8 * N_FEATURES * N_ROWS


def test_dictionary_encoding_sorts_only_distinct_values(monkeypatch):
    values = np.tile([2.5, -0.0, 0.0, np.nan, -7.0], 1_000)
    sort_sizes = []
    original_unique = np.unique
    monkeypatch.setattr(
        np,
        "unique",
        lambda array, **kwargs: sort_sizes.append(array.size)
        or original_unique(array, **kwargs),
    )
    assert (
        packing.unpack_dictionary(packing.pack_dictionary(values)).tobytes()
        == values.tobytes()
    )
    assert sum(sort_sizes) == 5
