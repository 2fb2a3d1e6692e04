"""Tests that serialized trees and their binned input rows are encoded compactly and losslessly."""

import numpy as np
import pytest

from barlytics.models.trees import packing
from barlytics.models.trees.binning import Grid
from barlytics.models.trees.growth import grow_trees
from barlytics.models.trees.recipe import TreeParams
from barlytics.models.trees.routing import Bundle

ARRAYS = ("roots", "feature", "threshold", "left", "value")


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(0)
    root, bins, label = (
        rng.integers(0, *args) for args in ((4, 8_000), (200, (8_000, 3)), (500, 8_000))
    )
    return grow_trees(
        root, bins, label / 100, np.ones(root.size), np.full(4, np.inf), TreeParams()
    )


def test_bundle_round_trips_with_under_eight_bytes_per_node(trees):
    record = Bundle(trees).as_record()
    assert sum(len(record[name]) for name in ARRAYS) < 8 * trees.left.size
    for name in ARRAYS:
        np.testing.assert_array_equal(
            getattr(Bundle.from_record(record).trees, name), getattr(trees, name)
        )


def test_bundle_deserializes_from_unpacked_arrays(trees):
    record = {name: getattr(trees, name).tobytes() for name in ARRAYS} | {
        "link": None,
        "is_packed": None,
    }
    for name in ARRAYS:
        np.testing.assert_array_equal(
            getattr(Bundle.from_record(record).trees, name), getattr(trees, name)
        )


@pytest.mark.parametrize(
    "values",
    [[], [0.0, -0.0, np.nan, np.inf, -np.inf, 1e308, -1e308, 5e-324, 0.1, 0.1]],
)
def test_dictionary_encoding_of_floats_is_bit_exact(values):
    assert (
        packing.unpack_dictionary(packing.pack_dictionary(np.array(values))).tobytes()
        == np.array(values).tobytes()
    )


def test_binning_preserves_threshold_comparisons():
    thresholds = np.array([-1.0, 0.5, 7.0])
    values = np.array([[-np.inf, -2, -1, 0.4, 0.5, 0.6, 7, 1e300]]).T
    grid = Grid(["a"], [thresholds])
    np.testing.assert_array_equal(
        grid.lowest_values(grid.bins(values)) >= thresholds, values >= thresholds
    )
