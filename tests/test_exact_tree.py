"""Tests that the exact-threshold tree matches a recursive reference implementation node by node."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.models.trees import deep
from barlytics.models.trees.exact import ExactTree, grow_exact_trees, build_node_table
from barlytics.models.trees.recipe import TreeParams
from tests import brute_force
from tests.brute_force import INPUTS
from tests.support import assert_same_rows, to_pandas, to_spark

COLUMNS = ["path", "n_rows", "value", "feature", "threshold"]


def reference_nodes(x, y, **limits):
    return pd.DataFrame(
        brute_force.build_exact_tree(np.asarray(x, float), np.asarray(y), **limits),
        columns=COLUMNS,
    )


def reference_predictions(nodes, x):
    nodes_by_path = {node.path: node for node in nodes.itertuples()}
    predictions = []
    for row in np.asarray(x, float):
        node = nodes_by_path["T"]
        while not pd.isna(node.feature):
            node = nodes_by_path[
                node.path + "LR"[int(row[int(node.feature)] > node.threshold)]
            ]
        predictions.append(node.value)
    return predictions


def read_imputed_bars(data_dir):
    bars = brute_force.bars(data_dir, brute_force.TRAINING_PERIOD).dropna(
        subset="close_price"
    )
    return bars.fillna(bars[INPUTS].median())


@settings(max_examples=200, deadline=None, database=None)
@given(rows=st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1, max_size=30))
def test_breaks_ties_by_first_feature_then_lowest_threshold_with_large_labels(rows):
    x = np.array(rows, float)[:, :2]
    y = 600_000 + np.array(rows)[:, 2] / 64
    trees, node_sizes = grow_exact_trees(
        np.zeros(len(y), int), x.T, y, np.array([np.inf])
    )
    level_order_nodes = sorted(
        brute_force.build_exact_tree(x, y), key=lambda node: (len(node[0]), node[0])
    )
    assert list(zip(node_sizes, trees.feature, trees.threshold)) == [
        (n, f or 0, t or np.inf) for _, n, _, f, t in level_order_nodes
    ]


def test_matches_reference_on_skewed_high_cardinality_features(spark, monkeypatch):
    monkeypatch.setattr(deep, "TIER_RATIO", 2)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(105_000, 2)) * (rng.random((105_000, 1)) < 2 / 3)
    labels = 1e6 + np.sin(x[:, 0]) + x[:, 1] + rng.normal(size=len(x))
    train_pdf = pd.DataFrame(x, columns=["a", "b"]).assign(label=labels)
    assert train_pdf.a.nunique() > 2**16
    tree = ExactTree.grow(to_spark(spark, train_pdf), ["a", "b"], 6)
    expected = reference_nodes(x, train_pdf.label, max_depth=6)
    assert_same_rows(tree.nodes(), expected, "path", 1e-13)

    splits = expected.dropna()
    test_pdf = pd.concat(
        [
            train_pdf[:2_000],
            pd.DataFrame({"a": splits.threshold, "b": splits.threshold}),
        ]
    ).drop_duplicates("a")
    actual = to_pandas(tree.model().transform(to_spark(spark, test_pdf)))
    np.testing.assert_allclose(
        actual.predicted,
        reference_predictions(expected, actual[["a", "b"]]),
        rtol=1e-13,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 1, 5)],
        [(1, 1, 5), (1, 1, 6)] * 9,
        [(n, -n, 19.08) for n in range(20)],
        [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)] * 5,
    ],
    ids=["one row", "no input varies", "equal labels", "no first split gains"],
)
def test_large_and_small_nodes_use_same_stopping_criteria(spark, rows):
    train_pdf = pd.DataFrame(rows, columns=["a", "b", "label"], dtype=float)
    expected = reference_nodes(train_pdf[["a", "b"]], train_pdf.label).astype(
        {"feature": float, "threshold": float}
    )
    assert_same_rows(
        build_node_table(to_spark(spark, train_pdf), ["a", "b"]), expected, "path"
    )


def test_root_is_leaf_without_features(spark):
    assert build_node_table(
        to_spark(spark, pd.DataFrame({"label": [1.0, 2.0]})), []
    ).collect() == [("T", 2, 1.5, None, None)]


def test_rejects_ensemble_without_bins():
    with pytest.raises(ValueError, match="without bins"):
        TreeParams(n_trees=2, n_bins=None)
