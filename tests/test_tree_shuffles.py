"""Tests that tree training and inference keep shuffle volume low regardless of tree depth."""

import numpy as np
import pandas as pd
import pytest

from barlytics.models.trees import tallies
from barlytics.models.trees.binning import Grid
from barlytics.models.trees.blocks import Block, Blocks
from barlytics.models.trees.crowns import grow_deep_trees
from barlytics.models.trees.deep import Tiers
from barlytics.models.trees.exact import ExactTree
from barlytics.models.trees.recipe import TreeChain, FitSpec, TreeParams
from barlytics.models.trees.trunk import grow_upper_tree
from barlytics.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    count_bytes_shuffled,
    count_rows_shuffled,
    to_spark,
)

FEATURE_COLUMNS = list("abcdefgh")
N_ROWS, N_BINS = 60_000, 16
CHAINS = [TreeChain(FitSpec(TreeParams(max_depth=4, n_bins=N_BINS)), 0)]
GRID = Grid(FEATURE_COLUMNS, [np.arange(1, N_BINS) / N_BINS] * len(FEATURE_COLUMNS))


@pytest.fixture(scope="module")
def numbered(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).random((N_ROWS, len(FEATURE_COLUMNS))),
        columns=FEATURE_COLUMNS,
    ).sort_values("a")
    return to_spark(
        spark,
        pdf.assign(label=pdf.a, fold=np.int32(0), number=range(N_ROWS)).reset_index(
            drop=True
        ),
    )


@pytest.fixture(scope="module")
def blocks(numbered):
    return Blocks.store(numbered, N_ROWS, GRID)


def test_upper_tree_shuffles_blocks_once_and_leaves_nothing_cached(spark, blocks):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    shuffled_bytes = count_bytes_shuffled(
        spark, lambda: grow_upper_tree(blocks, CHAINS, Tiers([N_ROWS // 12], N_ROWS))
    )
    assert shuffled_bytes < 20 * N_ROWS
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_large_forest_does_not_replicate_rows_per_tree():
    assert len(Tiers.of(100_000_000, n_trees=100).bounds) == 1


def test_rows_are_binned_before_shuffle_into_blocks(spark, numbered):
    assert (
        count_bytes_shuffled(spark, lambda: Blocks.store(numbered, N_ROWS, GRID))
        < 20 * N_ROWS
    )


def test_partial_histograms_receive_node_counts_without_label_sums(spark, blocks):
    stored_blocks = map(Block.from_record, blocks.table.toArrow().to_pylist())
    records = [
        (
            0,
            "T",
            "T",
            block.number,
            tallies.build_histogram(block, np.ones(block.tag.size), N_BINS),
            None,
        )
        for block in stored_blocks
    ]
    histograms_df = create_local_dataframe(
        spark,
        records,
        "tree int, path string, head string, block int, tally binary, halves binary",
    )
    for row in tallies.with_node_counts(histograms_df, blocks.n_blocks).collect():
        for histogram, n_rows in (
            (row.whole, N_ROWS),
            (row.earlier, row.block * blocks.block_rows),
        ):
            _, counts, label_sums = tallies._unpack_histogram(histogram)
            assert (
                counts.sum() == n_rows * len(FEATURE_COLUMNS) and not label_sums.any()
            )


def test_leaf_assignment_shuffles_only_selected_columns(spark, numbered, blocks):
    model = grow_deep_trees(blocks, CHAINS, [0.5], (0.0, 1.0))
    full_df = model.with_leaves(numbered)
    pruned_df = model.with_leaves(numbered, keep=["number"])
    assert count_bytes_shuffled(spark, pruned_df.toArrow) < 0.6 * count_bytes_shuffled(
        spark, full_df.toArrow
    )
    assert_same_rows(
        pruned_df, full_df.select("number", "predicted", "leaf_id"), "number", 0
    )


def test_exact_split_sorts_only_nearby_values(spark, numbered):
    shuffled_rows = count_rows_shuffled(
        spark,
        lambda: ExactTree.grow(numbered.coalesce(1), FEATURE_COLUMNS, max_depth=1),
    )
    assert shuffled_rows < 1.2 * N_ROWS * len(FEATURE_COLUMNS)
