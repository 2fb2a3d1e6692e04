"""Tests that rows with identical bins share a residual but are still sampled, aggregated and scored per row."""

import numpy as np
import pandas as pd
import pytest

from barlytics.models.trees import boosting
from barlytics.models.trees.blocks import Block
from barlytics.models.trees.cohorts import Cohorts
from barlytics.models.trees.pooled import PooledTreeTrainer
from barlytics.models.trees.recipe import NO_FOLD, TreeChain, FitSpec, TreeParams
from barlytics.models.trees.residuals import BlockResiduals, CohortResiduals, SplitNode
from tests.support import count_bytes_shuffled, to_spark

N_ROWS, N_BINS = 40_000, 16
RECIPES = [
    TreeParams(
        n_trees=2, max_depth=2, learning_rate=0.5, subsample=fraction, n_bins=N_BINS
    )
    for fraction in (0.9, 0.6, 1)
]


@pytest.mark.parametrize("n_values", [[16], [16, 9, 12]])
def test_cohort_histograms_and_errors_match_per_row_results(n_values):
    rng = np.random.default_rng(0)
    row_ids = np.arange(N_ROWS)
    bins = np.array([rng.integers(0, n, N_ROWS, np.uint16) for n in n_values])
    label = rng.normal(size=N_ROWS)
    block = Block(0, row_ids, (row_ids % 3).astype(np.int32), bins, label)
    chains = [
        TreeChain(FitSpec(params, fold), 0)
        for params in RECIPES
        for fold in (NO_FOLD, 1)
    ]
    cohorts = Cohorts(block, chains)
    n_chains = len(chains)
    row_residuals = BlockResiduals(
        block, block.cells(N_BINS), chains, np.tile(label, (n_chains, 1))
    )
    cohort_residuals = CohortResiduals(
        cohorts, chains, np.tile(cohorts.leaders.label, (n_chains, 1))
    )
    assert cohort_residuals.values.shape == (n_chains, np.prod(n_values))
    for stage in range(3):
        histograms = []
        leaf_values = rng.normal(size=3 * n_chains)
        for residuals in (row_residuals, cohort_residuals):
            residuals.plant(stage)
            root_histograms = dict(residuals.tallies(np.ones(n_chains, bool)))
            residuals.divide(
                {
                    chain: SplitNode(chain % len(bins), 3 + stage, n_chains + 2 * chain)
                    for chain in range(n_chains)
                }
            )
            histograms.append(
                root_histograms | dict(residuals.tallies(np.ones(3 * n_chains, bool)))
            )
            residuals.subtract(leaf_values)
        for node in range(3 * n_chains):
            np.testing.assert_allclose(
                histograms[1][node], histograms[0][node], rtol=0, atol=1e-9
            )
        np.testing.assert_allclose(
            cohort_residuals.held_out_errors(),
            row_residuals.held_out_errors(),
            rtol=1e-12,
        )


def test_grid_search_shuffles_one_residual_per_cohort_between_runs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(0, 8, (N_ROWS, 2)).astype(float), columns=["a", "b"]
    )
    pdf = pdf.assign(
        label=pdf.a + rng.random(N_ROWS), fold=np.arange(N_ROWS, dtype=np.int32) % 3
    )
    trainer = PooledTreeTrainer(to_spark(spark, pdf), ["a", "b"])
    monkeypatch.setattr(boosting, "STAGES_PER_RUN", 1)
    assert (
        count_bytes_shuffled(spark, lambda: trainer.cross_validate(RECIPES, [0, 1, 2]))
        < 50 * N_ROWS
    )
