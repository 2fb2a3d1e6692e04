"""Row sampling for random forests and stochastic boosting.

Sampling depends only on the seed, tree index and row tag, so it is deterministic across executors and task retries.
"""

from collections.abc import Sequence

import numpy as np

from barlytics.models.trees.recipe import TreeChain

# The number of times a row appears in a bootstrap sample follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def training_weights(
    chains: Sequence[TreeChain], stage: int, tags: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return each row's sample weight for each chain at this stage. Rows in a chain's held-out fold get weight 0."""
    params = chains[0].fit.recipe
    tree_indices = np.array(
        [[stage]] if params.is_boosted else [[chain.first_tree] for chain in chains]
    )
    uniform = draw_uniform(params.seed, tree_indices, tags)
    if params.bootstrap:
        weights = _to_poisson_counts(uniform)
    else:
        weights = uniform < np.array([[chain.fit.recipe.subsample] for chain in chains])
    return weights.astype(np.uint8) * (
        folds != np.array([[chain.fit.held_out] for chain in chains], folds.dtype)
    )


def draw_uniform(seed: int, tree_indices: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return a uniform value in [0, 1) per tree and row. Subsampling keeps rows below the sampling fraction."""
    # This mixing function is SplitMix64 (Steele, Lea and Flood 2014).
    state = (
        tags.astype(np.uint64)
        + (tree_indices + (seed << 32) + 1).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return (state >> 11).view(np.int64) * 2.0**-53


def _to_poisson_counts(uniform: np.ndarray) -> np.ndarray:
    """Map uniform values to Poisson(1) counts. Nearly all are below 4, where comparisons beat a binary search."""
    counts = sum((uniform > bound).view(np.uint8) for bound in _POISSON_CDF[:4])
    tail_indices = np.flatnonzero(counts == 4)
    counts.put(tail_indices, np.searchsorted(_POISSON_CDF, uniform.take(tail_indices)))
    return counts
