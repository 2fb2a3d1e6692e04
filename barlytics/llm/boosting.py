"""Histogram gradient-boosted trees for binary classification, stored in flat arrays for vectorized NumPy inference."""

from dataclasses import dataclass
from math import ceil

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization (the L2 ``penalty`` and ``min_leaf_rows``).

    Each tree samples a ``feature_share`` of the features, so predictions do not rely on one feature's narrow margin.
    """

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 64
    penalty: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A row goes right if its feature exceeds the threshold, so a node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees for all rows one level at a time."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the log loss. With no training rows, the model always predicts 0.5."""
    n_internal = 2**settings.depth - 1
    model = BoostedTrees(
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        np.zeros((settings.n_trees, n_internal), np.intp),
        np.full((settings.n_trees, n_internal), np.inf),
        np.zeros((settings.n_trees, n_internal + 1)),
    )
    if not len(rows):
        return model
    edges, margins = np.stack(
        [_compute_bin_edges(values, settings.n_bins) for values in rows.T], axis=1
    )
    # Among splits with equal gain, prefer the widest margin, which is most likely to generalize.
    tiebreak = 1 + 1e-9 * margins
    rng = np.random.default_rng(settings.seed)
    n_sampled = ceil(settings.feature_share * len(edges))
    bins = np.stack(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, rows.T, strict=True)
        ]
    )
    logits = np.full(len(rows), model.prior)
    row_indices = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        predicted = _sigmoid(logits)
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        node, sampled = (
            np.zeros(len(rows), np.intp),
            rng.permutation(len(bins))[:n_sampled],
        )
        for level in range(settings.depth):
            n_nodes = 2**level
            gains = (
                _compute_split_gains(
                    bins[sampled], node, n_nodes, residual, hessian, settings
                )
                * tiebreak[sampled]
            )
            sampled_index, edge_index = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), settings.n_bins
            )
            feature = sampled[sampled_index]
            threshold = np.where(
                gains.max(axis=(1, 2)) > 0, edges[feature, edge_index], np.inf
            )
            (
                features[n_nodes - 1 : 2 * n_nodes - 1],
                thresholds[n_nodes - 1 : 2 * n_nodes - 1],
            ) = (feature, threshold)
            node = 2 * node + (rows[row_indices, feature[node]] > threshold[node])
        residual_sum, hessian_sum = (
            np.bincount(node, weights, len(leaves)) for weights in (residual, hessian)
        )
        leaves[:] = (
            settings.learning_rate * residual_sum / (hessian_sum + settings.penalty)
        )
        logits += leaves[node]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges midway between adjacent values: half at quantiles, half in the widest gaps, padded with infinity.

    The gap edges help with a well-separated minority class, where a quantile would fall right at the boundary of the
    majority class. The second row of the result holds each edge's gap width in standard deviations.
    """
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, n_bins // 2), method="lower")
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: (n_bins - 1) // 2]
    lower = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    result = np.array([np.full(n_bins, np.inf), np.zeros(n_bins)])
    result[:, : len(lower)] = (distinct[lower] + distinct[lower + 1]) / 2, np.diff(
        distinct
    )[lower] / values.std()
    return result


def _compute_split_gains(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Return the gain from splitting after each bin, indexed by node, feature and bin."""
    flat_bins = bins + node * settings.n_bins
    total_bins = n_nodes * settings.n_bins
    histograms = [
        [np.bincount(ids, weights, total_bins) for ids in flat_bins]
        for weights in (residual, hessian, None)
    ]
    left = (
        np.array(histograms)
        .reshape(3, len(bins), n_nodes, -1)
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]
    right = total - left

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.penalty)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    return np.where(
        is_valid_split, score_leaf(left) + score_leaf(right) - score_leaf(total), 0.0
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
