"""Least-squares split finding for many small nodes. Rows are sorted once, then stably partitioned among the children.

All splits are screened in single precision. Candidates close to their node's best are rescored in double precision.
"""

from typing import NamedTuple

import numpy as np

from barlytics.models.trees.recipe import TreeParams
from barlytics.models.trees.splits import (
    ROUNDING,
    Histogram,
    find_best_splits,
    stable_sort,
)

# Directions in which a row can be routed from a node.
LEFT, RIGHT, NOWHERE = range(3)

# Minimum number of low bits in a cumulative sum that are reserved for the cumulative count.
_COUNT_BITS = 13
_LAST_BIT = np.finfo(float).eps
# Relative tolerance, well above the rounding error of a single-precision score.
_SCREENING_MARGIN = 1e-5


class NodeSplits(NamedTuple):
    """Each node's weighted ``count`` and ``mean``, and its best split, which sends ``n_left`` rows to the left.

    If no split reduces the loss, ``n_left`` is the node's row count.
    """

    count: np.ndarray
    mean: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    n_left: np.ndarray


class _Margins(NamedTuple):
    """Per-node split cost and error terms. Gain is score minus ``cost``; ``slope`` and ``bias`` define :meth:`blur`."""

    cost: np.ndarray
    slope: np.ndarray
    bias: np.ndarray | float

    @classmethod
    def of(
        cls,
        sizes: np.ndarray,
        count: np.ndarray,
        mean: np.ndarray,
        step: float,
        l2: float,
    ) -> "_Margins":
        """Compute the margins. The bias is subtracted from the split cost so gains that may round above 0 stay positive."""
        residual_error = 2 * _LAST_BIT * abs(mean) * count * (sizes > 2) + sizes * step
        if not l2:
            return cls(
                np.zeros(sizes.size), 3 * residual_error / np.sqrt(count - 1), 0.0
            )
        shrinkage = count / (count + 2 * l2)
        bias = 8 * _LAST_BIT * mean**2 * shrinkage
        return cls(
            (mean * shrinkage) ** 2 * l2 / (count + l2) - bias,
            4 * residual_error / np.sqrt(count + 2 * l2),
            bias,
        )

    def blur(self, max_scores: np.ndarray) -> np.ndarray:
        """Bound the rounding error between each node's highest gains, whether computed here or from a histogram."""
        return self.slope * np.sqrt(max_scores) + self.bias


class Lineup(NamedTuple):
    """Presorted row indices and their bins, with shape (features, rows). Each feature is sorted by node, then by bin."""

    rows: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, node: np.ndarray, bins: np.ndarray) -> "Lineup":
        """Build the presorted index from each row's node and feature bins."""
        node_offset = node.astype(np.int64) * (int(bins.max(initial=0)) + 1)
        sorted_keys, rows = zip(
            *(stable_sort(node_offset + column) for column in bins.T), strict=True
        )
        node_offset = node_offset[rows[0]]
        return cls(
            np.array(rows),
            np.array([keys - node_offset for keys in sorted_keys], bins.dtype),
        )

    def only(self, mask: np.ndarray) -> "Lineup":
        """Filter to the rows selected by the mask."""
        return (
            self
            if mask.all()
            else self._at(self._places(mask.take(self.rows, mode="wrap")))
        )

    def dealt(self, direction: np.ndarray) -> "Lineup":
        """Partition the rows into those of all left children, followed by those of all right children."""
        sides = direction.take(self.rows, mode="wrap")
        return self._at(
            np.concatenate(
                [self._places(sides == LEFT), self._places(sides == RIGHT)], axis=1
            )
        )

    def best_cuts(
        self,
        sizes: np.ndarray,
        target: np.ndarray,
        weight: np.ndarray | None,
        params: TreeParams,
    ) -> NodeSplits:
        """Find each node's best split, matching :func:`find_best_splits`. Requires sizes of at least 2 and integer weights.

        Sums use fixed-point arithmetic with a per-node scale, so rounding error cannot propagate between nodes.
        The penalty is equivalent to ``l2`` extra rows with label 0 on each side of a split.
        """
        n_rows = self.rows.shape[1]
        starts = sizes.cumsum() - sizes
        rows = self.rows[0]
        l2 = params.l2
        residual = target.take(rows, mode="wrap")
        count = sizes
        bits = 0
        if weight is not None:
            sample_counts = weight.take(rows, mode="wrap")
            residual = residual * sample_counts
            count = np.add.reduceat(sample_counts, starts)
            bits = max(int(count.max()).bit_length(), _COUNT_BITS)
        total = np.add.reduceat(residual, starts)
        mean = total / count
        centre = total / (count + 2 * l2)
        residual -= (
            sample_counts * centre.repeat(sizes) if bits else centre.repeat(sizes)
        )

        scale = (
            np.add.reduceat(abs(residual), starts) + abs(mean) * 1e-16 + 1e-280
        ) / 2.0 ** (62 - bits)
        residual /= scale.repeat(sizes)
        quantized = np.rint(residual, out=residual).astype(np.int64)
        quantized_by_row = np.empty(target.size, np.int64)
        if bits:
            quantized = (quantized << bits) + sample_counts
        quantized_by_row[rows] = quantized
        offset = (-l2 * centre / scale).astype(np.int64) << bits
        offset[1:] -= (offset + np.add.reduceat(quantized, starts))[:-1]
        prefix_sums = quantized_by_row.take(self.rows, mode="wrap")
        for feature_sums in prefix_sums:
            np.add.at(feature_sums, starts, offset)
        prefix_sums.cumsum(axis=1, out=prefix_sums)

        margins = _Margins.of(sizes, count, mean / scale * 2.0**bits, 2.0**bits, l2)
        feature, position = self._screen(prefix_sums, bits, sizes, count, margins, l2)
        node = np.arange(sizes.size).repeat(sizes)
        candidate_node = node[position]
        flat_index = feature * n_rows + position
        sums = prefix_sums.take(flat_index, mode="wrap")
        n_left = position + 1 - starts[candidate_node]
        left_count = sums & ((1 << bits) - 1) if bits else n_left
        scores = np.square(sums, dtype=float) / (
            (left_count + l2) * (count[candidate_node] - left_count + l2)
        )
        split_nodes, best, is_ambiguous = _first_maxima(
            scores - margins.cost[candidate_node], candidate_node, margins
        )

        left_residual = (sums[best] >> bits) * scale[split_nodes]
        left_count = left_count[best]
        node_count = count[split_nodes]
        if l2:
            left_residual += (
                l2 * centre[split_nodes] * (1 - 2 * left_count / node_count)
            )
        has_gain = left_residual**2 > 0
        has_gain &= abs(left_residual) > ROUNDING * abs(mean[split_nodes]) * np.sqrt(
            left_count * (node_count - left_count)
        )
        splits = NodeSplits(
            count, mean, np.zeros_like(sizes), np.zeros_like(sizes), sizes.copy()
        )
        unambiguous = np.flatnonzero(has_gain & ~is_ambiguous)
        resolved_nodes, best = split_nodes[unambiguous], best[unambiguous]
        left_bin, right_bin = (
            self.bins.take(flat_index[best] + side, mode="wrap").astype(np.int64)
            for side in (LEFT, RIGHT)
        )
        splits.feature[resolved_nodes], splits.n_left[resolved_nodes] = (
            feature[best],
            n_left[best],
        )
        splits.cut[resolved_nodes] = (left_bin + right_bin + 1) // 2
        if (is_ambiguous := is_ambiguous & has_gain).any():
            needs_histogram = np.zeros(sizes.size, bool)
            needs_histogram[split_nodes] = is_ambiguous
            positions = np.flatnonzero(needs_histogram.repeat(sizes))
            ambiguous_rows = Lineup(
                *(array.take(positions, axis=1, mode="wrap") for array in self)
            )
            ambiguous_rows._revise(splits, node[positions], target, weight, params)
        return splits

    def _screen(
        self,
        prefix_sums: np.ndarray,
        bits: int,
        sizes: np.ndarray,
        count: np.ndarray,
        margins: _Margins,
        l2: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and position of every split that may be its node's best, in tie-breaking order."""
        stops = sizes.cumsum()
        if bits:
            left_count = (prefix_sums.astype(np.int32) & ((1 << bits) - 1)).astype(
                np.float32
            )
        else:
            left_count = np.arange(1, stops[-1] + 1, dtype=np.int32) - (
                stops - sizes
            ).astype(np.int32).repeat(sizes)
            left_count = left_count.astype(np.float32)
        divisor = count.astype(np.float32).repeat(sizes) - left_count
        if l2:
            left_count += l2
            divisor += l2
        divisor *= left_count
        score = prefix_sums.astype(np.float32)
        can_split = np.zeros(prefix_sums.shape, bool)
        is_inner = np.ones(stops[-1], bool)
        with np.errstate(all="ignore"):
            np.divide(np.square(score, out=score), divisor, out=score)
        np.not_equal(self.bins[:, 1:], self.bins[:, :-1], out=can_split[:, :-1])
        is_inner[stops - 1] = False
        can_split &= is_inner
        # Viewing scores as integers preserves their order and lets the mask zero out even infinite scores.
        score = score.view(np.int32)
        score *= can_split

        position_max = score.max(axis=0)
        node_max = (
            np.maximum.reduceat(position_max, stops - sizes)
            .view(np.float32)
            .astype(float)
        )
        margin = _SCREENING_MARGIN * node_max + margins.blur(node_max)
        cutoff = np.where(
            (node_max > 0) & (node_max + margin > margins.cost),
            np.maximum(node_max - margin, node_max / 4),
            np.inf,
        )
        cutoff = cutoff.astype(np.float32).view(np.int32).repeat(sizes)
        candidates = np.flatnonzero(position_max >= cutoff)
        is_candidate = score.take(candidates, axis=1, mode="wrap") >= cutoff[candidates]
        positions = [candidates[np.flatnonzero(mask)] for mask in is_candidate]
        return np.arange(len(positions)).repeat(
            [array.size for array in positions]
        ), np.concatenate(positions)

    def _revise(
        self,
        node_splits: NodeSplits,
        node: np.ndarray,
        target: np.ndarray,
        weight: np.ndarray | None,
        params: TreeParams,
    ) -> None:
        """Recompute these nodes' splits in place from histograms, so rounding is identical in top levels and subtrees."""
        _, n_features, n_bins = shape = (
            node_splits.cut.size,
            len(self.bins),
            int(self.bins.max()) + 1,
        )
        key = (node * n_features + np.arange(n_features)[:, None]) * n_bins + self.bins
        count = (
            np.ones(key.size)
            if weight is None
            else weight[self.rows.ravel()].astype(float)
        )
        splits = find_best_splits(
            Histogram.of(shape, key.ravel(), count, count * target[self.rows.ravel()]),
            params,
        )
        node_splits.feature[splits.node], node_splits.cut[splits.node] = (
            splits.feature,
            splits.cut,
        )
        goes_left = self.bins[
            node_splits.feature.take(node), np.arange(node.size)
        ] < node_splits.cut.take(node)
        node_splits.n_left[splits.node] = np.bincount(node, goes_left).take(splits.node)

    def _places(self, mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask).reshape(len(self.rows), -1)

    def _at(self, places: np.ndarray) -> "Lineup":
        return Lineup(
            self.rows.take(places, mode="wrap"), self.bins.take(places, mode="wrap")
        )


def _first_maxima(
    gain: np.ndarray, owner: np.ndarray, margins: _Margins
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with positive gain, the index of each one's first maximum, and whether rounding makes it ambiguous."""
    max_gain = np.zeros(margins.cost.size)
    np.maximum.at(max_gain, owner, gain)
    cutoff = max_gain * (1 - ROUNDING)
    tolerance = margins.blur(max_gain)
    candidates = np.flatnonzero(
        gain >= (cutoff - np.minimum(tolerance, cutoff / 2))[owner]
    )
    owner = owner[candidates]
    best = np.full(max_gain.size, gain.size)
    min_gain = max_gain.copy()
    np.minimum.at(best, owner, candidates)
    np.minimum.at(min_gain, owner, gain[candidates])
    is_ambiguous = (
        (min_gain < cutoff + tolerance)
        & (np.bincount(owner, minlength=max_gain.size) > 1)
    ) | (2 * tolerance >= cutoff)
    split_nodes = np.flatnonzero(max_gain > 0)
    return split_nodes, best[split_nodes], is_ambiguous[split_nodes]
