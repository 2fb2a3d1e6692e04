"""Level-wise growth of one boosting stage's trees, synchronized across barrier tasks."""

from collections.abc import Sequence

import numpy as np

from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.growth import NO_SPLITS, assemble_trees
from barlytics.models.trees.recipe import TreeParams
from barlytics.models.trees.residuals import BlockResiduals, SplitNode
from barlytics.models.trees.splits import Histogram, Splits, find_best_splits


class LevelwiseTreeBuilder:
    """Fits one tree per chain to the residuals in a task's blocks.

    At each level, every task builds a histogram with :meth:`tally` and :meth:`merge` combines them. One task then finds
    the splits with :meth:`decide`, and all tasks apply them with :meth:`split`. Only the smaller sibling's histogram is
    built from rows; the other is derived by subtracting it from the parent's.
    """

    def __init__(
        self, params: TreeParams, stage: int, residuals: Sequence[BlockResiduals]
    ):
        self._recipe, self._residuals = params, residuals
        n_roots = len(residuals[0].values)
        self._n_features = len(residuals[0].block.bins)
        self._n_cells = self._n_features * params.n_bins
        for block_residuals in residuals:
            block_residuals.plant(stage)

        self._levels: list[tuple[np.ndarray, Splits]] = []
        self._n_settled = 0
        # Current level: which nodes' histograms are built from rows, and each node's count and total.
        self._is_tallied = np.ones(n_roots, bool)
        self._sums = np.zeros((2, n_roots))
        # Parent level: each node's larger child, and its histogram (only in the task that finds the splits).
        self._larger_child = np.empty(0, int)
        self._parents: Histogram | None = None

    @property
    def is_growing(self) -> bool:
        """Whether the current level has nodes that may be split."""
        return (
            self._is_tallied.size > 0 and len(self._levels) < self._recipe.depth_limit
        )

    def tally(self) -> np.ndarray:
        """Build this task's histogram for the current level, flattened as keys, then counts, then totals."""
        needs_histogram = np.concatenate(
            [np.zeros(self._n_settled, bool), self._is_tallied]
        )
        histogram = np.empty(0)
        for block_residuals in self._residuals:
            partials = [
                ((node - self._n_settled) * self._n_cells + cell, count, total)
                for node, (cell, count, total) in block_residuals.tallies(
                    needs_histogram
                )
            ]
            if partials:
                block_histogram = np.concatenate(
                    [
                        array
                        for column in zip(*partials, strict=True)
                        for array in column
                    ]
                )
                histogram = (
                    self.merge([histogram, block_histogram])
                    if histogram.size
                    else block_histogram.astype(float, copy=False)
                )
        return histogram

    def merge(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Sum several flattened histograms."""
        return _flatten_histogram(
            self._add_up([histogram.reshape(3, -1) for histogram in histograms])
        )

    def decide(self, histogram: np.ndarray) -> np.ndarray:
        """Compute the current level's node counts, node totals and best splits from the merged histogram, as a flat array."""
        key, count, total = histogram.reshape(3, -1)
        partials = [(key, count, total)]
        if self._parents is not None:
            sibling_keys = self._moved(
                key.astype(int), np.arange(self._is_tallied.size) ^ 1
            )
            child_keys = self._moved(self._parents.key, self._larger_child)
            parent_entries = [
                array[child_keys >= 0]
                for array in (child_keys, self._parents.count, self._parents.total)
            ]
            partials += [(sibling_keys, -count, -total), parent_entries]
        self._parents = level = self._add_up(partials)
        first_feature_cells = np.flatnonzero(
            level.key % self._n_cells < self._recipe.n_bins
        )
        node = level.key[first_feature_cells] // self._n_cells
        sums = (
            np.bincount(node, array[first_feature_cells], self._is_tallied.size)
            for array in (level.count, level.total)
        )
        return np.concatenate(
            [*sums, *find_best_splits(level, self._recipe)], dtype=float
        )

    def split(self, result: np.ndarray) -> None:
        """Apply the splits returned by :meth:`decide` and advance to the next level."""
        n_nodes = self._is_tallied.size
        sums = result[: 2 * n_nodes].reshape(2, -1)
        split_fields = result[2 * n_nodes :].reshape(len(Splits._fields), -1)
        splits = Splits(*split_fields[:3].astype(int), *split_fields[3:])
        self._levels.append((self._values(*sums), splits))
        self._move_rows(splits, self._n_settled + n_nodes)
        self._n_settled += n_nodes

        left_sums = np.array([splits.left_count, splits.left_total])
        left_children = 2 * np.arange(splits.node.size)
        self._sums = np.stack(
            [left_sums, sums[:, splits.node] - left_sums], axis=-1
        ).reshape(2, -1)
        smaller_child = left_children + (
            self._sums[0, left_children + 1] < splits.left_count
        )
        self._is_tallied, self._larger_child = np.zeros(
            2 * left_children.size, bool
        ), np.full(n_nodes, -1)
        self._is_tallied[smaller_child], self._larger_child[splits.node] = (
            True,
            smaller_child ^ 1,
        )

    def trees(self) -> TreeEnsemble:
        """Assemble the trees, using the current level as leaves."""
        return assemble_trees([*self._levels, (self._values(*self._sums), NO_SPLITS)])

    @property
    def _shape(self) -> tuple[int, int, int]:
        return self._is_tallied.size, self._n_features, self._recipe.n_bins

    def _move_rows(self, splits: Splits, n_nodes: int) -> None:
        left_children = range(n_nodes, n_nodes + 2 * splits.node.size, 2)
        split_nodes = map(
            SplitNode, splits.feature.tolist(), splits.cut.tolist(), left_children
        )
        split_by_node = dict(
            zip((self._n_settled + splits.node).tolist(), split_nodes, strict=True)
        )
        for block_residuals in self._residuals:
            block_residuals.divide(split_by_node)

    def _add_up(self, partials: Sequence[Sequence[np.ndarray]]) -> Histogram:
        key, count, total = map(np.concatenate, zip(*partials, strict=True))
        _, key, count, total = Histogram.of(self._shape, key.astype(int), count, total)
        return Histogram(
            self._shape, key[count > 0], count[count > 0], total[count > 0]
        )

    def _moved(self, key: np.ndarray, node_map: np.ndarray) -> np.ndarray:
        node, cell = np.divmod(key, self._n_cells)
        return node_map[node] * self._n_cells + cell

    def _values(self, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return total / np.where(count > 0, count + self._recipe.l2, np.nan)


def _flatten_histogram(histogram: Histogram) -> np.ndarray:
    return np.concatenate(histogram[1:], dtype=float)
