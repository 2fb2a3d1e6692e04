"""Track a block's residuals for multiple boosting chains, and its row-to-node assignments in their current trees."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from barlytics.models.trees.blocks import Block
from barlytics.models.trees.cohorts import Cohorts
from barlytics.models.trees.recipe import NO_FOLD, TreeChain
from barlytics.models.trees.sampling import training_weights

# A sparse histogram: the indices of non-empty cells, their row counts, and their residual sums.
HistogramArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

# Rows per chunk when building histograms, sized to fit in the CPU cache.
_ROWS_PER_STRIP = 2_048


class SplitNode(NamedTuple):
    """A split that routes rows whose ``feature`` bin is below ``cut`` to node ``left``, the rest to ``left + 1``."""

    feature: int
    cut: int
    left: int


class _NodeRows(NamedTuple):
    """One node's partition of the block, as row indices in ``places``. Empty nodes have none, so add no overhead."""

    chain: int
    node: int
    places: np.ndarray


class BlockResiduals:
    """A block's residuals, one row of ``values`` per chain. All chains share ``cells``, from :meth:`Block.cells`."""

    def __init__(
        self,
        block: Block,
        cells: np.ndarray,
        chains: Sequence[TreeChain],
        values: np.ndarray,
    ):
        self.block, self.values = block, values
        self._cells, self._chains = cells, chains
        self._drawing_alike = defaultdict(list)
        for chain_idx, ((recipe, held_out), _) in enumerate(chains):
            self._drawing_alike[recipe.subsample, held_out].append(chain_idx)
        self._parts: list[_NodeRows] = []
        self._is_drawn: dict[int, np.ndarray] = {}
        self._whole_tallies: dict[int, HistogramArrays] = {}
        self._n_bins = chains[0].fit.recipe.n_bins
        self._draws_all_rows = all(
            sampling_key == (1, NO_FOLD) for sampling_key in self._drawing_alike
        )
        self._draws_all_rows &= not chains[0].fit.recipe.bootstrap

    def plant(self, stage: int) -> None:
        """Sample the stage's training rows and assign all rows to the root nodes, whose IDs are the chain indices."""
        if self._draws_all_rows and self._whole_tallies:
            self._whole_tallies = {
                chain: self._with_new_totals(chain) for chain in self._whole_tallies
            }
        else:
            self._draw(stage)
        all_rows = np.arange(self.block.tag.size)
        self._parts = [
            _NodeRows(chain, chain, all_rows) for chain in range(len(self._chains))
        ]

    def tallies(self, node_mask: np.ndarray) -> Iterator[tuple[int, HistogramArrays]]:
        """Yield each node selected by ``node_mask`` with the histogram of its sampled rows."""
        for chain, node, places in (
            part for part in self._parts if node_mask[part.node]
        ):
            if self._is_whole(places):
                yield node, self._whole_tallies[chain]
            else:
                sampled_rows = (
                    places
                    if self._draws_all_rows
                    else places.compress(self._is_drawn[chain].take(places))
                )
                yield node, self._tally([chain], sampled_rows)[chain]

    def divide(self, splits: Mapping[int, SplitNode]) -> None:
        """Route rows from split nodes to their children. Blocks are sorted by label, so many partitions move intact."""
        parts, self._parts = self._parts, []
        for part in parts:
            self._parts += (
                self._children(part, splits[part.node])
                if part.node in splits
                else [part]
            )

    def subtract(self, node_values: np.ndarray) -> None:
        """Subtract each row's leaf value, scaled by the chain's learning rate, from its residual."""
        for chain, node, places in self._parts:
            rows = slice(None) if self._is_whole(places) else places
            self.values[chain][rows] -= (
                self._chains[chain].fit.recipe.learning_rate * node_values[node]
            )

    def held_out_errors(self) -> np.ndarray:
        """Return each chain's sum of squared residuals on its held-out fold."""
        held_out = np.array([[chain.fit.held_out] for chain in self._chains])
        return np.square(self.values).sum(axis=1, where=self.block.fold == held_out)

    def _draw(self, stage: int) -> None:
        groups = self._drawing_alike.values()
        weights = training_weights(
            [self._chains[group[0]] for group in groups],
            stage,
            self.block.tag,
            self.block.fold,
        )
        for chains, is_sampled in zip(groups, weights > 0, strict=True):
            self._is_drawn |= dict.fromkeys(chains, is_sampled)
            self._whole_tallies |= self._tally(chains, np.flatnonzero(is_sampled))

    def _with_new_totals(self, chain: int) -> HistogramArrays:
        """Recompute the root's residual sums. When all rows are used, its cells and counts are fixed across stages."""
        occupied, counts, _ = self._whole_tallies[chain]
        residual_sums = [
            np.bincount(bins, self.values[chain], self._n_bins)
            for bins in self.block.bins
        ]
        return occupied, counts, np.concatenate(residual_sums).take(occupied)

    def _children(self, part: _NodeRows, split: SplitNode) -> list[_NodeRows]:
        bins = self.block.bins[split.feature]
        goes_right = (
            bins if self._is_whole(part.places) else bins.take(part.places)
        ) >= split.cut
        n_right = np.count_nonzero(goes_right)
        if n_right in (0, part.places.size):
            return [_NodeRows(part.chain, split.left + bool(n_right), part.places)]
        child_rows = self._sides(part.places, goes_right)
        return [
            _NodeRows(part.chain, node, places)
            for node, places in enumerate(child_rows, split.left)
        ]

    def _sides(
        self, places: np.ndarray, goes_right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return places.compress(~goes_right), places.compress(goes_right)

    def _tally(
        self, chains: Sequence[int], sampled_rows: np.ndarray
    ) -> dict[int, HistogramArrays]:
        """Build histograms for chains that share a row sample. Counts accumulate in the imaginary part of the sums."""
        n_features = len(self.block.bins)
        histograms = np.zeros((len(chains), n_features * self._n_bins), complex)
        for start in range(0, sampled_rows.size, _ROWS_PER_STRIP):
            chunk = sampled_rows[start : start + _ROWS_PER_STRIP]
            cells = self._cells.take(chunk, axis=0).ravel().astype(np.intp)
            for chain, hist in zip(chains, histograms, strict=True):
                np.add.at(
                    hist,
                    cells,
                    (self.values[chain].take(chunk) + 1j).repeat(n_features),
                )
        occupied = np.flatnonzero(histograms[0].imag > 0)
        sparse_hists = histograms.take(occupied, axis=1)
        return {
            chain: (occupied, hist.imag, hist.real)
            for chain, hist in zip(chains, sparse_hists, strict=True)
        }

    def _is_whole(self, places: np.ndarray) -> bool:
        return places.size == self.block.tag.size


class CohortResiduals(BlockResiduals):
    """Residuals of one representative row per cohort, which accounts for all its sampled rows in the histograms."""

    def __init__(
        self, cohorts: Cohorts, chains: Sequence[TreeChain], values: np.ndarray
    ):
        super().__init__(cohorts.leaders, cohorts.cells, chains, values)
        self._cohorts, self._stage = cohorts, 0

    def plant(self, stage: int) -> None:
        """Assign all cohorts to the root nodes, whose IDs are the chain indices."""
        self._stage, all_rows = stage, np.arange(self.block.tag.size)
        self._parts = [
            _NodeRows(chain, chain, all_rows) for chain in range(len(self._chains))
        ]
        self._whole_tallies = {part.chain: self._tally_of(part) for part in self._parts}

    def tallies(self, node_mask: np.ndarray) -> Iterator[tuple[int, HistogramArrays]]:
        """Yield each node selected by ``node_mask`` with the histogram of its sampled rows."""
        for part in (part for part in self._parts if node_mask[part.node]):
            yield part.node, (
                self._whole_tallies[part.chain]
                if self._is_whole(part.places)
                else self._tally_of(part)
            )

    def held_out_errors(self) -> np.ndarray:
        """Return each chain's sum of squared residuals on its held-out fold."""
        per_chain = zip(self.values, self._chains, strict=True)
        return np.array(
            [
                self._cohorts.squared_errors(residuals, chain.fit.held_out)
                for residuals, chain in per_chain
            ]
        )

    def _sides(
        self, places: np.ndarray, goes_right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split indices into left and right. Cohorts are sorted by bin, so boolean masks copy long runs in bulk."""
        return places[~goes_right], places[goes_right]

    def _tally_of(self, part: _NodeRows) -> HistogramArrays:
        recipe, held_out = self._chains[part.chain].fit
        sample = self._cohorts.draws(self._stage)[recipe.subsample, held_out]
        hist = self._cohorts.add_up(sample, self.values[part.chain], part.places)
        occupied = np.flatnonzero(hist.imag > 0)
        sparse_hist = hist.take(occupied)
        return occupied, sparse_hist.imag, sparse_hist.real
