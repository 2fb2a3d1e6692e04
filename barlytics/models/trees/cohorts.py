"""Cohorts of identically binned rows. No split can separate them, so boosting stores one residual per cohort."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barlytics.models.trees.blocks import Block
from barlytics.models.trees.recipe import TreeChain
from barlytics.models.trees.sampling import draw_uniform
from barlytics.models.trees.splits import find_run_starts

# Sample rows in chunks of this size so that they fit in the CPU cache.
_ROWS_PER_CHUNK = 16_384


class Grouping(NamedTuple):
    """The sort ``order`` of the rows, and the ``cohort`` and ``clan`` ID of each sorted row.

    A clan is a run of cohorts that differ only in the feature whose bins vary most, which is last in ``features``.
    """

    features: np.ndarray
    order: np.ndarray
    cohort: np.ndarray
    clan: np.ndarray

    @classmethod
    def of(cls, rows: Block) -> "Grouping":
        """Sort the rows by their bins and assign cohort and clan IDs."""
        features = np.argsort(
            [-np.square(np.bincount(feature_bins)).sum() for feature_bins in rows.bins],
            kind="stable",
        )
        order = np.lexsort(rows.bins[features[::-1]])
        bins = rows.bins[features].take(order, axis=1)
        changes = bins[:, 1:] != bins[:, :-1]
        return cls(
            features,
            order,
            *(np.r_[0, mask.any(axis=0).cumsum()] for mask in (changes, changes[:-1])),
        )


class Cohorts:
    """Represents each cohort by its first row (``leaders``). Other rows' residuals are fixed offsets from that row's."""

    def __init__(self, rows: Block, chains: Sequence[TreeChain]):
        features, order, self._cohort, clan_ids = Grouping.of(rows)
        self._starts = find_run_starts(self._cohort)
        n_bins = chains[0].fit.recipe.n_bins
        self.leaders = rows.only(order.take(self._starts))
        self.cells = self.leaders.cells(n_bins)
        self._n_cells = features.size * n_bins
        self._clan = clan_ids.take(self._starts).astype(np.int32)
        self._clan_starts = find_run_starts(self._clan)
        self._clan_cells = np.ascontiguousarray(
            self.cells[self._clan_starts][:, features[:-1]], np.intp
        )
        self._own_cell = self.cells[:, features[-1]].astype(np.intp)
        self._tag, self._offset = rows.tag.take(order), rows.label.take(
            order
        ) - self.leaders.label.take(self._cohort)
        self._folds, self._fold_number = np.unique(
            rows.fold.take(order), return_inverse=True
        )
        self._wanted = {
            (chain.fit.recipe.subsample, chain.fit.held_out) for chain in chains
        }
        self._shares = sorted({rate for rate, _ in self._wanted})
        self._seed = chains[0].fit.recipe.seed
        self._stage, self._draws = None, {}

    def draws(self, stage: int) -> dict[tuple[float, int], np.ndarray]:
        """Return ``offset_sum + count * 1j`` of each cohort's sampled rows, keyed by subsample rate and held-out fold.

        Each row is sampled independently, exactly as in :func:`training_weights`.
        """
        if not self._draws or (stage != self._stage and self._shares != [1]):
            self._stage, self._draws = stage, {
                key: np.zeros(self._starts.size, complex) for key in self._wanted
            }
            for start in range(0, self._tag.size, _ROWS_PER_CHUNK):
                self._add_draws(slice(start, start + _ROWS_PER_CHUNK))
        return self._draws

    def add_up(
        self, sample_sums: np.ndarray, residuals: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Build a histogram of sampled ``residual_sum + count * 1j`` for the cohorts at the ascending ``indices``."""
        if indices.size == sample_sums.size:
            entries = sample_sums.copy()
            cohort_cells = self._own_cell
            starts = self._clan_starts
            clan_cells = self._clan_cells
        else:
            arrays = sample_sums, residuals, self._own_cell, self._clan
            entries, residuals, cohort_cells, clan_ids = (
                array.take(indices, mode="wrap") for array in arrays
            )
            starts = find_run_starts(clan_ids)
            clan_cells = self._clan_cells.take(clan_ids.take(starts), axis=0)
        np.add(entries.real, entries.imag * residuals, out=entries.real)
        histogram = np.zeros(self._n_cells, complex)
        np.add.at(histogram, cohort_cells, entries)
        np.add.at(
            histogram,
            clan_cells.ravel(),
            np.add.reduceat(entries, starts).repeat(clan_cells.shape[1]),
        )
        return histogram

    def squared_errors(self, residuals: np.ndarray, fold: int) -> float:
        """Return the sum of squared errors of a fold's rows, reconstructed from the per-cohort ``residuals``."""
        indices = np.flatnonzero((self._folds == fold).take(self._fold_number))
        return np.square(
            residuals.take(self._cohort.take(indices)) + self._offset.take(indices)
        ).sum()

    def _add_draws(self, chunk: slice) -> None:
        """Accumulate a chunk's samples. Subsamples are nested, so a row is added once, to the smallest containing it."""
        uniform = draw_uniform(self._seed, np.array([self._stage]), self._tag[chunk])
        cohort_ids = self._cohort[chunk]
        rate_idx = np.add.reduce(
            [uniform >= rate for rate in self._shares], dtype=np.uint16
        ).astype(np.intp)
        sums = np.zeros(
            (
                len(self._shares) + 1,
                self._folds.size,
                cohort_ids[-1] + 1 - cohort_ids[0],
            ),
            complex,
        )
        flat_idx = (
            rate_idx * self._folds.size + self._fold_number[chunk]
        ) * sums.shape[-1] + (cohort_ids - cohort_ids[0])
        np.add.at(sums.ravel(), flat_idx, self._offset[chunk] + 1j)
        for i in range(1, len(self._shares)):
            sums[i] += sums[i - 1]
        for (rate, held_out), sample_sums in self._draws.items():
            chunk_sums = sample_sums[cohort_ids[0] : cohort_ids[-1] + 1]
            for fold, fold_sums in zip(
                self._folds.tolist(), sums[self._shares.index(rate)], strict=True
            ):
                if fold != held_out:
                    chunk_sums += fold_sums
