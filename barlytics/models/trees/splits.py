"""Histogram-based split finding, vectorized across nodes."""

import math
from typing import NamedTuple

import numpy as np

from barlytics.models.trees.recipe import ABSOLUTE_ERROR, POISSON, TreeParams

# Relative tolerance for rounding error. Smaller differences neither break a tie nor justify a split.
ROUNDING = 1e-11
# Above this ratio of cells to entries, sorting the entries is cheaper than scanning every cell.
CELLS_PER_ENTRY = 4


class Histogram(NamedTuple):
    """Weighted ``count`` and ``total`` of each non-empty cell. ``key`` holds sorted flat indices into ``shape``."""

    shape: tuple[int, int, int]
    key: np.ndarray
    count: np.ndarray
    total: np.ndarray

    @classmethod
    def of(
        cls,
        shape: tuple[int, ...],
        key: np.ndarray,
        count: np.ndarray,
        total: np.ndarray,
    ) -> "Histogram":
        """Aggregate unsorted entries by key. ``shape`` is ``(n_nodes, n_features, n_bins)``."""
        if math.prod(shape) > CELLS_PER_ENTRY * key.size:
            sorted_keys, order = stable_sort(key)
            is_first = np.diff(sorted_keys, prepend=-1) != 0
            group_ids = is_first.cumsum()
            counts, totals = (
                np.bincount(group_ids, weights.take(order))[1:]
                for weights in (count, total)
            )
            return cls(shape, sorted_keys.compress(is_first), counts, totals)
        counts = np.bincount(key, count)
        cells = np.flatnonzero(counts > 0)
        return cls(shape, cells, counts[cells], np.bincount(key, total)[cells])

    @classmethod
    def by_feature(
        cls,
        shape: tuple[int, int, int],
        node: np.ndarray,
        bins: np.ndarray,
        count: np.ndarray,
        total: np.ndarray,
    ) -> "Histogram":
        """Aggregate rows one feature of ``bins`` at a time. Counts accumulate in the totals' imaginary parts."""
        sums = np.zeros(math.prod(shape), complex)
        node_offsets = node.astype(np.intp) * math.prod(shape[1:])
        entries = total.astype(complex)
        entries.imag = count
        for feature, feature_bins in enumerate(bins):
            np.add.at(sums[feature * shape[2] :], node_offsets + feature_bins, entries)
        cells = np.flatnonzero(sums.imag > 0)
        return cls(shape, cells, sums.imag[cells], sums.real[cells])


class Splits(NamedTuple):
    """The best splits of nodes with positive gain. Each routes bins of ``feature`` below ``cut`` to the left child.

    Ties are broken by lowest feature index, and the threshold lies midway between two non-empty bins.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left_count: np.ndarray
    left_total: np.ndarray


def find_best_splits(
    histogram: Histogram, params: TreeParams, lower_half_sums: np.ndarray | None = None
) -> Splits:
    """Find the split with the highest gain for each node.

    The absolute error criterion also requires ``lower_half_sums``: the sum of the smaller half of the labels on each
    side of a split after each cell. The total absolute deviation from the median is the upper half's sum minus this.
    """
    (_, n_features, n_bins), key, count, total = histogram
    if not key.size:
        return Splits(key, key, key, count, total)
    starts = find_run_starts(key // n_bins)
    lengths = np.diff(starts, append=key.size)

    def segment_cumsum(values: np.ndarray) -> np.ndarray:
        cumulative = values.cumsum()
        return cumulative - np.r_[0, cumulative[starts[1:] - 1]].repeat(lengths)

    def segment_last(values: np.ndarray) -> np.ndarray:
        return values[starts + lengths - 1].repeat(lengths)

    n_left = segment_cumsum(count)
    n_right = segment_last(n_left) - n_left
    mean = (np.add.reduceat(total, starts) / np.add.reduceat(count, starts)).repeat(
        lengths
    )
    # Center on each node's mean so that large labels in one node do not reduce precision in the next.
    deviation = segment_cumsum(total - count * mean)
    if params.criterion == ABSOLUTE_ERROR:
        gain = 2 * (
            lower_half_sums[0] + lower_half_sums[1] - segment_last(lower_half_sums[0])
        )
    elif params.criterion == POISSON:
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = sum(
                (n * mean + d) * np.log1p(d / (n * mean))
                for n, d in ((n_left, deviation), (n_right, -deviation))
            )
        n_positive = segment_cumsum(total > 0)
        gain[(n_positive == 0) | (n_positive == segment_last(n_positive))] = 0
    elif params.l2:
        node_stats = (n_left, deviation), (n_right, -deviation), (n_left + n_right, 0)
        left_score, right_score, parent_score = (
            (n * mean + d) ** 2 / (n + params.l2) for n, d in node_stats
        )
        gain = left_score + right_score - parent_score
    else:
        gain = deviation**2 / np.maximum(n_left * n_right, 1)
    gain[starts + lengths - 1] = 0

    best = _first_maxima(np.fmax(gain, 0), starts[::n_features])
    magnitude = (
        gain[best] if params.criterion == ABSOLUTE_ERROR else abs(deviation[best])
    )
    best = best[
        (gain[best] > 0)
        & (
            magnitude
            > ROUNDING * abs(mean[best]) * np.sqrt(n_left[best] * n_right[best])
        )
    ]
    node, feature, last_left_bin = np.unravel_index(key[best], histogram.shape)
    threshold = (last_left_bin + key[best + 1] % n_bins + 1) // 2
    return Splits(
        node,
        feature,
        threshold,
        n_left[best],
        n_left[best] * mean[best] + deviation[best],
    )


def get_split_ranges(
    sorted_keys: np.ndarray, cells: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the entries to the left and right of a split after each cell."""
    first_cell = cells - cells % n_bins
    boundaries = np.searchsorted(
        sorted_keys, [first_cell, cells + 1, first_cell + n_bins]
    )
    return boundaries[:2], boundaries[1:]


def sum_smallest_in_ranges(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Sum the ``k`` smallest values in each range. A half-integer ``k`` includes half of the last value.

    The k-th smallest value is located for all ranges at once, one bit of its rank at a time, as in a wavelet matrix.
    """
    distinct, rank = np.unique(values, return_inverse=True)
    sums = np.zeros(start.shape)
    kth_rank = np.zeros_like(start)
    for bit in reversed(range((distinct.size - 1).bit_length())):
        is_low = rank >> bit & 1 == 0
        low_counts, low_sums = (
            np.r_[0, is_low.cumsum()],
            np.r_[0, (distinct[rank] * is_low).cumsum()],
        )
        n_low = low_counts[stop] - low_counts[start]
        takes_all_low = n_low < k
        sums += takes_all_low * (low_sums[stop] - low_sums[start])
        k = k - takes_all_low * n_low
        kth_rank = 2 * kth_rank + takes_all_low
        start, stop = (
            np.where(takes_all_low, low_counts[-1] + i - low_counts[i], low_counts[i])
            for i in (start, stop)
        )
        rank = np.r_[rank[is_low], rank[~is_low]]
    return sums + k * distinct[kth_rank] if distinct.size else sums


def stable_sort(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys in ascending order and return them with their original indices.

    When they fit, indices are packed into the keys' low bits, since sorting values is several times faster than argsort.
    """
    index_bits = key.size.bit_length()
    if int(key.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(key, kind="stable")
        return key[order], order
    packed = np.left_shift(key, index_bits, dtype=np.int64) | np.arange(key.size)
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(values.size, 1), bool), values[1:] != values[:-1]])
    )


def _first_maxima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    thresholds = np.maximum.reduceat(values, starts) * (1 - ROUNDING)
    max_indices = np.flatnonzero(
        values >= thresholds.repeat(np.diff(starts, append=values.size))
    )
    return max_indices[np.searchsorted(max_indices, starts)]
