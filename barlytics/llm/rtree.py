"""An R-tree over one tile of integer vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger et al. 1997).

Within a bounding box, each term of an inner product reaches its minimum and maximum at the box's endpoints on that
axis. Summing those extremes gives lower and upper bounds on the score of every vector in the box.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from barlytics.llm.arrays import ranges, find_run_bounds

LEAF_ROWS = 128
FAN_OUT = 16

# Relative margin added to score bounds. It is floored, so it is zero unless the terms risk float64 rounding error.
_ROUNDING_TOLERANCE = 2.0**-40

# Takes paired search and row indices and returns a mask of the pairs allowed in the results.
EligibilityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SearchBatch:
    """Search ``i`` scores rows against ``vectors[vector[i]]`` and accepts scores from ``low[i]`` to ``high[i]``."""

    vectors: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    eligible: EligibilityPredicate


def compute_packing_order(
    vectors: np.ndarray, leaf_size: int = LEAF_ROWS
) -> np.ndarray:
    """Return a row order in which each consecutive group of ``leaf_size`` rows has a small bounding box.

    Rows are sorted along the highest-variance axis and split into slabs of whole leaves. Each slab is then
    partitioned recursively along the remaining axes.
    """

    def sort_and_tile(row_indices: np.ndarray, axes: np.ndarray) -> np.ndarray:
        n_leaves = math.ceil(len(row_indices) / leaf_size)
        if n_leaves <= 1 or not axes.size:
            return row_indices
        sorted_indices = row_indices[
            np.argsort(vectors[row_indices, axes[0]], kind="stable")
        ]
        slab_size = leaf_size * math.ceil(
            n_leaves / math.ceil(n_leaves ** (1 / axes.size))
        )
        slabs = np.split(sorted_indices, range(slab_size, len(row_indices), slab_size))
        return np.concatenate([sort_and_tile(slab, axes[1:]) for slab in slabs])

    return sort_and_tile(
        np.arange(len(vectors)), np.argsort(-vectors.std(axis=0), kind="stable")
    )


class RTree:
    """An R-tree over vectors sorted by :func:`compute_packing_order`. ``n_scored`` counts the scores computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_ROWS
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_size
        self._levels = [_compute_bounding_boxes(vectors, vectors, leaf_size)]
        while len(self._levels[-1][0]) > 1:
            self._levels.append(_compute_bounding_boxes(*self._levels[-1], FAN_OUT))
        self.n_scored = 0

    def best(
        self, searches: SearchBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, id and score of each search's top ``k`` rows. Ties go to the smaller id.

        All searches share one priority queue of nodes, highest upper bound first. A node is expanded only for
        searches whose score range overlaps its bounds and whose k-th score does not exceed its upper bound.
        """
        top_k, queue = _Leaders(searches.low, k), []
        cast_searches = replace(
            searches,
            vectors=searches.vectors.astype(
                _select_exact_dtype(searches.vectors, self._vectors)
            ),
        )

        def enqueue(level: int, nodes: slice, active: np.ndarray) -> None:
            low, high = (corner[nodes] for corner in self._levels[level])
            distinct, inverse = _unique_with_inverse(searches.vector[active])
            min_scores, max_scores = (
                bound.take(inverse, axis=1)
                for bound in compute_score_bounds(searches.vectors[distinct], low, high)
            )
            overlaps = (max_scores >= top_k.floor[active]) & (
                min_scores <= searches.high[active]
            )
            for node in np.flatnonzero(overlaps.any(axis=1)).tolist():
                upper_bounds = max_scores[node, overlaps[node]]
                heapq.heappush(
                    queue,
                    (
                        -upper_bounds.max(),
                        level,
                        nodes.start + node,
                        active[overlaps[node]],
                        upper_bounds,
                    ),
                )

        enqueue(len(self._levels) - 1, slice(0, 1), np.arange(len(searches.low)))
        while queue:
            _, level, node, active, upper_bounds = heapq.heappop(queue)
            active = active[upper_bounds >= top_k.floor[active]]
            if active.size and level:
                enqueue(level - 1, slice(node * FAN_OUT, (node + 1) * FAN_OUT), active)
            elif active.size:
                self._score_leaf(node, cast_searches, active, top_k)
        return top_k.found()

    def _score_leaf(
        self, leaf: int, searches: SearchBatch, active: np.ndarray, top_k: "_Leaders"
    ) -> None:
        """Score a leaf once per distinct query vector, checking rows only for searches whose threshold is met."""
        offset = leaf * self._leaf_rows
        leaf_vectors = self._vectors[offset : offset + self._leaf_rows].astype(
            searches.vectors.dtype
        )
        distinct, inverse = _unique_with_inverse(searches.vector[active])
        scores = leaf_vectors @ searches.vectors.take(distinct, axis=0).T
        self.n_scored += scores.size
        candidates = np.flatnonzero(
            scores.max(axis=0).take(inverse) >= top_k.floor[active]
        )
        active = active[candidates]
        scores = scores.take(inverse[candidates], axis=1).astype(np.int64)
        hits = np.flatnonzero(
            (scores >= top_k.floor[active]) & (scores <= searches.high[active])
        )
        rows, cols = np.unravel_index(hits, scores.shape)
        is_eligible = searches.eligible(active[cols], offset + rows)
        top_k.offer(
            active[cols[is_eligible]],
            self._ids[offset + rows[is_eligible]],
            scores.take(hits[is_eligible]),
        )


class _Leaders:
    """Tracks the top-k rows of each search. ``floor`` is the minimum score a new candidate needs to qualify."""

    def __init__(self, low: np.ndarray, k: int):
        self.floor = low.copy()
        self._is_filled = np.zeros((len(low), k), bool)
        self._ids, self._scores = np.zeros((2, len(low), k), np.int64)

    def offer(
        self, search_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_searches = np.unique(search_indices)
        search_indices, ids, scores = map(
            np.concatenate,
            zip(
                (search_indices, ids, scores), self.found(updated_searches), strict=True
            ),
        )
        order = np.lexsort((ids, -scores, search_indices))
        ranks = ranges(0, np.diff(find_run_bounds(search_indices[order])))
        selected = order[ranks < self._ids.shape[1]]
        ranks = ranks[ranks < self._ids.shape[1]]
        slots = search_indices[selected], ranks
        self._is_filled[slots], self._ids[slots], self._scores[slots] = (
            True,
            ids[selected],
            scores[selected],
        )
        full_searches = updated_searches[self._is_filled[updated_searches, -1]]
        self.floor[full_searches] = self._scores[full_searches, -1]

    def found(
        self, search_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        search_indices = (
            np.arange(len(self.floor)) if search_indices is None else search_indices
        )
        rows, ranks = np.nonzero(self._is_filled[search_indices])
        return (
            search_indices[rows],
            self._ids[search_indices[rows], ranks],
            self._scores[search_indices[rows], ranks],
        )


def _compute_bounding_boxes(
    low: np.ndarray, high: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of the minimum bounding box of each consecutive group of ``group_size`` boxes."""
    starts = np.arange(0, len(low), group_size)
    return np.minimum.reduceat(low, starts).astype(float), np.maximum.reduceat(
        high, starts
    ).astype(float)


def compute_score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product for each (box, vector) pair."""
    positive = np.maximum(vectors.T, 0.0)
    negative = np.minimum(vectors.T, 0.0)
    margin = np.floor(
        np.maximum(high, -low) @ (positive - negative) * _ROUNDING_TOLERANCE
    )
    return (
        low @ positive + high @ negative - margin,
        high @ positive + low @ negative + margin,
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), is_present.cumsum().take(values) - 1


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that holds every partial sum of an inner product exactly, using norms as the bound."""
    max_magnitude = math.prod(
        max(np.linalg.norm(matrix, axis=1).max(), 1) for matrix in (left, right)
    )
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_magnitude < 2.0 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )
