"""Exact similarity verification within a tile: a bounded number of candidate sets, some of which probe the others."""

import numpy as np
import pyarrow as pa

from barlytics.llm import arrays
from barlytics.llm.jaccard.signatures import SimilaritySettings


class TileIndex:
    """Inverted index of each set's differences from the tile's majority tokens.

    Candidates are highly similar, so only these deltas are indexed. The symmetric difference of two sets equals the
    symmetric difference of their deltas.
    """

    def __init__(self, sets: pa.Table, similarity: SimilaritySettings):
        tokens, bounds = arrays.from_binary(sets["tokens"], np.uint64)
        _, token_idx, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        row_idx = arrays.bounds_to_row_indices(bounds)
        is_majority = 2 * counts > len(sets)
        majority_mask = is_majority[token_idx]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            row_idx[majority_mask],
            (np.cumsum(is_majority) - 1)[token_idx[majority_mask]],
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        row_idx = np.concatenate([row_idx[~majority_mask], missing_rows])
        token_idx = np.concatenate(
            [token_idx[~majority_mask], np.flatnonzero(is_majority)[missing_cols]]
        )

        self._similarity = similarity
        self._sizes = sets["n_shingles"].to_numpy()
        self._tokens_by_row, self._row_bounds = _group_by_key(
            token_idx, row_idx, len(sets)
        )
        self._rows_by_token, self._token_bounds = _group_by_key(
            row_idx, token_idx, len(counts)
        )
        self._n_departures = np.diff(self._row_bounds) + self._sizes - np.diff(bounds)

    def links_of(self, row: int) -> np.ndarray:
        """Return a boolean mask of the sets whose similarity to the set at ``row`` meets the threshold."""
        delta_tokens = self._tokens_by_row[
            self._row_bounds[row] : self._row_bounds[row + 1]
        ]
        starts = self._token_bounds[delta_tokens]
        postings = self._rows_by_token[
            arrays.ranges(starts, self._token_bounds[delta_tokens + 1] - starts)
        ]
        diff_sizes = (
            self._n_departures[row]
            + self._n_departures
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        union_sizes = (self._sizes[row] + self._sizes + diff_sizes) // 2
        return union_sizes - diff_sizes >= self._similarity.least_overlap(union_sizes)


def spanning_links(sets: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return edges between ``label`` values that span the tile's connected components, at most one per set."""
    index = TileIndex(sets, similarity)
    original_labels = sets["label"].to_numpy()
    labels = original_labels.copy()
    for row in np.flatnonzero(sets["probes"].to_numpy()):
        in_other_component = labels != labels[row]
        if not in_other_component.any():
            break
        if len(matched_labels := labels[index.links_of(row) & in_other_component]):
            merged_labels = np.append(matched_labels, labels[row])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table(
        {
            "left": labels[labels != original_labels],
            "right": original_labels[labels != original_labels],
        }
    )


def all_links(sets: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return every edge from a probe set to a matching non-probe set with a larger ``label``."""
    index = TileIndex(sets, similarity)
    labels = sets["label"].to_numpy()
    is_probe = sets["probes"].to_numpy()
    matches = [
        labels[index.links_of(row) & ~is_probe & (labels > labels[row])]
        for row in np.flatnonzero(is_probe)
    ]
    left = np.repeat(
        labels[is_probe],
        np.array([len(matched_labels) for matched_labels in matches], int),
    )
    return pa.table({"left": left, "right": np.concatenate([labels[:0], *matches])})


def _group_by_key(
    values: np.ndarray, keys: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    return values[np.argsort(keys)], arrays.lengths_to_bounds(
        np.bincount(keys, minlength=n_keys)
    )
