"""Level-wise growth of many small trees within a single task. Split thresholds are bin indices."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache
from itertools import pairwise

import numpy as np

from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.lineup import LEFT, NOWHERE, RIGHT, Lineup
from barlytics.models.trees.recipe import ABSOLUTE_ERROR, POISSON, TreeParams
from barlytics.models.trees.splits import (
    CELLS_PER_ENTRY,
    Histogram,
    Splits,
    find_best_splits,
    find_run_starts,
    get_split_ranges,
    stable_sort,
    sum_smallest_in_ranges,
)

NO_SPLITS = Splits(*[np.empty(0, int)] * len(Splits._fields))

# Above this node size, so many rows share a bin that histograms are faster than presorted split finding.
_MAX_PRESORTED_NODE_ROWS = 2_000
_ROWS_PER_PRESORT_BATCH = 40_000
_SIDES = np.array([[LEFT], [RIGHT]], np.uint8)


def grow_trees(
    root: np.ndarray,
    bins: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    depths: np.ndarray,
    params: TreeParams,
) -> TreeEnsemble:
    """Grow one tree per depth limit in ``depths`` on the rows that ``root`` assigns to it. Empty trees predict NaN."""
    keep_freed_memory()
    if params.criterion in (ABSOLUTE_ERROR, POISSON):
        return _grow_by_histograms(
            root, bins, target, weight, depths, params, max_leaf_rows=1
        )[0]
    if np.bincount(root).max(initial=0) <= _MAX_PRESORTED_NODE_ROWS:
        return grow_presorted_trees(
            Lineup.of(root, bins), root, target, weight, depths, params
        )[0]

    top_trees, depths = _grow_by_histograms(
        root, bins, target, weight, depths, params, _MAX_PRESORTED_NODE_ROWS
    )
    is_leaf = np.isinf(top_trees.threshold)
    subtrees = []
    leaf, order = stable_sort(
        (is_leaf.cumsum() - 1)[top_trees.leaves_from(root, np.arange(root.size), bins)]
    )
    starts = np.searchsorted(leaf, np.arange(is_leaf.sum() + 1))
    n_batches = max(round(root.size / _ROWS_PER_PRESORT_BATCH), 1)
    for first, stop in pairwise(
        [*find_run_starts(starts[:-1] * n_batches // root.size), starts.size - 1]
    ):
        rows = order[starts[first] : starts[stop]]
        node = leaf[starts[first] : starts[stop]] - first
        batch = target[rows], weight[rows], depths[is_leaf][first:stop]
        subtrees.append(
            grow_presorted_trees(
                Lineup.of(node, bins.take(rows, axis=0)), node, *batch, params
            )[0]
        )
    return _attach_subtrees(top_trees, subtrees)


@cache
def keep_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults when each level's arrays are allocated.

    Once glibc has freed a block of this size, it keeps up to twice as much for reuse. Other allocators are unaffected.
    """
    np.empty(31_000_000, np.uint8)


def grow_presorted_trees(
    presorted: Lineup,
    root: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    depths: np.ndarray,
    params: TreeParams,
) -> tuple[TreeEnsemble, np.ndarray]:
    """Return least-squares trees grown on presorted rows, and each row's leaf. Zero-weight rows stay at their root."""
    is_sampled = weight > 0
    leaf = root.astype(np.intp)
    sample_counts = (
        weight.astype(np.int64)
        if params.bootstrap or weight.max(initial=0) > 1
        else None
    )
    sampled = np.flatnonzero(is_sampled)
    sizes = np.bincount(leaf[sampled], minlength=depths.size)
    is_active = (depths > 0) & (sizes > 1)
    presorted, node = presorted.only(
        is_sampled if is_active.all() else is_sampled & is_active[leaf]
    ), np.flatnonzero(is_active)
    n_roots = n_nodes = depths.size
    capacity = n_roots + 2 * int(np.minimum(sizes, 2.0 ** np.minimum(depths, 62)).sum())
    feature, left = np.zeros(capacity, np.int32), np.arange(capacity, dtype=np.int32)
    threshold, value = np.full(capacity, np.inf), np.zeros(capacity)
    sizes, depths, direction = (
        sizes.take(node),
        depths.take(node),
        np.empty(leaf.size, np.uint8),
    )
    while node.size:
        splits = presorted.best_cuts(sizes, target, sample_counts, params)
        n_rows = presorted.rows.shape[1]
        is_split = splits.n_left < sizes
        split_indices = np.flatnonzero(is_split)
        parents = node[split_indices]
        value[node] = splits.mean * (splits.count / (splits.count + params.l2))
        feature[parents], threshold[parents] = (
            splits.feature[split_indices],
            splits.cut[split_indices],
        )
        left[np.sort(parents)] = np.arange(n_nodes, n_nodes + 2 * split_indices.size, 2)
        n_nodes += 2 * split_indices.size

        # From here on, axis 0 separates left children from right children. A leaf is its own left child.
        rows = presorted.rows.take(
            (splits.feature * n_rows).repeat(sizes) + np.arange(n_rows), mode="wrap"
        )
        node, sizes = left[node] + _SIDES, np.array(
            [splits.n_left, sizes - splits.n_left]
        )
        leaf[rows] = node.T.repeat(sizes.T.ravel())
        is_active = is_split & (depths > 1) & (sizes > 1)
        if (active := np.flatnonzero(is_active)).size:
            direction[rows] = np.where(is_active, _SIDES, NOWHERE).T.repeat(
                sizes.T.ravel()
            )
            presorted = presorted.dealt(direction)
        node, sizes, depths = (
            array.take(active, mode="wrap") for array in (node, sizes, depths - 1)
        )

    feature, threshold, left = (
        array[:n_nodes].copy() for array in (feature, threshold, left)
    )
    leaf_values = _compute_node_values(
        leaf[sampled], target[sampled], weight[sampled].astype(float), n_nodes, params
    )
    value = np.where(np.isfinite(threshold), value[:n_nodes], leaf_values)
    return (
        TreeEnsemble(
            [],
            None,
            np.arange(n_roots, dtype=np.int32),
            feature,
            threshold,
            left,
            value,
        ),
        leaf,
    )


def assemble_trees(levels: Sequence[tuple[np.ndarray, Splits]]) -> TreeEnsemble:
    """Build trees from each level's node values and splits. Each level holds the children of the previous one."""
    value = np.concatenate([level_values for level_values, _ in levels])
    offsets = np.cumsum([0, *(level_values.size for level_values, _ in levels)])
    parents = np.concatenate(
        [offset + splits.node for offset, (_, splits) in zip(offsets, levels)]
    )
    feature = np.zeros(value.size, np.int32)
    threshold = np.full(value.size, np.inf)
    feature[parents], threshold[parents] = np.hstack(
        [(splits.feature, splits.cut) for _, splits in levels]
    )
    left = np.arange(value.size, dtype=np.int32)
    left[parents] = np.arange(offsets[1], value.size, 2)
    return TreeEnsemble(
        [], None, np.arange(offsets[1], dtype=np.int32), feature, threshold, left, value
    )


def finalize_model(
    trees: TreeEnsemble,
    params: TreeParams,
    mean: float,
    label_range: tuple[float, float],
) -> TreeEnsemble:
    """Apply the learning rate and mean base score to boosted trees, or clip other trees to the label range.

    A tree with no sampled rows contributes 0 if boosted, and predicts the mean otherwise.
    """
    if params.is_boosted:
        return replace(
            trees,
            base=float(mean),
            value=params.learning_rate * np.nan_to_num(trees.value),
        )
    return replace(
        trees, value=np.clip(np.nan_to_num(trees.value, nan=mean), *label_range)
    )


def _attach_subtrees(
    top_trees: TreeEnsemble, subtrees: Sequence[TreeEnsemble]
) -> TreeEnsemble:
    """Replace the leaves of ``top_trees`` with the subtrees and renumber all nodes in breadth-first order."""
    trees = TreeEnsemble.joined([top_trees, *subtrees])
    n_roots = top_trees.roots.size
    node_map = np.arange(trees.left.size)
    node_map[np.flatnonzero(np.isinf(top_trees.threshold))] = trees.roots[n_roots:]
    levels = [node_map.take(top_trees.roots)]
    while levels[-1].size:
        left_children = trees.left.take(levels[-1])
        left_children = left_children.compress(left_children != levels[-1])
        levels.append(
            node_map.take(np.column_stack([left_children, left_children + 1]).ravel())
        )
    order = np.concatenate(levels)
    feature, threshold, value = (
        array.take(order) for array in (trees.feature, trees.threshold, trees.value)
    )
    left = np.arange(order.size, dtype=np.int32)
    left[np.flatnonzero(np.isfinite(threshold))] = np.arange(n_roots, order.size, 2)
    return TreeEnsemble([], None, top_trees.roots, feature, threshold, left, value)


def _grow_by_histograms(
    root: np.ndarray,
    bins: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    depths: np.ndarray,
    params: TreeParams,
    max_leaf_rows: int,
) -> tuple[TreeEnsemble, np.ndarray]:
    """Split nodes while they have more than ``max_leaf_rows`` rows. Return the trees and each node's remaining depth."""
    node = root
    feature_bins = np.ascontiguousarray(bins.T)
    weight = weight.astype(float)
    levels = []
    all_depths = []
    while depths.size:
        all_depths.append(depths)
        value = _compute_node_values(node, target, weight, depths.size, params)
        is_active = (depths > 0) & (
            np.bincount(node, minlength=depths.size) > max_leaf_rows
        )
        if not is_active.all():
            node, feature_bins, target, weight = _filter_rows(
                is_active[node], node, feature_bins, target, weight
            )
        splits = (
            _find_histogram_splits(node, feature_bins, target, weight, value, params)
            if node.size
            else NO_SPLITS
        )
        levels.append((value, splits))
        split_by_node = np.full(depths.size, -1)
        split_by_node[splits.node] = np.arange(splits.node.size)
        split = split_by_node[node]
        split, feature_bins, target, weight = _filter_rows(
            split >= 0, split, feature_bins, target, weight
        )
        split_bins = feature_bins.take(
            (splits.feature * split.size)[split] + np.arange(split.size), mode="wrap"
        )
        node = 2 * split + (split_bins >= splits.cut[split])
        depths = depths[splits.node].repeat(2) - 1
    return assemble_trees(levels), np.concatenate(all_depths)


def _filter_rows(mask: np.ndarray, *columns: np.ndarray) -> Sequence[np.ndarray]:
    indices = np.flatnonzero(mask)
    return (
        columns
        if indices.size == mask.size
        else [column.take(indices, axis=-1, mode="wrap") for column in columns]
    )


def _compute_node_values(
    node: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    n_nodes: int,
    params: TreeParams,
) -> np.ndarray:
    count = np.bincount(node, weight, n_nodes)
    if params.criterion == ABSOLUTE_ERROR:
        sorted_target = np.r_[target[np.lexsort((target, node))], np.nan]
        middle = count.cumsum() - (count + 1) / 2
        return (
            sorted_target[np.floor(middle).astype(int)]
            + sorted_target[np.ceil(middle).astype(int)]
        ) / 2
    divisor = np.where(count > 0, count + params.l2, np.nan)
    value = np.bincount(node, weight * target, n_nodes) / divisor
    if params.is_boosted or params.l2:
        return value
    # A second pass corrects rounding error, so the mean of identical labels is exact.
    return value + np.bincount(node, weight * (target - value[node]), n_nodes) / divisor


def _find_histogram_splits(
    node: np.ndarray,
    feature_bins: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    value: np.ndarray,
    params: TreeParams,
) -> Splits:
    _, n_features, n_bins = shape = (
        value.size,
        len(feature_bins),
        int(feature_bins.max()) + 1,
    )
    if (
        params.criterion != ABSOLUTE_ERROR
        and value.size * n_bins <= CELLS_PER_ENTRY * node.size
    ):
        return find_best_splits(
            Histogram.by_feature(shape, node, feature_bins, weight, weight * target),
            params,
        )
    cell_keys = feature_bins.astype(np.int64)
    cell_keys += node * (n_features * n_bins)
    cell_keys += np.arange(n_features)[:, None] * n_bins
    key = cell_keys.ravel()
    histogram = Histogram.of(
        shape, key, np.tile(weight, n_features), np.tile(weight * target, n_features)
    )
    if params.criterion != ABSOLUTE_ERROR:
        return find_best_splits(histogram, params)
    sorted_keys, order = stable_sort(key)
    start, stop = get_split_ranges(sorted_keys, histogram.key, n_bins)
    residuals = np.tile(target - value[node], n_features)[order]
    return find_best_splits(
        histogram,
        params,
        sum_smallest_in_ranges(residuals, start, stop, (stop - start) / 2),
    )
