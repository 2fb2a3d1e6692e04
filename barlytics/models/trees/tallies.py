"""Distributed histogram aggregation and split selection for nodes whose rows span multiple blocks.

A part is one node's rows in one block. Its ``tally`` column holds a sparse histogram of the non-empty (feature, bin)
cells. Parts are merged with a bounded fan-in to limit task size, and in block order to keep results deterministic.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.trees.blocks import Block
from barlytics.models.trees.deep import NODE, TRUNK_SCHEMA
from barlytics.models.trees.recipe import ABSOLUTE_ERROR, TreeParams
from barlytics.models.trees.splits import (
    Histogram,
    find_best_splits,
    get_split_ranges,
    sum_smallest_in_ranges,
)
from barlytics.session import ddl_to_arrow_schema

PARTS_PER_MERGE = 256

_ENTRY = np.dtype([("cell", "<i4"), ("count", "<f8"), ("total", "<f8")])
_MERGED_SCHEMA = (
    "tree int, path string, head string, block int, tally binary, halves binary"
)


def build_histogram(rows: Block, weights: np.ndarray, n_bins: int) -> bytes:
    """Build a serialized histogram of weighted rows, one feature at a time to avoid copying the rows per feature."""
    count = weights.astype(float)
    total = weights * rows.label
    sums = np.empty((2, len(rows.bins), n_bins))
    for feature, feature_bins in enumerate(rows.bins):
        bins = feature_bins.astype(np.intp)
        sums[:, feature] = np.bincount(bins, count, n_bins), np.bincount(
            bins, total, n_bins
        )
    return _pack_nonempty_bins(*sums.reshape(2, -1))


def choose_splits(
    parts: DataFrame, n_blocks: int, n_features: int, params: TreeParams
) -> DataFrame:
    """Return one ``TRUNK_SCHEMA`` row per node with its best split, if any. Thresholds are bin indices."""
    schema = ddl_to_arrow_schema(TRUNK_SCHEMA)

    def choose_node_split(node_parts: pa.Table) -> pa.Table:
        node = _merge_parts(node_parts)
        cells, count, total = _unpack_histogram(node["tally"])
        n_rows, label_sum = (
            stat[cells < params.n_bins].sum() for stat in (count, total)
        )
        value = label_sum / (n_rows + params.l2)
        lower_half_sums = None
        if params.criterion == ABSOLUTE_ERROR:
            middle_labels, lower_half_sums = np.split(
                np.frombuffer(node["halves"]).reshape(2, -1), [1], axis=1
            )
            value = middle_labels.mean()
        node |= {"n_rows": int(n_rows), "value": value}
        splits = find_best_splits(
            Histogram((1, n_features, params.n_bins), cells, count, total),
            params,
            lower_half_sums,
        )
        if splits.node.size and len(node["path"]) <= params.depth_limit:
            _, feature, threshold, n_left, left_sum = (field.item() for field in splits)
            sides = (n_left, left_sum), (n_rows - n_left, label_sum - left_sum)
            node |= {
                "feature": feature,
                "threshold": threshold,
                "children": [(int(n), y_sum / n) for n, y_sum in sides],
            }
        return pa.Table.from_pylist([node], schema)

    parts = parts.select(*ddl_to_arrow_schema(_MERGED_SCHEMA).names)
    while n_blocks > PARTS_PER_MERGE:
        parts = _merge_adjacent_parts(parts)
        n_blocks = math.ceil(n_blocks / PARTS_PER_MERGE)
    return parts.groupBy(*NODE).applyInArrow(choose_node_split, TRUNK_SCHEMA)


def with_node_counts(parts: DataFrame, n_blocks: int) -> DataFrame:
    """Add count histograms for each part's node: ``whole`` over all blocks and ``earlier`` over preceding blocks."""
    if n_blocks == 1:
        return parts.withColumns({"whole": F.col("tally"), "earlier": F.lit(b"")})

    def propagate_counts(group_parts: pa.Table, merged: pa.Table) -> pa.Table:
        ordered, (group,) = (
            group_parts.drop_columns("span").sort_by("block"),
            merged.to_pylist(),
        )
        prefix_sums = accumulate(
            ordered["tally"].to_pylist()[:-1],
            lambda *pair: _sum(pair),
            initial=group["earlier"],
        )
        whole = [_drop_totals(group["whole"])] * ordered.num_rows
        earlier = list(map(_drop_totals, prefix_sums))
        return ordered.append_column("whole", [whole]).append_column(
            "earlier", [earlier]
        )

    group_counts = with_node_counts(
        _merge_adjacent_parts(parts), math.ceil(n_blocks / PARTS_PER_MERGE)
    )
    cogrouped = (
        _with_merge_group(parts)
        .groupBy(*NODE, "span")
        .cogroup(group_counts.groupBy(*NODE, "block"))
    )
    return cogrouped.applyInArrow(
        propagate_counts,
        f"{parts.schema.toNullable().toDDL()}, whole binary, earlier binary",
    )


def compute_median_partials(
    rows: Block, whole: bytes, earlier: bytes, n_bins: int
) -> bytes:
    """Compute a part's contribution to its node's two middle labels and the lower-half sums on both sides of each split.

    Blocks are sorted by ascending label, so the preceding blocks' counts determine how many labels this part contributes.
    """
    cells = _unpack_histogram(whole)[0]

    def count_rows_per_side(tally: bytes) -> np.ndarray:
        nonempty_cells, count, _ = _unpack_histogram(tally)
        before_start, before_stop = np.r_[0, count.cumsum()][
            np.array(get_split_ranges(nonempty_cells, cells, n_bins))
        ]
        return before_stop - before_start

    node_counts = count_rows_per_side(whole)
    preceding_counts = count_rows_per_side(earlier)
    order = np.argsort(row_cells := _cells(rows, n_bins), kind="stable")
    start, stop = get_split_ranges(row_cells[order], cells, n_bins)
    n_smallest = np.clip(node_counts / 2 - preceding_counts, 0, stop - start)
    sums = sum_smallest_in_ranges(
        np.tile(rows.label, len(rows.bins))[order], start, stop, n_smallest
    )

    n_rows = int(node_counts[:, 0].sum())
    n_preceding = int(preceding_counts[:, 0].sum())
    mid_indices = (n_rows - 1) // 2 - n_preceding, n_rows // 2 - n_preceding
    return np.column_stack(
        [
            [rows.label[i] if 0 <= i < rows.label.size else 0.0 for i in mid_indices],
            sums,
        ]
    ).tobytes()


def _with_merge_group(parts: DataFrame) -> DataFrame:
    return parts.withColumn("span", F.expr(f"int(block div {PARTS_PER_MERGE})"))


def _merge_adjacent_parts(parts: DataFrame) -> DataFrame:
    schema = ddl_to_arrow_schema(_MERGED_SCHEMA)

    def merge(group_parts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_merge_parts(group_parts) | {"block": group_parts["span"][0].as_py()}],
            schema,
        )

    return (
        _with_merge_group(parts.select(*schema.names))
        .groupBy(*NODE, "span")
        .applyInArrow(merge, _MERGED_SCHEMA)
    )


def _merge_parts(parts: pa.Table) -> dict:
    ordered = parts.sort_by("block").to_pylist()
    median_partials = np.sum(
        [np.frombuffer(part["halves"] or b"") for part in ordered], axis=0
    ).tobytes()
    return ordered[0] | {
        "tally": _sum([part["tally"] for part in ordered]),
        "halves": median_partials,
    }


def _cells(rows: Block, n_bins: int) -> np.ndarray:
    return (rows.bins + np.arange(len(rows.bins))[:, None] * n_bins).ravel()


def _drop_totals(tally: bytes) -> bytes:
    """Zero out a histogram's label totals, which compress poorly in a shuffle."""
    cells, count, total = _unpack_histogram(tally)
    return _pack_histogram(cells, count, np.zeros_like(total))


def _sum(histograms: Sequence[bytes]) -> bytes:
    return _pack_histogram(*_unpack_histogram(b"".join(histograms)))


def _pack_histogram(cells: np.ndarray, count: np.ndarray, total: np.ndarray) -> bytes:
    return _pack_nonempty_bins(np.bincount(cells, count), np.bincount(cells, total))


def _pack_nonempty_bins(counts: np.ndarray, totals: np.ndarray) -> bytes:
    cells = np.flatnonzero(counts > 0)
    entries = np.empty(cells.size, _ENTRY)
    entries["cell"], entries["count"], entries["total"] = (
        cells,
        counts[cells],
        totals[cells],
    )
    return entries.tobytes()


def _unpack_histogram(tally: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = np.frombuffer(tally, _ENTRY)
    return entries["cell"].astype(int), entries["count"].copy(), entries["total"].copy()
