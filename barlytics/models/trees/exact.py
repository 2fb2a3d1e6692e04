"""Train a squared-error regression tree with exact splits at any feature cardinality (Shafer et al. 1996, "SPRINT").

For large nodes, each feature is bucketed into ranges, and per-range aggregates identify those that may contain the best
split. Only those are grouped by value and sorted. A running sum within the range, plus the totals of preceding ranges,
scores each threshold. Small nodes are shuffled to tasks that grow their subtrees locally from sorted attribute lists.

Both phases use the same rule. A node is a leaf if its labels are all equal or every feature is constant. Otherwise it
takes the split that minimizes squared error, at the midpoint of two adjacent values in the node. Splits that differ by
at most ``TIE_TOLERANCE`` times the node's squared error are tied, and ties are broken by first feature, then lowest
threshold. Values less than or equal to the threshold go left.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.models.base import FitError
from barlytics.models.trees.binning import BIN_DTYPE, Grid
from barlytics.models.trees.deep import (
    ROOT,
    SIDES,
    DeepTrees,
    Tiers,
    assign_stub_addresses,
    has_large_child,
    store_trees,
)
from barlytics.models.trees.ensemble import TreeEnsemble, to_feature_matrix
from barlytics.models.trees.growth import assemble_trees
from barlytics.models.trees.routing import BUNDLE_SCHEMA, Bundle
from barlytics.models.trees.splits import Splits
from barlytics.schema import LABEL
from barlytics.session import (
    ddl_to_arrow_schema,
    get_shuffle_partitions,
    repartition_and_group,
)
from barlytics.sources.scratch import ScratchScope, materialize

TIE_TOLERANCE = 1e-9
NODES_SCHEMA = "path string, n_rows long, value double, feature int, threshold double"

_RANGES_PER_PARTITION = 4
_MIN_RANGES = 1024
# Levels between materializations of the rows. In between, node assignments are derived by joining with the splits.
_LEVELS_PER_COPY = 3

_RANGE_KEY = ["path", "feature", "range"]


@dataclass(frozen=True)
class ExactTree:
    """A fitted tree: the upper tree's large nodes in ``trunk``, linked by ``stubs`` to local subtrees in ``crowns``."""

    features: Sequence[str]
    trunk: DataFrame
    stubs: DataFrame
    crowns: DataFrame
    tiers: Tiers
    label_range: Sequence[float]

    @classmethod
    def grow(
        cls, train_df: DataFrame, features: Sequence[str], max_depth: float = math.inf
    ) -> "ExactTree":
        """Fit a tree to ``label``. The label and features must be non-null. The input is scanned several times."""
        n_rows, mean, *label_range = train_df.agg(
            *(agg_fn(LABEL) for agg_fn in (F.count, F.avg, F.min, F.max))
        ).first()
        if not (n_rows and features):
            raise FitError(
                "There are no training rows, or no features that have values"
            )
        tiers = Tiers.of(n_rows, n_trees=1)
        with ScratchScope() as scratch:
            upper_df, subtree_rows_df = _grow_upper_tree(
                _init_root_rows(train_df, features, mean), tiers, max_depth
            )
            stubs_df = assign_stub_addresses(upper_df, tiers)
            subtrees_df = _grow_subtrees(
                subtree_rows_df.join(stubs_df.select("path", "bundle", "root"), "path"),
                max_depth,
            )
            scratch.keep_newest(3)
        return cls(list(features), upper_df, stubs_df, subtrees_df, tiers, label_range)

    def model(self) -> DeepTrees:
        """Convert the tree to a model that supports prediction and saving."""
        tops, bundles_df = store_trees(
            self.trunk,
            self.stubs,
            self.crowns.drop("paths", "sizes"),
            _to_strict_thresholds,
        )
        return DeepTrees(
            self.features, tops[0], bundles_df, len(self.tiers.bounds), self.label_range
        )

    def nodes(self) -> DataFrame:
        """Return one ``NODES_SCHEMA`` row per node. ``value`` is the mean label; split columns are null for leaves."""
        schema = ddl_to_arrow_schema(NODES_SCHEMA)

        def explode_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in (record for batch in batches for record in batch.to_pylist()):
                yield from (
                    pa.record_batch(columns, schema=schema)
                    for columns in _iter_bundle_levels(record)
                )

        return self.trunk.select(*schema.names).union(
            self.crowns.mapInArrow(explode_bundles, NODES_SCHEMA)
        )


def build_node_table(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the nodes of a fully grown tree: a single leaf if there are no features, and none if there are no rows."""
    try:
        return ExactTree.grow(train_df, features).nodes()
    except FitError:
        root_df = train_df.agg(
            F.lit(ROOT),
            F.count("*"),
            F.avg(LABEL),
            F.lit(None).cast("int"),
            F.lit(None).cast("double"),
        )
        return root_df.toDF(*ddl_to_arrow_schema(NODES_SCHEMA).names).filter(
            "n_rows > 0"
        )


def _init_root_rows(
    train_df: DataFrame, features: Sequence[str], mean: float
) -> DataFrame:
    """Assign all rows to the root, with their feature values (``at``), ``ranges`` and the node's ``mean`` label."""
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(
        train_df.sparkSession
    )
    n_ranges = min(max(target_ranges, _MIN_RANGES), np.iinfo(BIN_DTYPE).max)
    grid = Grid.propose(train_df, features, n_ranges)
    values = [F.col(name).cast("double") for name in features]

    @F.arrow_udf("array<int>")
    def bucketize(*columns: pa.Array) -> pa.Array:
        ranges = grid.bins(to_feature_matrix(columns)).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(0, ranges.size + 1, len(columns)), ranges.ravel()
        )

    df = train_df.select(
        F.array(*values).alias("at"),
        bucketize(*values).alias("ranges"),
        F.col(LABEL).cast("double"),
    )
    return df.withColumns(
        {"path": F.lit(ROOT), "head": F.lit(ROOT), "mean": F.lit(mean)}
    )


def _grow_upper_tree(
    df: DataFrame, tiers: Tiers, max_depth: float
) -> tuple[DataFrame, DataFrame]:
    """Split large nodes level by level. Return the materialized nodes and the rows of the small nodes below them."""
    is_large = F.col("n_rows") > tiers.crown_rows
    levels = []
    small_node_dfs = []
    while not levels or has_large_child(levels[-1], tiers.crown_rows):
        levels.append(
            materialize(_find_best_splits(df, max_depth), "nodes").withColumn(
                "bound", _next_tier_bound(tiers)
            )
        )
        routed_df = _route_to_children(df, levels[-1])
        if (len(levels) - 1) % _LEVELS_PER_COPY == 0:
            routed_df = materialize(routed_df, "tree-rows")
        df = routed_df.filter(is_large)
        small_node_dfs.append(routed_df.filter(~is_large).select("path", "at", LABEL))
    return materialize(reduce(DataFrame.union, levels), "trunk"), reduce(
        DataFrame.union, small_node_dfs
    )


def _split_gain(n_left: Column, sum_left: Column) -> Column:
    """Return the reduction in a node's squared error from a split."""
    n_rows = F.col("node_n")
    centered_sum = sum_left - n_left * (F.col("node_sum") / n_rows)
    return F.coalesce(
        F.try_divide(centered_sum * centered_sum, n_left / n_rows * (n_rows - n_left)),
        F.lit(-math.inf),
    )


def _find_candidate_ranges(exploded_df: DataFrame) -> DataFrame:
    """Return the ranges that may contain a node's best split or a tie, with node totals and preceding-range totals.

    The gain of any split within a range is bounded by the combined gain of splitting before it, splitting after it and
    fitting its rows perfectly. A range is pruned if that upper bound is below the gain at the end of another range.
    """
    residual = F.col("distance")
    ranges_df = exploded_df.groupBy(*_RANGE_KEY, "head", "mean").agg(
        F.count("*").alias("n"),
        F.sum(residual).alias("sum"),
        F.sum(residual * residual).alias("squares"),
        F.min(LABEL).alias("low"),
        F.max(LABEL).alias("high"),
        F.min("value").alias("first_value"),
    )
    feature_window = Window.partitionBy("path", "feature").orderBy("range")
    full_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats_df = ranges_df.withColumns(
        {
            **{
                f"{name}_before": F.sum(name).over(feature_window) - F.col(name)
                for name in ("n", "sum")
            },
            **{
                f"node_{name}": F.sum(name).over(full_window)
                for name in ("n", "sum", "squares")
            },
            "low": F.min("low").over(full_window),
            "high": F.max("high").over(full_window),
            "next_range": F.lead("first_value").over(feature_window),
        }
    )

    def explained_ss(n_rows: Column, total: Column) -> Column:
        return F.coalesce(F.try_divide(total * total, n_rows), F.lit(0.0))

    n_before, sum_before, n_rows, total = map(
        F.col, ("n_before", "sum_before", "node_n", "node_sum")
    )
    running_count = n_before + F.col("n")
    running_sum = sum_before + F.col("sum")
    outside_ss = explained_ss(n_before, sum_before) + explained_ss(
        n_rows - running_count, total - running_sum
    )
    boundary_gain = _split_gain(running_count, running_sum)
    upper_bound = F.greatest(
        outside_ss + F.col("squares") - explained_ss(n_rows, total), boundary_gain
    )
    # Double the tie tolerance to allow for rounding error.
    min_gain = F.max(boundary_gain).over(
        Window.partitionBy("path")
    ) - 2 * TIE_TOLERANCE * F.col("node_squares")
    flagged_df = stats_df.withColumn(
        "is_promising", upper_bound >= F.nanvl(min_gain, F.lit(-math.inf))
    )
    return flagged_df.filter("is_promising").drop(
        "is_promising", "n", "sum", "squares", "first_value"
    )


def _score_candidate_splits(df: DataFrame) -> DataFrame:
    """Compute the ``gain`` of splitting between each distinct ``value`` in a candidate range and the ``following`` one.

    Labels are centered on the node mean before summing, to avoid losing precision on large labels.
    """
    residual = (F.col(LABEL) - F.col("mean")).alias("distance")
    exploded_df = df.select("*", residual, F.posexplode("at").alias("feature", "value"))
    exploded_df = exploded_df.withColumn("range", F.col("ranges")[F.col("feature")])
    ranges_df = materialize(_find_candidate_ranges(exploded_df), "ranges")
    candidates_df = exploded_df.join(
        ranges_df.select(*_RANGE_KEY), _RANGE_KEY, "left_semi"
    )
    values_df = candidates_df.groupBy(*_RANGE_KEY, "value").agg(
        F.count("*").alias("n"), F.sum("distance").alias("sum")
    )

    range_window = Window.partitionBy(*_RANGE_KEY).orderBy("value")
    n_left, sum_left = (
        F.col(f"{name}_before") + F.sum(name).over(range_window)
        for name in ("n", "sum")
    )
    n_rows = F.col("node_n")
    node_sum = F.col("node_sum")
    return values_df.join(ranges_df, _RANGE_KEY).withColumns(
        {
            "n_left": n_left,
            "sum_left": sum_left,
            "following": F.coalesce(F.lead("value").over(range_window), "next_range"),
            "gain": _split_gain(n_left, sum_left),
            "margin": TIE_TOLERANCE
            * F.greatest(
                F.col("node_squares") - node_sum * node_sum / n_rows, F.lit(0.0)
            ),
        }
    )


def _find_best_splits(df: DataFrame, max_depth: float) -> DataFrame:
    """Select each node's best split and return one ``TRUNK_SCHEMA`` row per node."""
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy("value")
    node_window = Window.partitionBy("path").orderBy("feature", "value")

    def prune_splits(splits_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Keep splits that beat all earlier ones and are within tolerance of the best; only these can win a tie."""
        prev_best = F.max("gain").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        best = F.max("gain").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        is_candidate = (prev_best.isNull() | (F.col("gain") > prev_best)) & (
            F.col("gain") >= best - F.col("margin")
        )
        return splits_df.withColumn("stays", is_candidate).filter("stays")

    candidates_df = prune_splits(
        prune_splits(_score_candidate_splits(df), range_window), node_window
    )
    best_splits_df = candidates_df.withColumn(
        "place", F.row_number().over(node_window)
    ).filter("place = 1")

    def clipped_mean(n_rows: Column, total: Column) -> Column:
        return F.least(F.greatest(F.col("mean") + total / n_rows, "low"), "high")

    n_rows, total, n_left, sum_left = map(
        F.col, ("node_n", "node_sum", "n_left", "sum_left")
    )
    child_stats = (n_left, sum_left), (n_rows - n_left, total - sum_left)
    midpoint = F.col("value") / 2 + F.col("following") / 2
    split_cols = {
        "feature": F.col("feature"),
        "threshold": F.when(midpoint < F.col("following"), midpoint).otherwise(
            F.col("value")
        ),
        "children": F.array(
            *(
                F.struct(n.alias("n_rows"), clipped_mean(n, child_sum).alias("mean"))
                for n, child_sum in child_stats
            )
        ),
    }
    is_split = (
        F.col("following").isNotNull()
        & (F.col("low") < F.col("high"))
        & (F.length("path") <= max_depth)
    )
    return best_splits_df.select(
        F.lit(0).alias("tree"),
        "path",
        "head",
        n_rows.alias("n_rows"),
        clipped_mean(n_rows, total).alias("value"),
        *(F.when(is_split, column).alias(name) for name, column in split_cols.items()),
    )


def _next_tier_bound(tiers: Tiers) -> Column:
    """Return the row count at which a node's tier ends."""
    lower_bounds = (F.when(F.col("n_rows") > bound, bound) for bound in tiers.bounds)
    return F.coalesce(*lower_bounds, F.lit(tiers.crown_rows))


def _route_to_children(df: DataFrame, level_df: DataFrame) -> DataFrame:
    """Route the rows of this level's split nodes to their child nodes. Rows in leaves are dropped."""
    splits_df = level_df.dropna(subset="feature").select(
        "path", "feature", "threshold", "children", "bound"
    )
    side = (F.col("at")[F.col("feature")] > F.col("threshold")).cast("int")
    path = F.concat("path", F.lit(list(SIDES))[side])
    child = F.col("children")[side]
    return df.join(splits_df, "path").select(
        "at",
        "ranges",
        LABEL,
        path.alias("path"),
        F.when(child["n_rows"] <= F.col("bound"), path)
        .otherwise(F.col("head"))
        .alias("head"),
        *(child[name].alias(name) for name in ("mean", "n_rows")),
    )


def _grow_subtrees(df: DataFrame, max_depth: float) -> DataFrame:
    """Grow the local subtrees and return their bundles, with root ``paths`` and node ``sizes``."""
    ddl = f"{BUNDLE_SCHEMA}, paths array<string>, sizes binary"
    schema = ddl_to_arrow_schema(ddl)

    def grow_bundle(table: pa.Table) -> pa.Table:
        ordered = table.sort_by([("root", "ascending"), (LABEL, "ascending")])
        root_ids = ordered["root"].to_numpy()
        paths = ordered["path"].unique().to_pylist()
        feature_values = (
            pc.list_flatten(ordered["at"]).to_numpy().reshape(root_ids.size, -1).T
        )
        max_depths = max_depth + 1 - np.array(list(map(len, paths)))
        trees, sizes = grow_exact_trees(
            root_ids, feature_values, ordered[LABEL].to_numpy(), max_depths
        )
        metadata = {
            "bundle": table["bundle"][0].as_py(),
            "grove": 0,
            "paths": paths,
            "sizes": sizes.tobytes(),
        }
        return pa.Table.from_pylist(
            [metadata | Bundle(_to_strict_thresholds(trees)).as_record()], schema
        )

    bundles_df = repartition_and_group(df, "bundle", tasks_per_core=4).applyInArrow(
        grow_bundle, ddl
    )
    return materialize(bundles_df, "crowns", bulky=True)


def grow_exact_trees(
    root_ids: np.ndarray,
    feature_values: np.ndarray,
    labels: np.ndarray,
    max_depths: np.ndarray,
) -> tuple[TreeEnsemble, np.ndarray]:
    """Grow one tree per root with midpoint thresholds. Return the trees and each node's row count.

    Each feature has a list of row indices sorted by node, then value. Splits preserve that order within each child.
    """
    row_idx = np.array([np.lexsort((values, root_ids)) for values in feature_values])
    sizes = np.bincount(root_ids)
    levels, all_sizes = [], []
    while sizes.size:
        node = np.repeat(np.arange(sizes.size), sizes)
        means, splits = _find_exact_splits(
            np.take_along_axis(feature_values, row_idx, 1),
            labels[row_idx],
            node,
            sizes,
            max_depths > 0,
        )
        levels.append((means, splits))
        all_sizes.append(sizes)

        row_idx = row_idx[:, np.isin(node, splits.node)]
        split = np.repeat(np.arange(splits.node.size), sizes[splits.node])
        child = np.empty(labels.size, int)
        child[row_idx[0]] = 2 * split + (
            feature_values[splits.feature[split], row_idx[0]] > splits.cut[split]
        )
        row_idx = np.take_along_axis(
            row_idx, np.argsort(child[row_idx], axis=1, kind="stable"), 1
        )
        sizes = np.bincount(child[row_idx[0]])
        max_depths = max_depths[splits.node].repeat(2) - 1
    return assemble_trees(levels), np.concatenate(all_sizes)


def _find_exact_splits(
    values: np.ndarray,
    labels: np.ndarray,
    node: np.ndarray,
    sizes: np.ndarray,
    can_split: np.ndarray,
) -> tuple[np.ndarray, Splits]:
    """Return node means and best splits. Labels are min-max scaled per node so no node degrades another's precision."""
    offsets = sizes.cumsum() - sizes
    min_label = np.minimum.reduceat(labels[0], offsets)
    span = np.maximum.reduceat(labels[0], offsets) - min_label
    scaled = (labels - min_label[node]) / np.where(span > 0, span, 1)[node]
    mean = np.add.reduceat(scaled[0], offsets) / sizes
    residual = scaled - mean[node]

    running_sum = residual.cumsum(axis=1)
    centered_sum = running_sum - (running_sum - residual)[:, offsets][:, node]
    n_left = np.arange(node.size) - offsets[node] + 1
    n_right = sizes[node] - n_left
    is_valid = (values < np.roll(values, -1, axis=1)) & (
        (n_right > 0) & (can_split & (span > 0))[node]
    )
    gain = np.where(
        is_valid,
        centered_sum**2 * (sizes[node] / np.maximum(n_left * n_right, 1)),
        -np.inf,
    )
    min_gain = np.maximum.reduceat(
        gain.max(axis=0), offsets
    ) - TIE_TOLERANCE * np.add.reduceat(residual[0] ** 2, offsets)

    rank = np.where(
        is_valid & (gain >= min_gain[node]),
        np.arange(gain.size).reshape(gain.shape),
        gain.size,
    )
    best_rank = np.minimum.reduceat(rank.min(axis=0), offsets)
    feature, pos = np.divmod(best_rank[best_rank < gain.size], node.size)
    lower = values[feature, pos]
    upper = values[feature, pos + 1]
    threshold = np.where(lower / 2 + upper / 2 < upper, lower / 2 + upper / 2, lower)
    sum_left = (
        n_left[pos] * (min_label + span * mean)[node[pos]]
        + centered_sum[feature, pos] * span[node[pos]]
    )
    return min_label + span * mean, Splits(
        node[pos], feature, threshold, n_left[pos], sum_left
    )


def _to_strict_thresholds(trees: TreeEnsemble) -> TreeEnsemble:
    """Raise each threshold to the next float, since prediction routes left on ``<`` rather than ``<=``."""
    return replace(trees, threshold=np.nextafter(trees.threshold, np.inf))


def _iter_bundle_levels(record: dict) -> Iterator[list]:
    """Yield the ``NODES_SCHEMA`` columns for the nodes of a stored bundle, one level at a time."""
    trees = Bundle.from_record(record).trees
    sizes = np.frombuffer(record["sizes"], np.int64)
    nodes = trees.roots
    paths = np.array(record["paths"], object)
    while nodes.size:
        is_leaf = trees.left[nodes] == nodes
        split_cols = trees.feature[nodes], np.nextafter(trees.threshold[nodes], -np.inf)
        yield [
            paths,
            sizes[nodes],
            trees.value[nodes],
            *(pa.array(column, mask=is_leaf) for column in split_cols),
        ]
        nodes = (trees.left[nodes[~is_leaf], None] + [0, 1]).ravel()
        paths = (paths[~is_leaf, None] + np.array(list(SIDES), object)).ravel()
