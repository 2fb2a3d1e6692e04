"""Fitted decision trees and forests whose size scales with the data.

Only the top of each tree is held in memory. Its leaves link to the remaining subtrees, stored as a table of bundles.
A node is keyed by its tree and its path: ``ROOT`` followed by one character of ``SIDES`` per level.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.models.trees.binning import Grid
from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.routing import (
    BUNDLE_SCHEMA,
    NODE_BITS,
    TREES_PER_GROVE,
    Bundle,
    LeafAggregation,
    route_to_leaves,
)
from barlytics.operators.numbering import assign_global_row_numbers
from barlytics.schema import PREDICTED
from barlytics.session import ddl_to_arrow_schema, create_local_dataframe
from barlytics.sources.folders import HadoopPath, write_table
from barlytics.sources.scratch import ScratchScope, materialize

NODE = ("tree", "path")
ROOT, SIDES = "T", "LR"

# Schema of the upper tree's nodes. Feature, threshold and children are null for leaves.
TRUNK_SCHEMA = (
    "tree int, path string, head string, n_rows long, value double, feature int, threshold double, "
    "children array<struct<n_rows: long, mean: double>>"
)

# Row limit for a local subtree (crown), which one task grows. A quarter of the table's rows applies if that is lower.
MAX_CROWN_ROWS = 100_000
# A tier of the upper tree ends once node size has shrunk by this factor. Each additional tier copies the rows once per
# tree, in both training and prediction, so the first tier is as deep as the in-memory tree tops allow.
TIER_RATIO = 2048
# Maximum number of subtrees that one task assigns to bundles.
STUBS_PER_SHELF = 65_536
# At or above this many row-tree pairs, each step's files are deleted as soon as it finishes, at a small runtime cost.
BULKY_PAIRS = 20_000_000

_BUNDLE_ROWS = 250_000
_MIN_BUNDLES = 48


@dataclass(frozen=True)
class Tiers:
    """Node size thresholds that partition a tree into subtrees, descending, and rows per bundle of local subtrees."""

    bounds: Sequence[int]
    bundle_rows: int

    @classmethod
    def of(cls, n_rows: int, n_trees: int) -> "Tiers":
        """Compute the tiers for a table of this size. Bundle capacity allows one local subtree per tree in a group."""
        bounds = [n_rows // TIER_RATIO]
        subtree_rows = min(max(n_rows // 4, 1), MAX_CROWN_ROWS)
        while bounds[-1] > subtree_rows:
            bounds.append(bounds[-1] // TIER_RATIO)
        capacity = max(min(n_trees, TREES_PER_GROVE) * subtree_rows, _BUNDLE_ROWS)
        return cls(
            [*bounds[:-1], subtree_rows],
            min(1 + n_rows * n_trees // _MIN_BUNDLES, capacity),
        )

    @property
    def crown_rows(self) -> int:
        """Maximum row count of a node whose subtree is grown in a single task."""
        return self.bounds[-1]


def needs_eager_cleanup(n_rows: int, n_trees: int) -> bool:
    """Return whether a fit of this size writes enough intermediate data to justify cleaning up after each step."""
    return n_rows * n_trees >= BULKY_PAIRS


def tree_group_id() -> Column:
    """Return the tree's group ID (``grove``). Trees in the same group share bundles."""
    return F.expr(f"int(tree div {TREES_PER_GROVE})")


def has_large_child(level: DataFrame, max_rows: int) -> bool:
    """Return whether any node in this materialized level has a child with more than ``max_rows`` rows."""
    return not level.filter(F.array_max("children.n_rows") > max_rows).isEmpty()


def assign_stub_addresses(upper_df: DataFrame, tiers: Tiers) -> DataFrame:
    """Assign each stub the ``bundle`` that will hold its subtree and its ``root`` index in that bundle.

    A stub is a child with no more rows than its parent's ``bound``, so it starts a new subtree. Local subtrees are
    bundled in order of mean label, so those in a bundle tend to share rows. Each upper-tree subtree gets its own bundle.
    The sorted stubs are split into chunks (``shelf``) that are bundled in parallel. A bundle's first stub sets its ID.
    """
    children_df = upper_df.select(
        *NODE, "head", "bound", F.posexplode("children").alias("side", "child")
    )
    stubs_df = children_df.filter(F.col("child.n_rows") <= F.col("bound")).select(
        "tree",
        F.concat("path", F.lit(list(SIDES))[F.col("side")]).alias("path"),
        "head",
        "child.*",
        tree_group_id().alias("grove"),
        (F.col("child.n_rows") <= tiers.crown_rows).alias("is_crown"),
    )
    size = F.when(F.col("is_crown"), F.col("n_rows")).otherwise(tiers.bundle_rows)
    chunk_key = ("grove", "is_crown", "shelf")
    bundle_idx = F.floor(
        (F.sum(size).over(Window.partitionBy(*chunk_key).orderBy("number")) - size)
        / tiers.bundle_rows
    )
    first_stub = F.min("number").over(Window.partitionBy(*chunk_key, "serial"))
    address_cols = {
        "bundle": F.shiftleft(1 + first_stub, NODE_BITS),
        "root": (F.col("number") - first_stub).cast("int"),
    }
    with ScratchScope() as scratch:
        numbered_df, _ = assign_global_row_numbers(
            stubs_df, [F.col(name) for name in ("grove", "is_crown", "mean", *NODE)]
        )
        chunked_df = numbered_df.selectExpr(
            "row.*", "number", f"number div {STUBS_PER_SHELF} AS shelf"
        )
        addressed_df = chunked_df.withColumn("serial", bundle_idx).withColumns(
            address_cols
        )
        result_df = materialize(
            addressed_df.select(*stubs_df.columns, *address_cols), "stubs"
        )
        scratch.keep_newest()
    return result_df


def store_trees(
    upper_df: DataFrame,
    stubs_df: DataFrame,
    crowns: DataFrame,
    map_thresholds: Callable[[TreeEnsemble], TreeEnsemble],
) -> tuple[dict[int, Bundle], DataFrame]:
    """Return the top of each non-empty tree and a materialized table of all other subtrees, including ``crowns``.

    ``map_thresholds`` converts the upper tree's thresholds to the ones that raw feature values are compared against.
    """
    ddl = f"tree int, {BUNDLE_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def build_bundle(nodes: pa.Table) -> pa.Table:
        trees, link = _build_subtree(nodes)
        return pa.Table.from_pylist(
            [
                nodes[:1].to_pylist()[0]
                | Bundle(map_thresholds(trees), link).as_record()
            ],
            schema,
        )

    def build_subtrees(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("grove", tree_group_id())
            .groupBy("tree", "head")
            .applyInArrow(build_bundle, ddl)
        )

    links_df = stubs_df.select(
        *NODE, "head", (F.col("bundle") + F.col("root")).alias("link")
    )
    nodes_df = upper_df.drop("children").unionByName(links_df, allowMissingColumns=True)
    roots_df = stubs_df.filter(~F.col("is_crown")).selectExpr(
        "tree", "path AS head", "bundle"
    )
    bundles_df = crowns.unionByName(
        build_subtrees(nodes_df.join(roots_df, ["tree", "head"])).drop("tree")
    )
    tops = build_subtrees(nodes_df.filter(F.col("head") == ROOT)).toArrow().to_pylist()
    return {top["tree"]: Bundle.from_record(top) for top in tops}, materialize(
        bundles_df, "bundles", bulky=True
    )


@dataclass(frozen=True)
class DeepTrees:
    """An ensemble of averaged trees. Starting from ``top``, a row traverses at most ``n_hops`` ``bundles`` per tree.

    Prediction is lazy and stateless, so it supports both batch and streaming DataFrames. For trees trained on binned
    features, ``thresholds`` holds each feature's bin edges.
    """

    features: Sequence[str]
    top: Bundle
    bundles: DataFrame
    n_hops: int
    label_range: Sequence[float]
    thresholds: Sequence[Sequence[float]] | None = None

    @property
    def n_trees(self) -> int:
        """Number of trees in the ensemble."""
        return self.top.trees.roots.size

    def only(self, trees: range) -> "DeepTrees":
        """Return a model containing only the given trees. Must be called on a newly trained model."""
        group_filter = F.col("grove").between(
            trees[0] // TREES_PER_GROVE, trees[-1] // TREES_PER_GROVE
        )
        top = self.top._replace(
            trees=replace(self.top.trees, roots=self.top.trees.roots[trees])
        )
        return replace(self, top=top, bundles=self.bundles.filter(group_filter))

    def transform(
        self, rows: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the ``predicted`` column, retaining the input columns in ``keep`` (all by default)."""
        if self.n_trees == 1:
            return self._read_one_tree(rows, [f"{PREDICTED} double"], keep)
        return self._read_means(
            rows,
            [self.n_trees],
            f"{PREDICTED} double",
            lambda means: pa.array(means[:, 0]),
            keep,
        )

    def with_leaves(
        self, rows: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the ``predicted`` and ``leaf_id`` columns for a single-tree model.

        Pass ``keep`` to avoid shuffling unneeded columns, which Spark cannot prune automatically here.
        """
        return self._read_one_tree(rows, [f"{PREDICTED} double", "leaf_id long"], keep)

    def with_staged_predictions(
        self, rows: DataFrame, sizes: Sequence[int], keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``predictions`` array with the mean of the first n trees for each n in ``sizes``."""

        def to_list_array(means: np.ndarray) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(means.ravel(), len(sizes))

        return self._read_means(
            rows, sizes, "predictions array<double>", to_list_array, keep
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as Parquet. The target directory must not already exist."""
        top_rows = [(None, None, *self.top.as_record().values())]
        create_local_dataframe(spark, top_rows, BUNDLE_SCHEMA).write.parquet(
            f"{path}/top"
        )
        write_table(self.bundles, f"{path}/bundles", bulky=True)
        metadata = {
            "features": list(self.features),
            "n_hops": self.n_hops,
            "label_range": list(self.label_range),
        }
        HadoopPath(spark, f"{path}/layout.json").write_json(
            metadata | {"thresholds": self.thresholds}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeepTrees":
        """Load a model written by :meth:`save`."""
        top_df, bundles_df = (
            spark.read.schema(BUNDLE_SCHEMA).parquet(f"{path}/{name}")
            for name in ("top", "bundles")
        )
        metadata = HadoopPath(spark, f"{path}/layout.json").read_json()
        return cls(
            top=Bundle.from_record(top_df.toArrow().to_pylist()[0]),
            bundles=bundles_df,
            **metadata,
        )

    def _route(
        self,
        rows: DataFrame,
        aggregation: LeafAggregation,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        grid = self.thresholds and Grid(
            self.features, list(map(np.array, self.thresholds))
        )
        return route_to_leaves(
            rows,
            self.features,
            self.top,
            self.bundles,
            self.n_hops,
            aggregation,
            grid,
            keep,
        )

    def _read_one_tree(
        self, rows: DataFrame, columns: Sequence[str], keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Predict with a single tree. Nothing is summed, so leaf values can be bit-cast to int64 and back."""
        width = len(columns)
        label_range = self.label_range
        aggregation = LeafAggregation(
            class_of_tree=np.zeros(1, int),
            width=width,
            measure=lambda value, leaf: np.column_stack(
                [np.clip(value, *label_range).view(np.int64), leaf][:width]
            ),
            finish=lambda sums: [
                pa.array(column)
                for column in (sums[:, 0, 0].view(float), *sums[:, 0, 1:].T)
            ],
            ddl=", ".join(columns),
        )
        return self._route(rows, aggregation, keep)

    def _read_means(
        self,
        rows: DataFrame,
        sizes: Sequence[int],
        ddl: str,
        to_column: Callable[[np.ndarray], pa.Array],
        keep: Sequence[str] | None,
    ) -> DataFrame:
        """Average leaf values in fixed point (units of about the largest label's ULP) so sums are order-independent."""
        sorted_sizes = np.unique(sizes)
        label_range = self.label_range
        scale = np.ldexp(
            1.0,
            np.frexp(np.abs(label_range).max())[1]
            + int(sorted_sizes[-1]).bit_length()
            - 63,
        )

        def finalize_means(sums: np.ndarray) -> list[pa.Array]:
            means = sums[:, :, 0].cumsum(axis=1) / sorted_sizes * scale
            return [
                to_column(
                    np.clip(
                        means[:, np.searchsorted(sorted_sizes, sizes)], *label_range
                    )
                )
            ]

        aggregation = LeafAggregation(
            class_of_tree=np.searchsorted(
                sorted_sizes, np.arange(sorted_sizes[-1]), "right"
            ),
            width=1,
            measure=lambda value, leaf: np.rint(value / scale).astype(np.int64)[
                :, None
            ],
            finish=finalize_means,
            ddl=ddl,
        )
        return self._route(rows, aggregation, keep)


def _build_subtree(nodes: pa.Table) -> Bundle:
    """Convert one subtree's nodes to flat arrays. Sorting by depth and path puts children in their parents' order."""
    with_depth = nodes.append_column("depth", pc.binary_length(nodes["path"]))
    ordered = with_depth.sort_by([("depth", "ascending"), ("path", "ascending")])
    defaults = {"feature": 0, "threshold": np.inf, "value": 0.0, "link": 0}
    feature, threshold, value, link = (
        ordered[name].fill_null(default).to_numpy()
        for name, default in defaults.items()
    )
    is_split = np.isfinite(threshold)
    left = np.where(
        is_split, 2 * is_split.cumsum() - 1, np.arange(nodes.num_rows)
    ).astype(np.int32)
    return Bundle(
        TreeEnsemble([], None, np.zeros(1, np.int32), feature, threshold, left, value),
        link,
    )
