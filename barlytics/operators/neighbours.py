"""An exact k-nearest-neighbour join that avoids a cross join.

1. Partition the space into boxes (k-d tree leaves) of a few thousand points by repeatedly splitting oversized boxes.
2. Search each query's home box. The k-th distance found there is an upper bound on the search radius.
3. Use the bounds of the boxes within that radius to prune candidates and, where possible, tighten the radius.
4. Search the remaining candidate boxes and merge the points found within the radius.

The tree splits are stored in tables and applied with joins, so no part of the index has to fit on one machine. A
saved index clusters points by box, and a search reads only the boxes that its queries visit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barlytics.operators.joins import SALT, lookup_join, salt_hot_keys
from barlytics.session import get_shuffle_partitions
from barlytics.sources.folders import HadoopPath
from barlytics.sources.layouts import collect_distinct_values, build_range_filter
from barlytics.sources.scratch import materialize

MAX_BOX_POINTS = 8192

# Each pass splits an oversized box with a k-d tree of this depth, built from a sample of about this many points.
_DEPTH_PER_PASS = 8
_GUIDE_POINTS = 8192
# The first passes have so few splits that reapplying them is cheaper than materializing the points again.
_UNSTORED_PASSES = 2

# Saved boxes are hashed into this many buckets (slots). Consecutive buckets share a partition directory.
_N_SLOTS = 1 << 20
_MAX_FOLDERS = 1024

# Broadcast up to this many hashes of heavily duplicated coordinates, so that only the matching points are shuffled.
_MAX_LISTED_SPOTS = 100_000

_PAIRS_PER_BLOCK = 131_072

# Conservative bound on the relative error of a squared distance computed by matrix multiplication.
_PRODUCT_ERROR = 1e-13

# Scale radii by this factor so that rounding error never excludes a point at exactly the k-th distance.
_ROUNDING_MARGIN = 1 + 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    features: Sequence[str],
    k: int,
    payload_cols: Sequence[str],
    within: str | None = None,
    slack: float = 1.0,
    max_box_points: int = MAX_BOX_POINTS,
) -> DataFrame:
    """Add a ``neighbours`` column with up to ``k`` nearest points for each query, by Euclidean distance.

    Each neighbour is a struct of ``squared_distance`` and the point's ``payload_cols``. Neighbours are sorted nearest
    first, with ties broken by ``payload_cols``. Features must not be null. If ``within`` is set, only points that
    match the query on that column are considered. A ``slack`` above 1 gives an approximate search over fewer boxes,
    in which the k-th distance is guaranteed to be at most ``slack`` times the true one.
    """
    return NeighbourIndex.build(
        points, features, k, payload_cols, within, max_box_points
    ).search(queries, slack)


@dataclass(frozen=True)
class NeighbourIndex:
    """A distributed k-d tree index. See :func:`find_nearest_neighbours` for the settings.

    ``points`` holds the points with their assigned boxes, and ``cuts`` holds the tree splits for each pass.
    ``bounded_cuts`` holds the same splits with the bounding boxes of their leaves. ``slots_per_folder`` describes
    the file layout and is set only on a loaded index.
    """

    points: DataFrame
    cuts: Sequence[DataFrame]
    bounded_cuts: Sequence[DataFrame]
    features: Sequence[str]
    k: int
    within: str | None
    max_box_points: int
    slots_per_folder: int | None = None

    @classmethod
    def build(
        cls,
        points: DataFrame,
        features: Sequence[str],
        k: int,
        payload_cols: Sequence[str],
        within: str | None = None,
        max_box_points: int = MAX_BOX_POINTS,
    ) -> "NeighbourIndex":
        """Build a reusable index by partitioning the points into boxes."""
        indexed = _to_points(
            points, features, within, F.struct(*payload_cols).alias("point")
        )
        splits = []
        bounded_splits = []
        if not _find_oversized_boxes(indexed, max_box_points).isEmpty():
            capped_points = materialize(_limit_duplicate_points(indexed, k), "points")
            indexed, splits, bounded_splits = _partition_into_boxes(
                capped_points, len(features), k, max_box_points
            )
        return cls(
            indexed, splits, bounded_splits, list(features), k, within, max_box_points
        )

    def search(
        self, queries: DataFrame, slack: float = 1.0, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``neighbours`` column to the queries. If ``keep`` is set, retain only those query columns."""
        query_points = _to_points(
            queries,
            self.features,
            self.within,
            F.struct(*keep or queries.columns).alias("query"),
        )
        routed = _route(query_points.withColumn("origin", F.col("box")), self.cuts)
        results = self._search_boxes(
            materialize(routed, "queries") if self.slots_per_folder else routed
        )
        if self.cuts:
            results = materialize(results, "home-neighbours")
            visits = _find_candidate_boxes(results, self.bounded_cuts, self.k, slack)
            results = _merge(
                results, self._search_boxes(materialize(visits, "box-visits")), self.k
            )
        return results.select("query.*", "neighbours")

    def save(self, path: str) -> None:
        """Write the index to ``path``, which must not already exist."""
        n_folders = min(1 + self.points.count() // self.max_box_points, _MAX_FOLDERS)
        slots_per_folder = math.ceil(_N_SLOTS / n_folders)
        bucketed = self.points.withColumn("slot", _box_hash_bucket())
        output_df = bucketed.withColumn(
            "folder", F.expr(f"int(slot div {slots_per_folder})")
        )
        sorted_df = output_df.repartitionByRange("slot").sortWithinPartitions(
            "folder", "slot"
        )
        writer = sorted_df.write.option(
            "parquet.page.row.count.limit", max(self.max_box_points // 8, 1)
        )
        writer.parquet(f"{path}/points", partitionBy="folder")
        for i, splits in enumerate(self.cuts):
            splits.write.parquet(f"{path}/cuts/{i}")
            self.bounded_cuts[i].write.parquet(f"{path}/bounded_cuts/{i}")
        settings = {
            name: getattr(self, name)
            for name in ("features", "k", "within", "max_box_points")
        }
        layout = {
            "slots_per_folder": slots_per_folder,
            "n_passes": len(self.cuts),
            "ddl": output_df.schema.toDDL(),
        }
        HadoopPath(self.points.sparkSession, f"{path}/index.json").write_json(
            settings | layout
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by :meth:`save` without scanning its points."""
        settings = HadoopPath(spark, f"{path}/index.json").read_json()
        passes = range(settings.pop("n_passes"))
        points_reader = spark.read.schema(settings.pop("ddl"))
        folders = "cuts", (
            "bounded_cuts"
            if HadoopPath(spark, f"{path}/bounded_cuts").exists()
            else "cuts"
        )
        splits, bounded_splits = (
            [spark.read.parquet(f"{path}/{folder}/{i}") for i in passes]
            for folder in folders
        )
        return cls(
            points_reader.parquet(f"{path}/points"), splits, bounded_splits, **settings
        )

    def _search_boxes(self, visits: DataFrame) -> DataFrame:
        points = self.points
        if self.slots_per_folder:
            buckets = collect_distinct_values(visits, _box_hash_bucket())
            folders = np.unique(buckets // self.slots_per_folder).tolist()
            pruning_filter = F.col("folder").isin(folders) & build_range_filter(
                "slot", buckets
            )
            points = points.where(pruning_filter).drop("slot", "folder")
        return _search_boxes(visits, points, self.k, self.max_box_points)


def _box_hash_bucket() -> Column:
    return F.pmod(F.hash("box"), F.lit(_N_SLOTS))


def _to_points(
    rows: DataFrame, features: Sequence[str], within: str | None, payload: Column
) -> DataFrame:
    """Project each row to its root ``box`` ID, its coordinate array ``at`` and the payload."""
    box = F.hex(F.col(within).cast("string")) if within else F.lit("")
    return rows.select(
        box.alias("box"),
        F.array(*(F.col(f).cast("double") for f in features)).alias("at"),
        payload,
    )


def _find_oversized_boxes(points: DataFrame, max_box_points: int) -> DataFrame:
    return points.groupBy("box").count().where(F.col("count") > max_box_points)


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` points with identical coordinates in each box.

    Further duplicates can never be selected as neighbours, and no split could separate them.
    """
    window = Window.partitionBy(F.xxhash64("at"), "box", "at").orderBy("point")
    coord_hash = F.xxhash64("box", "at")

    def keep_first_k(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k)
            .drop("rank")
        )

    counts = points.groupBy(coord_hash.alias("spot")).count()
    hot_keys = materialize(
        counts.where(F.col("count") > k).select("spot"), "overfull-spots"
    )
    if hot_keys.count() > _MAX_LISTED_SPOTS:
        return keep_first_k(points)
    matched, unmatched = (
        points.join(F.broadcast(hot_keys), coord_hash == F.col("spot"), how)
        for how in ("semi", "anti")
    )
    return unmatched.union(keep_first_k(matched))


def _partition_into_boxes(
    points: DataFrame, n_dims: int, k: int, max_box_points: int
) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """Repeatedly split oversized boxes, leaving at least ``k`` points in each resulting box.

    Returns the points with their final boxes, the splits for each pass, and those splits with bounding boxes.
    """
    splits_schema = StructType.fromDDL(
        "box string, axes array<int>, limits array<double>"
    )

    def split_box(sample: pa.Table) -> pa.Table:
        leaf_size = max_box_points / 4 * sample.num_rows / sample["count"][0].as_py()
        axes, thresholds = _build_kd_tree(_to_coordinate_matrix(sample), k, leaf_size)
        splits = pa.table(
            [sample["box"][:1], [axes], [thresholds]],
            schema=to_arrow_schema(splits_schema),
        )
        return splits if axes[1] >= 0 else splits[:0]

    def compute_box_stats(df: DataFrame) -> DataFrame:
        extent = F.array(
            *(
                agg_fn(F.col("at")[axis])
                for axis in range(n_dims)
                for agg_fn in (F.min, F.max)
            )
        )
        return materialize(
            df.groupBy("box").agg(F.count("*").alias("count"), extent.alias("extent")),
            "boxes",
        )

    box_stats = compute_box_stats(points)
    splits_by_pass = []
    bounded_splits = []
    while not (
        oversized := box_stats.where(F.col("count") > max_box_points).drop("extent")
    ).isEmpty():
        points_to_split = lookup_join(points, oversized, ["box"], "inner")
        sample = points_to_split.where(
            F.pmod(F.xxhash64("at", "point"), "count") < _GUIDE_POINTS
        ).drop("point")
        splits = materialize(
            sample.groupBy("box").applyInArrow(split_box, splits_schema), "box-cuts"
        )
        if splits.isEmpty():
            break
        splits_by_pass.append(splits)
        points = _route(points, [splits])
        if len(splits_by_pass) > _UNSTORED_PASSES:
            points = materialize(points, "boxed-points")
        box_stats = compute_box_stats(points)
        bounded_splits.append(
            materialize(_with_bounding_boxes(splits, box_stats), "bounded-cuts")
        )
    return points, splits_by_pass, bounded_splits


def _with_bounding_boxes(splits: DataFrame, box_stats: DataFrame) -> DataFrame:
    """Add an ``extents`` column with the minimum and maximum coordinate on every axis for each leaf of a box's tree."""
    parent = F.regexp_replace("box", "/[0-9]+$", "")
    node = F.substring_index("box", "/", -1).cast("int")
    by_node = F.map_from_entries(F.collect_list(F.struct(node, "extent"))).alias(
        "by_node"
    )
    extents = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("by_node"))),
        lambda i: F.col("by_node")[i],
    )
    parents = box_stats.groupBy(parent.alias("parent")).agg(by_node)
    return splits.join(
        parents.select(F.col("parent").alias("box"), extents.alias("extents")), "box"
    )


def _build_kd_tree(
    sample: np.ndarray, k: int, leaf_size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a k-d tree and return the split axis and threshold of each node.

    Node ``i`` has children ``2i`` and ``2i + 1``, and an axis of -1 marks a leaf. Each node is split on its widest
    axis, as close to the median as ties allow, leaving at least ``k`` points on each side.
    """
    axes = np.full(2**_DEPTH_PER_PASS, -1, np.int32)
    thresholds = np.zeros(2**_DEPTH_PER_PASS)
    stack = [(1, sample)]
    while stack:
        node, node_points = stack.pop()
        if node >= len(axes) or len(node_points) <= max(leaf_size, 2 * k):
            continue
        sorted_coords = np.sort(node_points, axis=0)[k - 1 : len(node_points) - k + 1]
        axis = int(np.argmax(sorted_coords[-1] - sorted_coords[0]))
        split_candidates = np.flatnonzero(np.diff(sorted_coords[:, axis]))
        if split_candidates.size:
            split_idx = split_candidates[
                np.argmin(np.abs(split_candidates - len(sorted_coords) / 2))
            ]
            lower, upper = sorted_coords[split_idx : split_idx + 2, axis]
            axes[node], thresholds[node] = axis, min(
                lower + (upper - lower) / 2, np.nextafter(upper, lower)
            )
            left_mask = node_points[:, axis] <= thresholds[node]
            stack += [
                (2 * node, node_points[left_mask]),
                (2 * node + 1, node_points[~left_mask]),
            ]
    return axes, thresholds


def _route(
    rows: DataFrame, splits_by_pass: Sequence[DataFrame], reach: Column | None = None
) -> DataFrame:
    """Route each row to the leaf box that contains it, or to all leaf boxes within ``reach`` of it on every axis.

    If the splits include bounding boxes, rows are pruned after each pass with :func:`_prune_candidate_boxes`.
    """
    node = F.col("node")
    # Signed distance from the node's split threshold. It is null at a leaf, so the row stays on that node.
    signed_distance = F.get("at", F.get("axes", node)) - F.get("limits", node)

    def select_child(margin: Column | int) -> Column:
        return F.coalesce(2 * node + (signed_distance > margin).cast("int"), node)

    # Explode even a single child: the optimizer would take exponential time to resolve a chain of plain aliases.
    next_node = F.explode(
        F.array(select_child(0))
        if reach is None
        else F.sequence(select_child(reach), select_child(-reach))
    )
    for splits in splits_by_pass:
        traversal = lookup_join(rows, splits, ["box"]).withColumn("node", F.lit(1))
        for _ in range(_DEPTH_PER_PASS):
            traversal = traversal.withColumn("node", next_node)
        routed = traversal.withColumn("box", F.concat_ws("/", "box", node))
        if "extents" in splits.columns:
            # A box that was not split in this pass has no extent here, so treat it as unbounded.
            unbounded = F.flatten(
                F.array_repeat(F.lit([-math.inf, math.inf]), F.size("at"))
            )
            extent = F.coalesce(F.get("extents", node), unbounded).alias("extent")
            routed = _prune_candidate_boxes(routed.select(*rows.columns, extent))
        rows = routed.select(*rows.columns)
    return rows


def _prune_candidate_boxes(visits: DataFrame) -> DataFrame:
    """Tighten ``squared_radius`` and drop candidate boxes whose ``extent`` lies entirely outside it.

    Every box holds at least ``k`` points, so the distance to its farthest corner bounds the radius for adjacent rows
    with the same query ID (``asker``). Without this bound, an outlier query would visit a fixed fraction of all boxes.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords, extent = (
                batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
                for name in ("at", "extent")
            )
            lower_gap = extent[:, ::2] - coords
            upper_gap = coords - extent[:, 1::2]
            min_sq_dist = (np.maximum(lower_gap, upper_gap).clip(0) ** 2).sum(axis=1)
            max_sq_dist = (np.minimum(lower_gap, upper_gap) ** 2).sum(
                axis=1
            ) * _ROUNDING_MARGIN
            run_starts = np.flatnonzero(np.diff(batch["asker"].to_numpy(), prepend=-1))
            upper_bound = np.fmin.reduceat(max_sq_dist, run_starts).repeat(
                np.diff(run_starts, append=batch.num_rows)
            )
            sq_radius = np.fmin(batch["squared_radius"].to_numpy(), upper_bound)
            updated = batch.set_column(
                batch.schema.get_field_index("squared_radius"),
                "squared_radius",
                sq_radius,
            )
            yield updated.filter(~(min_sq_dist > sq_radius * _ROUNDING_MARGIN))

    return visits.mapInArrow(prune_batches, visits.schema.toNullable())


def _find_candidate_boxes(
    home_results: DataFrame, splits_by_pass: Sequence[DataFrame], k: int, slack: float
) -> DataFrame:
    """Return the other boxes to search for each query location, with a ``squared_radius`` that covers its neighbours.

    Queries with fewer than ``k`` results are skipped: their box was never split, so their search is already complete.
    """
    sq_radius = F.get("neighbours", k - 1)["squared_distance"].alias("squared_radius")
    locations = home_results.select(
        "origin", "at", F.col("box").alias("home"), sq_radius
    ).dropna(subset="squared_radius")
    radius = F.sqrt("squared_radius") * (_ROUNDING_MARGIN / slack)
    queries = locations.withColumns(
        {
            "box": F.col("origin"),
            "reach": radius,
            "asker": F.monotonically_increasing_id(),
        }
    )
    visits = _route(queries, splits_by_pass, F.col("reach")).where(
        F.col("box") != F.col("home")
    )
    return visits.groupBy("origin", "at", "box").agg(
        F.min("squared_radius").alias("squared_radius")
    )


def _search_boxes(
    queries: DataFrame, points: DataFrame, k: int, queries_per_task: int
) -> DataFrame:
    """Add each query's ``neighbours`` within its box. Boxes with many queries are salted to avoid skew."""
    neighbour_type = StructType(
        [
            StructField("squared_distance", DoubleType()),
            *points.schema["point"].dataType,
        ]
    )
    schema = StructType(
        [*queries.schema, StructField("neighbours", ArrayType(neighbour_type))]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_box(box_queries: pa.Table, box_points: pa.Table) -> pa.Table:
        neighbours = (
            _build_neighbour_lists(box_queries, box_points, k)
            if box_queries.num_rows and box_points.num_rows
            else [[]] * box_queries.num_rows
        )
        return pa.table(
            [*box_queries.select(arrow_schema.names[:-1]).columns, neighbours],
            schema=arrow_schema,
        )

    n_partitions = get_shuffle_partitions(queries.sparkSession)
    salted_dfs = salt_hot_keys(
        queries, points, ["box"], queries.columns, queries_per_task
    )
    query_groups, point_groups = (
        df.repartition(n_partitions, "box", SALT).groupBy("box", SALT)
        for df in salted_dfs
    )
    return query_groups.cogroup(point_groups).applyInArrow(search_box, schema)


def _build_neighbour_lists(queries: pa.Table, points: pa.Table, k: int) -> pa.Array:
    payload = pa.Table.from_struct_array(points["point"])
    sorted_points = payload.append_column("at", points["at"]).sort_by(
        [(c, "ascending") for c in payload.column_names]
    )
    k = min(k, points.num_rows)
    indices, sq_dists = _find_k_nearest(
        _to_coordinate_matrix(queries), _to_coordinate_matrix(sorted_points), k
    )
    neighbours = (
        sorted_points.drop_columns("at")
        .take(indices.ravel())
        .add_column(0, "squared_distance", [sq_dists.ravel()])
    )
    return pa.ListArray.from_arrays(
        np.arange(0, indices.size + 1, k), neighbours.to_struct_array().combine_chunks()
    )


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest points in one box.

    Matrix multiplication gives a fast ranking that is subject to rounding error. Exact distances are computed only
    for the candidates that remain after allowing for that error. Ties are broken by the lower point index.
    """
    centroid = points.mean(axis=0)
    centred_points = points - centroid
    sq_norms = (centred_points**2).sum(axis=1)
    indices, sq_dists = [], []
    for block in np.array_split(
        queries, math.ceil(len(queries) * len(points) / _PAIRS_PER_BLOCK)
    ):
        centred_queries = block - centroid
        scores = -2 * centred_queries @ centred_points.T
        scores += sq_norms
        # The minima of k disjoint chunks are k distinct candidates, giving an upper bound on the k-th lowest score.
        chunk_starts = np.arange(0, len(points), max(1, len(points) // (8 * k)))
        upper_bound = np.partition(
            np.minimum.reduceat(scores, chunk_starts, axis=1), k - 1
        )[:, k - 1]
        tolerance = _PRODUCT_ERROR * (sq_norms.max() + (centred_queries**2).sum(axis=1))
        query_idx, point_idx = np.divmod(
            np.flatnonzero(~(scores > (upper_bound + tolerance)[:, None])), len(points)
        )
        exact_sq_dists = sum((block[query_idx] - points[point_idx]).T ** 2)
        top_k = np.lexsort((exact_sq_dists, query_idx))[
            np.searchsorted(query_idx, np.arange(len(block)))[:, None] + np.arange(k)
        ]
        indices.append(point_idx[top_k])
        sq_dists.append(exact_sq_dists[top_k])
    return np.vstack(indices), np.vstack(sq_dists)


def _to_coordinate_matrix(rows: pa.Table) -> np.ndarray:
    return rows["at"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _merge(home_results: DataFrame, candidate_results: DataFrame, k: int) -> DataFrame:
    """Merge the results from the home and candidate boxes, keeping each query's ``k`` nearest neighbours."""
    join_keys = ["origin", "at"]
    within_radius = F.filter(
        "neighbours",
        lambda neighbour: neighbour["squared_distance"] <= F.col("squared_radius"),
    )
    candidates = candidate_results.select(
        *join_keys, F.explode(within_radius).alias("neighbour")
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*join_keys).orderBy("neighbour"))
    )
    top_k = (
        ranked.where(F.col("rank") <= k)
        .groupBy(*join_keys)
        .agg(F.collect_list("neighbour").alias("others"))
    )
    merged = F.slice(F.sort_array(F.concat("neighbours", "others")), 1, k)
    return lookup_join(home_results, top_k, join_keys).withColumn(
        "neighbours", F.coalesce(merged, "neighbours")
    )
