"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

The vectors are indexed in one distributed R-tree. Spark sorts them into equal-sized tiles, and a task bulk-loads each
tile (:mod:`barlytics.llm.rtree`). The levels above the tiles are tables of bounding boxes. A search first runs in its
anchor's own tile, and the k-th score found there narrows its score window. It then traverses the levels, and is routed
only to the other tiles whose score bounds overlap that window. An anchor's searches are grouped into one row, so its
vector is shuffled and scored once for all of them. The results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import lengths_to_bounds, find_run_bounds
from barlytics.llm.rtree import (
    RTree,
    SearchBatch,
    compute_packing_order,
    compute_score_bounds,
)
from barlytics.llm.tables import shuffle_cleanup, checkpoint_table
from barlytics.operators.numbering import assign_global_row_numbers
from barlytics.session import get_shuffle_partitions
from barlytics.sources.scratch import ScratchScope

TILE_ROWS = 16_384
BOXES_PER_NODE = 256
ANCHORS_PER_BLOCK = 8_192

# Inner products fit in 64 bits when the squared norms of both vectors are below this limit.
_SCORE_LIMIT = 2**62
_SEARCH_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_SEARCH_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters. A negative must score from ``min_share`` to ``max_share`` of its positive's score, inclusive.

    Components are multiplied by ``scale`` and rounded down, so scores are integers and reproducible across machines.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_share: Fraction = Fraction(50, 100)
    max_share: Fraction = Fraction(95, 100)
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each anchor's top positives (same label), find the top negatives (different label) in the score window.

    ``embeddings`` requires ``vec_id``, ``embedding`` and ``label``; other columns are only used by ``is_anchor``. The
    score is the inner product with the anchor, with ties broken by the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Positives without
    negatives are omitted, and empty input gives an empty result.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its norm is so
    large that a score could overflow 64 bits. Shorter and empty vectors are zero-padded. Rows are deduplicated by id,
    keeping the first when ordered by label and vector.
    """
    index = _Index.pack(
        _prepare_embeddings(embeddings, is_anchor, settings.scale), tile_rows
    )
    null_long = F.lit(None).cast("long")
    limit = F.lit(_SCORE_LIMIT)
    unbounded_window = {
        "positive_id": null_long,
        "positive_score": null_long,
        "low": -limit,
        "high": limit,
    }
    positive_searches = index.anchors.select("anchor_id").withColumns(unbounded_window)
    positives = index.best(positive_searches, settings.n_positives, same_label=True)
    windows = positives.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (-_floor_fraction(-F.col("score"), settings.min_share)).alias("low"),
        _floor_fraction(F.col("score"), settings.max_share).alias("high"),
    )
    return index.best(
        windows.filter("low <= high"), settings.n_negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _Index:
    """Distributed R-tree: all rows with their ``tile`` and ``place`` in its packing order, plus the upper levels.

    Each level stores the bounding ``box`` of every ``child`` of its nodes: the lower corner followed by the upper one.
    The children of the first level are the tiles, and the last level contains only the root, ``node`` 0.
    """

    rows: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def pack(cls, rows: DataFrame, tile_rows: int) -> "_Index":
        """Partition rows into slabs along the highest-variance axis, then into tiles along the second-highest.

        Ties are broken by id, so identical vectors are spread across tiles.
        """
        with ScratchScope() as scratch, shuffle_cleanup(rows.sparkSession):
            vectors = checkpoint_table(rows, "vectors")
            variances = (
                vectors.select(F.posexplode("vector"))
                .groupBy("pos")
                .agg(F.var_pop("col").alias("spread"))
            )
            axes = [
                row.pos
                for row in sorted(
                    variances.collect(), key=lambda row: (-row.spread, row.pos)
                )
            ] or [0]
            zeros = F.array_repeat(F.lit(0), len(axes) - F.size("vector"))
            slab_key, tile_key = (F.col("vector")[axis] for axis in (axes * 2)[:2])

            padded = vectors.withColumn("vector", F.concat("vector", zeros))
            by_slab, n_rows = assign_global_row_numbers(
                padded, [slab_key, F.col("vec_id")]
            )
            scratch.keep_newest()
            n_tiles = max(math.ceil(n_rows / tile_rows), 1)
            slabs = by_slab.selectExpr(
                "row.*", f"number div {tile_rows * math.isqrt(n_tiles)} AS slab"
            )
            by_tile, _ = assign_global_row_numbers(
                slabs, [F.col("slab"), tile_key, F.col("vec_id")]
            )
            scratch.keep_newest()
            tiles = by_tile.selectExpr(
                "row.*", f"int(number div {tile_rows}) AS tile"
            ).drop("slab")
            schema = f"{tiles.schema.toNullable().toDDL()}, place long, box array<int>"
            packed = checkpoint_table(
                tiles.groupBy("tile").applyInArrow(_pack_tile, schema), "r-tree"
            )
            scratch.keep_newest()
        return cls(packed, _build_index_levels(packed, n_tiles))

    @property
    def anchors(self) -> DataFrame:
        """Each anchor's ``anchor_id``, ``label``, ``vector`` and ``tile``."""
        return self.rows.filter("is_anchor").select(
            F.col("vec_id").alias("anchor_id"), "label", "vector", "tile"
        )

    def best(self, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``vec_id``, ``score`` and ``rank`` of each search's top ``k`` rows scoring in ``[low, high]``."""

        def search_tile(asked: pa.Table, tile: pa.Table) -> pa.Table:
            return _search_tile(asked, tile, k, same_label)

        checkpointed = checkpoint_table(searches, "searches")
        tiles = self.rows.drop("box").withColumnRenamed("tile", "node")
        local_searches = checkpoint_table(
            self._by_anchor(checkpointed).withColumn("node", F.col("tile")), "at-home"
        )
        local_matches = checkpoint_table(
            _cogroup_by_node(local_searches, tiles, search_tile, _SEARCH_RESULT_SCHEMA),
            "best-at-home",
        )

        kth_scores = (
            local_matches.groupBy(*_SEARCH_COLUMNS)
            .agg(F.count("*").alias("n"), F.min("score").alias("kth"))
            .filter(f"n = {k}")
        )
        lower_bounds = kth_scores.select(
            F.struct(*_SEARCH_COLUMNS).alias("search"), "kth"
        ).hint("shuffle_hash")
        narrowed = checkpointed.join(
            lower_bounds, F.struct(*_SEARCH_COLUMNS) == F.col("search"), "left"
        )
        routed_searches = self.descend(
            self._by_anchor(narrowed.withColumn("low", F.greatest("low", "kth")))
        )
        matches = local_matches.union(
            _cogroup_by_node(
                routed_searches.filter("node != tile"),
                tiles,
                search_tile,
                _SEARCH_RESULT_SCHEMA,
            )
        )
        rank = F.row_number().over(
            Window.partitionBy(*_SEARCH_COLUMNS).orderBy(F.desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).filter(F.col("rank") <= k)

    def descend(self, searches: DataFrame) -> DataFrame:
        """Return one row per anchor and tile (``node``) whose score bounds overlap one of the anchor's ``windows``."""
        frontier = checkpoint_table(
            searches.withColumn("node", F.lit(0)), "at-the-root"
        )
        schema = f"{searches.schema.toNullable().toDDL()}, children array<int>"
        for level in reversed(self.levels):
            expanded = checkpoint_table(
                _cogroup_by_node(frontier, level, _find_matching_children, schema),
                "in-reach",
            )
            frontier = expanded.select(
                *searches.columns, F.explode("children").alias("node")
            )
        return frontier

    def _by_anchor(self, searches: DataFrame) -> DataFrame:
        """Group searches into one row per anchor, with at most one entry in ``windows`` per positive."""
        windows = F.collect_list(
            F.struct("positive_id", "positive_score", "low", "high")
        ).alias("windows")
        return (
            searches.groupBy("anchor_id")
            .agg(windows)
            .join(self.anchors.hint("shuffle_hash"), "anchor_id")
        )


def _build_index_levels(rows: DataFrame, n_tiles: int) -> list[DataFrame]:
    levels = []
    boxes = rows.filter("place = 0").selectExpr("tile AS child", "box")
    n_boxes = n_tiles
    while not levels or n_boxes > 1:
        levels.append(
            checkpoint_table(
                boxes.withColumn("node", F.expr(f"int(child div {BOXES_PER_NODE})")),
                "boxes",
            )
        )
        boxes = (
            levels[-1]
            .groupBy("node")
            .applyInArrow(_compute_node_box, "child int, box array<int>")
        )
        n_boxes = math.ceil(n_boxes / BOXES_PER_NODE)
    return levels


def _cogroup_by_node(
    searches: DataFrame,
    entries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks of searches with the ``entries`` of their ``node``, replicating the entries once per block."""
    n_blocks = F.ceil(F.count("*") / ANCHORS_PER_BLOCK).cast("int").alias("n_blocks")
    block_counts = checkpoint_table(searches.groupBy("node").agg(n_blocks), "loads")
    salted_searches = searches.join(block_counts, "node").withColumn(
        "block", F.pmod(F.hash("anchor_id"), "n_blocks")
    )
    replicated_entries = entries.join(block_counts, "node").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    n_partitions = get_shuffle_partitions(searches.sparkSession)
    group_keys = ("node", "block")
    left, right = (
        df.drop("n_blocks").repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted_searches, replicated_entries)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # Null and NaN components propagate to this bound and, like infinite ones, fail the comparison.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + F.pow(F.abs(component) + 1, 2)
    )
    valid_embeddings = embeddings.dropna(subset=["vec_id", "label"]).filter(
        squared_norm_bound < _SCORE_LIMIT
    )
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(scaled, lambda component: F.floor(component).cast("int")).alias(
            "vector"
        ),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    by_id = valid_embeddings.select(
        F.col("vec_id").cast("long"), row.alias("row")
    ).groupBy("vec_id")
    return by_id.agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _floor_fraction(score: Column, fraction: Fraction) -> Column:
    return F.floor(
        score.cast("decimal(19, 0)") * fraction.numerator / fraction.denominator
    ).cast("long")


def _pack_tile(tile: pa.Table) -> pa.Table:
    """Sort the rows into packing order and store the tile's bounding box on the first row."""
    by_id = tile.sort_by("vec_id")
    vectors = _column_to_matrix(by_id)
    box = pa.concat_arrays(
        [
            _bounding_box(vectors, vectors),
            pa.nulls(tile.num_rows - 1, pa.list_(pa.int32())),
        ]
    )
    ordered = by_id.take(compute_packing_order(vectors))
    return ordered.append_column("place", [np.arange(tile.num_rows)]).append_column(
        "box", box
    )


def _compute_node_box(node: pa.Table) -> pa.Table:
    return pa.table(
        {
            "child": node["node"][:1],
            "box": _bounding_box(*np.hsplit(_column_to_matrix(node, "box"), 2)),
        }
    )


def _bounding_box(lows: np.ndarray, highs: np.ndarray) -> pa.Array:
    return pa.array([np.r_[lows.min(axis=0), highs.max(axis=0)]], pa.list_(pa.int32()))


def _find_matching_children(asked: pa.Table, node: pa.Table) -> pa.Table:
    """Return each anchor with the ``children`` whose score bounds overlap one of its windows."""
    is_match = np.zeros((0, node.num_rows), bool)
    if asked.num_rows:
        min_scores, max_scores = compute_score_bounds(
            _column_to_matrix(asked),
            *np.hsplit(_column_to_matrix(node, "box").astype(float), 2),
        )
        windows, anchor_idx = _flatten_windows(asked)
        overlaps = (max_scores[:, anchor_idx] >= windows["low"].to_numpy()) & (
            min_scores[:, anchor_idx] <= windows["high"].to_numpy()
        )
        is_match = np.logical_or.reduceat(overlaps.T, find_run_bounds(anchor_idx)[:-1])
    bounds = lengths_to_bounds(is_match.sum(axis=1))
    children = node["child"].to_numpy()[np.nonzero(is_match)[1]]
    children_by_anchor = pa.ListArray.from_arrays(bounds.astype(np.int32), children)
    return asked.drop_columns(["node", "block"]).append_column(
        "children", children_by_anchor
    )


def _search_tile(asked: pa.Table, tile: pa.Table, k: int, same_label: bool) -> pa.Table:
    tile, (windows, anchor_idx) = tile.sort_by("place"), _flatten_windows(asked)
    row_ids = tile["vec_id"].to_numpy()
    anchor_ids = windows["anchor_id"].to_numpy()
    labels = tile["label"].unique()
    row_labels, anchor_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (tile, asked)
    )

    def is_eligible(searches: np.ndarray, rows: np.ndarray) -> np.ndarray:
        labels_match = anchor_labels[anchor_idx[searches]] == row_labels[rows]
        return (
            labels_match & (anchor_ids[searches] != row_ids[rows])
            if same_label
            else ~labels_match
        )

    search_idx = ids = scores = np.empty(0, np.int64)
    if asked.num_rows:
        batch = SearchBatch(
            _column_to_matrix(asked),
            anchor_idx,
            windows["low"].to_numpy(),
            windows["high"].to_numpy(),
            is_eligible,
        )
        search_idx, ids, scores = RTree(row_ids, _column_to_matrix(tile)).best(batch, k)
    return (
        windows.select(_SEARCH_COLUMNS)
        .take(search_idx)
        .append_column("vec_id", [ids])
        .append_column("score", [scores])
    )


def _flatten_windows(asked: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Explode ``windows`` into one row per search, and return those rows with the row index of each one's anchor."""
    window_lists = asked["windows"].combine_chunks()
    anchor_idx = pc.list_parent_indices(window_lists)
    windows = pa.Table.from_struct_array(window_lists.flatten())
    return (
        windows.append_column("anchor_id", asked["anchor_id"].take(anchor_idx)),
        anchor_idx.to_numpy(),
    )


def _column_to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return (
        pc.list_flatten(table[column])
        .to_numpy()
        .reshape(table.num_rows, -1)
        .astype(np.int64)
    )
