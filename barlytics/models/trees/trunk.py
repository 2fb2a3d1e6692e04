"""Level-wise splitting of large nodes across multiple trees, with one pass over the data per level.

Rows are mapped to nodes by a table of parts, each identifying one node's rows in one block. Each pass applies the node
splits to the parts and builds the child histograms. Splits are chosen on the executors and stored in DataFrames, so
there is no limit on the number of nodes. Blocks are shuffled once per tier; after that, only parts are shuffled.

Parts shrink as the node count increases, so the upper tree is grown in tiers. After each tier, nodes that are still
large are repartitioned into dedicated blocks. Each becomes the root (``head``) of a subtree in the next tier.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barlytics.models.trees import tallies
from barlytics.models.trees.blocks import BLOCK_SCHEMA, Block, Blocks
from barlytics.models.trees.deep import (
    NODE,
    ROOT,
    SIDES,
    Tiers,
    tree_group_id,
    has_large_child,
    needs_eager_cleanup,
)
from barlytics.models.trees.packing import pack_bitmap, unpack_bitmap
from barlytics.models.trees.recipe import ABSOLUTE_ERROR, TreeChain
from barlytics.models.trees.routing import TREES_PER_GROVE
from barlytics.models.trees.sampling import training_weights
from barlytics.session import (
    ddl_to_arrow_schema,
    repartition_and_group,
    repartition_by_keys,
)
from barlytics.sources.scratch import ScratchScope, materialize, cleanup_shuffle_files

# The histogram (``tally``) is only set for parts of nodes that are still being split in the current tier.
_PART_SCHEMA = "tree int, path string, head string, block int, n_rows long, size long, places binary, tally binary, halves binary"
_BLOCK_KEY = ("source", "block")


class UpperTree(NamedTuple):
    """The large ``nodes``, the ``parts`` of their small children, and the ``blocks`` those parts reference."""

    nodes: DataFrame
    parts: DataFrame
    blocks: GroupedData


def grow_upper_tree(
    blocks: Blocks, chains: Sequence[TreeChain], tiers: Tiers
) -> UpperTree:
    """Grow one tree per chain, until no open node has more than ``tiers.crown_rows`` rows."""
    group_ids = F.explode(
        F.sequence(F.lit(0), F.lit((len(chains) - 1) // TREES_PER_GROVE))
    ).alias("source")
    sources = [
        blocks.table.select(group_ids, "*").withColumn(
            "source", F.col("source").cast("string")
        )
    ]
    tier_nodes, small_parts = [], []
    for bound in tiers.bounds:
        with ScratchScope() as scratch, _cache_grouped_blocks(
            sources[-1]
        ) as cached_blocks:
            tier_dfs = _grow_tier(cached_blocks, _Steps(chains, bound), blocks, scratch)
            nodes, remaining_parts = (
                materialize(df, "tier", bulky=True) for df in tier_dfs
            )
            scratch.keep_newest(2)
        tier_nodes.append(nodes.withColumn("bound", F.lit(bound)))
        small_parts.append(remaining_parts.filter(F.col("n_rows") <= tiers.crown_rows))
        large_parts = remaining_parts.filter(F.col("n_rows") > tiers.crown_rows)
        if bound == tiers.crown_rows or large_parts.isEmpty():
            break
        sources.append(_build_node_blocks(large_parts, sources[-1], blocks.block_rows))
    nodes, parts, all_blocks = (
        reduce(DataFrame.union, dfs) for dfs in (tier_nodes, small_parts, sources)
    )
    return UpperTree(nodes, parts, repartition_and_group(all_blocks, *_BLOCK_KEY))


def map_block_parts(
    parts: DataFrame,
    blocks: GroupedData,
    func: Callable[[Block, list[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block and its parts, one tree group at a time, and return the resulting records."""
    schema = ddl_to_arrow_schema(ddl)

    def process_block(block_parts: pa.Table, block: pa.Table) -> pa.Table:
        records = [
            part | {"places": unpack_bitmap(part["places"])}
            for part in block_parts.to_pylist()
        ]
        return pa.Table.from_pylist(
            list(func(Block.from_record(block.to_pylist()[0]), records)), schema
        )

    parts_by_block = repartition_and_group(
        parts.withColumn("source", _block_source_key("head")), *_BLOCK_KEY
    )
    return parts_by_block.cogroup(blocks).applyInArrow(process_block, ddl)


@contextmanager
def _cache_grouped_blocks(blocks: DataFrame) -> Iterator[GroupedData]:
    """Yield grouped blocks, cached with the partitioning :func:`map_block_parts` needs, and unpersist them on exit."""
    # Spark shares a cache between identical plans. A unique tag stops one fit from unpersisting another's cache.
    tagged = blocks.withColumn("holder", F.lit(uuid.uuid4().hex))
    cached = (
        repartition_by_keys(tagged, *_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield cached.groupBy(*_BLOCK_KEY)
    finally:
        cached.unpersist()


def _block_source_key(root_col: str) -> Column:
    """Return the source key of a subtree's blocks: the tree group in the first tier, or the root node in later tiers."""
    return F.when(F.col(root_col) == ROOT, tree_group_id().cast("string")).otherwise(
        F.concat_ws("/", "tree", root_col)
    )


def _grow_tier(
    blocks: GroupedData, steps: "_Steps", dataset: Blocks, scratch: ScratchScope
) -> tuple[DataFrame, DataFrame]:
    """Split the tier's roots, then all open nodes. Return those nodes and the parts of their remaining children."""
    params = steps.chains[0].fit.recipe
    is_open = F.col("n_rows").isNull() | (F.col("n_rows") > steps.bound)
    schema = ddl_to_arrow_schema(_PART_SCHEMA)
    max_blocks = dataset.n_blocks
    n_features = len(dataset.grid.features)

    def build_root_parts(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(steps.plant(block.to_pylist()[0])), schema)

    parts = materialize(
        blocks.applyInArrow(build_root_parts, _PART_SCHEMA), "parts", bulky=True
    )
    levels, remaining_parts = [], []
    while not levels or has_large_child(levels[-1], steps.bound):
        parts = part_stats = parts.filter(is_open)
        if params.criterion == ABSOLUTE_ERROR:
            part_stats = map_block_parts(
                tallies.with_node_counts(parts, max_blocks),
                blocks,
                steps.halve,
                _PART_SCHEMA,
            )
        levels.append(
            materialize(
                tallies.choose_splits(part_stats, max_blocks, n_features, params),
                "nodes",
            )
        )
        splits = (
            levels[-1]
            .dropna(subset="feature")
            .select(*NODE, "feature", "threshold", "children")
        )
        child_parts = map_block_parts(
            parts.drop("tally").join(splits, list(NODE)),
            blocks,
            steps.divide,
            _PART_SCHEMA,
        )
        parent_parts = parts
        parts = materialize(child_parts, "parts", bulky=True)
        remaining_parts.append(parts.filter(~is_open).drop("tally", "halves"))
        if needs_eager_cleanup(dataset.n_rows, len(steps.chains)):
            remaining_parts[-1] = materialize(remaining_parts[-1], "parts", bulky=True)
            scratch.discard(parent_parts)
            cleanup_shuffle_files(parts.sparkSession)
    return reduce(DataFrame.union, levels), reduce(DataFrame.union, remaining_parts)


@dataclass(frozen=True)
class _Steps:
    """Executor-side operations on a block's parts. A node stays open while it has more than ``bound`` rows."""

    chains: Sequence[TreeChain]
    bound: int

    def plant(self, record: dict) -> Iterator[dict]:
        """Yield the initial parts for the subtree roots that use a stored block."""
        block, (source_id, _, root_path) = Block.from_record(record), record[
            "source"
        ].partition("/")
        tree_group = range(len(self.chains))[int(source_id) * TREES_PER_GROVE :][
            :TREES_PER_GROVE
        ]
        for tree in [int(source_id)] if root_path else tree_group:
            node = {
                "tree": tree,
                "path": root_path or ROOT,
                "head": root_path or ROOT,
                "block": block.number,
            }
            yield from self._part(
                node, block, np.flatnonzero(self._weights(tree, block)), is_open=True
            )

    def divide(self, block: Block, parts: list[dict]) -> Iterator[dict]:
        """Split each part into child parts. Input parts must include their node's split."""
        for part in parts:
            right_mask = block.bins[part["feature"]].take(part["places"]) >= int(
                part["threshold"]
            )
            for side, child, mask in zip(
                SIDES, part["children"], (~right_mask, right_mask), strict=True
            ):
                node = part | {"path": part["path"] + side, "n_rows": child["n_rows"]}
                yield from self._part(
                    node, block, part["places"][mask], child["n_rows"] > self.bound
                )

    def halve(self, block: Block, parts: list[dict]) -> Iterator[dict]:
        """Yield each part with the median partials (``halves``) required by the absolute error criterion."""
        for part in parts:
            rows = block.only(part.pop("places"))
            n_bins = self.chains[0].fit.recipe.n_bins
            yield part | {
                "halves": tallies.compute_median_partials(
                    rows, part["whole"], part["earlier"], n_bins
                )
            }

    def _part(
        self, node: dict, block: Block, row_indices: np.ndarray, is_open: bool
    ) -> list[dict]:
        """Return a list containing the node's part in this block, or an empty list if it has no rows there."""
        part = node | {"size": row_indices.size, "places": pack_bitmap(row_indices)}
        if is_open and row_indices.size:
            rows = block.only(row_indices)
            n_bins = self.chains[0].fit.recipe.n_bins
            part["tally"] = tallies.build_histogram(
                rows, self._weights(node["tree"], rows), n_bins
            )
        return [part] if row_indices.size else []

    def _weights(self, tree: int, rows: Block) -> np.ndarray:
        return training_weights([self.chains[tree]], 0, rows.tag, rows.fold)[0]


def _build_node_blocks(
    parts: DataFrame, blocks: DataFrame, block_rows: int
) -> DataFrame:
    """Repartition rows into blocks that each belong to a single node, preserving label order."""
    offset = F.sum("size").over(Window.partitionBy(*NODE).orderBy("block")) - F.col(
        "size"
    )
    offsets = parts.select(*NODE, "block", offset.alias("offset"))
    assigned_parts = parts.join(offsets, [*NODE, "block"]).withColumn(
        "target", _block_source_key("path")
    )
    ddl = f"source string, {BLOCK_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def split_block(block: Block, block_parts: list[dict]) -> Iterator[dict]:
        for part in block_parts:
            block_ids = (part["offset"] + np.arange(part["size"])) // block_rows
            for block_id in np.unique(block_ids).tolist():
                chunk = block.only(part["places"][block_ids == block_id])._replace(
                    number=block_id
                )
                yield {
                    "source": part["target"],
                    **chunk.as_record(),
                    "order": block.number,
                }

    def concat_chunks(chunks: pa.Table) -> pa.Table:
        records = chunks.sort_by("order").to_pylist()
        block = Block.joined(records[0]["block"], list(map(Block.from_record, records)))
        return pa.Table.from_pylist([records[0] | block.as_record()], schema)

    chunks = map_block_parts(
        assigned_parts,
        repartition_and_group(blocks, *_BLOCK_KEY),
        split_block,
        f"{ddl}, order int",
    )
    return materialize(
        chunks.groupBy("source", "block").applyInArrow(concat_chunks, ddl),
        "blocks",
        bulky=True,
    )
