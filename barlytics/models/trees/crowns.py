"""Train decision trees and forests of any depth, whose size scales with the data (Panda et al. 2009, "PLANET").

Large nodes are split by distributed aggregation and form the upper tree. The rows of the small nodes below it are then
shuffled to tasks that grow the remaining subtrees (``crowns``) locally, with the same split rule and bins, so the size
cutoff does not affect any split. Each task grows a bundle of neighbouring subtrees from one tree group (``grove``).
Rows shared by those subtrees are deduplicated before the shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa

from barlytics.models.trees.binning import BIN_DTYPE
from barlytics.models.trees.blocks import Block, Blocks
from barlytics.models.trees.deep import (
    NODE,
    DeepTrees,
    Tiers,
    assign_stub_addresses,
    needs_eager_cleanup,
    store_trees,
)
from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.growth import NO_SPLITS, assemble_trees, grow_trees
from barlytics.models.trees.packing import pack, unpack
from barlytics.models.trees.recipe import TreeChain, TreeParams
from barlytics.models.trees.routing import BUNDLE_SCHEMA, Bundle
from barlytics.models.trees.sampling import training_weights
from barlytics.models.trees.trunk import grow_upper_tree, map_block_parts
from barlytics.session import ddl_to_arrow_schema, repartition_and_group
from barlytics.sources.scratch import ScratchScope, cleanup_shuffle_files

# Target rows per batch of subtrees. Smaller batches add call overhead, and larger ones add memory overhead.
_ROWS_PER_BATCH = 40_000

_SUBTREE_DTYPE = np.dtype([("root", "<i4"), ("depth", "<i4"), ("n_draws", "<i4")])
# ``steps`` holds the delta-encoded indices of the rows sampled by the subtrees.
_PAYLOAD_DTYPES = {
    "bins": BIN_DTYPE,
    "label": float,
    "crowns": _SUBTREE_DTYPE,
    "steps": np.int32,
    "weights": np.uint8,
}
_PAYLOAD_SCHEMA = ", ".join(
    [
        "bundle long, grove int, block int",
        *(f"{name} binary" for name in _PAYLOAD_DTYPES),
    ]
)


def grow_deep_trees(
    blocks: Blocks,
    chains: Sequence[TreeChain],
    means: Sequence[float],
    label_range: tuple[float, float],
) -> DeepTrees:
    """Train one tree per chain. A tree with no sampled rows predicts its entry in ``means``."""
    tiers = Tiers.of(blocks.n_rows, len(chains))
    params = chains[0].fit.recipe
    grid = blocks.grid
    schema = ddl_to_arrow_schema(BUNDLE_SCHEMA)

    def grow_bundle(payloads: pa.Table) -> pa.Table:
        records = payloads.sort_by("block").to_pylist()
        return pa.Table.from_pylist(
            [
                records[0]
                | Bundle(grid.unbinned(_grow_subtrees(records, params))).as_record()
            ],
            schema,
        )

    with ScratchScope() as scratch:
        upper_tree = grow_upper_tree(blocks, chains, tiers)
        stubs_df = assign_stub_addresses(upper_tree.nodes, tiers)
        parts_df = upper_tree.parts.join(
            stubs_df.select(*NODE, "grove", "bundle", "root"), list(NODE)
        )
        payloads_df = map_block_parts(
            parts_df,
            upper_tree.blocks,
            partial(_build_bundle_payloads, chains),
            _PAYLOAD_SCHEMA,
        )
        subtrees_df = repartition_and_group(
            payloads_df, "bundle", tasks_per_core=8
        ).applyInArrow(grow_bundle, BUNDLE_SCHEMA)
        tops, bundles_df = store_trees(
            upper_tree.nodes, stubs_df, subtrees_df, grid.unbinned
        )
        scratch.keep_newest()
    if needs_eager_cleanup(blocks.n_rows, len(chains)):
        cleanup_shuffle_files(bundles_df.sparkSession)
    tops = [
        tops.get(tree) or Bundle(assemble_trees([(np.array([mean]), NO_SPLITS)]))
        for tree, mean in enumerate(means)
    ]
    thresholds = [bin_edges.tolist() for bin_edges in grid.thresholds]
    return DeepTrees(
        grid.features,
        Bundle.joined(tops),
        bundles_df,
        len(tiers.bounds),
        label_range,
        thresholds,
    )


def _build_bundle_payloads(
    chains: Sequence[TreeChain], block: Block, parts: list[dict]
) -> Iterator[dict]:
    """Yield one payload per bundle, with its deduplicated rows from this block and each subtree's sample of them."""
    parts_by_bundle = defaultdict(list)
    payload_idx = np.empty(block.tag.size, np.int32)
    for part in parts:
        parts_by_bundle[part["bundle"]].append(part)
    for bundle_parts in parts_by_bundle.values():
        sample_idx = np.concatenate([part["places"] for part in bundle_parts])
        is_sampled = np.zeros(block.tag.size, bool)
        is_sampled[sample_idx] = True
        unique_idx = np.flatnonzero(is_sampled)
        payload_idx[unique_idx] = np.arange(unique_idx.size)
        samples = (
            (
                chains[part["tree"]],
                block.tag[part["places"]],
                block.fold[part["places"]],
            )
            for part in bundle_parts
        )
        weights = np.concatenate(
            [training_weights([chain], 0, tag, fold)[0] for chain, tag, fold in samples]
        )
        arrays = {
            "bins": block.bins.take(unique_idx, axis=1),
            "label": block.label[unique_idx],
            "crowns": np.array(
                [
                    (part["root"], len(part["path"]) - 1, part["places"].size)
                    for part in bundle_parts
                ],
                _SUBTREE_DTYPE,
            ),
            "steps": np.diff(payload_idx.take(sample_idx), prepend=0),
            "weights": weights,
        }
        yield bundle_parts[0] | {
            name: pack(arrays[name].astype(dtype))
            for name, dtype in _PAYLOAD_DTYPES.items()
        }


def _grow_subtrees(payloads: list[dict], params: TreeParams) -> TreeEnsemble:
    """Grow a bundle's subtrees in root order. Internal node values are zeroed, as only leaf values are ever read."""
    bins, labels, subtrees, deltas, weights = (
        [unpack(payload[name], dtype) for payload in payloads]
        for name, dtype in _PAYLOAD_DTYPES.items()
    )
    n_rows = np.array([chunk.size for chunk in labels])
    bins = np.ascontiguousarray(
        np.hstack(
            [chunk.reshape(-1, n) for chunk, n in zip(bins, n_rows, strict=True)]
        ).T
    )
    row_idx = np.concatenate(
        [
            offset + chunk.cumsum()
            for offset, chunk in zip(n_rows.cumsum() - n_rows, deltas, strict=True)
        ]
    )
    label, subtrees, weight = map(np.concatenate, (labels, subtrees, weights))
    root_ids = np.repeat(subtrees["root"], subtrees["n_draws"])
    max_depths = np.empty(root_ids.max() + 1)
    max_depths[subtrees["root"]] = params.depth_limit - subtrees["depth"]

    def grow_batch(batch_roots: np.ndarray) -> TreeEnsemble:
        batch_idx = np.flatnonzero(
            (root_ids >= batch_roots[0]) & (root_ids <= batch_roots[-1])
        )
        samples = (
            bins.take(row_idx[batch_idx], axis=0),
            label[row_idx[batch_idx]],
            weight[batch_idx],
        )
        return grow_trees(
            root_ids[batch_idx] - batch_roots[0],
            *samples,
            max_depths[batch_roots],
            params,
        )

    n_batches = min(math.ceil(row_idx.size / _ROWS_PER_BATCH), max_depths.size)
    trees = TreeEnsemble.joined(
        list(map(grow_batch, np.array_split(np.arange(max_depths.size), n_batches)))
    )
    return replace(
        trees,
        value=np.where(trees.left == np.arange(trees.left.size), trees.value, 0.0),
    )
