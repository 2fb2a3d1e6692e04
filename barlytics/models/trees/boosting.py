"""Gradient boosting on barrier tasks that keep their blocks' residuals and aggregate one histogram per tree level.

All learning rates, subsample rates and folds of a grid train in lockstep. Each Spark job runs a batch of boosting
stages and checkpoints the residuals, so losing an executor costs at most one batch. When many rows have identical
bins, they share one residual.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.trees.blocks import Block, Blocks
from barlytics.models.trees.cohorts import Cohorts, Grouping
from barlytics.models.trees.ensemble import ENSEMBLE_SCHEMA, TreeEnsemble
from barlytics.models.trees.gang import (
    Communicator,
    SumReduction,
    get_barrier_task_count,
    run_barrier_stage,
)
from barlytics.models.trees.growth import keep_freed_memory
from barlytics.models.trees.lockstep import LevelwiseTreeBuilder
from barlytics.models.trees.recipe import TreeChain, TreeParams
from barlytics.models.trees.residuals import BlockResiduals, CohortResiduals
from barlytics.session import ddl_to_arrow_schema, repartition_and_group
from barlytics.sources.scratch import ScratchScope

STAGES_PER_RUN = 64

_MAX_CHAINS_IN_STEP = 128
_MAX_RESIDUALS_PER_TASK = 1 << 25
_MAX_CELLS_PER_EXCHANGE = 1 << 20
# Chains are divided into this many shards (shares), and a different task finds the splits for each.
_SHARES = 8
_MAX_BLOCKS_PER_SLAB = 8
# Costs relative to a single row: memory per cohort (including its samples), time per cohort and time per clan.
_COHORT_ROOM = 1.5
_COHORT_TIME = 0.6
_CLAN_TIME = 1.5

# Each row holds either a block's residuals for one chain, or a chain's new trees and errors.
_RUN_SCHEMA = f"chain int, block int, residuals binary, trees struct<{ENSEMBLE_SCHEMA}>, errors array<double>"

# Each chain's trees before shrinkage, and each chain's held-out sum of squared errors keyed by ensemble size.
BoostingResult = tuple[list[TreeEnsemble], dict[int, np.ndarray]]


@dataclass(frozen=True)
class Slabs:
    """A partitioning of ``blocks`` into ``count`` contiguous ranges (slabs), each assigned to a single task.

    ``in_cohorts`` is set when grouping identically binned rows is cheaper. ``rows_per_task`` is the largest task's
    load in row equivalents.
    """

    blocks: Blocks
    count: int
    in_cohorts: bool
    rows_per_task: float

    @classmethod
    def of_single_rows(cls, blocks: Blocks) -> "Slabs":
        """Create one slab per block, with per-row residuals."""
        n_tasks = get_barrier_task_count(blocks.table.sparkSession, blocks.n_blocks)
        return cls(blocks, blocks.n_blocks, False, blocks.n_rows / n_tasks)

    @classmethod
    def lightest(cls, blocks: Blocks) -> "Slabs":
        """Count the cohorts and choose the per-cohort or per-row layout, whichever has the lower estimated cost."""
        n_tasks = get_barrier_task_count(blocks.table.sparkSession, blocks.n_blocks)
        n_slabs = n_tasks * math.ceil(blocks.n_blocks / n_tasks / _MAX_BLOCKS_PER_SLAB)

        def count_cohorts(slab: pa.Table) -> pa.Table:
            _, _, cohort_ids, clan_ids = Grouping.of(
                Block.joined(0, list(map(Block.from_record, slab.to_pylist())))
            )
            return pa.table(
                {
                    "slab": slab["slab"][:1],
                    "cohorts": cohort_ids[-1:] + 1,
                    "clans": clan_ids[-1:] + 1,
                }
            )

        by_slab = repartition_and_group(
            cls(blocks, n_slabs, True, 0).assigned(blocks.table), "slab"
        )
        counts = by_slab.applyInArrow(
            count_cohorts, "slab int, cohorts long, clans long"
        ).toArrow()
        slab_ids, cohort_counts, clan_counts = (
            column.to_numpy() for column in counts.columns
        )
        if (
            _COHORT_TIME * cohort_counts.sum() + _CLAN_TIME * clan_counts.sum()
            > blocks.n_rows
        ):
            return cls.of_single_rows(blocks)
        return cls(
            blocks,
            n_slabs,
            True,
            _COHORT_ROOM * np.bincount(slab_ids % n_tasks, cohort_counts).max(),
        )

    def assigned(self, rows: DataFrame) -> DataFrame:
        """Add a ``slab`` column derived from each row's block ID."""
        return rows.withColumn(
            "slab",
            F.expr(f"int(bigint(block) * {self.count} div {self.blocks.n_blocks})"),
        )


def max_chains_per_batch(slabs: Slabs, params: TreeParams) -> int:
    """Return how many chains can train together within the per-task residual and histogram exchange limits."""
    cells_per_level = (
        2 ** max(params.depth_limit - 2, 0)
        * len(slabs.blocks.grid.features)
        * params.n_bins
    )
    capacity = min(
        _MAX_RESIDUALS_PER_TASK / slabs.rows_per_task,
        _MAX_CELLS_PER_EXCHANGE / cells_per_level,
    )
    return int(np.clip(capacity, 1, _MAX_CHAINS_IN_STEP))


def fit_boosted_chains(
    slabs: Slabs, chains: Sequence[TreeChain], means: np.ndarray, sizes: Collection[int]
) -> BoostingResult:
    """Fit the chains with ``means`` as initial predictions, and score them at each ensemble size in ``sizes``."""
    stages = range(chains[0].fit.recipe.n_trees)
    state_df = slabs.blocks.table
    trees = []
    errors = []
    schema = ddl_to_arrow_schema(_RUN_SCHEMA)
    with ScratchScope() as scratch:
        for start in stages[::STAGES_PER_RUN]:
            job = _BoostingJob(
                chains,
                means,
                sizes,
                stages[start : start + STAGES_PER_RUN],
                slabs.in_cohorts,
                schema,
            )
            checkpoint_df = run_barrier_stage(
                slabs.assigned(state_df), slabs.count, job.take_part, _RUN_SCHEMA
            )
            scratch.keep_newest()
            results = (
                checkpoint_df.filter("block IS NULL")
                .select("chain", "trees.*", "errors")
                .toArrow()
                .sort_by("chain")
            )
            trees.append(TreeEnsemble.from_table(results))
            errors.append(results["errors"].to_pylist())
            residuals_df = checkpoint_df.dropna(subset="block").select(
                "chain", "block", "residuals"
            )
            state_df = slabs.blocks.table.unionByName(
                residuals_df, allowMissingColumns=True
            )
        scratch.clear()
    scored_sizes = sorted(size for size in sizes if size <= len(stages))
    return list(map(TreeEnsemble.joined, zip(*trees))), dict(
        zip(scored_sizes, np.hstack(errors).T, strict=True)
    )


@dataclass(frozen=True)
class _BoostingJob:
    """A range of boosting ``stages`` trained in one Spark job."""

    chains: Sequence[TreeChain]
    means: np.ndarray
    sizes: Collection[int]
    stages: range
    in_cohorts: bool
    schema: pa.Schema

    def take_part(
        self, gang: Communicator, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run one barrier task on its blocks, resuming from the residuals checkpointed by the previous job."""
        keep_freed_memory()
        shares = self._restore(batches)
        for stage in self.stages:
            grow_stage(gang, shares, stage)
            for share in shares if stage + 1 in self.sizes else ():
                share.score()
        errors = gang.pool(
            [np.ravel(share.errors) for share in shares], [SumReduction()] * len(shares)
        )
        for share, total_errors in zip(shares, errors, strict=True):
            for records in share.residual_records():
                yield pa.RecordBatch.from_pylist(records, self.schema)
            if gang.member == 0:
                yield pa.RecordBatch.from_pylist(
                    share.tree_records(total_errors), self.schema
                )

    def _restore(self, batches: Iterator[pa.RecordBatch]) -> list["_Share"]:
        records_by_slab = defaultdict(list)
        checkpoint = {}
        for record in (record for batch in batches for record in batch.to_pylist()):
            if record.get("residuals") is None:
                records_by_slab[record["slab"]].append(record)
            else:
                checkpoint[record["block"], record["chain"]] = np.frombuffer(
                    record["residuals"]
                )
        indexed_chains = list(enumerate(self.chains))
        assignments = [
            (dict(indexed_chains[i::_SHARES]), [])
            for i in range(min(len(indexed_chains), _SHARES))
        ]
        for slab_id in sorted(records_by_slab):
            blocks = sorted(
                map(Block.from_record, records_by_slab.pop(slab_id)),
                key=lambda block: block.number,
            )
            block = Block.joined(blocks[0].number, blocks)
            if self.in_cohorts:
                cohorts = Cohorts(block, self.chains)
                block, make_residuals = cohorts.leaders, partial(
                    CohortResiduals, cohorts
                )
            else:
                make_residuals = partial(
                    BlockResiduals, block, block.cells(self.chains[0].fit.recipe.n_bins)
                )
            for chains, residuals in assignments:
                values = np.array(
                    [
                        checkpoint.pop((block.number, n), block.label - self.means[n])
                        for n in chains
                    ]
                )
                residuals.append(make_residuals(list(chains.values()), values))
        return [_Share(chains, residuals) for chains, residuals in assignments]


def grow_stage(gang: Communicator, shares: Sequence["_Share"], stage: int) -> None:
    """Add one tree to every chain."""
    builders = [share.plant(stage) for share in shares]
    while any(builder.is_growing for builder in builders):
        decisions = gang.pool([builder.tally() for builder in builders], builders)
        for builder, decision in zip(builders, decisions, strict=True):
            builder.split(decision)
    for share, builder in zip(shares, builders, strict=True):
        share.subtract(builder)


class _Share:
    """Task-local state for one shard of chains: their residuals, and the current job's trees and ``errors``."""

    def __init__(
        self, chains: dict[int, TreeChain], residuals: Sequence[BlockResiduals]
    ):
        self._numbers = list(chains)
        self._residuals = residuals
        self._recipe = chains[self._numbers[0]].fit.recipe
        self._stages: list[TreeEnsemble] = []
        self.errors: list[np.ndarray] = []

    def plant(self, stage: int) -> LevelwiseTreeBuilder:
        """Create the tree builder for a boosting stage."""
        return LevelwiseTreeBuilder(self._recipe, stage, self._residuals)

    def subtract(self, builder: LevelwiseTreeBuilder) -> None:
        """Record a stage's trees and subtract their predictions from the residuals."""
        self._stages.append(builder.trees())
        node_values = np.nan_to_num(self._stages[-1].value)
        for residuals in self._residuals:
            residuals.subtract(node_values)

    def score(self) -> None:
        """Record each chain's sum of squared errors on this task's rows of its held-out fold."""
        self.errors.append(
            sum(residuals.held_out_errors() for residuals in self._residuals)
        )

    def residual_records(self) -> Iterator[list[dict]]:
        """Yield each block's residual checkpoint records, from which the next job resumes."""
        for residuals in self._residuals:
            by_chain = zip(self._numbers, residuals.values, strict=True)
            yield [
                {
                    "chain": chain_id,
                    "block": residuals.block.number,
                    "residuals": values.tobytes(),
                }
                for chain_id, values in by_chain
            ]

    def tree_records(self, total_errors: np.ndarray) -> list[dict]:
        """Return one record per chain with its trees and errors from this job."""
        trees = TreeEnsemble.joined(self._stages)
        n_chains = len(self._numbers)
        return [
            {
                "chain": chain_id,
                "trees": trees.only(
                    np.arange(offset, trees.roots.size, n_chains)
                ).as_record(),
                "errors": total_errors[offset::n_chains].tolist(),
            }
            for offset, chain_id in enumerate(self._numbers)
        ]
