"""Distributed training of tree models on the actual rows of a table of any size. The rows stay on the executors."""

import math
from collections.abc import Sequence
from functools import reduce
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import metrics
from barlytics.models.base import FitError
from barlytics.models.trees.binning import Grid
from barlytics.models.trees.blocks import Blocks
from barlytics.models.trees.boosting import (
    Slabs,
    fit_boosted_chains,
    max_chains_per_batch,
)
from barlytics.models.trees.crowns import grow_deep_trees
from barlytics.models.trees.deep import DeepTrees
from barlytics.models.trees.ensemble import TreeEnsemble
from barlytics.models.trees.exact import ExactTree
from barlytics.models.trees.growth import finalize_model
from barlytics.models.trees.recipe import (
    NO_FOLD,
    TreeChain,
    FitSpec,
    TreeParams,
    group_by_largest,
    batch_chains,
)
from barlytics.operators.numbering import assign_global_row_numbers
from barlytics.schema import FOLD, LABEL, PREDICTED
from barlytics.session import map_concurrently, create_local_dataframe
from barlytics.sources.scratch import ScratchScope


class PooledTreeTrainer:
    """Fits and cross-validates tree models on one training table, which is prepared once for all parameter sets.

    The table needs non-null feature and ``label`` columns, plus ``fold`` for cross-validation. No key is required,
    and models do not depend on row order or partitioning. Instances are thread-safe.
    """

    def __init__(
        self, train: DataFrame, features: Sequence[str], block_rows: int | None = None
    ):
        fold_col = (
            (F.col(FOLD) if FOLD in train.columns else F.lit(0)).cast("int").alias(FOLD)
        )
        value_cols = [F.col(name).cast("double") for name in (*features, LABEL)]
        numbered_df, self._n_rows = assign_global_row_numbers(
            train.select(*value_cols, fold_col), [F.col(LABEL)]
        )
        if not (self._n_rows and features):
            raise FitError(
                "There are no training rows, or no features that have values"
            )
        self._spark = train.sparkSession
        self._rows = numbered_df.select("row.*", "number")
        self._features = list(features)
        self._block_rows = block_rows
        aggregations = {
            "n_rows": F.count,
            "low": F.min,
            "high": F.max,
            "variance": metrics.variance,
        }
        fold_stats_df = self._rows.groupBy(FOLD).agg(
            *(agg_fn(F.col(LABEL)).alias(name) for name, agg_fn in aggregations.items())
        )
        self._folds = {row[FOLD]: row for row in sorted(fold_stats_df.collect())}
        self._label_range = min(row.low for row in self._folds.values()), max(
            row.high for row in self._folds.values()
        )
        self._means = self._means_outside_folds()
        self._binned: dict[int, Blocks] = {}
        self._dealt: dict[int, Slabs] = {}
        self._boosted: dict[TreeParams, TreeEnsemble] = {}
        self._lock = Lock()

    def fit(self, params: TreeParams) -> TreeEnsemble | DeepTrees:
        """Fit on all rows. Raises ``FitError`` if the labels are invalid for the split criterion."""
        if not params.admits(*self._label_range):
            raise FitError(
                f"The {params.criterion} criterion does not admit these labels"
            )
        return (
            self.fit_boosted([params])[0]
            if params.is_boosted
            else self._grow_deep(params, [NO_FOLD])[0]
        )

    def fit_boosted(self, param_sets: Sequence[TreeParams]) -> list[TreeEnsemble]:
        """Fit several boosted models on all rows in shared passes."""
        self._boost(
            [params for params in param_sets if params not in self._boosted], []
        )
        return [
            self._boosted[params].only(np.arange(params.n_trees))
            for params in param_sets
        ]

    def cross_validate(
        self, param_sets: Sequence[TreeParams], folds: Sequence[int]
    ) -> dict[FitSpec, float | None]:
        """Return each parameter set's R-squared on each held-out fold, omitting those that cannot be fitted or scored."""
        valid_params = [
            params for params in param_sets if params.admits(*self._label_range)
        ]
        valid_folds = [
            fold for fold in folds if fold in self._folds and len(self._folds) > 1
        ]
        if not valid_folds:
            return {}
        deep_groups = group_by_largest(
            params for params in valid_params if not params.is_boosted
        )
        scores = map_concurrently(
            self._spark,
            lambda largest: self._score_deep(
                largest, deep_groups[largest], valid_folds
            ),
            deep_groups,
        )
        return reduce(
            dict.__or__,
            scores,
            self._boost(
                [params for params in valid_params if params.is_boosted], valid_folds
            ),
        )

    def _boost(
        self, param_sets: Sequence[TreeParams], folds: Sequence[int]
    ) -> dict[FitSpec, float | None]:
        """Score boosted models on the folds. The same passes also fit and cache each model on all rows."""
        groups, errors_by_fit = group_by_largest(param_sets), {}
        tree_counts = {params.n_trees for params in param_sets if folds}
        fits = [
            FitSpec(largest, fold) for largest in groups for fold in (NO_FOLD, *folds)
        ]
        batch_size = min(
            (max_chains_per_batch(self._slabs(largest), largest) for largest in groups),
            default=1,
        )
        for chains in batch_chains(fits, batch_size):
            blocks = self._blocks(chains[0].fit.recipe)
            slabs = self._slabs(chains[0].fit.recipe)
            means = np.array([self._means[chain.fit.held_out] for chain in chains])
            trees, errors = fit_boosted_chains(slabs, chains, means, tree_counts)
            for index, ((largest, fold), _) in enumerate(chains):
                if fold == NO_FOLD:
                    model = finalize_model(
                        blocks.grid.unbinned(trees[index]),
                        largest,
                        means[index],
                        self._label_range,
                    )
                    self._boosted |= dict.fromkeys(groups[largest], model)
                else:
                    errors_by_fit |= {
                        FitSpec(params, fold): errors[params.n_trees][index]
                        for params in groups[largest]
                    }
        aggregates = [
            (self._folds[f].n_rows, self._folds[f].variance, error)
            for (_, f), error in errors_by_fit.items()
        ]
        r2 = metrics.r2_score_from_aggregates(
            F.col("n_rows"), F.col("error") / F.col("n_rows"), F.col("variance")
        )
        scores = (
            create_local_dataframe(
                self._spark, aggregates, "n_rows long, variance double, error double"
            )
            .select(r2)
            .collect()
        )
        return {fit: score for fit, (score,) in zip(errors_by_fit, scores, strict=True)}

    def _grow_deep(self, params: TreeParams, folds: Sequence[int]) -> list[DeepTrees]:
        """Fit one model per held-out fold. With binned features, all models share the same passes."""
        if params.n_bins is None:
            train_dfs = (self._rows.filter(F.col(FOLD) != fold) for fold in folds)
            return [
                ExactTree.grow(df, self._features, params.depth_limit).model()
                for df in train_dfs
            ]
        chains = [
            TreeChain(FitSpec(params, fold), tree)
            for fold in folds
            for tree in range(params.n_trees)
        ]
        means = [self._means[chain.fit.held_out] for chain in chains]
        trees = grow_deep_trees(self._blocks(params), chains, means, self._label_range)
        return [
            trees.only(range(start, start + params.n_trees))
            for start in range(0, len(chains), params.n_trees)
        ]

    def _score_deep(
        self,
        largest: TreeParams,
        param_sets: Sequence[TreeParams],
        folds: Sequence[int],
    ) -> dict[FitSpec, float | None]:
        tree_counts = [params.n_trees for params in param_sets]
        keep_cols = [FOLD, LABEL]
        with ScratchScope() as scratch:
            models = self._grow_deep(largest, folds)
            prediction_dfs = [
                model.with_staged_predictions(
                    self._rows.filter(F.col(FOLD) == fold).drop("number"),
                    tree_counts,
                    keep_cols,
                )
                for fold, model in zip(folds, models, strict=True)
            ]
            exploded_predictions = F.posexplode("predictions").alias("n", PREDICTED)
            eval_df = reduce(DataFrame.union, prediction_dfs).select(
                FOLD, LABEL, exploded_predictions
            )
            scores = (
                eval_df.groupBy("n", FOLD)
                .agg(metrics.r2_score(F.col(LABEL), F.col(PREDICTED)))
                .collect()
            )
            for model in models:
                scratch.discard(model.bundles)
        return {
            FitSpec(param_sets[index], fold): score for index, fold, score in scores
        }

    def _means_outside_folds(self) -> dict[int, float]:
        """Compute the mean label excluding each fold. Labels are summed in fixed point so row order has no effect."""
        scale = math.ldexp(1.0, math.frexp(max(map(abs, self._label_range)))[1] - 62)
        quantized_label = (
            F.rint(F.col(LABEL) / scale).cast("long").cast("decimal(38, 0)")
        )
        sums = dict(self._rows.groupBy(FOLD).agg(F.sum(quantized_label)).collect())
        means = {}
        for held_out in (NO_FOLD, *sums):
            if train_folds := sums.keys() - {held_out}:
                mean = sum(int(sums[fold]) for fold in train_folds) / sum(
                    self._folds[fold].n_rows for fold in train_folds
                )
                means[held_out] = float(np.clip(mean * scale, *self._label_range))
        return means

    def _blocks(self, params: TreeParams) -> Blocks:
        with self._lock:
            if params.n_bins not in self._binned:
                grid = Grid.propose(self._rows, self._features, params.n_bins)
                self._binned[params.n_bins] = Blocks.store(
                    self._rows, self._n_rows, grid, self._block_rows
                )
            return self._binned[params.n_bins]

    def _slabs(self, params: TreeParams) -> Slabs:
        """Return the partitioned boosting input. Grouped rows support subsampling, but bootstrapping needs single rows."""
        blocks = self._blocks(params)
        if params.bootstrap:
            return Slabs.of_single_rows(blocks)
        with self._lock:
            if params.n_bins not in self._dealt:
                self._dealt[params.n_bins] = Slabs.lightest(blocks)
            return self._dealt[params.n_bins]
