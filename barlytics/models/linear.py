"""Ordinary least squares with an intercept, pooled or per group.

Each partition reduces its rows of ``[1, features, label]`` to a small triangular QR factor, and the factors are
merged per group (Demmel et al. 2012, "TSQR"). Unlike the normal equations, this is numerically stable on nearly
collinear price columns. Factors of disjoint rows are mergeable, so one scan covers all folds or backtest periods.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.models.base import FitError
from barlytics.operators.joins import lookup_join
from barlytics.schema import FOLD, LABEL, PREDICTED
from barlytics.session import get_shuffle_partitions
from barlytics.sources.folders import HadoopPath
from barlytics.sources.scratch import materialize

# Variation below this fraction of a column's norm is treated as rounding error.
_NOISE_TOLERANCE = 1e-10

# A task flushes its factors once it has buffered this many groups.
_MAX_BUFFERED_GROUPS = 20_000


@dataclass(frozen=True)
class LeastSquaresParams:
    """Empty parameter set: the linear model family has no hyperparameters."""


class Factor(NamedTuple):
    """Sufficient statistics for least squares. ``any_label`` allows an exact fit when the label is constant."""

    n_rows: int
    any_label: float
    matrix: np.ndarray

    @classmethod
    def merged(cls, factors: Iterable["Factor"]) -> "Factor":
        """Merge the factors of disjoint sets of rows into one."""
        counts, labels, matrices = zip(*factors)
        return cls(sum(counts), labels[0], np.linalg.qr(np.vstack(matrices), mode="r"))

    def solve(self) -> tuple[float, list[float]]:
        """Return the intercept and slopes, choosing the minimum-norm slopes if the solution is not unique."""
        slopes = np.zeros(self.matrix.shape[1] - 2)
        non_constant = self._varies()
        if not non_constant[-1]:
            return self.any_label, slopes.tolist()
        active = np.flatnonzero(non_constant[:-1])
        if active.size:
            column_norms = np.linalg.norm(self.matrix[:, active + 1], axis=0)
            slopes[active] = _solve_min_norm(
                self.matrix[1:, active + 1], self.matrix[1:, -1], column_norms
            )
        means = self.matrix[0, 1:] / self.matrix[0, 0]
        return float(means[-1] - means[:-1] @ slopes), slopes.tolist()

    def squared_error(self, intercept: float, slopes: Sequence[float]) -> float:
        """Return a linear model's sum of squared errors on these rows."""
        return float(np.sum((self.matrix @ [intercept, *slopes, -1.0]) ** 2))

    def label_variation(self) -> float:
        """Return the total sum of squares of the labels about their mean."""
        return float(np.sum(self.matrix[1:, -1] ** 2)) if self._varies()[-1] else 0.0

    def _varies(self) -> np.ndarray:
        """Return a mask of the non-constant feature and label columns. The factor is centred below its first row."""
        return np.linalg.norm(
            self.matrix[1:, 1:], axis=0
        ) > _NOISE_TOLERANCE * np.linalg.norm(self.matrix[:, 1:], axis=0)


@dataclass(frozen=True)
class LinearModel:
    """A single linear model fitted on all rows. Prediction is a projection, so it supports streaming DataFrames."""

    features: Sequence[str]
    intercept: float
    slopes: Sequence[float]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "LinearModel":
        """Fit the ``label`` column in one scan."""
        factors = collect_factors(
            train_df.withColumn("_all", F.lit(True)), features, "_all"
        )
        if not factors:
            raise FitError("There are no training rows")
        return cls(list(features), *factors[True].solve(), factors[True].n_rows)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""
        return df.withColumn(
            PREDICTED,
            _prediction_expr(self.features, F.lit(self.intercept), self.slopes),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients to a directory that does not exist yet."""
        HadoopPath(spark, f"{path}/coefficients.json").write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(**HadoopPath(spark, f"{path}/coefficients.json").read_json())


@dataclass(frozen=True)
class GroupLinearModels:
    """One linear model per value of ``by``, stored as a DataFrame of ``n_train``, ``intercept`` and ``slopes``."""

    table: DataFrame
    by: str
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        group_col: str,
        features: Sequence[str],
        min_rows: int = 1,
    ) -> "GroupLinearModels":
        """Fit the ``label`` column of every group that has at least ``min_rows`` rows."""
        n_cols = len(features) + 2

        @F.pandas_udf("intercept double, slopes array<double>")
        def solve_factors(
            counts: pd.Series, labels: pd.Series, matrices: pd.Series
        ) -> pd.DataFrame:
            factors = map(
                Factor,
                counts,
                labels,
                (matrix.reshape(-1, n_cols) for matrix in matrices),
            )
            return pd.DataFrame(
                [factor.solve() for factor in factors], columns=["intercept", "slopes"]
            )

        factors_df = _aggregate_factors(train_df, features, group_col).where(
            F.col("n_rows") >= min_rows
        )
        fitted_df = factors_df.withColumn(
            "fit", solve_factors("n_rows", "any_label", "matrix")
        )
        return cls(
            fitted_df.select(group_col, F.col("n_rows").alias("n_train"), "fit.*"),
            group_col,
            features,
        )

    def stored(self) -> "GroupLinearModels":
        """Return a copy with the model table materialized, so that reuse does not recompute the fit."""
        return replace(self, table=materialize(self.table, "linear-models"))

    def only_for(self, groups_df: DataFrame) -> "GroupLinearModels":
        """Return only the models whose group key occurs in ``groups_df``."""
        return replace(self, table=self.table.join(groups_df, self.by, "left_semi"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` and ``n_train`` columns. Both are null for groups without a model."""
        return (
            lookup_join(df, self.table, [self.by])
            .withColumn(PREDICTED, self.prediction())
            .drop("intercept", "slopes")
        )

    def prediction(self) -> Column:
        """Return the prediction expression for rows already joined with the model table."""
        slopes = [F.col("slopes")[i] for i in range(len(self.features))]
        return _prediction_expr(self.features, F.col("intercept"), slopes)


class FoldScore(NamedTuple):
    """Validation metrics for one held-out fold. ``r2`` is ``None`` if that fold's labels are all equal."""

    fold: int
    n_fit: int
    n_scored: int
    rmse: float | None
    r2: float | None


def cross_validate(train_df: DataFrame, features: Sequence[str]) -> list[FoldScore]:
    """Fit and score every fold in the ``fold`` column using a single scan."""
    factors = collect_factors(train_df, features, FOLD)
    scores = []
    for fold, held_out in sorted(factors.items()):
        other_factors = [
            factor for other_fold, factor in factors.items() if other_fold != fold
        ]
        if not other_factors:
            scores.append(FoldScore(fold, 0, held_out.n_rows, None, None))
            continue
        train_factor = Factor.merged(other_factors)
        ss_res = held_out.squared_error(*train_factor.solve())
        ss_tot = held_out.label_variation()
        r2 = 1 - ss_res / ss_tot if ss_tot else None
        scores.append(
            FoldScore(
                fold,
                train_factor.n_rows,
                held_out.n_rows,
                math.sqrt(ss_res / held_out.n_rows),
                r2,
            )
        )
    return scores


def collect_factors(
    df: DataFrame, features: Sequence[str], group_col: str
) -> dict[Any, Factor]:
    """Collect each group's factor to the driver. Intended for low-cardinality keys such as folds or quarters."""
    return {
        key: Factor(n_rows, any_label, np.reshape(matrix, (-1, len(features) + 2)))
        for key, n_rows, any_label, matrix in _aggregate_factors(
            df, features, group_col, few_groups=True
        ).collect()
    }


def _aggregate_factors(
    df: DataFrame, features: Sequence[str], group_col: str, few_groups: bool = False
) -> DataFrame:
    """Compute one factor per group. A row is itself a factor, so the same reducer runs before and after the shuffle.

    With a low-cardinality key, one task would receive a factor from every input partition. ``few_groups`` adds an
    intermediate parallel merge, so that task receives only one factor per shuffle partition.
    """
    n_cols = len(features) + 2

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[Any, Factor] = {}
        for batch in batches:
            for key, factor in _split_by_key(batch, n_cols):
                factors[key] = Factor.merged(
                    [factors[key], factor] if key in factors else [factor]
                )
            if len(factors) >= _MAX_BUFFERED_GROUPS:
                yield _to_batch(factors, batch.schema)
                factors = {}
        if factors:
            yield _to_batch(factors, batch.schema)

    row_factors_df = df.select(
        group_col,
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col(LABEL).alias("any_label"),
        F.array(
            F.lit(1.0), *(F.col(name).cast("double") for name in (*features, LABEL))
        ).alias("matrix"),
    )
    partial_df = row_factors_df.mapInArrow(reduce_partition, row_factors_df.schema)
    if few_groups:
        repartitioned_df = partial_df.repartition(
            get_shuffle_partitions(df.sparkSession), F.spark_partition_id()
        )
        partial_df = repartitioned_df.mapInArrow(
            reduce_partition, row_factors_df.schema
        )
    return partial_df.repartition(group_col).mapInArrow(
        reduce_partition, row_factors_df.schema
    )


def _split_by_key(batch: pa.RecordBatch, n_cols: int) -> Iterator[tuple[Any, Factor]]:
    keys = batch.column(0).dictionary_encode(null_encoding="encode")
    codes = keys.indices.to_numpy()
    sorted_batch = batch.take(np.argsort(codes, kind="stable"))
    sizes = np.bincount(codes)
    for key, start, size in zip(
        keys.dictionary.to_pylist(), np.cumsum(sizes) - sizes, sizes
    ):
        _, counts, labels, matrices = sorted_batch.slice(start, size).columns
        yield key, Factor(
            counts.sum().as_py(),
            labels[0].as_py(),
            matrices.flatten().to_numpy().reshape(-1, n_cols),
        )


def _to_batch(factors: dict[Any, Factor], schema: pa.Schema) -> pa.RecordBatch:
    counts, labels, matrices = zip(*factors.values())
    return pa.record_batch(
        [list(factors), counts, labels, [matrix.ravel() for matrix in matrices]],
        schema=schema,
    )


def _solve_min_norm(
    design_matrix: np.ndarray, target: np.ndarray, column_norms: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm least-squares solution.

    Rank is determined on normalized columns, so that large-scale volumes do not dominate prices, whereas the
    solution's norm is minimized in the original units.
    """
    u, singular_values, vt = np.linalg.svd(design_matrix / column_norms)
    rank = int(np.sum(singular_values > _NOISE_TOLERANCE))
    solution = (
        vt[:rank].T @ (u[:, :rank].T @ target / singular_values[:rank]) / column_norms
    )
    null_space = vt[rank:].T
    if not null_space.size:
        return solution
    is_collinear = np.linalg.norm(null_space, axis=1) > math.sqrt(_NOISE_TOLERANCE)
    basis = np.linalg.qr(null_space * (is_collinear / column_norms)[:, None]).Q
    return solution - basis @ (basis.T @ solution)


def _prediction_expr(
    features: Sequence[str], intercept: Column, slopes: Sequence[Column | float]
) -> Column:
    return sum(
        (F.col(name) * slope for name, slope in zip(features, slopes, strict=True)),
        intercept,
    )
