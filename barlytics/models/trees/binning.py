"""Feature binning and candidate split thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.numbers import magnitude_bucket
from barlytics.models.trees.ensemble import TreeEnsemble

BIN_DTYPE = np.uint16

_BUCKETS_PER_OCTAVE_AND_BIN = 8


@dataclass(frozen=True)
class Grid:
    """Discretizes features into bin indices. A value's bin is the number of its feature's thresholds at or below it."""

    features: Sequence[str]
    thresholds: Sequence[np.ndarray]

    @classmethod
    def between_all_values(cls, features: Sequence[str], matrix: np.ndarray) -> "Grid":
        """Build a grid with a threshold between every pair of adjacent distinct values in each column."""
        return cls(
            features,
            [
                _midpoints(values[:-1], values[1:])
                for values in map(np.unique, matrix.T)
            ],
        )

    @classmethod
    def propose(cls, df: DataFrame, features: Sequence[str], n_bins: int) -> "Grid":
        """Compute at most ``n_bins`` bins for each feature of a non-empty DataFrame.

        Thresholds blend quantile and equal-width binning evenly, to preserve resolution in both dense regions and
        sparse tails. They are offset slightly per column, so that near-equal columns such as open and high provide
        complementary splits. They are derived from exact counts of narrow buckets around the column's mean, and so
        do not depend on the input partitioning.
        """
        columns = [F.col(name).cast("double") for name in features]
        values_df = df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
        # The mean's last digits depend on summation order, so round it to a small fraction of the standard deviation.
        stats = np.reshape(
            df.agg(
                *(fn(col) for col in columns for fn in (F.avg, F.stddev_pop))
            ).first(),
            (-1, 2),
        )
        step = np.ldexp(1.0, np.frexp(1.5 * stats[:, 1])[1] - 16)
        centre = F.lit((np.rint(stats[:, 0] / step) * step).tolist())[F.col("column")]
        bucket = magnitude_bucket(
            F.col("value") - centre, _BUCKETS_PER_OCTAVE_AND_BIN * n_bins
        )
        buckets_df = values_df.groupBy("column", bucket).agg(
            F.count("*").alias("count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )

        window = Window.partitionBy("column").orderBy("high")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        min_value = F.min("low").over(full_window)
        max_value = F.max("high").over(full_window)
        rank_fraction = F.sum("count").over(window) / F.sum("count").over(full_window)
        range_fraction = F.try_divide(F.col("high") - min_value, max_value - min_value)
        blended_bin = F.floor(
            (rank_fraction + range_fraction) / 2 * (n_bins - 1)
            + F.col("column") / len(columns)
        )
        few_buckets = F.count("*").over(full_window) <= n_bins
        binned_df = buckets_df.withColumn(
            "bin",
            F.when(few_buckets, F.row_number().over(window)).otherwise(blended_bin),
        )
        bin_bounds = (
            binned_df.groupBy("column", "bin")
            .agg(F.min("low"), F.max("high"))
            .drop("bin")
            .collect()
        )
        col_idx, low, high = map(np.array, zip(*sorted(bin_bounds)))
        return cls(
            features,
            [
                _midpoints(high[col_idx == c][:-1], low[col_idx == c][1:])
                for c in range(len(columns))
            ],
        )

    def bins(self, matrix: np.ndarray) -> np.ndarray:
        """Map each value in the matrix to its bin index."""
        columns = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(self.thresholds, matrix.T)
        ]
        return np.column_stack(columns).astype(BIN_DTYPE)

    def lowest_values(self, bins: np.ndarray) -> np.ndarray:
        """Map each bin index to its lower edge, which is on the same side of every threshold as the original value."""
        return np.column_stack(
            [
                np.r_[-np.inf, edges].take(column)
                for edges, column in zip(self.thresholds, bins.T)
            ]
        )

    def unbinned(self, trees: TreeEnsemble) -> TreeEnsemble:
        """Convert the trees' split thresholds from bin indices to raw feature values."""
        threshold = trees.threshold.copy()
        splits = np.flatnonzero(np.isfinite(trees.threshold))
        offsets = np.cumsum([0, *map(len, self.thresholds)]).take(
            trees.feature.take(splits)
        )
        threshold[splits] = np.concatenate(self.thresholds).take(
            offsets + threshold.take(splits).astype(int) - 1
        )
        return replace(trees, features=list(self.features), threshold=threshold)


def _midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds strictly above ``lower``, falling back to ``upper`` for adjacent floats."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint > lower, midpoint, upper)
