"""Window functions over ordered series of any length.

A window partitioned by key sorts each series in a single task. To avoid skew, oversized series are range-partitioned
into blocks. Each block then receives only what it needs from the preceding blocks: their trailing rows or their totals.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.session import get_shuffle_partitions, create_local_dataframe
from barlytics.sources.scratch import materialize

# Below this row count, the overhead of splitting a series outweighs the benefit.
MIN_BLOCK_ROWS = 50_000

_BLOCK = "_block"


@dataclass(frozen=True)
class Series:
    """A collection of ordered series, one per non-null ``key``. ``order`` must be unique within each series.

    ``whole`` holds the series small enough to sort in a single task. ``blocked`` holds the oversized series, if any,
    with a block ID that increases in sort order. ``max_length`` is an upper bound on the row count of any series.
    """

    key: str
    order: Sequence[str]
    whole: DataFrame
    blocked: DataFrame | None
    max_length: int

    @classmethod
    def measured(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        min_block_rows: int = MIN_BLOCK_ROWS,
    ) -> "Series":
        """Count the rows per key and split any series larger than half an average shuffle partition into blocks.

        Pass ``sized_by`` to count a cheaper table with at least as many rows per key, such as the raw input.
        """
        spark = df.sparkSession
        keys = (df if sized_by is None else sized_by).select(key).dropna()
        max_blocks = 2 * get_shuffle_partitions(spark)
        key_counts = keys.groupBy(key).count().filter(F.col("count") > min_block_rows)
        top_counts = dict(key_counts.orderBy(F.desc("count")).take(max_blocks))
        block_rows = (
            max(min_block_rows, math.ceil(keys.count() / max_blocks))
            if top_counts
            else min_block_rows
        )
        hot_key_counts = {
            key_value: count
            for key_value, count in top_counts.items()
            if count > block_rows
        }
        if not hot_key_counts:
            return cls(key, order, df, None, block_rows)

        hot_keys = F.broadcast(
            create_local_dataframe(spark, zip(hot_key_counts), keys.schema.toDDL())
        )
        blocked = (
            df.join(hot_keys, key, "left_semi")
            .repartitionByRange(
                math.ceil(sum(hot_key_counts.values()) / block_rows), key, *order
            )
            .withColumn(_BLOCK, F.spark_partition_id())
        )
        # Range boundaries are sampled, so materialize the blocks to keep them consistent across downstream steps.
        blocked = materialize(blocked, "series-blocks")
        return cls(
            key,
            order,
            df.join(hot_keys, key, "left_anti"),
            blocked,
            max(hot_key_counts.values()),
        )

    def with_trailing(
        self, build_columns: Callable[[WindowSpec], Mapping[str, Column]], lookback: int
    ) -> DataFrame:
        """Add window columns that depend on the current row and at most ``lookback`` preceding rows."""
        result = self.whole.withColumns(
            build_columns(Window.partitionBy(self.key).orderBy(*self.order))
        )
        if self.blocked is None:
            return result
        lookback_rows = self._rows_before_each_block(lookback).withColumn(
            "_lead_in", F.lit(True)
        )
        padded = self.blocked.withColumn("_lead_in", F.lit(False)).unionByName(
            lookback_rows
        )
        windowed = padded.withColumns(build_columns(self._within_block()))
        return result.unionByName(
            windowed.filter(~F.col("_lead_in")).drop(_BLOCK, "_lead_in")
        )

    def with_running_sums(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each expression's running sum as ``<name>`` and its total over the series as ``<name>_total``.

        The expressions must not evaluate to null.
        """
        series_window = Window.partitionBy(self.key)
        running_window = series_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        result = self.whole.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
            | {
                f"{name}_total": F.sum(expr).over(series_window)
                for name, expr in exprs.items()
            }
        )
        if self.blocked is None:
            return result

        # One row per oversized series and block: at most four times the shuffle partition count, so safe to broadcast.
        block_sums = self.blocked.groupBy(self.key, _BLOCK).agg(
            *(F.sum(e).alias(name) for name, e in exprs.items())
        )
        preceding_blocks = series_window.orderBy(_BLOCK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_offsets = block_sums.select(
            self.key,
            _BLOCK,
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(name)
                for name in exprs
            ),
            *(F.sum(name).over(series_window).alias(f"{name}_total") for name in exprs),
        )
        block_running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, 0
        )
        blocked_result = self.blocked.join(
            F.broadcast(block_offsets), [self.key, _BLOCK]
        ).withColumns(
            {
                name: F.col(name) + F.sum(expr).over(block_running_window)
                for name, expr in exprs.items()
            }
        )
        return result.unionByName(blocked_result.drop(_BLOCK))

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(self.key, _BLOCK).orderBy(*self.order)

    def _rows_before_each_block(self, lookback: int) -> DataFrame:
        """Return copies of the rows that precede each block, tagged with that block's ID.

        A block may contain only one row, so each block's tail is replicated to the next ``lookback`` blocks.
        """
        descending_window = Window.partitionBy(self.key, _BLOCK).orderBy(
            *map(F.desc, self.order)
        )
        value_cols = [
            name for name in self.blocked.columns if name not in (self.key, _BLOCK)
        ]
        tails = (
            self.blocked.withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= lookback)
            .groupBy(self.key, _BLOCK)
            .agg(F.collect_list(F.struct(*value_cols)).alias("_tail"))
        )
        preceding_blocks = (
            Window.partitionBy(self.key).orderBy(_BLOCK).rowsBetween(-lookback, -1)
        )
        preceding_tails = tails.withColumn(
            "_tail", F.flatten(F.collect_list("_tail").over(preceding_blocks))
        )
        return preceding_tails.select(self.key, _BLOCK, F.inline("_tail"))
