"""Streaming jobs that incrementally update tables from the live bar feed.

State is kept in a stored table of current bars. Each micro-batch is merged into it and the affected output rows are
recomputed from the store, so a correction can lower a maximum or revise later rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.functions.calendar import month_end
from barlytics.jobs.bar_store import BarStore
from barlytics.jobs.feature_store import FeatureStore
from barlytics.operators.features import HISTORY_FEATURES, with_close_history
from barlytics.schema import BAR_KEY, BAR_VALUES, SYMBOL, TARGET, TRADE_DATE
from barlytics.sources.keyed_table import KeyedTable
from barlytics.streaming.sinks import start_foreach_batch


class LatestBarsStream:
    """Maintains the latest delivery of each bar. Deliveries missing a symbol or date go to ``store.quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self.store = BarStore(spark, output_dir)

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the feed."""
        return start_foreach_batch(
            feed, self.store.merge, self._folder, "bars", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the current bars."""
        return self.store.bars.read().select(*BAR_KEY, *BAR_VALUES, "delivery_id")


class MonthlyHighsStream:
    """Maintains the bar count and maximum open per symbol and month."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._store = BarStore(spark, output_dir)
        ddl = "symbol string, month_end date, n_days bigint, max_open double"
        self._months = KeyedTable(
            spark, f"{output_dir}/months", ddl, (SYMBOL, "month_end")
        )

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the feed."""
        return start_foreach_batch(
            feed, self._update, self._folder, "months", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the current monthly aggregates."""
        return self._months.read()

    def _update(self, batch_df: DataFrame) -> None:
        self._store.merge(batch_df)
        month = month_end(F.col(TRADE_DATE)).alias("month_end")
        days_of_month = F.sequence(F.trunc("month_end", "month"), F.col("month_end"))
        affected_keys = (
            batch_df.select(SYMBOL, month)
            .distinct()
            .withColumn(TRADE_DATE, F.explode(days_of_month))
        )
        bars_by_month = self._store.bars_for(affected_keys).groupBy(SYMBOL, month)
        self._months.upsert(
            bars_by_month.agg(
                F.count("*").alias("n_days"), F.max("open_price").alias("max_open")
            )
        )


class CloseHistoryStream:
    """Maintains lagged closes and 5-bar rolling statistics for each current bar."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._store = FeatureStore(
            spark,
            output_dir,
            lambda bars: with_close_history(bars).select(
                *BAR_KEY, TARGET, *HISTORY_FEATURES
            ),
        )

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query on the feed."""
        return start_foreach_batch(
            feed, self._store.refresh, self._folder, "features", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the current features."""
        return self._store.features.read()
