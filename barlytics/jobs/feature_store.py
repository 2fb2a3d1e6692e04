"""Feature tables derived from each symbol's bar history and refreshed incrementally from the feed.

Alongside the bars and features, the store keeps a tail for each symbol: its most recent bars, and a calendar string
with one character per day since its first date. The calendar identifies the bars adjacent to a delivered bar. For
on-time deliveries, these are all in the tail. Only late corrections read stored bars, and they scan only the pages for
their own symbol and year.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.jobs.bar_store import BarStore, get_bars_to_upsert
from barlytics.operators.features import HISTORY_ROWS, model_table
from barlytics.operators.feed import has_bar_key, get_unkeyed_deliveries
from barlytics.operators.joins import disable_broadcast
from barlytics.schema import BAR_KEY, SYMBOL, TRADE_DATE
from barlytics.sources.folders import HadoopPath, find_latest_version, publish_table
from barlytics.sources.keyed_table import KeyedTable
from barlytics.sources.layouts import (
    SYMBOL_PARTITIONING,
    YEAR_AND_SYMBOL_PARTITIONING,
    build_bucket_filter,
)
from barlytics.sources.scratch import ScratchScope, materialize

# The lookback needed for a new bar's features, plus two bars so that the latest bars can also be revised.
TAIL_BARS = HISTORY_ROWS + 2

_BAR, _NO_BAR = "x", "."
_SETTLED_MARKER = "_SETTLED"


class FeatureStore:
    """A bar store and its feature table, computed by ``derive`` with a lookback of at most ``HISTORY_ROWS`` bars."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        derive: Callable[[DataFrame], DataFrame] = model_table,
    ):
        self.bar_store = BarStore(spark, folder, by_symbol=True)
        self._spark = spark
        self._derive = derive
        self._journal = f"{folder}/journal"
        ddl = derive(self.bar_store.bars.read()).schema.toNullable().toDDL()
        self.features = KeyedTable(
            spark, f"{folder}/features", ddl, BAR_KEY, YEAR_AND_SYMBOL_PARTITIONING
        )
        tail_ddl = f"{SYMBOL} string, first_date date, calendar string, bars array<struct<{self.bar_store.bars.ddl}>>"
        self.tails = KeyedTable(
            spark,
            f"{folder}/tails",
            tail_ddl,
            [SYMBOL],
            SYMBOL_PARTITIONING,
            max_change_sets=4,
        )

    def build(self, source: DataFrame) -> None:
        """Run a full load from a raw table of daily bars and compute all features."""
        self.bar_store.load_history(source)
        bars = self.bar_store.bars.read()
        self.tails.replace(
            _build_symbol_tails(
                _collect_symbol_histories(bars).withColumn(
                    "days", F.col("bars")[TRADE_DATE]
                )
            )
        )
        self.features.replace(self._derive(bars))
        self._settle()

    def refresh(self, feed: DataFrame) -> None:
        """Merge the deliveries, and insert, update or delete features to match a full rebuild.

        The refresh is idempotent. Deliveries are recorded in a write-ahead journal, so an interrupted refresh is
        completed by the next run, regardless of that run's input.
        """
        if pending_entry := self._unsettled():
            self._merge(self._spark.read.parquet(pending_entry))
            self._settle()
        publish_table(feed, self._journal)
        self._merge(feed)
        self._settle()

    def _unsettled(self) -> str | None:
        """Return the path of the latest journal entry, unless it has been committed to all tables."""
        entry = find_latest_version(self._spark, self._journal)
        return (
            entry
            if entry
            and not HadoopPath(self._spark, f"{entry}/{_SETTLED_MARKER}").exists()
            else None
        )

    def _settle(self) -> None:
        if entry := self._unsettled():
            HadoopPath(self._spark, f"{entry}/{_SETTLED_MARKER}").write_json({})

    def _merge(self, feed: DataFrame) -> None:
        """Apply the feed to all tables. Previous features are recomputed from the old bars, not read from storage."""
        with ScratchScope() as scratch:
            symbols = materialize(self._touched_symbols(feed), "touched-symbols")
            lookup_keys = symbols.select(
                SYMBOL, F.explode("beyond_tail").alias(TRADE_DATE)
            )
            old_bars = materialize(
                symbols.select(F.inline("bars")).union(
                    self.bar_store.bars_for(lookup_keys)
                ),
                "old-bars",
            )
            changes = materialize(
                get_bars_to_upsert(feed, old_bars).select(*old_bars.columns),
                "changed-bars",
            )
            new_bars = old_bars.join(
                disable_broadcast(changes), list(BAR_KEY), "left_anti"
            ).union(changes)
            affected_keys = disable_broadcast(
                symbols.select(SYMBOL, F.explode("affected").alias(TRADE_DATE))
            )
            old_features, new_features = (
                self._derive(bars).join(affected_keys, list(BAR_KEY), "left_semi")
                for bars in (old_bars, new_bars)
            )

            # Write each table before its upstream tables, so that a retry computes the same changes.
            self.features.change(old_features, new_features)
            self.bar_store.bars.upsert(changes)
            self.bar_store.quarantine.upsert(get_unkeyed_deliveries(feed))
            self.tails.upsert(
                _build_symbol_tails(
                    _collect_symbol_histories(new_bars).join(
                        disable_broadcast(symbols.select(SYMBOL, "days")), SYMBOL
                    )
                )
            )
            scratch.clear()

    def _touched_symbols(self, feed: DataFrame) -> DataFrame:
        """Return each symbol in the feed with its most recent ``bars`` and all its trading ``days`` after the merge.

        ``affected`` lists the dates whose features may change. ``beyond_tail`` lists the dates of the stored bars
        outside the tail that are needed to recompute them.
        """
        delivered_dates = (
            feed.filter(has_bar_key())
            .groupBy(SYMBOL)
            .agg(F.collect_set(TRADE_DATE).alias("delivered"))
        )
        bucket_filter = build_bucket_filter(delivered_dates)
        tails = self.tails.read(
            lambda df: df.filter(bucket_filter).join(
                delivered_dates, SYMBOL, "left_semi"
            )
        )
        calendar_dates = F.transform(
            F.split("calendar", ""),
            lambda flag, i: F.when(flag == _BAR, F.col("first_date") + i),
        )

        def get_dates_around_deliveries(lookback: int) -> Column:
            def slice_window(position: Column) -> Column:
                start = F.greatest(position - lookback, F.lit(1))
                return F.slice("days", start, position + HISTORY_ROWS - start + 1)

            return F.array_distinct(F.flatten(F.transform("places", slice_window)))

        required_dates = F.array_intersect(
            get_dates_around_deliveries(HISTORY_ROWS), "stored"
        )
        return (
            delivered_dates.join(disable_broadcast(tails), SYMBOL, "left")
            .withColumn(
                "stored", F.coalesce(F.array_compact(calendar_dates), F.array())
            )
            .withColumn("days", F.sort_array(F.array_union("stored", "delivered")))
            .withColumn(
                "places",
                F.transform(
                    "delivered", lambda day: F.array_position("days", day).cast("int")
                ),
            )
            .withColumn(
                "beyond_tail", F.array_except(required_dates, F.col("bars")[TRADE_DATE])
            )
            .select(
                SYMBOL,
                "bars",
                "days",
                "beyond_tail",
                get_dates_around_deliveries(0).alias("affected"),
            )
        )


def _collect_symbol_histories(bars: DataFrame) -> DataFrame:
    """Collect each symbol's ``bars`` into a date-ordered array, whose size is bounded at one bar per day."""
    dated_bar = F.struct(TRADE_DATE, F.struct(*bars.columns).alias("bar"))
    return bars.groupBy(SYMBOL).agg(
        F.sort_array(F.collect_list(dated_bar))["bar"].alias("bars")
    )


def _build_symbol_tails(symbols: DataFrame) -> DataFrame:
    """Build each symbol's tail from its most recent ``bars`` and its full list of trading ``days``."""
    days = F.col("days")

    def encode_calendar_segment(day: Column, index: Column) -> Column:
        return F.lpad(
            F.lit(_BAR),
            F.coalesce(F.datediff(day, F.get(days, index - 1)), F.lit(1)),
            _NO_BAR,
        )

    return symbols.select(
        SYMBOL,
        days[0].alias("first_date"),
        F.array_join(F.transform(days, encode_calendar_segment), "").alias("calendar"),
        F.slice("bars", -F.least(F.size("bars"), F.lit(TAIL_BARS)), TAIL_BARS).alias(
            "bars"
        ),
    )
