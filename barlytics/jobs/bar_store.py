"""A persistent table of current bars, updated by upserts from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.cleaning import clean_bars
from barlytics.operators.feed import RECENCY_ORDER, current_bars, get_unkeyed_deliveries
from barlytics.operators.joins import disable_broadcast
from barlytics.schema import BAR_KEY, BAR_SCHEMA, SYMBOL, TABLE_SCHEMAS, TRADE_DATE
from barlytics.sources.folders import is_published
from barlytics.sources.keyed_table import KeyedTable
from barlytics.sources.layouts import (
    YEAR_PARTITIONING,
    YEAR_AND_SYMBOL_PARTITIONING,
    SLOT,
    SYMBOL_SLOTS,
    in_slots_of,
    on_days_of,
)

_DATE_LAYOUT = {"partitions": YEAR_PARTITIONING}
_SYMBOL_LAYOUT = {
    "partitions": YEAR_AND_SYMBOL_PARTITIONING,
    "derived": SYMBOL_SLOTS,
    "sort_by": [SLOT],
    "rows_per_page": 128,
}


class BarStore:
    """Store one bar per symbol and date, along with its source delivery.

    ``outcome`` is ``kept`` for an unchanged bar from the initial load, ``updated`` for one replaced by a delivery, and
    ``inserted`` for one that appears only in the feed. Data is clustered by date, or by symbol within each year if
    ``by_symbol`` is set.
    """

    def __init__(self, spark: SparkSession, folder: str, by_symbol: bool = False):
        ddl = f"{BAR_SCHEMA}, fetched_at timestamp, delivery_id bigint, outcome string"
        layout, self._pages_of = (
            (_SYMBOL_LAYOUT, in_slots_of) if by_symbol else (_DATE_LAYOUT, on_days_of)
        )
        self.bars = KeyedTable(
            spark, f"{folder}/bars", ddl, (TRADE_DATE, SYMBOL), **layout
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["bar_feed"], ["delivery_id"]
        )

    def load_history(self, source: DataFrame) -> None:
        """Overwrite the stored bars with a full load from a raw table of daily bars."""
        null_delivery_cols = {
            "fetched_at": F.lit(None).cast("timestamp"),
            "delivery_id": F.lit(None).cast("bigint"),
        }
        self.bars.replace(
            clean_bars(source).withColumns(
                {**null_delivery_cols, "outcome": F.lit("kept")}
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert each bar's latest delivery unless a newer one is stored, and quarantine deliveries without a key.

        The merge is idempotent and independent of batch order, so an interrupted run can be retried safely.
        """
        self.bars.upsert(get_bars_to_upsert(feed, self.bars_for(feed)))
        self.quarantine.upsert(get_unkeyed_deliveries(feed))

    def bars_for(self, df: DataFrame) -> DataFrame:
        """Return the stored bars that match ``df`` on symbol and date. The scan skips pages with no matches."""
        if not is_published(df.sparkSession, self.bars.folder):
            return self.bars.read()
        keys = df.select(*BAR_KEY).dropna()
        page_filter = self._pages_of(keys)
        distinct_keys = disable_broadcast(keys.distinct())
        return self.bars.read(
            lambda bars: bars.filter(page_filter).join(
                distinct_keys, list(BAR_KEY), "left_semi"
            )
        )


def get_bars_to_upsert(feed: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return each bar's latest delivery with its ``outcome``, unless the same or a newer delivery is already stored."""
    stored_versions = stored_bars.select(
        *BAR_KEY,
        F.struct(*RECENCY_ORDER).alias("stored"),
        (F.col("outcome") != "inserted").alias("in_history"),
    )
    is_newer = F.col("stored.delivery_id").isNull() | (
        F.struct(*RECENCY_ORDER) > F.col("stored")
    )
    outcome = F.when(F.col("in_history"), "updated").otherwise("inserted")
    joined_df = current_bars(feed).join(
        disable_broadcast(stored_versions), list(BAR_KEY), "left"
    )
    return joined_df.filter(is_newer).withColumn("outcome", outcome)
