"""Operators for the polled feed, which delivers each bar multiple times: intraday, at the close and as corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.windows import symbol_history_window
from barlytics.operators.cleaning import deduplicate_by_key, nan_as_null
from barlytics.operators.series import Series
from barlytics.schema import BAR_KEY, BAR_VALUES, SYMBOL, TARGET, TRADE_DATE

# Sort key that orders a bar's deliveries from oldest to latest.
RECENCY_ORDER = ("fetched_at", "delivery_id")


def has_bar_key() -> Column:
    """Return a predicate that is true when both symbol and date are non-null."""
    return F.col(SYMBOL).isNotNull() & F.col(TRADE_DATE).isNotNull()


def deliveries(feed: DataFrame) -> DataFrame:
    """Return deduplicated deliveries that have a bar key, replacing NaN with null."""
    return nan_as_null(deduplicate_by_key(feed.filter(has_bar_key()), ["delivery_id"]))


def get_unkeyed_deliveries(feed: DataFrame) -> DataFrame:
    """Return deduplicated deliveries that are missing a symbol or date."""
    return nan_as_null(deduplicate_by_key(feed.filter(~has_bar_key()), ["delivery_id"]))


def current_bars(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each bar's latest delivery without filling nulls from earlier ones. The feed may contain duplicates."""
    latest = F.max(F.struct(*RECENCY_ORDER, *BAR_VALUES)).alias("latest")
    grouped = (
        nan_as_null(feed.filter(has_bar_key()))
        .groupBy(*BAR_KEY)
        .agg(latest, *aggregates)
    )
    return grouped.select("*", "latest.*").drop("latest")


def upsert_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest deliveries into deduplicated ``history``, flagging bars found only in the feed as ``is_new``.

    The output is partitioned by symbol, so downstream per-symbol windows need no further shuffle.
    """
    updates = current_bars(feed).select(
        *history.columns, F.lit(True).alias("is_delivered")
    )
    combined = history.withColumn("is_delivered", F.lit(False)).union(updates)
    window = symbol_history_window().orderBy(TRADE_DATE, "is_delivered")
    trade_date = F.col(TRADE_DATE)
    is_replaced, is_update = (
        offset_fn(TRADE_DATE).over(window).eqNullSafe(trade_date)
        for offset_fn in (F.lead, F.lag)
    )
    flagged = combined.withColumns(
        {"is_replaced": is_replaced, "is_new": F.col("is_delivered") & ~is_update}
    )
    return flagged.filter(~F.col("is_replaced")).select(*history.columns, "is_new")


def build_quote_series(feed: DataFrame, fields: Sequence[str] = (TARGET,)) -> Series:
    """Build one series of deliveries per symbol across all dates. Unlike daily bars, its length is unbounded."""
    order_cols = (TRADE_DATE, *RECENCY_ORDER)
    return Series.measured(
        deliveries(feed).select(SYMBOL, *order_cols, *fields),
        SYMBOL,
        order_cols,
        sized_by=feed,
    )
