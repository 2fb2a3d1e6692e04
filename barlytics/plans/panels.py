"""Queries that read bars and reshape them into panels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import calendar
from barlytics.operators import feed, panels
from barlytics.plans import sql_parts as sql
from barlytics.schema import BAR_KEY, BAR_VALUES, TRADE_DATE
from barlytics.sources.tables import (
    STUDY_PERIOD,
    TRAINING_PERIOD,
    DateRange,
    read_bars,
    read_table,
)

LEAD_SYMBOL = "ZQALFA"
PORTFOLIO = (LEAD_SYMBOL, "ZQBETA", "ZQGAMA", "ZQDELT")


def scan_symbol(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEAD_SYMBOL,
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Read one symbol's bars for a period."""
    return read_bars(spark, data_dir, period, [symbol])


SCAN_SYMBOL_SQL = f"""
WITH {sql.BARS}
SELECT * FROM bars WHERE symbol = '{LEAD_SYMBOL}' AND trade_date >= '2020-01-01' AND trade_date < '2024-06-01'
"""


def scan_symbols(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = PORTFOLIO,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Read several symbols' bars for a period, one row per symbol and day."""
    return read_bars(spark, data_dir, period, symbols)


SCAN_SYMBOLS_SQL = f"""
WITH {sql.BARS}
SELECT * FROM bars WHERE symbol IN {PORTFOLIO} AND trade_date >= '2020-01-01' AND trade_date < '2024-01-01'
"""


def wide_panel(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = PORTFOLIO,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Pivot bars to wide format: one row per date, and one column per field and symbol."""
    return panels.pivot_by_symbol(read_bars(spark, data_dir, period), symbols)


_WIDE_COLUMNS = ", ".join(
    f"any_value({field}) FILTER (symbol = '{symbol}') AS {field}_{symbol.lower()}"
    for field in BAR_VALUES
    for symbol in PORTFOLIO
)
WIDE_PANEL_SQL = (
    f"SELECT trade_date, {_WIDE_COLUMNS} FROM ({SCAN_SYMBOLS_SQL}) GROUP BY trade_date"
)


def slice_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all symbols' opening prices from 2020-01-01 to 2023-01-01, inclusive."""
    bars = panels.filter_date_range(
        read_bars(spark, data_dir), date(2020, 1, 1), date(2023, 1, 1)
    )
    return bars.select(*BAR_KEY, "open_price")


SLICE_OPEN_PRICES_SQL = f"""
WITH {sql.BARS}
SELECT symbol, trade_date, open_price FROM bars WHERE trade_date BETWEEN '2020-01-01' AND '2023-01-01'
"""


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars on the first five trading dates, as a preview."""
    return panels.head(read_bars(spark, data_dir))


HEAD_SQL = f"WITH {sql.BARS} SELECT * FROM bars QUALIFY dense_rank() OVER (ORDER BY trade_date) <= 5"


def date_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading date with its sequence number and its period label under each calendar rule."""
    dates = panels.build_date_index(read_table(spark, data_dir, "daily_bars"))
    labels = (rule.label(F.col(TRADE_DATE)).alias(rule.name) for rule in calendar.RULES)
    return dates.select(TRADE_DATE, "date_no", *labels)


DATE_INDEX_LABELS_SQL = f"""
WITH {sql.CALENDAR}
SELECT trade_date, row_number() OVER (ORDER BY trade_date)::INT AS date_no, calendar.* EXCLUDE (trade_date)
FROM calendar SEMI JOIN daily_bars USING (trade_date)
"""


def scan_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars matching each watchlist's symbols and date range."""
    return panels.get_watchlist_bars(
        read_table(spark, data_dir, "watchlists"), read_bars(spark, data_dir)
    )


SCAN_WATCHLISTS_SQL = f"WITH {sql.WATCHLIST_PANELS} SELECT * FROM asked"


def align_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each watchlist's symbols on all of its trading dates, with nulls for missing bars."""
    return panels.align_panels(
        read_table(spark, data_dir, "watchlists"), read_bars(spark, data_dir)
    )


ALIGN_PANEL_SQL = f"WITH {sql.WATCHLIST_PANELS} SELECT * FROM panels"


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's bars on its first five trading dates, as a preview."""
    return panels.get_watchlist_heads(
        read_table(spark, data_dir, "watchlists"), read_bars(spark, data_dir)
    )


PANEL_HEAD_SQL = f"""
WITH {sql.WATCHLIST_PANELS}
SELECT watchlist_id, dense_rank() OVER (PARTITION BY watchlist_id ORDER BY trade_date)::INT AS date_no,
       trade_date, symbol, {sql.VALUE_COLUMNS}
FROM asked QUALIFY date_no <= 5
"""


def key_feed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest delivery per symbol and date, with the delivery count."""
    deliveries = feed.deliveries(read_table(spark, data_dir, "bar_feed"))
    bars = feed.current_bars(deliveries, F.count("*").alias("n_deliveries"))
    return bars.select(*BAR_KEY, *BAR_VALUES, "delivery_id", "n_deliveries")


KEY_FEED_BY_DATE_SQL = f"""
WITH {sql.LATEST_DELIVERIES}
SELECT symbol, trade_date, {sql.VALUE_COLUMNS}, delivery_id, n_deliveries FROM latest
"""
