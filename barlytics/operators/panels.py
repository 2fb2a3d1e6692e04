"""Operators for panel data: multiple symbols over a shared date index, such as a user's watchlist."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.joins import SALT, lookup_join, salt_hot_keys
from barlytics.schema import BAR_KEY, BAR_VALUES, SYMBOL, TRADE_DATE
from barlytics.session import get_shuffle_partitions

WATCHLIST = "watchlist_id"

# Each request can fan out to a symbol's entire history, so keep the number of requests per task small.
REQUESTS_PER_SALT = 256


def filter_date_range(bars: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return the bars between ``first_date`` and ``last_date``, inclusive."""
    return bars.filter(F.col(TRADE_DATE).between(first_date, last_date))


def build_date_index(bars: DataFrame) -> DataFrame:
    """Return the distinct trading dates with a one-based ``date_no`` in date order.

    The number of dates is bounded by the calendar, so they can safely be collected into one array.
    """
    calendar = (
        bars.select(TRADE_DATE)
        .distinct()
        .agg(F.sort_array(F.collect_list(TRADE_DATE)).alias("dates"))
    )
    return _explode_dates(calendar)


def head(bars: DataFrame, n_dates: int = 5) -> DataFrame:
    """Return all bars on the table's first ``n_dates`` trading dates."""
    first_dates = bars.select(TRADE_DATE).distinct().orderBy(TRADE_DATE).limit(n_dates)
    return bars.join(F.broadcast(first_dates), TRADE_DATE, "left_semi").select(
        *bars.columns
    )


def pivot_by_symbol(
    bars: DataFrame, symbols: Sequence[str], fields: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Pivot to ``<field>_<symbol>`` columns, with one row per date on which any of the symbols has a bar."""
    columns = [
        F.max(F.when(F.col(SYMBOL) == symbol, F.col(field))).alias(
            f"{field}_{symbol.lower()}"
        )
        for field in fields
        for symbol in symbols
    ]
    return (
        bars.filter(F.col(SYMBOL).isin(list(symbols))).groupBy(TRADE_DATE).agg(*columns)
    )


def explode_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and symbol, trimming and upper-casing symbols and dropping blanks and duplicates."""
    normalized = F.transform(
        F.array_compact("symbols"), lambda symbol: F.upper(F.trim(symbol))
    )
    symbols = F.array_remove(F.array_distinct(normalized), "")
    return watchlists.select(
        WATCHLIST, "start_date", "end_date", F.explode(symbols).alias(SYMBOL)
    )


def get_watchlist_bars(
    watchlists: DataFrame, bars: DataFrame, requests_per_salt: int = REQUESTS_PER_SALT
) -> DataFrame:
    """Return the bars for each watchlist's symbols and date range. Popular symbols are salted to avoid join skew."""
    members, salted_bars = salt_hot_keys(
        explode_watchlist_symbols(watchlists),
        bars,
        [SYMBOL],
        [WATCHLIST],
        requests_per_salt,
    )
    return (
        members.join(salted_bars, [SYMBOL, SALT])
        .filter(_in_range(F.col(TRADE_DATE)))
        .select(WATCHLIST, *bars.columns)
    )


def align_panels(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Align each watchlist's symbols on the union of their trading dates. ``has_bar`` is false for missing bars."""
    panel_index = _build_panel_index(watchlists, _build_calendars(watchlists, bars))
    aligned = lookup_join(
        panel_index, bars.withColumn("has_bar", F.lit(True)), BAR_KEY
    ).fillna({"has_bar": False})
    return aligned.select(WATCHLIST, TRADE_DATE, SYMBOL, "has_bar", *BAR_VALUES)


def get_watchlist_heads(
    watchlists: DataFrame, bars: DataFrame, n_dates: int = 5
) -> DataFrame:
    """Return the bars on each watchlist's first ``n_dates`` trading dates."""
    first_dates = _build_calendars(watchlists, bars).withColumn(
        "dates", F.slice("dates", 1, n_dates)
    )
    matched = lookup_join(
        _build_panel_index(watchlists, first_dates), bars, BAR_KEY, "inner"
    )
    return matched.select(WATCHLIST, "date_no", TRADE_DATE, SYMBOL, *BAR_VALUES)


def _in_range(trade_date: Column) -> Column:
    start = F.col("start_date")
    end = F.col("end_date")
    return (start.isNull() | (trade_date >= start)) & (
        end.isNull() | (trade_date < end)
    )


def _build_calendars(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Collect each watchlist's distinct ``dates`` into a sorted array, whose size is bounded by the calendar."""
    bar_keys = get_watchlist_bars(watchlists, bars.select(*BAR_KEY))
    return bar_keys.groupBy(WATCHLIST).agg(
        F.sort_array(F.collect_set(TRADE_DATE)).alias("dates")
    )


def _build_panel_index(watchlists: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return one row per watchlist, symbol and date.

    Rows are repartitioned before the dates are exploded, so that a large watchlist does not overload a single task.
    """
    members = (
        explode_watchlist_symbols(watchlists)
        .select(WATCHLIST, SYMBOL)
        .join(calendars, WATCHLIST)
    )
    return _explode_dates(
        members.repartition(
            get_shuffle_partitions(watchlists.sparkSession), WATCHLIST, SYMBOL
        )
    )


def _explode_dates(calendars: DataFrame) -> DataFrame:
    exploded = calendars.select(
        "*", F.posexplode("dates").alias("date_no", TRADE_DATE)
    ).drop("dates")
    return exploded.withColumn("date_no", F.col("date_no") + 1)
