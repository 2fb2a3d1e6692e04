"""Rolling and expanding window statistics over daily bars, aligned panels and polled quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import panels, smoothing
from barlytics.operators.features import (
    HISTORY_FEATURES,
    HISTORY_ROWS,
    close_history,
    with_close_history,
)
from barlytics.operators.feed import build_quote_series
from barlytics.plans import sql_parts as sql
from barlytics.schema import SYMBOL, TARGET
from barlytics.sources.tables import read_bars, read_table

_QUOTE_WINDOW = "PARTITION BY symbol ORDER BY trade_date, fetched_at, delivery_id"
_PANEL_DATE_WINDOW = "PARTITION BY watchlist_id, symbol ORDER BY trade_date"


def _full_window_sql(
    agg_func: str, column: str, window_size: int, window_spec: str = sql.DATE_WINDOW
) -> str:
    over_clause = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {over_clause} = {window_size} THEN {agg_func}({column}) {over_clause} END"


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 11-bar rolling maximum of the high per symbol; null unless the window has 11 non-null values."""
    return smoothing.rolling_high(read_bars(spark, data_dir))


ROLLING_MAX_SQL = f"""
WITH {sql.BARS}
SELECT symbol, trade_date, high_price, {_full_window_sql("max", "high_price", 11)} AS high_max_11 FROM bars
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of the open (30 bars) and the close (5 bars); null unless the window is full."""
    return smoothing.rolling_means(read_bars(spark, data_dir))


ROLLING_MEAN_SQL = f"""
WITH {sql.BARS}
SELECT symbol, trade_date, {_full_window_sql("avg", "open_price", 30)} AS open_mean_30,
       {_full_window_sql("avg", "close_price", 5)} AS close_mean_5
FROM bars
"""


def rolling_mean_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar rolling mean of the open per symbol, allowing partial windows."""
    return smoothing.partial_open_mean(read_bars(spark, data_dir))


ROLLING_MEAN_PARTIAL_SQL = f"""
WITH {sql.BARS}
SELECT symbol, trade_date, open_price, avg(open_price) OVER ({sql.DATE_WINDOW} ROWS 29 PRECEDING) AS open_mean_30 FROM bars
"""


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean of the open per symbol."""
    return smoothing.expanding_open_mean(read_bars(spark, data_dir))


EXPANDING_MEAN_SQL = f"""
WITH {sql.BARS}
SELECT symbol, trade_date, open_price, avg(open_price) OVER ({sql.DATE_WINDOW}) AS open_mean_so_far FROM bars
"""


def add_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lagged closes and the 5-bar rolling mean and standard deviation to each bar, keeping incomplete rows."""
    return with_close_history(read_bars(spark, data_dir))


DERIVE_COLUMNS_SQL = (
    f"WITH {sql.BARS} SELECT *, {sql.close_history(sql.DATE_WINDOW)} FROM bars"
)


def panel_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the windowed maximum and means over each watchlist's dates. Missing bars count toward the window size."""
    return smoothing.smooth_panel(
        panels.align_panels(
            read_table(spark, data_dir, "watchlists"), read_bars(spark, data_dir)
        )
    )


PANEL_ROLLING_WINDOWS_SQL = f"""
WITH {sql.WATCHLIST_PANELS}
SELECT watchlist_id, symbol, trade_date, {_full_window_sql("max", "high_price", 11, _PANEL_DATE_WINDOW)} AS high_max_11,
       avg(open_price) OVER ({_PANEL_DATE_WINDOW} ROWS 29 PRECEDING) AS open_mean_30,
       avg(open_price) OVER ({_PANEL_DATE_WINDOW}) AS open_mean_so_far
FROM panels
"""


def feed_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price lags and 5-quote rolling statistics for each delivery. Scales to series of any length."""
    quotes = build_quote_series(read_table(spark, data_dir, "bar_feed"))
    features_df = quotes.with_trailing(close_history, lookback=HISTORY_ROWS - 1)
    return features_df.select("delivery_id", SYMBOL, TARGET, *HISTORY_FEATURES)


FEED_ROLLING_FEATURES_SQL = f"""
WITH {sql.DELIVERIES}
SELECT delivery_id, symbol, close_price, {sql.close_history(_QUOTE_WINDOW)} FROM deliveries
"""


def feed_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's row number and expanding mean price within its symbol's series."""
    quotes = smoothing.with_expanding_mean(
        build_quote_series(read_table(spark, data_dir, "bar_feed")), TARGET
    )
    return quotes.select(
        "delivery_id",
        SYMBOL,
        F.col("position").alias("quote_no"),
        F.col("mean_so_far").alias("close_mean_so_far"),
    )


FEED_EXPANDING_MEAN_SQL = f"""
WITH {sql.DELIVERIES}
SELECT delivery_id, symbol, row_number() OVER ({_QUOTE_WINDOW}) AS quote_no,
       avg(close_price) OVER ({_QUOTE_WINDOW}) AS close_mean_so_far
FROM deliveries
"""
