"""Standard rolling and expanding window statistics for price series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.windows import expanding, rolling, symbol_history_window
from barlytics.operators.panels import WATCHLIST
from barlytics.operators.series import Series
from barlytics.schema import BAR_KEY, SYMBOL, TRADE_DATE


def rolling_high(bars: DataFrame, size: int = 11) -> DataFrame:
    """Compute the rolling maximum of the high price, over full windows only."""
    rolling_max = rolling(F.max, "high_price", symbol_history_window(), size)
    return bars.select(*BAR_KEY, "high_price", rolling_max.alias(f"high_max_{size}"))


def rolling_means(
    bars: DataFrame, open_size: int = 30, close_size: int = 5
) -> DataFrame:
    """Compute the rolling means of the open and close prices, over full windows only."""
    return bars.select(
        *BAR_KEY,
        rolling(F.avg, "open_price", symbol_history_window(), open_size).alias(
            f"open_mean_{open_size}"
        ),
        rolling(F.avg, "close_price", symbol_history_window(), close_size).alias(
            f"close_mean_{close_size}"
        ),
    )


def partial_open_mean(bars: DataFrame, size: int = 30) -> DataFrame:
    """Compute the rolling mean of the open price, allowing partial windows."""
    mean = rolling(F.avg, "open_price", symbol_history_window(), size, min_values=1)
    return bars.select(*BAR_KEY, "open_price", mean.alias(f"open_mean_{size}"))


def expanding_open_mean(bars: DataFrame) -> DataFrame:
    """Compute the expanding (cumulative) mean of the open price."""
    mean = expanding(F.avg, "open_price", symbol_history_window())
    return bars.select(*BAR_KEY, "open_price", mean.alias("open_mean_so_far"))


def smooth_panel(
    panel: DataFrame, high_size: int = 11, open_size: int = 30
) -> DataFrame:
    """Compute rolling and expanding statistics on aligned panels. Missing bars still count towards the window size."""
    window = Window.partitionBy(WATCHLIST, SYMBOL).orderBy(TRADE_DATE)
    return panel.select(
        WATCHLIST,
        *BAR_KEY,
        rolling(F.max, "high_price", window, high_size).alias(f"high_max_{high_size}"),
        rolling(F.avg, "open_price", window, open_size, min_values=1).alias(
            f"open_mean_{open_size}"
        ),
        expanding(F.avg, "open_price", window).alias("open_mean_so_far"),
    )


def with_expanding_mean(series: Series, column: str) -> DataFrame:
    """Add a one-based ``position`` and the expanding mean of ``column`` (``mean_so_far``) to series of any length."""
    value = F.col(column)
    running_sums = series.with_running_sums(
        {
            "position": F.lit(1),
            "_count": value.isNotNull().cast("int"),
            "_sum": F.coalesce(value, F.lit(0.0)),
        }
    )
    return running_sums.select(
        *series.whole.columns,
        "position",
        F.try_divide("_sum", "_count").alias("mean_so_far"),
    )
