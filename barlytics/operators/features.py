"""Lag and rolling features of the close price, and the model input table built from them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.windows import rolling, symbol_history_window
from barlytics.operators.joins import lookup_join
from barlytics.schema import BAR_KEY, BAR_VALUES, LABEL, SYMBOL, TARGET, TRADE_DATE

HISTORY_ROWS = 5
SAME_DAY_FEATURES = ("open_price", "high_price", "low_price", "volume")
HISTORY_FEATURES = ("close_lag_1", "close_lag_2", "close_mean_5", "close_std_5")
FEATURES = (*SAME_DAY_FEATURES, *HISTORY_FEATURES)


def close_history(series: WindowSpec, past_only: bool = False) -> dict[str, Column]:
    """Return expressions for two lags of the close and its five-row rolling mean and sample standard deviation.

    The rolling window includes the current row, which leaks the target, unless ``past_only`` shifts it back one row.
    """
    return {
        "close_lag_1": F.lag(TARGET, 1).over(series),
        "close_lag_2": F.lag(TARGET, 2).over(series),
        "close_mean_5": rolling(
            F.avg, TARGET, series, HISTORY_ROWS, skip=int(past_only)
        ),
        "close_std_5": rolling(
            F.stddev_samp, TARGET, series, HISTORY_ROWS, skip=int(past_only)
        ),
    }


def with_close_history(bars: DataFrame, past_only: bool = False) -> DataFrame:
    """Add the history features to every daily bar."""
    return bars.withColumns(close_history(symbol_history_window(), past_only))


def model_table(
    bars: DataFrame, past_only: bool = False, only: Column | None = None
) -> DataFrame:
    """Return the eight features and the label for each bar with no missing features or bar values.

    Incomplete bars and bars that fail the ``only`` filter are dropped after the features are computed, so they are
    still included in later bars' windows.
    """
    complete_bars = with_close_history(bars, past_only).dropna(
        subset=[*BAR_VALUES, *HISTORY_FEATURES]
    )
    filtered_bars = complete_bars if only is None else complete_bars.filter(only)
    return filtered_bars.select(*BAR_KEY, *FEATURES, F.col(TARGET).alias(LABEL))


def get_labelled_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a missing close and add the close as ``label``."""
    return bars.dropna(subset=[TARGET]).withColumn(LABEL, F.col(TARGET))


def with_history_asof(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``last_bar_date`` and the history features, using the symbol's bars strictly before each row's date.

    This is an as-of join. Only the distinct lookup keys are unioned with the bars, so a symbol's window partition is
    bounded by the number of dates, regardless of how many input rows reference it.
    """
    history_exprs = close_history(symbol_history_window())
    state_after_bar = F.struct(
        F.col(TRADE_DATE).alias("last_bar_date"),
        F.col(TARGET).alias("close_lag_1"),
        history_exprs["close_lag_1"].alias("close_lag_2"),
        history_exprs["close_mean_5"].alias("close_mean_5"),
        history_exprs["close_std_5"].alias("close_std_5"),
    )
    lookup_keys = (
        df.select(*BAR_KEY).dropna().distinct().withColumn("is_bar", F.lit(False))
    )
    states = bars.select(
        *BAR_KEY, F.lit(True).alias("is_bar"), state_after_bar.alias("state")
    )
    # A lookup row sorts before the bar with the same date, which excludes that bar from its history.
    asof_window = (
        Window.partitionBy(SYMBOL)
        .orderBy(TRADE_DATE, "is_bar")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asof_features = (
        lookup_keys.unionByName(states, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(asof_window))
        .filter(~F.col("is_bar"))
    )
    return lookup_join(df, asof_features.select(*BAR_KEY, "state.*"), BAR_KEY)
