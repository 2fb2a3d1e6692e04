"""Tests that rolling and expanding statistics match pandas, whether or not a series is split into blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlytics.functions.windows import expanding, rolling, symbol_history_window
from barlytics.operators.features import (
    FEATURES,
    close_history,
    model_table,
    with_history_asof,
)
from barlytics.operators.series import Series
from barlytics.operators.smoothing import with_expanding_mean
from barlytics.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    column,
    day,
    make_flat_bars,
    session_settings,
    to_pandas,
    to_spark,
)


def test_nulls_count_toward_window_size(spark):
    values = [1.0, 2.0, 4.0, None, 8.0, 16.0, 32.0]
    window = symbol_history_window()
    result = make_flat_bars(spark, {"A": values, "B": [99.0]}).select(
        "symbol",
        "trade_date",
        rolling(F.max, "close_price", window, 3).alias("highest"),
        rolling(F.avg, "close_price", window, 3, min_values=1).alias("of_any"),
        rolling(F.avg, "close_price", window, 3, min_values=2).alias("of_two"),
        rolling(F.stddev_samp, "close_price", window, 3).alias("deviation"),
        expanding(F.avg, "close_price", window).alias("so_far"),
    )
    series = pd.Series(values)
    expected = [
        series.rolling(3).max(),
        series.rolling(3, 1).mean(),
        series.rolling(3, 2).mean(),
        series.rolling(3).std(),
        series.expanding().mean(),
    ]
    np.testing.assert_allclose(
        to_pandas(result.where("symbol = 'A'"), "trade_date").iloc[:, 2:].T, expected
    )


def test_stddev_of_constant_closes_is_exactly_zero(spark):
    features_df = model_table(
        make_flat_bars(spark, {"A": [1e9, 0.1, 0.1, 0.1, 0.1, 0.1]})
    )
    assert column(features_df, "close_std_5")[1] == 0


def test_past_only_features_exclude_current_close(spark):
    bars = make_flat_bars(spark, {"A": [1.0, 3.0, 2.0, 5.0, 4.0, 7.0]})
    modified_bars = bars.replace(7.0, 70.0, "close_price")
    before, after = (
        model_table(df, past_only=True).select(*FEATURES).collect()
        for df in (bars, modified_bars)
    )
    assert len(before) == 1 and before == after


def test_asof_join_uses_only_bars_strictly_before_lookup_date(spark):
    bars = make_flat_bars(spark, {"A": [1.0, 2.0, 3.0, 4.0, 5.0, None]})
    lookup_rows = [
        (0, "A", day(0)),
        (1, "A", day(5)),
        (2, "A", day(900)),
        (3, None, day(3)),
        (4, "A", None),
    ]
    result = with_history_asof(
        create_local_dataframe(
            spark, lookup_rows, "id int, symbol string, trade_date date"
        ),
        bars,
    )
    assert column(result, "last_bar_date", "id") == [None, day(4), day(5), None, None]
    assert column(result, "close_lag_1", "id") == [None, 5.0, None, None, None]
    assert column(result, "close_lag_2", "id") == [None, 4.0, 5.0, None, None]
    assert column(result, "close_mean_5", "id") == [None, 3.0, None, None, None]


@pytest.fixture(scope="module")
def quotes():
    rng = np.random.default_rng(1)
    symbols = ["HOT"] * 120 + ["WARM"] * 25 + ["COLD"] * 2 + ["LONE"]
    closes = np.where(
        rng.random(len(symbols)) < 0.08, np.nan, rng.normal(50, 5, len(symbols))
    )
    closes[:7] = np.nan
    return pd.DataFrame(
        {"symbol": symbols, "tick": np.arange(len(symbols)), "close_price": closes}
    )


@pytest.fixture(
    scope="module",
    params=[2, 30, 1000],
    ids=lambda block_rows: f"blocks-of-{block_rows}",
)
def series(request, spark, quotes):
    df = to_spark(spark, quotes.sample(frac=1, random_state=0))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 40}):
        measured = Series.measured(df, "symbol", ["tick"], min_block_rows=request.param)
    assert (measured.blocked is None) == (request.param == 1000)
    return measured


def test_trailing_windows_span_block_boundaries(series, quotes):
    closes = quotes.groupby("symbol").close_price
    expected = quotes.assign(
        close_lag_1=closes.shift(1),
        close_lag_2=closes.shift(2),
        close_mean_5=closes.rolling(5).mean().droplevel(0),
        close_std_5=closes.rolling(5).std().droplevel(0),
    )
    assert_same_rows(series.with_trailing(close_history, lookback=4), expected, "tick")


def test_expanding_mean_spans_block_boundaries(series, quotes):
    by_symbol = quotes.groupby("symbol")
    expected = quotes.assign(
        position=by_symbol.cumcount() + 1,
        mean_so_far=by_symbol.close_price.expanding().mean().droplevel(0),
    )
    assert_same_rows(with_expanding_mean(series, "close_price"), expected, "tick")


def test_skewed_series_is_split_even_if_first_sort_column_is_constant(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 50)) AS symbol", "1 AS day", "id"
    )
    series = Series.measured(df, "symbol", ["day", "id"], min_block_rows=200)
    block_sizes = [
        size for _, size in series.blocked.groupBy("_block").count().collect()
    ]
    assert sum(block_sizes) == 3000 and max(block_sizes) < 1500
    assert series.whole.count() == 6000
