"""Tests that panel and preparation queries match pandas slicing, pivoting and rolling windows."""

import pandas as pd
import pytest

from barlytics.plans import panels, preparation, windows
from barlytics.schema import BAR_VALUES
from tests import brute_force
from tests.brute_force import INPUTS
from tests.support import KEY, assert_same_rows

VALUES = list(BAR_VALUES)
PANEL_KEY = ["watchlist_id", *KEY]


@pytest.fixture(scope="module")
def bars(odd_dir):
    return brute_force.bars(odd_dir)


@pytest.fixture(scope="module")
def aligned(odd_dir, bars):
    watchlist_panels = []
    for watchlist in pd.read_parquet(f"{odd_dir}/watchlists.parquet").itertuples():
        entries = [] if watchlist.symbols is None else watchlist.symbols
        symbols = sorted(
            {entry.strip(" ").upper() for entry in entries if entry} - {""}
        )
        trade_dates = bars.trade_date.astype(str)
        in_range = trade_dates.between(
            str(watchlist.start_date or "0000"),
            str(watchlist.end_date or "9999"),
            "left",
        )
        watchlist_bars = bars[bars.symbol.isin(symbols) & in_range]
        if len(watchlist_bars):
            panel_index = pd.MultiIndex.from_product(
                [symbols, sorted(set(watchlist_bars.trade_date))], names=KEY
            )
            panel_pdf = (
                watchlist_bars.set_index(KEY)
                .reindex(panel_index)
                .assign(has_bar=panel_index.isin(watchlist_bars.set_index(KEY).index))
            )
            watchlist_panels.append(
                panel_pdf.reset_index().assign(watchlist_id=watchlist.watchlist_id)
            )
    return pd.concat(watchlist_panels, ignore_index=True)


@pytest.fixture
def check(spark, odd_dir):
    def assert_query_matches(query, expected, key=KEY):
        result_df = query(spark, odd_dir)
        assert len(expected)
        assert_same_rows(result_df, expected[result_df.columns], key)

    return assert_query_matches


def test_slice_bounds_are_inclusive(check, odd_dir):
    check(
        panels.slice_open_prices,
        brute_force.bars(odd_dir, ("2020-01-01", "2023-01-01")),
    )


def test_head(check, bars):
    check(panels.head, bars[bars.trade_date.isin(sorted(set(bars.trade_date))[:5])])


def test_wide_panel(check, odd_dir):
    symbols = ["ZQALFA", "ZQBETA", "ZQGAMA", "ZQDELT"]
    study_bars = brute_force.bars(odd_dir, brute_force.STUDY)
    wide_pdf = study_bars[study_bars.symbol.isin(symbols)].pivot(
        index="trade_date", columns="symbol", values=VALUES
    )
    wide_pdf = wide_pdf.reindex(columns=pd.MultiIndex.from_product([VALUES, symbols]))
    wide_pdf.columns = ["_".join(pair).lower() for pair in wide_pdf]
    check(panels.wide_panel, wide_pdf.reset_index(), "trade_date")


def test_aligned_panels(check, aligned):
    check(panels.align_panel, aligned, PANEL_KEY)


def test_panel_heads(check, aligned):
    numbered_pdf = aligned.assign(
        date_no=aligned.groupby(["watchlist_id", "symbol"]).cumcount() + 1
    )
    check(
        panels.panel_head,
        numbered_pdf[numbered_pdf.has_bar & (numbered_pdf.date_no <= 5)],
        PANEL_KEY,
    )


def test_windows_on_aligned_panels(check, aligned):
    grouped = aligned.groupby(["watchlist_id", "symbol"])
    expected = aligned.assign(
        high_max_11=grouped.high_price.transform(
            lambda prices: prices.rolling(11).max()
        ),
        open_mean_30=grouped.open_price.transform(
            lambda prices: prices.rolling(30, min_periods=1).mean()
        ),
        open_mean_so_far=grouped.open_price.transform(
            lambda prices: prices.expanding().mean()
        ),
    )
    check(windows.panel_rolling_windows, expected, PANEL_KEY)


def test_feed_keyed_by_date(check, odd_dir):
    deliveries = brute_force.deliveries(odd_dir)
    deliveries_with_counts = deliveries.assign(
        n_deliveries=deliveries.groupby(KEY).delivery_id.transform("size")
    )
    check(
        panels.key_feed_by_date,
        deliveries_with_counts.drop_duplicates(KEY, keep="last"),
    )


def test_split_shapes(check, bars):
    shapes = (
        brute_force.split_model_table(bars)
        .groupby(["symbol", "split_name"])
        .size()
        .reset_index(name="n_rows")
    )
    check(
        preparation.split_shapes, shapes.assign(n_features=8), ["symbol", "split_name"]
    )


def test_imputation_and_scaling_use_per_symbol_training_statistics(check, bars):
    split_pdf = brute_force.split_by_time(bars)
    train_by_symbol = (
        split_pdf[INPUTS]
        .where(split_pdf.split_name == "train")
        .groupby(split_pdf.symbol)
    )
    check(
        preparation.impute_median,
        split_pdf.fillna(train_by_symbol.transform("median")).assign(
            label=split_pdf.close_price
        ),
    )
    std = train_by_symbol.transform("std", ddof=0).mask(
        train_by_symbol.transform("nunique") == 1, 1
    )
    scaled_pdf = (split_pdf[INPUTS] - train_by_symbol.transform("mean")) / std
    scaled_pdf.columns = [f"{name.removesuffix('_price')}_scaled" for name in INPUTS]
    check(preparation.standardize, split_pdf.join(scaled_pdf))
