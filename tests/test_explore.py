"""Tests for the exploration job's summary and reports."""

import pandas as pd

from barlytics.jobs.explore import REPORTS, explore
from barlytics.sources.folders import require_latest_version
from barlytics.sources.tables import STUDY_PERIOD, read_bars, read_table
from tests import brute_force
from tests.support import assert_same_rows


def summarize(symbol, bars):
    open_prices = bars.open_price.dropna()
    peak_month = (
        pd.Timestamp(bars.trade_date[open_prices.idxmax()]) + pd.offsets.MonthEnd(0)
        if len(open_prices)
        else None
    )
    return {
        "symbol": symbol,
        "n_days": len(bars),
        "first_date": bars.trade_date.min(),
        "last_date": bars.trade_date.max(),
        "mean_open": open_prices.mean(),
        "median_open": open_prices.median(),
        "peak_month": peak_month and peak_month.date(),
        "last_open_mean_30": bars.open_price.tail(30).mean(),
        "verdict": brute_force.adf(open_prices)["verdict"],
    }


def test_summary_matches_pandas_and_every_report_is_written(spark, data_dir, tmp_path):
    summary_df = explore(
        read_table(spark, data_dir, "daily_bars"), STUDY_PERIOD, str(tmp_path)
    )
    bars_by_symbol = brute_force.bars(data_dir, brute_force.STUDY).groupby("symbol")
    assert_same_rows(
        summary_df,
        pd.DataFrame(summarize(symbol, bars) for symbol, bars in bars_by_symbol),
        "symbol",
    )
    for name, build_report in REPORTS.items():
        report_df = spark.read.parquet(
            f"{require_latest_version(spark, str(tmp_path))}/{name}"
        )
        assert_same_rows(
            report_df,
            build_report(read_bars(spark, data_dir, STUDY_PERIOD)),
            report_df.columns[:2],
        )
