"""Tests that period labels and resampling match pandas."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlytics.functions import calendar
from barlytics.operators import resample
from barlytics.session import create_local_dataframe
from barlytics.sources.tables import read_bars
from tests import brute_force
from tests.support import assert_same_rows, column, session_settings, to_spark

FREQUENCIES = {
    "year_end": "YE",
    "month_end": "ME",
    "quarter_start": "QS",
    "business_year_end": "BYE",
    "business_quarter_start": "BQS",
}


@pytest.mark.parametrize("rule", calendar.RULES, ids=lambda rule: rule.name)
def test_labels_match_pandas_on_every_day(spark, rule):
    days = pd.date_range("1994-01-01", "2030-12-31")
    period_sizes = pd.Series(1, days).resample(FREQUENCIES[rule.name]).size()
    labelled_df = to_spark(spark, pd.DataFrame({"day": days.date})).withColumn(
        "label", rule.label(F.col("day"))
    )
    assert column(labelled_df, "label", "day") == list(
        period_sizes.index.repeat(period_sizes).date
    )


@pytest.mark.parametrize(
    ("how", "statistic"),
    [
        (resample.YEAR_MIN, "min"),
        (resample.YEAR_MEAN, "mean"),
        (resample.MONTH_MAX, "max"),
        (resample.BUSINESS_YEAR_MAX, "max"),
        (resample.BUSINESS_QUARTER_MAX, "max"),
    ],
)
def test_resampling_matches_wide_pandas_panel(spark, odd_dir, how, statistic):
    bars = brute_force.bars(odd_dir).astype({"trade_date": "datetime64[ns]"})
    panel = bars.pivot(
        index="trade_date", columns="symbol", values=list(how.fields.values())
    )
    expected = (
        panel.resample(FREQUENCIES[how.rule.name])
        .agg(statistic)
        .stack(future_stack=True)
        .reset_index()
    )
    expected.columns = [how.rule.name, "symbol", *how.fields]
    expected[how.rule.name] = expected[how.rule.name].dt.date
    result = resample.resample(read_bars(spark, odd_dir), how)
    assert_same_rows(result, expected[result.columns], ["symbol", how.rule.name])


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2024, 5, 1, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates_df = create_local_dataframe(
            spark, zip(timestamps), "at timestamp"
        ).withColumn("day", calendar.utc_date(F.col("at")))
        assert column(dates_df, "day", "at") == [date(1969, 12, 31), date(2024, 5, 1)]
