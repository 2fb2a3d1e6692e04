"""Tests for upserting feed bars into history and computing new bars' features from both sources."""

from pyspark.sql import functions as F

from barlytics.operators.features import model_table
from barlytics.operators.feed import upsert_feed
from barlytics.schema import TABLE_SCHEMAS
from barlytics.session import create_local_dataframe
from tests.odd_tables import START
from tests.support import day, make_flat_bars, get_physical_plan


def test_new_bar_features_use_upserted_history_without_join(spark):
    deliveries = [
        ("A", 3, 9.0),
        ("A", 5, 0.5),
        ("A", 5, 6.0),
        ("B", 0, 1.0),
        (None, 5, 1.0),
    ]
    feed_rows = [
        (i, START, symbol, day(day_offset), *[close] * 5, 1)
        for i, (symbol, day_offset, close) in enumerate(deliveries)
    ]
    history_df = make_flat_bars(spark, {"A": [1.0, 2.0, 3.0, 4.0, 5.0], "C": [1.0] * 6})
    merged_df = upsert_feed(
        history_df, create_local_dataframe(spark, feed_rows, TABLE_SCHEMAS["bar_feed"])
    )
    features_df = model_table(merged_df, only=F.col("is_new"))
    assert merged_df.count() == 13 and "Join" not in get_physical_plan(features_df)
    assert features_df.select(
        "symbol", "trade_date", "close_lag_2", "close_mean_5"
    ).collect() == [("A", day(5), 9, 5)]
