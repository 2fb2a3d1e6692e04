"""Tests that joins preserve all rows and distribute hot keys across tasks."""

from pyspark.sql import functions as F

from barlytics.operators.joins import SALT, lookup_join, salt_hot_keys
from barlytics.operators.panels import get_watchlist_bars
from barlytics.session import create_local_dataframe
from barlytics.sources.tables import read_bars, read_table
from tests.support import (
    KEY,
    assert_same_rows,
    column,
    get_physical_plan,
    session_settings,
)


def test_lookup_join_keeps_unmatched_and_null_key_rows(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a", 1), (2, "a", None), (3, None, 1), (4, "b", 1)],
        "id int, k string, n int",
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 1, 10.0)], "k string, n int, value double"
    )
    assert column(lookup_join(df, lookup_df, ["k", "n"]), "value", "id") == [
        10.0,
        None,
        None,
        None,
    ]


def test_lookup_join_allows_aqe_skew_join_with_aggregated_table(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS k", "id"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["k"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_only_hot_keys_are_salted(spark):
    skewed_df = spark.range(1200).selectExpr("if(id < 1000, 0, id) AS k", "id")
    salted_df, replicated_df = salt_hot_keys(
        skewed_df, skewed_df.select("k").distinct(), ["k"], ["id"], rows_per_salt=100
    )
    assert replicated_df.count() == 200 + 10
    assert salted_df.groupBy("k", SALT).count().agg(F.max("count")).first()[0] < 150
    assert salted_df.join(replicated_df, ["k", SALT]).count() == 1200


def test_salting_does_not_change_watchlist_bars(spark, medium_dir):
    watchlists = read_table(spark, medium_dir, "watchlists")
    bars = read_bars(spark, medium_dir)
    assert_same_rows(
        get_watchlist_bars(watchlists, bars, 2),
        get_watchlist_bars(watchlists, bars),
        ["watchlist_id", *KEY],
    )
