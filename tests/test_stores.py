"""Tests for versioned publishing, keyed tables, and incremental updates to the bar and feature stores."""

import os

import pytest
from pyspark.sql import functions as F

from barlytics.jobs import feature_store
from barlytics.jobs.bar_store import BarStore
from barlytics.jobs.feature_store import FeatureStore
from barlytics.operators.features import model_table
from barlytics.plans import stores
from barlytics.schema import TABLE_SCHEMAS
from barlytics.session import create_local_dataframe
from barlytics.sources import folders
from barlytics.sources.scratch import materialize
from barlytics.sources.tables import read_table
from tests.odd_tables import START
from tests.support import (
    KEY,
    assert_same_rows,
    column,
    day,
    make_flat_bars,
    make_long_histories,
    count_rows_read,
)


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    folders.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(ConnectionError), folders.publishing(
        spark, str(tmp_path)
    ) as version_dir:
        folders.write_table(spark.range(1), version_dir)
        raise ConnectionError("the cluster is gone")
    assert folders.read_published_table(spark, str(tmp_path)).count() == 3
    folders.publish_table(spark.range(5), str(tmp_path))
    assert folders.read_published_table(spark, str(tmp_path)).count() == 5


def test_latest_version_is_most_recently_published(spark, tmp_path):
    for i in range(12):
        with folders.publishing(spark, f"{tmp_path}/new folder") as version_dir:
            folders.HadoopPath(spark, f"{version_dir}/number.json").write_json(i)
        assert (
            folders.require_latest_version(spark, f"{tmp_path}/new folder")
            == version_dir
        )


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    folders.publish_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_refresh_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "bar_feed")
    store = FeatureStore(spark, str(tmp_path))
    store.build(read_table(spark, odd_dir, "daily_bars"))
    for batch in (2, 0, 1, 2):
        store.refresh(feed.filter(F.col("delivery_id") % 3 == batch))
    assert_same_rows(
        store.bar_store.bars.read().drop("fetched_at"),
        stores.upsert_bar_store(spark, odd_dir),
        KEY,
    )
    assert_same_rows(
        store.features.read(), stores.refresh_feature_table(spark, odd_dir), KEY
    )
    assert store.bar_store.quarantine.read().count() == 2


def test_older_delivery_does_not_overwrite_newer_delivery(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    for delivery_id, close in ((5, None), (4, 9.0)):
        store.merge(
            create_local_dataframe(
                spark,
                [(delivery_id, START, "A", day(0), *[close] * 5, 1)],
                TABLE_SCHEMAS["bar_feed"],
            )
        )
    assert store.bars.read().select(
        "close_price", "delivery_id", "outcome"
    ).collect() == [(None, 5, "inserted")]


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.build(
        make_flat_bars(
            spark, {symbol: [float(n) for n in range(12)] for symbol in "AB"}
        )
    )
    correction = create_local_dataframe(
        spark, [(1, START, "A", day(5), *[None] * 6)], TABLE_SCHEMAS["bar_feed"]
    )
    for rows_written in (5, 0):
        store.refresh(correction)
        changes = spark.read.schema(store.features.ddl).parquet(
            folders.require_latest_version(spark, store.features.folder)
        )
        assert changes.count() == rows_written
        assert column(store.features.read(), "label") == [4, 10, 11, *range(4, 12)]


def test_single_correction_reads_small_fraction_of_large_store(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.build(make_long_histories(spark))
    correction = create_local_dataframe(
        spark, [(1, START, "S7", day(900), *[2.0] * 5, 1)], TABLE_SCHEMAS["bar_feed"]
    )
    assert (
        0
        < count_rows_read(spark, lambda: store.refresh(correction))
        < 0.05 * 2 * store.bar_store.bars.read().count()
    )
    assert folders.read_published_table(spark, store.features.folder).count() == 5


def test_refresh_lookback_spans_multi_year_gap(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.build(make_flat_bars(spark, {"A": [1.0, 2.0, 3.0, 4.0]}))
    store.refresh(
        create_local_dataframe(
            spark,
            [(1, START, "A", day(1_000), *[5.0] * 5, 1)],
            TABLE_SCHEMAS["bar_feed"],
        )
    )
    assert store.features.read().select("close_lag_1", "close_mean_5").collect() == [
        (4, 3)
    ]


def test_daily_refresh_reads_under_ten_percent_of_store_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    large_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    feed = read_table(spark, large_dir, "bar_feed")
    fetch_date = F.to_date("fetched_at")
    store = FeatureStore(spark, f"{tmp_path}/refreshed")
    reference_store = BarStore(spark, f"{tmp_path}/plain")
    store.build(read_table(spark, large_dir, "daily_bars"))
    store.refresh(feed.filter(fetch_date < "2024-08-14"))
    daily_batch = spark.createDataFrame(
        feed.filter(fetch_date == "2024-08-14").toArrow()
    )
    stored_bars = store.bar_store.bars.read()
    assert (
        daily_batch.dropna().join(stored_bars, "symbol", "left_anti").count()
        and daily_batch.filter("trade_date < '2024'").count()
    )

    # Keep intermediate tables in memory so the refresh only reads files for stored bars, tails and features.
    monkeypatch.setattr(
        feature_store, "materialize", lambda df, _: spark.createDataFrame(df.toArrow())
    )
    assert (
        0
        < count_rows_read(spark, lambda: store.refresh(daily_batch))
        < 0.1 * stored_bars.count()
    )
    reference_store.load_history(read_table(spark, large_dir, "daily_bars"))
    reference_store.merge(feed.filter(fetch_date <= "2024-08-14"))
    assert_same_rows(store.bar_store.bars.read(), reference_store.bars.read(), KEY, 0)
    assert_same_rows(
        store.features.read(), model_table(reference_store.bars.read()), KEY, 0
    )
