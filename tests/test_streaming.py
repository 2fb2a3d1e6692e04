"""Tests that streaming output is independent of batching, restarts and failures."""

import pytest
from barlytics.plans import exports
from barlytics.sources.tables import read_table, stream_table
from barlytics.streaming.bars import MonthlyHighsStream
from barlytics.streaming.exports import ExportIngestionStream
from barlytics.streaming.metrics import MetricsStream
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    column,
    day,
    make_long_histories,
    count_rows_read,
)

PARTS = range(3)


class StreamingSourceDir:
    """A streaming source directory that receives the edge-case tables in three parts, out of order and with duplicates."""

    def __init__(self, spark, source_dir):
        self._spark = spark
        self._folder = source_dir
        self._tables = odd_tables.build()

    def receive(self, table_name, part, rows=None):
        rows = self._tables[table_name][part :: len(PARTS)] if rows is None else rows
        odd_tables.write_file(
            self._folder / f"{table_name}.parquet" / f"{part}.parquet", table_name, rows
        )
        return stream_table(
            self._spark, str(self._folder), table_name, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSourceDir(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_correction_lowers_monthly_high_in_running_stream(spark, inbox, output):
    def make_delivery(delivery_id, day_offset, price):
        return [(delivery_id, odd_tables.START, "A", day(day_offset), *[price] * 5, 1)]

    stream = MonthlyHighsStream(spark, output)
    query = stream.start(
        inbox.receive(
            "bar_feed", 0, make_delivery(1, 0, 100.0) + make_delivery(2, 1, 20.0)
        ),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert stream.read().first()[2:] == (2, 100.0)
        inbox.receive("bar_feed", 1, make_delivery(3, 0, 10.0))
        query.processAllAvailable()
        assert stream.read().first()[2:] == (2, 20.0)
    finally:
        query.stop()


def test_single_prediction_reads_small_fraction_of_history_and_uses_rocksdb_state_store(
    spark, inbox, output
):
    def make_prediction(prediction_id):
        return [
            (
                prediction_id,
                odd_tables.START,
                1,
                "model",
                1,
                "test",
                "S0",
                day(500 * prediction_id),
                1.0,
            )
        ]

    stream = MetricsStream(spark, output)
    bars = make_long_histories(spark)
    query = stream.start(
        inbox.receive("prediction_log", 0, make_prediction(0)), bars, "100 milliseconds"
    )

    def process_next_prediction():
        inbox.receive("prediction_log", 1, make_prediction(1))
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        assert 0 < count_rows_read(spark, process_next_prediction) < 0.05 * bars.count()
        assert (
            "rocksdb" in query.lastProgress.json and stream.read().first().n_pairs == 2
        )
    finally:
        query.stop()


def test_exports_are_stored_or_quarantined_exactly_once(spark, odd_dir, inbox, output):
    stream = ExportIngestionStream(spark, output)
    for part in PARTS:
        for query in stream.start(inbox.receive("csv_exports", part)):
            query.awaitTermination()
    assert_same_rows(
        stream.read(), exports.stream_csv_intake(spark, odd_dir), "export_id"
    )
    assert column(stream.table("quarantine"), "export_id", "export_id") == [3, 4, 5, 7]
    assert (
        column(stream.table("quarantine"), "test_missing", "export_id")[-1]
        == "Low,Adj Close,Volume"
    )
