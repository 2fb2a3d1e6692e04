"""Helpers for building inputs and comparing results."""

import posixpath
from contextlib import contextmanager
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa

from barlytics.schema import BAR_SCHEMA, BAR_VALUES
from barlytics.session import create_local_dataframe
from barlytics.sources.folders import HadoopPath
from barlytics.sources.scratch import new_scratch_path

KEY = ["symbol", "trade_date"]


def day(offset):
    return date(2021, 1, 1) + timedelta(int(offset))


def make_flat_bars(spark, closes_by_symbol):
    """Create consecutive daily bars for each symbol, with all five prices set to the given close."""
    rows = [
        (symbol, day(n), *[close] * 5, 100)
        for symbol, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
    ]
    return create_local_dataframe(spark, rows, BAR_SCHEMA)


def make_long_histories(spark):
    """Create 1,000 daily bars for each of 200 symbols."""
    price_exprs = [f"double(id % 97) AS {name}" for name in BAR_VALUES[:-1]]
    key_exprs = (
        "concat('S', id div 1000) AS symbol",
        f"DATE '{day(0)}' + int(id % 1000) AS trade_date",
    )
    return spark.range(200_000).selectExpr(*key_exprs, *price_exprs, "id AS volume")


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas(df, order=None):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(order, ignore_index=True) if order else pdf


def column(df, name, order=KEY):
    return [row[name] for row in df.orderBy(order).collect()]


def assert_same_rows(actual, expected, key, tolerance=1e-9, check_dtype=False):
    """Assert that two Spark or pandas DataFrames are equal within tolerance, ignoring row order."""

    def normalize(df):
        pdf = df if isinstance(df, pd.DataFrame) else to_pandas(df)
        pdf = pdf.sort_values(key, ignore_index=True)
        object_columns = pdf.select_dtypes(object)
        return pdf.assign(**object_columns.where(object_columns.notna(), None))

    pd.testing.assert_frame_equal(
        normalize(actual),
        normalize(expected),
        rtol=tolerance,
        atol=tolerance,
        check_dtype=check_dtype,
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of the stages it triggers."""

    def get_stages_by_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
        )
        return {
            stage.stageId(): stage for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_stages_by_id(), default=-1)
    action()
    return [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id > last_stage_id
    ]


def count_rows_read(spark, action):
    """Run ``action`` and return the number of rows its stages read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def count_rows_shuffled(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_bytes_shuffled(spark, action):
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def count_jobs(spark, action):
    scheduler = spark._jsc.sc().dagScheduler()
    first_job_id = scheduler.nextJobId()
    action()
    return scheduler.nextJobId() - first_job_id


def list_scratch_tables(spark):
    return set(
        HadoopPath(
            spark, f"{posixpath.dirname(new_scratch_path(spark, 'any'))}/*"
        ).matches_descending()
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
