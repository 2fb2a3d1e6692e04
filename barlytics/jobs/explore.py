"""Exploratory analysis job: write profile, resampling, smoothing and stationarity reports for every symbol."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators import profile, resample, smoothing, stationarity
from barlytics.schema import SYMBOL, TRADE_DATE
from barlytics.session import get_parallelism, map_concurrently
from barlytics.sources.folders import publishing, write_table
from barlytics.sources.tables import DateRange, clean_bars_in_period

REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "adf_test": partial(stationarity.adf_per_symbol, column="open_price"),
    "profile_columns": profile.completeness,
    "describe_fields": profile.describe,
    "resample_year_min": partial(resample.resample, how=resample.YEAR_MIN),
    "resample_year_max": partial(resample.resample, how=resample.YEAR_MAX),
    "resample_quarter_max": partial(resample.resample, how=resample.QUARTER_MAX),
    "resample_business_year_max": partial(
        resample.resample, how=resample.BUSINESS_YEAR_MAX
    ),
    "resample_business_quarter_max": partial(
        resample.resample, how=resample.BUSINESS_QUARTER_MAX
    ),
    "resample_year_mean": partial(resample.resample, how=resample.YEAR_MEAN),
    "resample_month_max": partial(resample.resample, how=resample.MONTH_MAX),
    "rolling_max": smoothing.rolling_high,
    "rolling_mean": smoothing.rolling_means,
    "rolling_mean_partial": smoothing.partial_open_mean,
    "expanding_mean": smoothing.expanding_open_mean,
}

_BARS_PER_PART = 4_000_000


def explore(source: DataFrame, period: DateRange, report_dir: str) -> DataFrame:
    """Publish all ``REPORTS`` for the period along with a per-symbol ``summary``, and return the summary.

    The bars are repartitioned by symbol once and cached, so the reports do not need to shuffle them again.
    """
    spark = source.sparkSession
    n_partitions = max(get_parallelism(spark), source.count() // _BARS_PER_PART)
    bars = (
        clean_bars_in_period(source, period)
        .repartition(n_partitions, SYMBOL)
        .sortWithinPartitions(SYMBOL, TRADE_DATE)
        .persist()
    )
    try:
        with publishing(spark, report_dir) as version_dir:

            def write_report(name: str) -> DataFrame:
                return write_table(REPORTS[name](bars), f"{version_dir}/{name}")

            reports = dict(zip(REPORTS, map_concurrently(spark, write_report, REPORTS)))
            return write_table(_build_summary(reports), f"{version_dir}/summary")
    finally:
        bars.unpersist()


def _build_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    is_open_price = F.col("field_name") == "open_price"
    max_open = F.col("max_open")
    earliest_peak = F.min_by(
        "month_end", F.when(max_open.isNotNull(), F.struct(-max_open, "month_end"))
    )
    last_mean = F.max_by("open_mean_30", TRADE_DATE)
    summary_dfs = [
        reports["profile_columns"]
        .filter(is_open_price)
        .selectExpr(SYMBOL, "n_rows AS n_days", "first_date", "last_date"),
        reports["describe_fields"]
        .filter(is_open_price)
        .selectExpr(SYMBOL, "mean_value AS mean_open", "p50 AS median_open"),
        reports["resample_month_max"]
        .groupBy(SYMBOL)
        .agg(earliest_peak.alias("peak_month")),
        reports["rolling_mean_partial"]
        .groupBy(SYMBOL)
        .agg(last_mean.alias("last_open_mean_30")),
        reports["adf_test"].select(SYMBOL, "verdict"),
    ]
    return reduce(lambda acc, df: acc.join(df, SYMBOL), summary_dfs)
