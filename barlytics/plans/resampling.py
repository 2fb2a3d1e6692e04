"""Queries that aggregate each symbol's bars by calendar period. Periods without bars are kept, with nulls."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import resample
from barlytics.operators.cleaning import nan_as_null
from barlytics.plans import sql_parts as sql
from barlytics.sources.tables import read_bars, read_table


def _resample_min_max(
    spark: SparkSession, data_dir: str, how: resample.ResampleSpec
) -> DataFrame:
    """Resample without deduplicating, which saves a shuffle. Duplicate bars do not affect a minimum or maximum."""
    return resample.resample(
        nan_as_null(read_table(spark, data_dir, "daily_bars")), how
    )


def _resample_sql(period: str, agg_exprs: str) -> str:
    return f"""
WITH {sql.BARS}, {sql.CALENDAR},
slots AS (SELECT symbol, unnest((SELECT list(DISTINCT {period}) FROM calendar)) AS {period} FROM bars GROUP BY symbol)
SELECT symbol, {period}, {agg_exprs}
FROM slots LEFT JOIN (bars JOIN calendar USING (trade_date)) USING (symbol, {period})
GROUP BY symbol, {period}
"""


def resample_year_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly minimum of every field."""
    return _resample_min_max(spark, data_dir, resample.YEAR_MIN)


RESAMPLE_YEAR_MIN_SQL = _resample_sql(
    "year_end", sql.render_per_field("min({field}) AS {field}")
)


def resample_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly maximum of every field."""
    return _resample_min_max(spark, data_dir, resample.YEAR_MAX)


RESAMPLE_YEAR_MAX_SQL = _resample_sql(
    "year_end", sql.render_per_field("max({field}) AS {field}")
)


def resample_quarter_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum high price per quarter, labelled by the quarter's first day."""
    return _resample_min_max(spark, data_dir, resample.QUARTER_MAX)


RESAMPLE_QUARTER_MAX_SQL = _resample_sql("quarter_start", "max(high_price) AS max_high")


def resample_business_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of every field per business year, which ends on December's last weekday."""
    return _resample_min_max(spark, data_dir, resample.BUSINESS_YEAR_MAX)


RESAMPLE_BUSINESS_YEAR_MAX_SQL = _resample_sql(
    "business_year_end", sql.render_per_field("max({field}) AS {field}")
)


def resample_business_quarter_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of every field per business quarter, which starts on the quarter's first weekday."""
    return _resample_min_max(spark, data_dir, resample.BUSINESS_QUARTER_MAX)


RESAMPLE_BUSINESS_QUARTER_MAX_SQL = _resample_sql(
    "business_quarter_start", sql.render_per_field("max({field}) AS {field}")
)


def resample_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean of the opening price."""
    return resample.resample(read_bars(spark, data_dir), resample.YEAR_MEAN)


RESAMPLE_YEAR_MEAN_SQL = _resample_sql("year_end", "avg(open_price) AS mean_open")


def resample_month_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum opening price per month, labelled by the month's last day."""
    return _resample_min_max(spark, data_dir, resample.MONTH_MAX)


RESAMPLE_MONTH_MAX_SQL = _resample_sql("month_end", "max(open_price) AS max_open")
