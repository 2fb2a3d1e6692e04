"""Queries for data profiling, summary statistics and stationarity tests."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.explore import explore
from barlytics.operators import feed, profile, stationarity
from barlytics.plans import sql_parts as sql
from barlytics.schema import SYMBOL, TARGET
from barlytics.sources.scratch import new_scratch_path
from barlytics.sources.tables import STUDY_PERIOD, read_bars, read_table

_FIELD_VALUES = sql.render_per_field(
    "SELECT symbol, trade_date, '{field}' AS field_name, lower(typeof({field})) AS data_type, {field}::DOUBLE AS value "
    "FROM bars",
    separator=" UNION ALL ",
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each symbol's fields."""
    return profile.completeness(read_bars(spark, data_dir))


PROFILE_COLUMNS_SQL = f"""
WITH {sql.BARS}
SELECT symbol, field_name, data_type, count(*) AS n_rows, count(value) AS non_null,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({_FIELD_VALUES}) GROUP BY ALL
"""


def describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each symbol's fields, with exact quartiles."""
    return profile.describe(read_bars(spark, data_dir))


DESCRIBE_FIELDS_SQL = f"""
WITH {sql.BARS}
SELECT symbol, field_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({_FIELD_VALUES}) GROUP BY ALL
"""


def describe_feed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all deliveries per symbol, with approximate quartiles (0.1% rank error)."""
    return profile.describe(
        feed.deliveries(read_table(spark, data_dir, "bar_feed")), rank_error=0.001
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each symbol's opening price for stationarity with the augmented Dickey-Fuller test."""
    return stationarity.adf_per_symbol(read_bars(spark, data_dir), "open_price")


def adf_test_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each symbol's full series of polled prices."""
    return stationarity.adf_per_series(
        feed.build_quote_series(read_table(spark, data_dir, "bar_feed")), TARGET
    )


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each symbol's opening price must be differenced before it stops testing as non-stationary."""
    results = stationarity.find_differencing_order(
        read_bars(spark, data_dir), "open_price"
    )
    return results.select(
        SYMBOL, "n_differences", "verdict", "used_lag", "statistic", "p_value"
    )


def explore_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports for the study period and return a summary per symbol."""
    return explore(
        read_table(spark, data_dir, "daily_bars"),
        STUDY_PERIOD,
        new_scratch_path(spark, "reports"),
    )
