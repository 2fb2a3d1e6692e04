"""Queries that incrementally update a stored table from the feed or the prediction log, then read it back."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.bar_store import BarStore
from barlytics.jobs.feature_store import FeatureStore
from barlytics.plans import sql_parts as sql
from barlytics.sources.scratch import new_scratch_path
from barlytics.sources.tables import read_bars, read_table, stream_table
from barlytics.streaming.bars import (
    LatestBarsStream,
    CloseHistoryStream,
    MonthlyHighsStream,
)
from barlytics.streaming.metrics import MetricsStream


def upsert_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the feed into it, and return each bar with its outcome: inserted, updated or kept."""
    store = BarStore(spark, new_scratch_path(spark, "bar-store"))
    store.load_history(read_table(spark, data_dir, "daily_bars"))
    store.merge(read_table(spark, data_dir, "bar_feed"))
    return store.bars.read().drop("fetched_at")


UPSERT_BAR_STORE_SQL = f"""
WITH {sql.BARS}, {sql.LATEST_DELIVERIES}
SELECT symbol, trade_date, {sql.render_per_field("latest.{field}")}, delivery_id,
       CASE WHEN bars.symbol IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM latest LEFT JOIN bars USING (symbol, trade_date)
UNION ALL
SELECT bars.*, NULL, 'kept' FROM bars ANTI JOIN latest USING (symbol, trade_date)
"""


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table from the history, then refresh the rows that the feed adds, changes or makes incomplete."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.build(read_table(spark, data_dir, "daily_bars"))
    store.refresh(read_table(spark, data_dir, "bar_feed"))
    return store.features.read()


REFRESH_FEATURE_TABLE_SQL = f"""
WITH current_bars AS ({UPSERT_BAR_STORE_SQL}), {sql.model_table("current_bars")} SELECT * FROM model_table
"""


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and upsert each bar's latest delivery into a table."""
    stream = LatestBarsStream(spark, new_scratch_path(spark, "live-bars"))
    stream.start(stream_table(spark, data_dir, "bar_feed")).awaitTermination()
    return stream.read()


STREAM_UPSERT_BARS_SQL = f"""
WITH {sql.LATEST_DELIVERIES} SELECT symbol, trade_date, {sql.VALUE_COLUMNS}, delivery_id FROM latest
"""


def stream_month_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to maintain each symbol's maximum opening price per month, which corrections can lower."""
    stream = MonthlyHighsStream(spark, new_scratch_path(spark, "live-months"))
    stream.start(stream_table(spark, data_dir, "bar_feed")).awaitTermination()
    return stream.read()


STREAM_MONTH_MAX_SQL = f"""
WITH {sql.LATEST_DELIVERIES}
SELECT symbol, last_day(trade_date) AS month_end, count(*) AS n_days, max(open_price) AS max_open
FROM latest GROUP BY ALL
"""


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to maintain each bar's lags and five-bar rolling statistics, updated as bars are corrected."""
    stream = CloseHistoryStream(spark, new_scratch_path(spark, "live-features"))
    stream.start(stream_table(spark, data_dir, "bar_feed")).awaitTermination()
    return stream.read()


STREAM_ROLLING_FEATURES_SQL = f"""
WITH {sql.LATEST_DELIVERIES} SELECT symbol, trade_date, close_price, {sql.close_history(sql.DATE_WINDOW)} FROM latest
"""


def stream_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log to maintain each model's daily test metrics."""
    stream = MetricsStream(spark, new_scratch_path(spark, "live-metrics"))
    stream.start(
        stream_table(spark, data_dir, "prediction_log"), read_bars(spark, data_dir)
    ).awaitTermination()
    return stream.read()


STREAM_REGRESSION_METRICS_SQL = f"""
WITH {sql.PREDICTION_PAIRS}
SELECT model_name, make_timestamp(epoch_us(logged_at))::DATE AS logged_date, count(*) AS n_pairs, {sql.MAE} AS mae,
       sqrt({sql.MSE}) AS rmse, {sql.R2_SCORE} AS r2
FROM pairs WHERE split_name = 'test' GROUP BY model_name, logged_date
"""
