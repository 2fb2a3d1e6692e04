"""Queries that evaluate and rank the predictions logged by earlier experiments."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import evaluation
from barlytics.operators.evaluation import ACTUAL, MODEL_NAME, RUN_ID
from barlytics.operators.splits import get_test_rows
from barlytics.plans import sql_parts as sql
from barlytics.schema import BAR_KEY, PREDICTED, SPLIT
from barlytics.sources.tables import read_bars, read_table


def _read_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_complete_pairs(
        read_table(spark, data_dir, "prediction_log"), read_bars(spark, data_dir)
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged test prediction with the actual close and the residual."""
    predictions = get_test_rows(read_table(spark, data_dir, "prediction_log"))
    joined = evaluation.with_actuals(predictions, read_bars(spark, data_dir))
    return joined.select(
        "prediction_id", RUN_ID, MODEL_NAME, *BAR_KEY, ACTUAL, PREDICTED, "difference"
    )


ACTUAL_VS_PREDICTED_SQL = f"""
WITH {sql.PREDICTION_PAIRS}
SELECT prediction_id, run_id, model_name, symbol, trade_date, actual, predicted, actual - predicted AS difference
FROM predictions WHERE split_name = 'test'
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared per run, model and split."""
    return evaluation.score(
        _read_prediction_pairs(spark, data_dir), [RUN_ID, MODEL_NAME, SPLIT]
    )


REGRESSION_METRICS_SQL = f"""
WITH {sql.PREDICTION_PAIRS}
SELECT run_id, model_name, split_name, count(*) AS n_pairs, {sql.MAE} AS mae, {sql.MSE} AS mse,
       sqrt({sql.MSE}) AS rmse, {sql.R2_SCORE} AS r2
FROM pairs GROUP BY run_id, model_name, split_name
"""


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's train and test metrics in one row, formatted as strings for display."""
    return evaluation.format_metrics_report(_read_prediction_pairs(spark, data_dir))


_FORMATTED_METRICS = ", ".join(
    f"printf('%.4f', max({metric}) FILTER (split_name = '{split}')) AS {split}_{metric}"
    for split in ("train", "test")
    for metric in ("rmse", "mae", "r2")
)
METRICS_REPORT_SQL = f"""
SELECT run_id, model_name, {_FORMATTED_METRICS}, printf('%.2f', 100 * max(r2) FILTER (split_name = 'test')) AS accuracy_pct
FROM ({REGRESSION_METRICS_SQL}) WHERE split_name IN ('train', 'test') GROUP BY run_id, model_name
"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by test R-squared."""
    return evaluation.rank_models(_read_prediction_pairs(spark, data_dir))


LEADERBOARD_SQL = f"""
WITH {sql.PREDICTION_PAIRS},
scores AS (
  SELECT run_id, model_name, {sql.R2_SCORE} AS test_r2, min(model_order) AS model_order
  FROM pairs WHERE split_name = 'test' GROUP BY run_id, model_name
)
SELECT run_id, model_name, test_r2,
       row_number() OVER (PARTITION BY run_id ORDER BY unexplained NULLS LAST, model_order, model_name)::INT AS place
FROM (SELECT *, printf('%.10e', 1 - test_r2)::DOUBLE AS unexplained FROM scores)
"""


def best_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model and whether its test R-squared passes the quality gate."""
    return evaluation.apply_quality_gate(
        read_table(spark, data_dir, "prediction_log"), read_bars(spark, data_dir)
    )


BEST_MODEL_GATE_SQL = f"""
SELECT run_id, model_name AS best_model, test_r2, coalesce(test_r2 >= 0.6, false) AS passed
FROM (SELECT DISTINCT run_id FROM prediction_log)
LEFT JOIN (SELECT * FROM ({LEADERBOARD_SQL}) WHERE place = 1 AND test_r2 IS NOT NULL) USING (run_id)
"""
