"""Daily test-set metrics per model, computed incrementally from the prediction log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.functions import metrics
from barlytics.functions.calendar import utc_date
from barlytics.operators.cleaning import deduplicate_by_key
from barlytics.operators.evaluation import ACTUAL, MODEL_NAME, get_complete_pairs
from barlytics.operators.splits import get_test_rows
from barlytics.schema import PREDICTED, SYMBOL, TARGET, TRADE_DATE
from barlytics.sources.keyed_table import KeyedTable
from barlytics.sources.layouts import YEAR_PARTITIONING, on_days_of
from barlytics.streaming.sinks import start_foreach_batch_with_id

_KEY = [MODEL_NAME, "logged_date"]
_SUMS_SCHEMA = (
    "model_name string, logged_date date, last_batch bigint, n_pairs bigint, absolute_error double, "
    "squared_error double, mean double, spread double, low double, high double"
)


class MetricsStream:
    """Maintains MAE, RMSE and R-squared per model and UTC log date.

    The state store holds prediction IDs for deduplication, and a stored table holds the running aggregates. Each of its
    rows records the last batch ID applied, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._sums = KeyedTable(spark, f"{output_dir}/metrics", _SUMS_SCHEMA, _KEY)
        ddl = "symbol string, trade_date date, close_price double"
        self._closes = KeyedTable(
            spark, f"{output_dir}/closes", ddl, (TRADE_DATE, SYMBOL), YEAR_PARTITIONING
        )

    def start(
        self,
        prediction_log: DataFrame,
        bars: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on the prediction log. ``bars`` is the cleaned, static history of actual closes.

        The closes are rewritten by date on each start, so a micro-batch reads only the dates it has predictions for.
        """
        self._closes.replace(bars.dropna(subset=[TARGET]))
        deduplicated_df = deduplicate_by_key(
            get_test_rows(prediction_log), ["prediction_id"]
        )
        return start_foreach_batch_with_id(
            deduplicated_df, self._add, self._folder, "metrics", trigger_interval
        )

    def read(self) -> DataFrame:
        """Compute the current metrics from the running aggregates."""
        n_pairs = F.col("n_pairs")
        mae = F.col("absolute_error") / n_pairs
        mse = F.col("squared_error") / n_pairs
        variance = F.when(F.col("low") == F.col("high"), 0.0).otherwise(
            F.col("spread") / n_pairs
        )
        r2 = metrics.r2_score_from_aggregates(n_pairs, mse, variance)
        return self._sums.read().select(
            *_KEY, n_pairs, mae.alias("mae"), F.sqrt(mse).alias("rmse"), r2.alias("r2")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        date_filter = on_days_of(batch_df)
        pairs = get_complete_pairs(
            batch_df, self._closes.read(lambda closes: closes.filter(date_filter))
        )
        actual = F.col(ACTUAL)
        residual = F.col(ACTUAL) - F.col(PREDICTED)
        batch_aggregates = pairs.groupBy(
            MODEL_NAME, utc_date(F.col("logged_at")).alias("logged_date")
        ).agg(
            F.count("*").alias("n_pairs"),
            F.sum(F.abs(residual)).alias("absolute_error"),
            F.sum(residual * residual).alias("squared_error"),
            F.avg(actual).alias("mean"),
            (F.var_pop(actual) * F.count("*")).alias("spread"),
            F.min(actual).alias("low"),
            F.max(actual).alias("high"),
        )
        joined_df = batch_aggregates.alias("new").join(
            self._sums.read().alias("old"), _KEY, "left"
        )
        pending_df = joined_df.filter(F.coalesce("last_batch", F.lit(-1)) < batch_id)
        last_batch = F.lit(batch_id).cast("bigint").alias("last_batch")
        self._sums.upsert(pending_df.select(*_KEY, last_batch, *_merge_running_sums()))


def _merge_running_sums() -> list[Column]:
    """Merge the ``old`` and ``new`` aggregates. ``spread`` (sum of squared deviations) follows Chan et al. (1979)."""
    sum_columns = ("n_pairs", "absolute_error", "squared_error", "spread")
    merged = {
        name: F.col(f"new.{name}") + F.coalesce(f"old.{name}", F.lit(0))
        for name in sum_columns
    }
    mean_delta = F.coalesce(F.col("old.mean") - F.col("new.mean"), F.lit(0.0))
    old_weight = F.coalesce("old.n_pairs", F.lit(0)) / merged["n_pairs"]
    merged["spread"] += mean_delta * mean_delta * old_weight * F.col("new.n_pairs")
    merged["mean"] = F.col("new.mean") + mean_delta * old_weight
    merged["low"], merged["high"] = F.least("old.low", "new.low"), F.greatest(
        "old.high", "new.high"
    )
    return [expr.alias(name) for name, expr in merged.items()]
