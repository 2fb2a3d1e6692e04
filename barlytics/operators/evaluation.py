"""Model evaluation: joining predictions to actual closes, computing metrics, ranking and applying the quality gate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import metrics
from barlytics.functions.numbers import format_fixed_point
from barlytics.operators.cleaning import deduplicate_by_key, nan_as_null
from barlytics.operators.joins import lookup_join
from barlytics.operators.splits import get_test_rows
from barlytics.schema import BAR_KEY, LABEL, PREDICTED, SPLIT, TARGET, TEST, TRAIN

ACTUAL = "actual"
RUN_ID = "run_id"
MODEL_NAME = "model_name"

# Floating-point summation order can give identical predictions slightly different R-squared values. Scores tie when
# their fractions of unexplained variance (1 - R-squared) match within this relative tolerance.
_TIE_TOLERANCE = 1e-10


def with_actuals(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Deduplicate predictions and add the ``actual`` close and the ``difference``, both null if no bar matches."""
    joined = lookup_join(_clean_predictions(predictions), _closes(bars), BAR_KEY)
    return joined.withColumn("difference", F.col(ACTUAL) - F.col(PREDICTED))


def get_complete_pairs(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Join deduplicated predictions to actual closes, keeping rows where both values are non-null."""
    return lookup_join(
        _clean_predictions(predictions).dropna(subset=[PREDICTED]),
        _closes(bars).dropna(),
        BAR_KEY,
        "inner",
    )


def score(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``mae``, ``mse``, ``rmse`` and ``r2`` per group in a single aggregation."""
    actual = F.col(ACTUAL)
    predicted = F.col(PREDICTED)
    return pairs.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"),
        metrics.mae(actual, predicted).alias("mae"),
        metrics.mse(actual, predicted).alias("mse"),
        metrics.rmse(actual, predicted).alias("rmse"),
        metrics.r2_score(actual, predicted).alias("r2"),
    )


def holdout_metrics() -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates of ``label`` and ``predicted``. ``r2`` is null for constant labels."""
    label, predicted = F.col(LABEL), F.col(PREDICTED)
    return [
        metric(label, predicted).alias(metric.__name__)
        for metric in (metrics.mae, metrics.rmse, metrics.r2)
    ]


def format_metrics_report(pairs: DataFrame) -> DataFrame:
    """Report train and test metrics per run and model to four decimals, plus test R-squared as a percentage."""
    scores = score(
        pairs.filter(F.col(SPLIT).isin(TRAIN, TEST)), [RUN_ID, MODEL_NAME, SPLIT]
    )
    metric_exprs = {
        f"{split}_{metric}": F.max(F.when(F.col(SPLIT) == split, F.col(metric)))
        for split in (TRAIN, TEST)
        for metric in ("rmse", "mae", "r2")
    }
    return scores.groupBy(RUN_ID, MODEL_NAME).agg(
        *(
            format_fixed_point(expr, 4).alias(name)
            for name, expr in metric_exprs.items()
        ),
        format_fixed_point(metric_exprs["test_r2"] * 100, 2).alias("accuracy_pct"),
    )


def with_model_rank(
    scores: DataFrame, keys: Sequence[str], r2_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based rank in each group by descending R-squared (nulls last), then ``tie_breakers``.

    Ties are not transitive: a tier contains only its top score and the scores within the tolerance of that score.
    """

    def is_tied(higher: Column, lower: Column) -> Column:
        return F.coalesce(higher - lower <= _TIE_TOLERANCE * (1 - lower), F.lit(False))

    group_window = Window.partitionBy(*keys)
    current_r2 = F.col(r2_col)
    rank_window = group_window.orderBy(F.desc_nulls_last(r2_col))
    is_run_start = ~is_tied(F.lag(r2_col).over(rank_window), current_r2)
    # Tiers only need to be resolved within a run of consecutive scores that each tie with the next.
    run_r2s = F.sort_array(
        F.collect_set(r2_col).over(
            Window.partitionBy(*keys, "_run").orderBy(F.desc(r2_col))
        ),
        asc=False,
    )
    tier_max_r2 = F.aggregate(
        run_r2s,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(is_tied(acc, x), acc).otherwise(x),
    )
    return (
        scores.withColumn("_run", is_run_start.cast("int"))
        .withColumn("_run", F.sum("_run").over(rank_window))
        .withColumn("_tier", tier_max_r2)
        .withColumn(
            "place",
            F.row_number().over(
                group_window.orderBy(F.desc_nulls_last("_tier"), *tie_breakers)
            ),
        )
        .drop("_run", "_tier")
    )


def rank_models(pairs: DataFrame) -> DataFrame:
    """Rank each run's models by test R-squared, breaking ties by declaration order and then by name."""
    scores = (
        get_test_rows(pairs)
        .groupBy(RUN_ID, MODEL_NAME)
        .agg(
            metrics.r2_score(F.col(ACTUAL), F.col(PREDICTED)).alias("test_r2"),
            F.min("model_order").alias("model_order"),
        )
    )
    return with_model_rank(
        scores, [RUN_ID], "test_r2", ["model_order", MODEL_NAME]
    ).drop("model_order")


def apply_quality_gate(
    predictions: DataFrame, bars: DataFrame, min_r2: float = metrics.MIN_R2
) -> DataFrame:
    """Return each run's best model and whether it ``passed`` the quality gate. Runs with no score fail."""
    best_df = rank_models(get_complete_pairs(predictions, bars)).filter(
        (F.col("place") == 1) & F.col("test_r2").isNotNull()
    )
    runs = predictions.select(RUN_ID).distinct().join(best_df, RUN_ID, "left")
    passed = metrics.passes_quality_gate(F.col("test_r2"), min_r2)
    return runs.select(
        RUN_ID, F.col(MODEL_NAME).alias("best_model"), "test_r2", passed.alias("passed")
    )


def _clean_predictions(predictions: DataFrame) -> DataFrame:
    return nan_as_null(deduplicate_by_key(predictions, ["prediction_id"]))


def _closes(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_KEY, F.col(TARGET).alias(ACTUAL))
