"""Backtest the linear model on bars after its training period."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import metrics
from barlytics.functions.calendar import QUARTER_START, CalendarRule
from barlytics.models.linear import Factor, GroupLinearModels, collect_factors
from barlytics.operators import splits
from barlytics.operators.evaluation import ACTUAL, holdout_metrics
from barlytics.operators.features import FEATURES
from barlytics.schema import BAR_KEY, LABEL, PREDICTED, SYMBOL, TRADE_DATE
from barlytics.session import create_local_dataframe
from barlytics.sources.scratch import materialize


def build_residual_report(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Split a model table chronologically, fit one model per symbol, and return the test rows with their residuals.

    ``accuracy_pct`` is the symbol's test R-squared times 100. Symbols with too few training rows are excluded.
    """
    split_df = materialize(splits.split_by_time(features_df), "model-table")
    models = GroupLinearModels.fit(
        splits.get_train_rows(split_df), SYMBOL, features, splits.MIN_ROWS_PER_MODEL
    )
    actual, predicted = F.col(LABEL), F.col(PREDICTED)
    window = Window.partitionBy(SYMBOL)
    has_variance = F.min(actual).over(window) < F.max(actual).over(window)
    r2 = 1 - F.try_divide(
        metrics.mse(actual, predicted).over(window), F.var_pop(actual).over(window)
    )
    return (
        models.transform(splits.get_test_rows(split_df))
        .dropna(subset=["n_train"])
        .select(
            *BAR_KEY,
            actual.alias(ACTUAL),
            predicted,
            (actual - predicted).alias("difference"),
            F.when(has_variance, r2 * 100).alias("accuracy_pct"),
        )
    )


def run_walk_forward(
    features_df: DataFrame,
    features: Sequence[str] = FEATURES,
    rule: CalendarRule = QUARTER_START,
) -> DataFrame:
    """Evaluate each period of a model table with a model fitted on all earlier rows across all symbols.

    One scan factorizes each period's rows, and the factors are accumulated over time; a second scan scores all models.
    """
    periods_df = materialize(
        features_df.withColumn(rule.name, rule.label(F.col(TRADE_DATE))), "model-table"
    )
    factors = collect_factors(periods_df, features, rule.name)
    periods = sorted(factors)
    cumulative_factors = accumulate(
        (factors[period] for period in periods), lambda acc, x: Factor.merged([acc, x])
    )
    model_rows = [
        (period, factor.n_rows, *factor.solve())
        for period, factor in zip(periods[1:], cumulative_factors)
        if factor.n_rows >= splits.MIN_ROWS_PER_MODEL
    ]
    ddl = f"{rule.name} date, n_train bigint, intercept double, slopes array<double>"
    models = GroupLinearModels(
        create_local_dataframe(features_df.sparkSession, model_rows, ddl),
        rule.name,
        features,
    )
    scored_df = models.transform(periods_df).dropna(subset=["n_train"])
    return scored_df.groupBy(rule.name, "n_train").agg(
        F.count("*").alias("n_test"), *holdout_metrics()
    )
