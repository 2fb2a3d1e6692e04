"""Regression metrics as aggregate expressions. Rows must have both an actual and a predicted value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.functions.numbers import all_equal

# Minimum R-squared for a model to pass the quality gate.
MIN_R2 = 0.6

# Floating-point error can push an R-squared that is exactly on the threshold slightly below it.
GATE_TOLERANCE = 1e-12


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error."""
    return F.avg((actual - predicted) * (actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def variance(actual: Column) -> Column:
    """Compute the population variance, returning exactly 0 when all values are equal."""
    return F.when(all_equal(actual), 0.0).otherwise(F.var_pop(actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute ``1 - SSE/SST``, which can be negative. Return null when the actuals are constant."""
    return 1 - F.try_divide(mse(actual, predicted), variance(actual))


def r2_score(actual: Column, predicted: Column) -> Column:
    """Compute R-squared for ranking models.

    Constant actuals score 1 if predicted exactly and 0 otherwise. The result is null for fewer than two rows.
    """
    return r2_score_from_aggregates(
        F.count(actual), mse(actual, predicted), variance(actual)
    )


def r2_score_from_aggregates(
    n_rows: Column, mean_squared_error: Column, actual_variance: Column
) -> Column:
    """Compute :func:`r2_score` from pre-aggregated statistics."""
    zero_variance_score = (mean_squared_error == 0).cast("double")
    return F.when(
        n_rows > 1,
        F.coalesce(
            1 - F.try_divide(mean_squared_error, actual_variance), zero_variance_score
        ),
    )


def passes_quality_gate(score: Column, min_r2: float = MIN_R2) -> Column:
    """Check whether an R-squared score meets the threshold. Null and NaN scores fail."""
    return F.coalesce(
        ~F.isnan(score) & (score >= min_r2 - GATE_TOLERANCE), F.lit(False)
    )
