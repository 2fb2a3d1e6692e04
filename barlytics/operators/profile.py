"""Completeness and summary statistics per symbol and field."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.numbers import (
    approximate_quantiles,
    interpolate_quantile,
    sample_stddev,
    collect_sorted_values,
)
from barlytics.schema import BAR_VALUES, SYMBOL, TRADE_DATE

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def completeness(bars: DataFrame, fields: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Return each field's data type and non-null count per symbol, with the symbol's row count and date range."""
    dtypes = dict(bars.dtypes)

    def build_aggs(field: str) -> list[Column]:
        return [
            F.lit(dtypes[field]).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(field).alias("non_null"),
            F.min(TRADE_DATE).alias("first_date"),
            F.max(TRADE_DATE).alias("last_date"),
        ]

    return _aggregate_by_symbol_and_field(bars, fields, build_aggs)


def describe(
    rows: DataFrame, fields: Sequence[str] = BAR_VALUES, rank_error: float = 0.0
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per symbol and field, ignoring nulls.

    By default the quartiles are exact and interpolated. This holds all of a symbol's values in memory, which is fine
    for daily bars. For arbitrarily large groups, set ``rank_error`` to approximate them with a bounded-size sketch.
    """

    def build_aggs(field: str) -> list[Column]:
        value = F.col(field).cast("double")
        sorted_values = (
            approximate_quantiles(value, QUARTILES.values(), rank_error)
            if rank_error
            else collect_sorted_values(value)
        )
        return [
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean_value"),
            sample_stddev(value).alias("std_value"),
            F.min(value).alias("min_value"),
            sorted_values.alias("ordered"),
            F.max(value).alias("max_value"),
        ]

    summary = _aggregate_by_symbol_and_field(rows, fields, build_aggs)
    quartiles = [
        (
            summary.ordered[i]
            if rank_error
            else interpolate_quantile(summary.ordered, probability)
        ).alias(name)
        for i, (name, probability) in enumerate(QUARTILES.items())
    ]
    leading_cols = (
        SYMBOL,
        "field_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
    )
    return summary.select(*leading_cols, *quartiles, "max_value")


def _aggregate_by_symbol_and_field(
    rows: DataFrame, fields: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Aggregate all fields per symbol, then unpivot. Aggregating first avoids multiplying the input rows."""
    field_stats = F.array(
        *(
            F.struct(F.lit(field).alias("field_name"), *build_aggs(field))
            for field in fields
        )
    )
    return (
        rows.groupBy(SYMBOL)
        .agg(field_stats.alias("fields"))
        .select(SYMBOL, F.inline("fields"))
    )
