"""Resample bars by calendar period."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import calendar
from barlytics.functions.calendar import CalendarRule
from barlytics.schema import BAR_VALUES, SYMBOL, TRADE_DATE


@dataclass(frozen=True)
class ResampleSpec:
    """An aggregation to compute per calendar period. ``fields`` maps each output column to its source column."""

    rule: CalendarRule
    statistic: Callable[[str], Column]
    fields: Mapping[str, str]


_ALL_FIELDS = {field: field for field in BAR_VALUES}

YEAR_MIN = ResampleSpec(calendar.YEAR_END, F.min, _ALL_FIELDS)
YEAR_MAX = ResampleSpec(calendar.YEAR_END, F.max, _ALL_FIELDS)
QUARTER_MAX = ResampleSpec(calendar.QUARTER_START, F.max, {"max_high": "high_price"})
BUSINESS_YEAR_MAX = ResampleSpec(calendar.BUSINESS_YEAR_END, F.max, _ALL_FIELDS)
BUSINESS_QUARTER_MAX = ResampleSpec(calendar.BUSINESS_QUARTER_START, F.max, _ALL_FIELDS)
YEAR_MEAN = ResampleSpec(calendar.YEAR_END, F.avg, {"mean_open": "open_price"})
MONTH_MAX = ResampleSpec(calendar.MONTH_END, F.max, {"max_open": "open_price"})


def resample(bars: DataFrame, how: ResampleSpec) -> DataFrame:
    """Aggregate bars to one row per symbol and period, with nulls for periods in which the symbol has no data.

    All symbols share one period index, spanning the table's first to last date. Empty periods are filled by lookups
    in a small per-symbol map of results, which avoids a join.
    """
    period_col = how.rule.name
    aggs = F.struct(
        *(how.statistic(source).alias(name) for name, source in how.fields.items())
    )
    by_symbol = (
        bars.groupBy(SYMBOL, how.rule.label(F.col(TRADE_DATE)).alias(period_col))
        .agg(aggs.alias("figures"))
        .groupBy(SYMBOL)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(period_col, "figures"))).alias(
                "by_period"
            )
        )
    )
    all_periods = by_symbol.withColumn(
        "axis", _period_labels(bars, how.rule)
    ).withColumn(period_col, F.explode_outer("axis"))
    period_stats = F.try_element_at("by_period", F.col(period_col))
    return all_periods.select(
        SYMBOL, period_col, *(period_stats[name].alias(name) for name in how.fields)
    )


def _period_labels(bars: DataFrame, rule: CalendarRule) -> Column:
    """Return the labels of all periods in the table's date range as a scalar subquery."""
    days = F.sequence(F.min(TRADE_DATE), F.max(TRADE_DATE))
    return (
        bars.agg(days.alias("days"))
        .select(F.array_distinct(F.transform("days", rule.label)))
        .scalar()
    )
