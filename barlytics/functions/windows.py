"""Rolling and expanding statistics. Window frames are row-based: rows with nulls count, but missing dates do not."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.schema import SYMBOL, TRADE_DATE


def symbol_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy(SYMBOL).orderBy(TRADE_DATE)


def rolling(
    agg_fn: Callable[[str], Column],
    column: str,
    window: WindowSpec,
    size: int,
    min_values: int | None = None,
    skip: int = 0,
) -> Column:
    """Aggregate over a frame of ``size`` rows ending ``skip`` rows before the current row.

    The result is null unless the frame has at least ``min_values`` non-null values (default: ``size``).
    """
    frame = window.rowsBetween(-skip - size + 1, -skip)
    if min_values == 1:
        return agg_fn(column).over(frame)
    return F.when(
        F.count(column).over(frame) >= (min_values or size), agg_fn(column).over(frame)
    )


def expanding(
    agg_fn: Callable[[str], Column], column: str, window: WindowSpec
) -> Column:
    """Aggregate over all rows up to and including the current row."""
    return agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
