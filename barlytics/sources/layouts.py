"""Partitioning schemes for bar tables, and pruning filters that limit an update's reads to the affected files."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.schema import SYMBOL, TRADE_DATE

N_SYMBOL_BUCKETS = 16
SLOTS_PER_BUCKET = 4096

# Maximum ranges per filter. Above this, the closest ranges are merged at the cost of reading a few extra pages.
_MAX_RANGES = 128

YEAR = "trade_year"
BUCKET = "symbol_bucket"
SLOT = "symbol_slot"

YEAR_PARTITIONING = {YEAR: f"year({TRADE_DATE})"}
SYMBOL_PARTITIONING = {BUCKET: f"pmod(xxhash64({SYMBOL}), {N_SYMBOL_BUCKETS})"}
YEAR_AND_SYMBOL_PARTITIONING = YEAR_PARTITIONING | SYMBOL_PARTITIONING

# A slot is a low-collision hash of (symbol, year). Each partition holds one contiguous range of slots.
_PARTITION_ID_EXPR = (
    f"({YEAR_PARTITIONING[YEAR]} * {N_SYMBOL_BUCKETS} + {SYMBOL_PARTITIONING[BUCKET]})"
)
SYMBOL_SLOTS = {
    SLOT: f"{_PARTITION_ID_EXPR} * {SLOTS_PER_BUCKET} + pmod(hash({SYMBOL}), {SLOTS_PER_BUCKET})"
}


def on_days_of(rows: DataFrame) -> Column:
    """Build a partition- and page-pruning filter for the distinct dates in ``rows``, which are few enough to collect."""
    epoch_days = [
        day
        for (day,) in rows.select(F.unix_date(TRADE_DATE)).dropna().distinct().collect()
    ]
    if not epoch_days:
        return F.lit(False)
    date_exprs = [f"date_from_unix_date({day})" for day in epoch_days]
    return F.expr(
        f"{YEAR} IN ({', '.join(f'year({expr})' for expr in date_exprs)}) AND {TRADE_DATE} IN ({', '.join(date_exprs)})"
    )


def build_bucket_filter(rows: DataFrame) -> Column:
    """Build a partition filter for the buckets containing the symbols in ``rows``."""
    buckets = rows.selectExpr(YEAR_AND_SYMBOL_PARTITIONING[BUCKET]).distinct().collect()
    return F.col(BUCKET).isin([bucket for (bucket,) in buckets])


def in_slots_of(rows: DataFrame) -> Column:
    """Build a partition- and page-pruning filter for the (symbol, year) pairs in ``rows``."""
    slots = collect_distinct_values(rows, F.expr(SYMBOL_SLOTS[SLOT]))
    partition_id = F.col(YEAR) * N_SYMBOL_BUCKETS + F.col(BUCKET)
    return partition_id.isin(
        np.unique(slots // SLOTS_PER_BUCKET).tolist()
    ) & build_range_filter(SLOT, slots)


def collect_distinct_values(rows: DataFrame, expr: Column) -> np.ndarray:
    """Collect the sorted distinct values of ``expr``, which must have bounded cardinality."""
    return np.sort(rows.select(expr).distinct().toArrow().column(0).to_numpy())


def build_range_filter(column: str, sorted_values: np.ndarray) -> Column:
    """Build a range filter matching at least ``sorted_values``. Unlike a long ``IN`` list, it lets Parquet skip pages."""
    if not sorted_values.size:
        return F.lit(False)
    widest_gap_indices = np.sort(
        np.argsort(-np.diff(sorted_values), kind="stable")[: _MAX_RANGES - 1]
    )
    segments = np.split(sorted_values, widest_gap_indices + 1)
    return F.expr(
        " OR ".join(
            f"({column} >= {segment[0]} AND {column} <= {segment[-1]})"
            for segment in segments
        )
    )
