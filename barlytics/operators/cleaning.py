"""Deduplication, NaN handling and column validation for raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.numbers import nan_to_null
from barlytics.schema import BAR_KEY


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, missing: Sequence[str]):
        super().__init__(
            f"The {table_name} table lacks these columns: {', '.join(missing)}"
        )
        self.missing = tuple(missing)


def require_columns(
    df: DataFrame, required_cols: Sequence[str], table_name: str = "input"
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with a ``MissingColumnsError`` listing all missing columns."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise MissingColumnsError(table_name, missing)
    return df


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Duplicates are combined map-side before the shuffle. Also grouping by the string columns does not change the
    result, but keeps the aggregation hash-based and allows predicate pushdown on those columns.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in key_cols
    ]
    return df.dropDuplicates([*key_cols, *string_cols])


def clean_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, and replace NaN with null.

    This limits each symbol to one row per day, so downstream per-symbol windows and groups are bounded in size.
    """
    return nan_as_null(deduplicate_by_key(bars, BAR_KEY))
