"""Readers for the input tables. Each is a Parquet file or folder named ``<table>.parquet`` in the data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.cleaning import clean_bars
from barlytics.schema import SYMBOL, TABLE_SCHEMAS, TRADE_DATE


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def contains(self, date_col: Column) -> Column:
        """Return a range predicate on ``date_col`` that Spark can push down to the scan."""
        after_start = F.lit(True) if self.start is None else date_col >= self.start
        before_end = F.lit(True) if self.end is None else date_col < self.end
        return after_start & before_end


ALL_DATES = DateRange()

# Standard periods: served models are trained on TRAINING_PERIOD; reports and model comparisons use STUDY_PERIOD.
TRAINING_PERIOD = DateRange(date(2020, 1, 1), date(2024, 6, 1))
STUDY_PERIOD = DateRange(date(2020, 1, 1), date(2024, 1, 1))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts a single file through a glob; the braces form a glob matching exactly this name.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def read_bars(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = ALL_DATES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Read the daily bars, deduplicated by symbol and date, with NaN replaced by null."""
    raw_df = read_table(spark, data_dir, "daily_bars")
    return clean_bars_in_period(
        raw_df if symbols is None else raw_df.filter(F.col(SYMBOL).isin(list(symbols))),
        period,
    )


def clean_bars_in_period(raw_df: DataFrame, period: DateRange) -> DataFrame:
    """Filter raw bars to ``period``, deduplicate by symbol and date, and replace NaN with null."""
    return clean_bars(raw_df.filter(period.contains(F.col(TRADE_DATE))))
