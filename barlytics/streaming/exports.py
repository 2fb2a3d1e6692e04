"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.operators import csv_exports
from barlytics.operators.csv_exports import ACCEPTED, EXPORT_ID
from barlytics.schema import BAR_VALUES, SPLIT, TABLE_SCHEMAS, TEST, TRAIN
from barlytics.session import create_local_dataframe
from barlytics.streaming.sinks import append_to_table

_TABLE_TRANSFORMS = {
    "bars": lambda exports: csv_exports.parse_bars(
        csv_exports.filter_accepted_exports(exports)
    ),
    "quarantine": lambda exports: csv_exports.with_header_check(exports).filter(
        F.col("status") != ACCEPTED
    ),
    "receipts": csv_exports.header_report,
}


class ExportIngestionStream:
    """Ingests CSV exports into three append-only tables, each written by its own stateless query.

    ``bars`` holds the parsed rows of accepted exports, ``quarantine`` the rejected exports in full with their missing
    column names, and ``receipts`` the validation status of every export.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir

    def start(
        self, exports: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume all three queries."""
        return [
            append_to_table(transform(exports), self._folder, name, trigger_interval)
            for name, transform in _TABLE_TRANSFORMS.items()
        ]

    def table(self, name: str) -> DataFrame:
        """Read an output table by name."""
        schema = _TABLE_TRANSFORMS[name](
            create_local_dataframe(self._spark, [], TABLE_SCHEMAS["csv_exports"])
        ).schema
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def read(self) -> DataFrame:
        """Return each export's status, its stored train and test row counts, and the number of rows with null values."""
        conditions = {
            "n_train": F.col(SPLIT) == TRAIN,
            "n_test": F.col(SPLIT) == TEST,
            "n_incomplete": F.greatest(*(F.isnull(column) for column in BAR_VALUES)),
        }
        counts_df = (
            self.table("bars")
            .groupBy(EXPORT_ID)
            .agg(*(F.count_if(cond).alias(name) for name, cond in conditions.items()))
        )
        return (
            self.table("receipts")
            .select(EXPORT_ID, "status")
            .join(counts_df, EXPORT_ID, "left")
            .fillna(0, list(conditions))
        )
