"""Load CSV files with unknown and differing schemas into one typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import csv_text
from barlytics.functions.named_values import value_named
from barlytics.session import create_local_dataframe
from barlytics.sources.csv_files import FILE, CsvFiles, inferred_type
from barlytics.sources.folders import publishing, write_table

MAX_COLUMNS = 10_000
SOURCE_FILE = "source_file"

_REPORT_SCHEMA = (
    "column_name string, n_files bigint, n_rows bigint, non_null bigint, n_text bigint, inferred_type string, "
    "stored_as string"
)


def load_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    quoted: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Infer a merged schema across all files at ``path``, and publish their records as one ``table``.

    Columns are matched by name, and columns missing from a file are null. The table also includes each record's
    ``source_file``. The returned ``report`` has one row per column. Its ``stored_as`` is the output column name, with a
    numeric suffix added on case-insensitive collisions, which would be ambiguous to Parquet readers.

    With ``quoted``, double-quoted cells may contain commas, doubled quotes and line breaks. Each record is then written
    either to the table or to ``malformed``, along with its file, error and content.

    Raises ``ValueError`` above ``max_columns`` columns, since headerless files would grow the schema without bound.
    """
    files = CsvFiles.read_quoted(spark, path) if quoted else CsvFiles.read(spark, path)
    n_rows = F.lit(files.lines.count()).cast("bigint")
    sum_exprs = (
        F.sum(name).alias(name) for name in ("non_null", "n_text", "n_integer")
    )
    column_stats = (
        files.column_counts()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_files"), *sum_exprs, F.max("longest").alias("longest")
        )
        .select(
            "column_name",
            "n_files",
            n_rows,
            "non_null",
            "n_text",
            inferred_type(n_rows),
            "longest",
        )
        .orderBy(F.desc("n_files"), "column_name")
        .take(max_columns + 1)
    )
    if len(column_stats) > max_columns:
        raise ValueError(
            f"The files at {path} name more than {max_columns} columns; do they have headers?"
        )

    output_names = _deduplicate_names([column.column_name for column in column_stats])
    cells = [
        csv_text.trimmed(
            value_named(F.col("names"), F.col("cells"), column.column_name)
        )
        for column in column_stats
    ]
    cleaned_cells = [F.when(~csv_text.is_missing(cell), cell) for cell in cells]
    typed_cells = [
        cell.cast(_infer_sql_type(column))
        for cell, column in zip(cleaned_cells, column_stats, strict=True)
    ]
    report_rows = [
        (*column[:-1], name)
        for column, name in zip(column_stats, output_names, strict=True)
    ]
    with publishing(spark, output_dir) as version_dir:
        files.lines.select(*typed_cells, FILE).toDF(
            *output_names, SOURCE_FILE
        ).write.parquet(f"{version_dir}/table")
        if quoted:
            files.malformed.write.parquet(f"{version_dir}/malformed")
        return write_table(
            create_local_dataframe(spark, report_rows, _REPORT_SCHEMA).coalesce(1),
            f"{version_dir}/report",
        )


def _infer_sql_type(column: Row) -> str:
    """Return the narrowest SQL type that can hold every value in the column."""
    if column.inferred_type != "integer":
        return {"float": "double", "text": "string"}[column.inferred_type]
    return (
        "bigint"
        if column.longest <= 18
        else "decimal(38, 0)" if column.longest <= 38 else "string"
    )


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    seen, unique_names = {SOURCE_FILE}, []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
