"""Queries that parse, validate and transform exported train/test CSV pairs."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.transform_exports import transform_exports
from barlytics.operators import csv_exports
from barlytics.plans import sql_parts as sql
from barlytics.schema import MODEL_INPUTS
from barlytics.sources.scratch import new_scratch_path
from barlytics.sources.tables import read_table, stream_table
from barlytics.streaming.exports import ExportIngestionStream

_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_CELL_TEMPLATE = "cells[list_position(names, '{heading}')]"
_MISSING_COLUMN_TEMPLATE = (
    "CASE WHEN NOT list_contains(names, '{heading}') THEN '{heading}' END"
)

_PARSED_EXPORTS = rf"""
texts AS (
  SELECT export_id, symbol, unnest(['train', 'test']) AS split_name, unnest([train_csv, test_csv]) AS text
  FROM csv_exports
),
grids AS (
  SELECT *, [[trim(cell, ' ' || chr(9)) FOR cell IN string_split(line, ',')]
             FOR line IN regexp_split_to_array(coalesce(text, ''), '\r?\n') IF line <> ''] AS grid
  FROM texts
),
files AS (SELECT export_id, symbol, split_name, coalesce(grid[1], []) AS names, grid[2:] AS body FROM grids),
headers AS (
  SELECT export_id, split_name, concat_ws(',', {sql.render_per_field(_MISSING_COLUMN_TEMPLATE, MODEL_INPUTS)}) AS missing,
         list_contains(names, 'Close') AS has_target
  FROM files
),
checked AS (
  SELECT export_id, max(missing) FILTER (split_name = 'train') AS train_missing,
         max(missing) FILTER (split_name = 'test') AS test_missing,
         CASE WHEN train_missing <> '' THEN 'bad_train' WHEN test_missing <> '' THEN 'bad_test'
              WHEN NOT bool_and(has_target) THEN 'no_target' ELSE 'ok' END AS status
  FROM headers GROUP BY export_id
),
lines AS (
  SELECT export_id, split_name, line_no::INT AS line_no, symbol,
         {sql.render_per_field(f"CASE WHEN regexp_full_match({_CELL_TEMPLATE}, {_DECIMAL_PATTERN}) THEN {_CELL_TEMPLATE}::DOUBLE END AS {{field}}")}
  FROM (SELECT * EXCLUDE (body), unnest(body) AS cells, generate_subscripts(body, 1) AS line_no FROM files)
),
accepted_lines AS (SELECT lines.* FROM lines JOIN checked USING (export_id) WHERE status = 'ok')"""


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exported files into one typed table, matching columns by header name."""
    return csv_exports.parse_bars(read_table(spark, data_dir, "csv_exports"))


READ_CSV_EXPORTS_SQL = f"WITH {_PARSED_EXPORTS} SELECT * FROM lines"


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which model columns are missing from each export's train and test headers."""
    return csv_exports.header_report(read_table(spark, data_dir, "csv_exports"))


VALIDATE_CSV_EXPORTS_SQL = f"WITH {_PARSED_EXPORTS} SELECT * FROM checked"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported file's columns with their inferred types and non-null counts."""
    return csv_exports.infer_columns(read_table(spark, data_dir, "csv_exports"))


INFER_CSV_SCHEMA_SQL = f"""
WITH {_PARSED_EXPORTS},
positions AS (SELECT *, generate_subscripts(names, 1)::INT AS column_no FROM files),
columns AS (
  SELECT *, [line[column_no] FOR line IN body
             IF line[column_no] NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null')] AS present
  FROM positions
)
SELECT export_id, split_name, column_no, names[column_no] AS column_name,
       len(body) AS n_lines, len(present) AS non_null,
       CASE WHEN n_lines = 0 OR len([1 FOR cell IN present IF regexp_full_match(cell, {_DECIMAL_PATTERN})]) < non_null
            THEN 'text'
            WHEN len([1 FOR cell IN present IF regexp_full_match(cell, '[+-]?[0-9]+')]) = n_lines THEN 'integer'
            ELSE 'float' END AS inferred_type
FROM columns
"""


def transform_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each valid export's rows using statistics from its own training file."""
    return transform_exports(
        read_table(spark, data_dir, "csv_exports"),
        new_scratch_path(spark, "transformed-exports"),
    )


TRANSFORM_CSV_EXPORTS_SQL = f"""
WITH {_PARSED_EXPORTS},
filled AS (SELECT * REPLACE ({sql.imputed_columns("export_id")}) FROM accepted_lines WHERE close_price IS NOT NULL)
SELECT export_id, split_name, line_no, {sql.scaled("export_id")}, close_price AS label FROM filled
"""


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as a stream and return each export's status and stored row counts."""
    stream = ExportIngestionStream(spark, new_scratch_path(spark, "export-intake"))
    for query in stream.start(stream_table(spark, data_dir, "csv_exports")):
        query.awaitTermination()
    return stream.read()


STREAM_CSV_INTAKE_SQL = f"""
WITH {_PARSED_EXPORTS}
SELECT export_id, status, count(*) FILTER (split_name = 'train') AS n_train,
       count(*) FILTER (split_name = 'test') AS n_test,
       count(line_no) FILTER ({sql.render_per_field("{field} IS NULL", separator=" OR ")}) AS n_incomplete
FROM checked LEFT JOIN accepted_lines USING (export_id) GROUP BY ALL
"""
