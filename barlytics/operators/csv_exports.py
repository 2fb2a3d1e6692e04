"""Validation and parsing of exports: train/test CSV file pairs, each file stored as a string with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import csv_text
from barlytics.functions.named_values import absent_names, value_named
from barlytics.schema import (
    BAR_VALUES,
    COLUMN_HEADERS,
    MODEL_INPUTS,
    SPLIT,
    SYMBOL,
    TARGET,
    TEST,
    TRAIN,
)

EXPORT_ID = "export_id"
ACCEPTED = "ok"


def with_header_check(exports: DataFrame) -> DataFrame:
    """Add ``train_missing`` and ``test_missing`` (the model inputs missing from each header) and a ``status``.

    The status is the first match among ``bad_train``, ``bad_test``, ``no_target`` and ``ok``.
    """
    inputs = [COLUMN_HEADERS[field] for field in MODEL_INPUTS]
    train_cols = F.col("_train_names")
    test_cols = F.col("_test_names")
    has_target = F.array_contains(
        train_cols, COLUMN_HEADERS[TARGET]
    ) & F.array_contains(test_cols, COLUMN_HEADERS[TARGET])
    status = (
        F.when(F.col("train_missing") != "", "bad_train")
        .when(F.col("test_missing") != "", "bad_test")
        .when(~has_target, "no_target")
        .otherwise(ACCEPTED)
    )
    headers = {
        f"_{split}_names": csv_text.parse_header(F.col(f"{split}_csv"))
        for split in (TRAIN, TEST)
    }
    missing = {
        "train_missing": absent_names(train_cols, inputs),
        "test_missing": absent_names(test_cols, inputs),
    }
    return (
        exports.withColumns(headers)
        .withColumns(missing)
        .withColumn("status", status)
        .drop(*headers)
    )


def header_report(exports: DataFrame) -> DataFrame:
    """Return one row per export with the result of :func:`with_header_check`."""
    return with_header_check(exports).select(
        EXPORT_ID, "train_missing", "test_missing", "status"
    )


def filter_accepted_exports(exports: DataFrame) -> DataFrame:
    """Keep exports whose train and test headers both contain all model inputs and the target."""
    return (
        with_header_check(exports)
        .filter(F.col("status") == ACCEPTED)
        .select(*exports.columns)
    )


def parse_bars(exports: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, matching columns by name. Missing or non-numeric values become null."""
    numbered_lines = _files(exports).select(
        EXPORT_ID,
        SPLIT,
        SYMBOL,
        "names",
        F.posexplode("data_lines").alias("position", "line"),
    )
    split_lines = numbered_lines.withColumn("cells", csv_text.cells(F.col("line")))
    raw_fields = split_lines.withColumns(
        {
            field: csv_text.trimmed(
                value_named(F.col("names"), F.col("cells"), COLUMN_HEADERS[field])
            )
            for field in BAR_VALUES
        }
    )
    numeric_cols = (csv_text.number(F.col(field)).alias(field) for field in BAR_VALUES)
    return raw_fields.select(
        EXPORT_ID,
        SPLIT,
        (F.col("position") + 1).alias("line_no"),
        SYMBOL,
        *numeric_cols,
    )


def infer_columns(exports: DataFrame) -> DataFrame:
    """Return one row per file and column position with its non-null count and inferred type (integer, float or text).

    Each file is stored in a single row, so this uses array functions and needs no shuffle.
    """

    def get_column_value(cells: Column) -> Column:
        return csv_text.trimmed(F.get(cells, F.col("position")))

    columns_df = (
        _files(exports)
        .withColumn("grid", F.transform("data_lines", csv_text.cells))
        .select(
            EXPORT_ID,
            SPLIT,
            "grid",
            F.posexplode("names").alias("position", "column_name"),
        )
        .withColumn(
            "present",
            F.filter(
                F.transform("grid", get_column_value),
                lambda cell: ~csv_text.is_missing(cell),
            ),
        )
    )
    n_lines = F.size("grid").cast("bigint")
    n_non_null = F.size("present").cast("bigint")
    inferred_type = (
        F.when((n_lines == 0) | ~F.forall("present", csv_text.is_decimal), "text")
        .when(
            (n_non_null == n_lines) & F.forall("present", csv_text.is_integer),
            "integer",
        )
        .otherwise("float")
    )
    return columns_df.select(
        EXPORT_ID,
        SPLIT,
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        n_lines.alias("n_lines"),
        n_non_null.alias("non_null"),
        inferred_type.alias("inferred_type"),
    )


def _files(exports: DataFrame) -> DataFrame:
    """Explode exports into one row per file, with its header ``names`` and ``data_lines``."""
    csv_by_split = F.create_map(F.lit(TRAIN), "train_csv", F.lit(TEST), "test_csv")
    files = exports.select(
        EXPORT_ID, SYMBOL, F.explode(csv_by_split).alias(SPLIT, "text")
    )
    return files.withColumns(
        {
            "names": csv_text.parse_header(files.text),
            "data_lines": csv_text.data_lines(files.text),
        }
    )
