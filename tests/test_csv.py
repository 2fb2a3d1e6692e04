"""Tests for CSV directories, CSV exports and the ingestion jobs. The malformed files are synthetic test data."""

import numpy as np
import pytest
from barlytics.jobs.transform_exports import transform_exports
from barlytics.models.preprocess import SCALED_INPUTS
from barlytics.operators import csv_exports
from barlytics.plans import preparation
from barlytics.schema import TABLE_SCHEMAS
from barlytics.session import create_local_dataframe
from barlytics.sources.folders import require_latest_version
from barlytics.sources.tables import read_table
from tests import brute_force
from tests.support import KEY, assert_same_rows, column, to_pandas

HEADER = "Open,High,Low,Close,Adj Close,Volume"


def make_export(spark, train_csv, test_csv=None):
    return create_local_dataframe(
        spark, [(1, None, "A", train_csv, test_csv)], TABLE_SCHEMAS["csv_exports"]
    )


def test_ingestion_preserves_bars_and_holds_out_30_percent(spark, data_dir):
    result = to_pandas(preparation.ingest_and_split(spark, data_dir))
    assert_same_rows(
        result.drop(columns="split_name"),
        brute_force.bars(data_dir, brute_force.TRAINING_PERIOD),
        KEY,
        0,
    )
    for _, group in result.groupby("symbol"):
        assert (group.split_name == "test").sum() == -(-3 * len(group) // 10)


def test_preprocessing_scales_with_pooled_training_statistics(spark, data_dir):
    result = to_pandas(preparation.ingest_and_preprocess(spark, data_dir), KEY)
    bars = brute_force.bars(data_dir, brute_force.TRAINING_PERIOD).dropna(
        subset="close_price", ignore_index=True
    )
    assert result[KEY].equals(bars[KEY]) and result.label.equals(bars.close_price)
    expected = brute_force.fit_scaler(bars[result.split_name == "train"])(bars)
    np.testing.assert_allclose(result[list(SCALED_INPUTS)], expected, atol=1e-10)


def test_parse_bars_accepts_only_decimal_numbers(spark):
    expected_by_cell = {
        " 1.\t": 1.0,
        "+.5": 0.5,
        "-1E+2": -100.0,
        "NaN": None,
        "1d": None,
        '"5"': None,
        "inf": None,
        " ": None,
    }
    parsed_df = csv_exports.parse_bars(
        make_export(spark, "\r\n\nOpen,Open\r\n" + "\n\n".join(expected_by_cell))
    )
    assert column(parsed_df, "open_price", "line_no") == list(expected_by_cell.values())
    assert column(parsed_df, "line_no", "line_no") == list(
        range(1, len(expected_by_cell) + 1)
    )


@pytest.mark.parametrize(
    ("train", "test", "expected"),
    [
        (HEADER, f"Date,\t{HEADER} \n1", ("", "", "ok")),
        (
            "open,High,Low,Close",
            None,
            ("Open,Adj Close,Volume", "Open,High,Low,Adj Close,Volume", "bad_train"),
        ),
        (HEADER, HEADER.replace("Low", "Lo"), ("", "Low", "bad_test")),
        (HEADER, "Open,High,Low,Adj Close,Volume", ("", "", "no_target")),
    ],
)
def test_header_validation(spark, train, test, expected):
    assert (
        csv_exports.header_report(make_export(spark, train, test)).first()[1:]
        == expected
    )


def test_line_and_cell_splitting_matches_python_reference(spark):
    rng = np.random.default_rng(0)
    fragments = ["\n", "\r\n", "\r", ",", " ", "\t", "\u2028", "Open", "1"]
    texts = ["".join(rng.choice(fragments, rng.integers(0, 9))) for _ in range(2000)]
    texts.append("\r\n" * 20_000 + "x" * 30_000 + "\n1")
    expected = set()
    for export_id, text in enumerate(texts):
        lines = [line for line in text.replace("\r\n", "\n").split("\n") if line]
        names = lines[0].split(",") if lines else []
        expected |= {
            (export_id, column_no, name.strip(" \t"), len(lines) - 1)
            for column_no, name in enumerate(names, 1)
        }
    exports_df = create_local_dataframe(
        spark,
        [(n, None, "A", t, None) for n, t in enumerate(texts)],
        TABLE_SCHEMAS["csv_exports"],
    )
    columns_df = csv_exports.infer_columns(exports_df).select(
        "export_id", "column_no", "column_name", "n_lines"
    )
    assert set(columns_df.collect()) == expected


def test_column_types_are_inferred_from_all_lines(spark):
    columns_df = csv_exports.infer_columns(
        make_export(spark, "a,b,c,d,e\n1,1,1,1,NA\n-2,,2.0,x", "only_header")
    )
    order = ["split_name", "column_no"]
    assert column(columns_df, "inferred_type", order) == [
        "text",
        "integer",
        "float",
        "float",
        "text",
        "float",
    ]
    assert column(columns_df, "non_null", order) == [0, 2, 1, 2, 2, 0]


def test_transform_exports_saves_preprocessors_and_quarantines_rejected_exports(
    spark, odd_dir, tmp_path
):
    transform_exports(read_table(spark, odd_dir, "csv_exports"), str(tmp_path))
    version_path = require_latest_version(spark, str(tmp_path))
    rejected_df, preprocessors_df = (
        spark.read.parquet(f"{version_path}/{name}")
        for name in ("refused", "preprocessors")
    )
    assert column(rejected_df, "status", "export_id") == [
        "bad_train",
        "bad_test",
        "no_target",
        "bad_test",
    ]
    assert (
        preprocessors_df.where("export_id = 0").first().figures.open_price.fill_value
        == 2.0
    )
