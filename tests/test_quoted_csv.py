"""Tests for loading quoted CSV files, including malformed records, hidden files and the column limit."""

import csv
import io
import random

import pytest

from barlytics.jobs.load_csv import load_csv
from barlytics.sources.folders import require_latest_version

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_500,
    "spark.sql.files.openCostInBytes": 1,
}


def write(directory, **files):
    directory.mkdir()
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def read_outputs(spark, output_dir):
    return (
        spark.read.parquet(f"{require_latest_version(spark, output_dir)}/{name}")
        for name in ("table", "malformed")
    )


def test_matches_columns_and_infers_types_after_unquoting(spark, tmp_path):
    input_dir = write(
        tmp_path / "in",
        one='\ufeff"Name","Close",Count\r\n"Acme, Inc.","10.5",1\r\n\r\n"",NaN,"2"\r\n',
        two='\nCount, " Name " \n3, "C:\\"\n4',
        header_only='"Name"\n',
        empty="",
    )
    report_df = load_csv(spark, input_dir, f"{tmp_path}/out", quoted=True)
    valid_df, malformed_df = read_outputs(spark, f"{tmp_path}/out")
    assert dict(report_df.select("column_name", "n_files").collect()) == {
        "Name": 3,
        "Count": 2,
        "Close": 1,
    }
    assert (
        valid_df.dtypes[:3]
        == [("Name", "string"), ("Count", "bigint"), ("Close", "double")]
        and malformed_df.isEmpty()
    )
    expected = [
        ("Acme, Inc.", 1, 10.5),
        (None, 2, None),
        ("C:\\", 3, None),
        (None, 4, None),
    ]
    assert valid_df.drop("source_file").orderBy("Count").collect() == expected


def test_quarantines_malformed_records_intact_without_affecting_type_inference(
    spark, tmp_path
):
    # These files are intentionally malformed.
    bad_records = {
        "surplus_cells": '"two\nlines",x,',
        "text_after_quote": '"b"c,x',
        "unclosed_quote": 'd,"x\ne,5',
    }
    files = {
        "mixed": "Name,Count\na,1\n" + "\nz,2\n".join(bad_records.values()) + "\n",
        "headless": '"Name,Count\nf,6',
    }
    load_csv(spark, write(tmp_path / "in", **files), f"{tmp_path}/out", quoted=True)
    valid_df, malformed_df = read_outputs(spark, f"{tmp_path}/out")
    assert sorted(valid_df.drop("source_file").collect()) == [
        (1, "a"),
        (2, "z"),
        (2, "z"),
    ]
    expected = [("mixed.csv", *item) for item in bad_records.items()] + [
        ("headless.csv", "unclosed_quote", files["headless"])
    ]
    assert sorted(
        (row.file.split("/")[-1], row.fault, row.content)
        for row in malformed_df.collect()
    ) == sorted(expected)


def test_logs_hidden_files_and_enforces_max_columns(spark, tmp_path, caplog):
    input_dir = write(tmp_path / "in", a="x,y,z\n1,2,3\n", _b="x\n1\n")
    with pytest.raises(ValueError, match="more than 2 columns"):
        load_csv(spark, input_dir, f"{tmp_path}/out", max_columns=2)
    assert "_b.csv" in caplog.text
