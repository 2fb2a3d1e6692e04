"""Tests for jobs that read CSV files with differing headers. All test data is synthetic."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from barlytics.cli import main
from barlytics.jobs.load_csv import load_csv
from barlytics.models import families
from barlytics.sources.folders import (
    require_latest_version,
    is_published,
    read_published_table,
)
from tests import brute_force
from tests.support import column

COLUMN_HEADERS = dict(
    zip([*brute_force.INPUTS, "close_price"], [*brute_force.FORM_FIELD_NAMES, "Close"])
)


def write(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture(scope="module")
def bars():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(50, 10, (130, 5)), columns=brute_force.INPUTS)
    pdf["close_price"] = (
        pdf.open_price + pdf.high_price + rng.normal(size=130) * np.linspace(1, 6, 130)
    )
    return pdf.assign(low_price=pdf.low_price.mask(pdf.index % 9 == 0))


@pytest.fixture(scope="module")
def folders(tmp_path_factory, bars):
    renamed_pdf = bars.rename(columns=COLUMN_HEADERS)
    base_dir = tmp_path_factory.mktemp("csv files")
    reordered_pdf = renamed_pdf[40:100].iloc[:, ::-1].assign(**{" Open\t": "ignored"})
    train_files = {
        "1.csv": renamed_pdf[:40].to_csv(index=False) + "1,2,3,4,5,N/A\n",
        "2.csv": "\r\n"
        + reordered_pdf.to_csv(index=False, lineterminator="\r\n").rstrip(),
        "3 empty.csv": "",
        "4.csv": renamed_pdf.drop(columns=["Low", "Close"]).to_csv(index=False),
    }
    return write(base_dir / "train", train_files), write(
        base_dir / "test", {"only.csv": renamed_pdf[100:].to_csv(index=False)}
    )


def test_infers_schema_across_files_without_data_loss(spark, tmp_path):
    files = {
        "a.csv": f"id, Price ,,big,id,note\n1,2,x,{10**30},ignored,7\n-2,NA,y,1\n",
        "b.csv": "big,note,price,id,Price\r\n\r\n2,hello,5,+3,1e1,beyond",
        "c.csv": "unused",
        "d.csv": "",
    }
    report_df = load_csv(spark, write(tmp_path / "in", files), f"{tmp_path}/out")
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        "id": (2, 3, 3, 0, "integer", "id"),
        "Price": (2, 3, 2, 0, "float", "Price"),
        "price": (1, 3, 1, 0, "float", "price_2"),
        "big": (2, 3, 3, 0, "integer", "big"),
        "note": (2, 3, 2, 1, "text", "note"),
        "unused": (1, 3, 0, 0, "float", "unused"),
    }
    output_df = spark.read.parquet(
        f"{require_latest_version(spark, f'{tmp_path}/out')}/table"
    )
    assert sorted(
        output_df.select("id", "Price", "price_2", "big", "note").collect()
    ) == [
        (-2, None, None, 1, None),
        (1, 2.0, None, Decimal(10**30), "7"),
        (3, 10.0, 5.0, 2, "hello"),
    ]


def test_train_files_and_load_csv_commands_publish_outputs(spark, folders, tmp_path):
    train_dir, test_dir = folders
    options = ["--train", train_dir, "--test", test_dir, "--families", "linear"]
    assert main(["train-files", *options, "--output", f"{tmp_path}/a"]) == 0
    assert main(["load-csv", "--files", test_dir, "--output", f"{tmp_path}/b"]) == 0
    assert is_published(spark, f"{tmp_path}/a/model")
    assert spark.read.parquet(f"{tmp_path}/b/v00000001/table").count() == 30
