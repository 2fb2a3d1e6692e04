"""End-to-end tests that run jobs through the CLI."""

import pytest

from barlytics.cli import main
from barlytics.operators.features import model_table
from barlytics.sources.folders import require_latest_version, read_published_table
from barlytics.sources.tables import read_bars, read_table


def run(data_dir, output_dir, *arguments):
    return main([*arguments, "--data", data_dir, "--output", str(output_dir)])


@pytest.mark.parametrize("mode", [[], ["--per-symbol"]])
def test_train_then_score(spark, odd_dir, tmp_path, mode):
    assert (
        run(
            odd_dir,
            tmp_path / "training",
            "train",
            "--families",
            "linear",
            "--symbols",
            "ZQALFA",
            *mode,
        )
        == 0
    )
    assert read_published_table(spark, f"{tmp_path}/training/report").first().saved
    for model_args in (
        ["--model", f"{tmp_path}/training/model"],
        ["--training", f"{tmp_path}/training"],
    ):
        assert run(odd_dir, tmp_path / "answers", "score", *model_args, *mode) == 0
        predictions_df = spark.read.parquet(
            f"{require_latest_version(spark, f'{tmp_path}/answers')}/predictions"
        )
        assert predictions_df.filter("status = 'scored'").count() > 100


def test_split_table_and_score_with_saved_index(spark, odd_dir, tmp_path, capsys):
    table_args = ["--table", f"{tmp_path}/rows"]
    model_table(read_bars(spark, odd_dir)).limit(10).write.parquet(table_args[1])
    assert (
        main(
            [
                "split-table",
                *table_args,
                "--test-share",
                "0.5",
                "--output",
                f"{tmp_path}/split",
            ]
        )
        == 0
    )
    assert spark.read.csv(capsys.readouterr().out.split()[-1], header=True).count() == 5
    assert run(odd_dir, tmp_path / "index", "index-neighbours") == 0
    assert (
        main(
            [
                "neighbours",
                *table_args,
                "--model",
                f"{tmp_path}/index",
                "--output",
                f"{tmp_path}/scored",
            ]
        )
        == 0
    )
    assert read_published_table(spark, f"{tmp_path}/scored").dropna().count() == 10


def test_train_exits_nonzero_when_no_model_is_saved(spark, odd_dir, tmp_path, capsys):
    assert (
        run(odd_dir, tmp_path, "train", "--start", "1990-01-01", "--end", "1991-01-01")
        == 1
    )
    assert "nothing was saved" in capsys.readouterr().out


def test_ingest_prints_output_paths(spark, odd_dir, tmp_path, capsys):
    run(odd_dir, tmp_path, "ingest")
    assert f"train: {tmp_path}/csv/v00000001/train" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "result"),
    [
        (["explore"], "v00000001/summary"),
        (["compare", "--past-only"], "v00000001/leaderboard"),
        (["compare", "--per-symbol", "--symbols", "FUND"], "v00000001"),
        (["prepare"], "matrices/v00000001"),
        (["search", "--family", "linear"], "report/v00000001"),
        (["tune-chains", "--families", "linear"], "v00000001/report"),
        (["export-tree", "--symbols", "FUND"], "v00000001"),
        (["transform-exports"], "v00000001/matrices"),
        (["refresh"], "features/v00000002"),
        (["follow", "bars"], "bars/v00000001"),
        (["follow", "actuals"], "matches/v00000001"),
        (["follow", "metrics"], "metrics/v00000001"),
        (["follow", "exports"], "receipts"),
    ],
)
def test_commands_write_their_results(spark, odd_dir, tmp_path, arguments, result):
    assert run(odd_dir, tmp_path, *arguments) == 0
    assert spark.read.parquet(str(tmp_path / result)).count()
