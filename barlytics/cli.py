"""Command-line interface with one subcommand per job. The cluster and settings come from the Spark configuration."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs import compare, explore, ingest, score
from barlytics.jobs.export_tree import build_exact_tree_nodes
from barlytics.jobs.feature_store import FeatureStore
from barlytics.jobs.load_csv import MAX_COLUMNS, load_csv
from barlytics.jobs.search import ResumableSearch
from barlytics.jobs.train import TrainingOutcome, train_and_select
from barlytics.jobs.train_from_files import train_from_files
from barlytics.jobs.train_per_symbol import train_and_select_per_symbol
from barlytics.jobs.transform_exports import transform_exports
from barlytics.jobs.tune_chains import tune_chains_on_bars
from barlytics.models.families import FAMILIES_BY_NAME, TUNED_FAMILIES
from barlytics.models.pipeline import MedianFiller, Regressor, Standardizer
from barlytics.operators.features import model_table
from barlytics.operators.splits import SEED
from barlytics.schema import SYMBOL
from barlytics.sources.folders import is_published, publish_table
from barlytics.sources.tables import (
    STUDY_PERIOD,
    TRAINING_PERIOD,
    DateRange,
    clean_bars_in_period,
    read_bars,
    read_table,
    stream_table,
)
from barlytics.streaming.bars import (
    LatestBarsStream,
    CloseHistoryStream,
    MonthlyHighsStream,
)
from barlytics.streaming.exports import ExportIngestionStream
from barlytics.streaming.metrics import MetricsStream
from barlytics.streaming.requests import LiveActuals, LiveModelPanel, LiveScoring

_FAMILIES = {family.name: family for family in TUNED_FAMILIES}
_LIVE_TABLES = {
    "bars": LatestBarsStream,
    "monthly-highs": MonthlyHighsStream,
    "close-history": CloseHistoryStream,
}


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def period(self) -> DateRange:
        return DateRange(self.options.start, self.options.end)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.options.data, name)

    def source(self) -> DataFrame:
        bars = self.table("daily_bars")
        return (
            bars.filter(bars[SYMBOL].isin(self.options.symbols))
            if self.options.symbols
            else bars
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if the trained model fails the quality gate."""
    options = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"barlytics {options.command}").getOrCreate()
    return options.run(_CommandContext(spark, options)) or 0


def _explore(call: _CommandContext) -> None:
    """Write profile, resampling, smoothing and stationarity reports."""
    explore.explore(call.source(), call.period, call.options.output).show()


def _ingest(call: _CommandContext) -> None:
    """Write the bars as raw, train and test CSV folders."""
    _print_split_paths(ingest.ingest(call.source(), call.period, call.options.output))


def _split_table(call: _CommandContext) -> None:
    """Randomly split a Parquet table into exact-size sets, and write raw, train and test CSV folders."""
    options = call.options
    df = call.spark.read.parquet(call.options.table)
    _print_split_paths(
        ingest.ingest_table(df, options.output, options.test_share, options.seed)
    )


def _print_split_paths(folders: ingest.SplitFolders) -> None:
    print(f"train: {folders.train}\ntest: {folders.test}")


def _prepare(call: _CommandContext) -> None:
    """Ingest, save the fitted preprocessor, and write the scaled train and test rows."""
    prepared = ingest.prepare(call.source(), call.period, call.options.output)
    publish_table(prepared.rows, f"{call.options.output}/matrices").show()


def _train(call: _CommandContext) -> int:
    """Tune the model families and save the best if it passes the quality gate."""
    arguments = (
        call.source(),
        call.period,
        call.options.output,
        [_FAMILIES[name] for name in call.options.families],
    )
    if call.options.per_symbol:
        train_and_select_per_symbol(*arguments).show(truncate=False)
        return 0
    return _report_outcome(train_and_select(*arguments))


def _train_from_files(call: _CommandContext) -> int:
    """Tune the model families on given train and test CSV files, and save the best if it passes the quality gate."""
    options = call.options
    families = [_FAMILIES[name] for name in call.options.families]
    return _report_outcome(
        train_from_files(
            call.spark, options.train, options.test, options.output, families
        )
    )


def _report_outcome(outcome: TrainingOutcome) -> int:
    outcome.report.show(truncate=False)
    print(outcome)
    return int(not outcome.saved)


def _load_csv(call: _CommandContext) -> None:
    """Load CSV files with arbitrary columns into one table, inferring the schema."""
    options = call.options
    load_csv(
        call.spark, options.files, options.output, options.quoted, options.max_columns
    ).show(truncate=False)


def _tune_pipelines(call: _CommandContext) -> None:
    """Cross-validate each family with imputation, with and without scaling, and save the best pipeline as one model."""
    preprocessing = {
        "scaled": [MedianFiller(), Standardizer()],
        "unscaled": [MedianFiller()],
    }
    pipelines = {
        f"{name}_{family}": [*stages, Regressor(family=family)]
        for family in call.options.families
        for name, stages in preprocessing.items()
    }
    tune_chains_on_bars(
        call.source(), call.period, pipelines, call.options.output
    ).drop("medians", "divisors").show()


def _export_tree(call: _CommandContext) -> None:
    """Write the nodes of the fully grown tree with exact thresholds."""
    publish_table(
        build_exact_tree_nodes(call.source(), call.period), call.options.output
    ).show()


def _index_neighbours(call: _CommandContext) -> None:
    """Index the model table for nearest-neighbour predictions."""
    score.index_and_save(
        model_table(clean_bars_in_period(call.source(), call.period)),
        call.options.output,
    )


def _score_neighbours(call: _CommandContext) -> None:
    """Score a Parquet feature table with a saved nearest-neighbour index."""
    features_df = call.spark.read.parquet(call.options.table)
    publish_table(
        score.score_by_neighbours(features_df, call.options.model), call.options.output
    ).show()


def _tune_family(call: _CommandContext) -> None:
    """Tune one model family, resuming any earlier run in the same output folder."""
    search = ResumableSearch(
        call.spark, call.options.output, _FAMILIES[call.options.family]
    )
    search.run(call.source(), call.period).filter("chosen").show()


def _compare_models(call: _CommandContext) -> None:
    """Rank five untuned models on lag and rolling features."""
    source = call.source()
    output = call.options.output
    past_only = call.options.past_only
    if call.options.per_symbol:
        publish_table(
            compare.compare_per_symbol(source, call.period, past_only=past_only), output
        ).show()
    else:
        compare.compare(source, call.period, output, past_only=past_only).orderBy(
            "place"
        ).show()


def _score(call: _CommandContext) -> None:
    """Score the requests with a saved model."""
    options = call.options
    if options.training:
        job = (
            score.score_with_symbol_winners
            if options.per_symbol
            else score.score_with_winner
        )
    else:
        job = (
            score.score_requests_per_symbol
            if options.per_symbol
            else score.score_requests
        )
    responses = job(
        call.table("score_requests"), options.training or options.model, options.output
    )
    responses.groupBy("status").count().show()


def _transform_exports(call: _CommandContext) -> None:
    """Validate, impute and scale every exported pair of CSV files."""
    transform_exports(call.table("csv_exports"), call.options.output).show()


def _refresh(call: _CommandContext) -> None:
    """Merge the feed into the stored bars and features, building both from the history on the first run."""
    store = FeatureStore(call.spark, call.options.output)
    if not is_published(call.spark, store.features.folder):
        store.build(call.table("daily_bars"))
    store.refresh(call.table("bar_feed"))


def _serve(call: _CommandContext) -> None:
    """Score requests as they arrive."""
    scorer = LiveScoring(call.spark, call.options.output)
    scorer.start(
        call.stream("score_requests"), call.options.model, call.options.every
    ).awaitTermination()


def _serve_multi_model(call: _CommandContext) -> None:
    """Score requests with each of several saved models as they arrive."""
    scorer = LiveModelPanel(call.spark, call.options.output)
    scorer.start(
        call.stream("score_requests"), dict(call.options.model), call.options.every
    ).awaitTermination()


def _stream_table(call: _CommandContext) -> None:
    """Incrementally update a table as new files arrive."""
    spark = call.spark
    output = call.options.output
    interval = call.options.every
    match call.options.table:
        case "exports":
            queries = ExportIngestionStream(spark, output).start(
                call.stream("csv_exports"), interval
            )
        case "actuals":
            queries = [
                LiveActuals(spark, output).start(
                    call.stream("score_requests"), call.stream("bar_feed"), interval
                )
            ]
        case "metrics":
            bars = read_bars(spark, call.options.data)
            queries = [
                MetricsStream(spark, output).start(
                    call.stream("prediction_log"), bars, interval
                )
            ]
        case name:
            queries = [
                _LIVE_TABLES[name](spark, output).start(
                    call.stream("bar_feed"), interval
                )
            ]
    for query in queries:
        query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlytics", description="Analyse and model daily price bars on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[_CommandContext], int | None], *input_flags: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for flag in input_flags:
            command.add_argument(
                flag, required=True, help="a CSV file, folder or pattern"
            )
        command.add_argument("--output", required=True, help="folder for the results")
        return command

    def add_data_command(
        name: str,
        handler: Callable[[_CommandContext], int | None],
        period: DateRange | None = None,
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        if period:
            date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
            command.add_argument(
                "--start",
                default=period.start,
                help="first day (default %(default)s)",
                **date_kwargs,
            )
            command.add_argument(
                "--end",
                default=period.end,
                help="day after the last (default %(default)s)",
                **date_kwargs,
            )
            command.add_argument("--symbols", nargs="+", help="use only these symbols")
        return command

    add_data_command("explore", _explore, STUDY_PERIOD)
    add_data_command("ingest", _ingest, TRAINING_PERIOD)
    add_data_command("prepare", _prepare, TRAINING_PERIOD)
    train_parser = add_data_command("train", _train, TRAINING_PERIOD)
    for command in (
        train_parser,
        add_command("train-files", _train_from_files, "--train", "--test"),
    ):
        command.add_argument(
            "--families", nargs="+", choices=_FAMILIES, default=list(_FAMILIES)
        )
    load_parser = add_command("load-csv", _load_csv, "--files")
    load_parser.add_argument(
        "--quoted",
        action="store_true",
        help="cells in double quotes may hold commas and line breaks",
    )
    load_parser.add_argument(
        "--max-columns",
        type=int,
        default=MAX_COLUMNS,
        help="fail beyond this many columns",
    )
    split_parser = add_command("split-table", _split_table)
    neighbours_parser = add_command("neighbours", _score_neighbours)
    for command in (split_parser, neighbours_parser):
        command.add_argument("--table", required=True, help="a Parquet file or folder")
    split_parser.add_argument("--test-share", type=float, default=0.3)
    split_parser.add_argument("--seed", type=int, default=SEED)
    tune_parser = add_data_command("tune-chains", _tune_pipelines, TRAINING_PERIOD)
    tune_parser.add_argument(
        "--families", nargs="+", choices=FAMILIES_BY_NAME, default=["linear", "knn"]
    )
    add_data_command("export-tree", _export_tree, TRAINING_PERIOD)
    add_data_command("index-neighbours", _index_neighbours, DateRange())
    add_data_command("search", _tune_family, TRAINING_PERIOD).add_argument(
        "--family", required=True, choices=_FAMILIES
    )
    compare_parser = add_data_command("compare", _compare_models, STUDY_PERIOD)
    score_parser = add_data_command("score", _score)
    compare_parser.add_argument(
        "--past-only",
        action="store_true",
        help="keep each bar's own close out of its features",
    )
    add_data_command("transform-exports", _transform_exports)
    add_data_command("refresh", _refresh)
    serve_parser = add_data_command("serve", _serve)
    follow_parser = add_data_command("follow", _stream_table)
    follow_parser.add_argument(
        "table", choices=[*_LIVE_TABLES, "actuals", "metrics", "exports"]
    )

    for command in (train_parser, compare_parser, score_parser):
        command.add_argument(
            "--per-symbol",
            action="store_true",
            help="one model per symbol, not one for all",
        )
    model_group = score_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="folder of the saved model")
    model_group.add_argument(
        "--training",
        help="output folder of a training run, to score with its winner and name it",
    )
    for command in (serve_parser, neighbours_parser):
        command.add_argument("--model", required=True, help="folder of the saved model")
    panel_parser = add_data_command("serve-panel", _serve_multi_model)
    panel_parser.add_argument(
        "--model", required=True, action="append", nargs=2, metavar=("NAME", "FOLDER")
    )
    for command in (serve_parser, panel_parser, follow_parser):
        command.add_argument(
            "--every",
            help="trigger interval, such as '1 minute'; without it, catch up and stop",
        )
    return parser
