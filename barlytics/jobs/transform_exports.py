"""Transform each exported pair of train and test files into model-ready rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.preprocess import SCALED_INPUTS, GroupPreprocessors
from barlytics.operators.csv_exports import (
    ACCEPTED,
    EXPORT_ID,
    filter_accepted_exports,
    header_report,
    parse_bars,
)
from barlytics.operators.features import get_labelled_bars
from barlytics.operators.splits import get_train_rows
from barlytics.schema import LABEL, SPLIT
from barlytics.sources.folders import publishing, write_table
from barlytics.sources.scratch import materialize


def transform_exports(exports_df: DataFrame, output_dir: str) -> DataFrame:
    """Impute and scale each export's rows using statistics fitted on its own training file.

    Publishes three tables: ``refused`` (rejected exports and their missing columns), ``preprocessors`` (statistics
    per accepted export) and ``matrices``, which is returned. Rows without a close price are dropped before fitting.
    """
    bars_df = materialize(
        get_labelled_bars(parse_bars(filter_accepted_exports(exports_df))),
        "export-lines",
    )
    with publishing(exports_df.sparkSession, output_dir) as version_dir:
        header_report(exports_df).filter(F.col("status") != ACCEPTED).write.parquet(
            f"{version_dir}/refused"
        )
        stats_df = write_table(
            GroupPreprocessors.fit(get_train_rows(bars_df), EXPORT_ID).table,
            f"{version_dir}/preprocessors",
        )
        scaled_df = GroupPreprocessors(stats_df, EXPORT_ID).transform(bars_df)
        return write_table(
            scaled_df.select(EXPORT_ID, SPLIT, "line_no", *SCALED_INPUTS, LABEL),
            f"{version_dir}/matrices",
        )
