"""Queries that prepare stored bars for modelling: feature engineering, train/test splits and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.windows import symbol_history_window
from barlytics.jobs import ingest
from barlytics.models import preprocess
from barlytics.operators import splits
from barlytics.operators.cleaning import nan_as_null
from barlytics.operators.features import FEATURES, get_labelled_bars, model_table
from barlytics.plans import sql_parts as sql
from barlytics.schema import (
    BAR_KEY,
    BAR_VALUES,
    FOLD,
    LABEL,
    MODEL_INPUTS,
    SPLIT,
    SYMBOL,
    TARGET,
    TEST,
    TRADE_DATE,
    TRAIN,
)
from barlytics.sources.csv_folders import read_csv
from barlytics.sources.scratch import materialize, new_scratch_path
from barlytics.sources.tables import TRAINING_PERIOD, read_bars, read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table: four same-day inputs, four lag and rolling close features, and the close as label."""
    return model_table(read_bars(spark, data_dir))


FEATURE_TABLE_SQL = f"WITH {sql.BARS}, {sql.model_table()} SELECT * FROM model_table"


def feature_table_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table with windows that end at the previous bar, to avoid label leakage."""
    return model_table(read_bars(spark, data_dir), past_only=True)


FEATURE_TABLE_PAST_ONLY_SQL = f"""
WITH {sql.BARS}, {sql.model_table(first_row="5 PRECEDING", last_row="1 PRECEDING")} SELECT * FROM model_table
"""


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, with each symbol's latest 20% assigned to the test split."""
    return splits.split_by_time(read_bars(spark, data_dir)).select(
        *BAR_KEY, SPLIT, *BAR_VALUES
    )


SPLIT_CHRONOLOGICAL_SQL = f"""
WITH {sql.BARS}, {sql.split_by_time("bars")} SELECT symbol, trade_date, split_name, {sql.VALUE_COLUMNS} FROM split
"""


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model table's rows and features per symbol and split."""
    grouped = splits.split_by_time(model_table(read_bars(spark, data_dir))).groupBy(
        SYMBOL, SPLIT
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), F.lit(len(FEATURES)).alias("n_features")
    )


SPLIT_SHAPES_SQL = f"""
WITH {sql.BARS}, {sql.model_table()}, {sql.split_by_time("model_table")}
SELECT symbol, split_name, count(*) AS n_rows, 8 AS n_features FROM split GROUP BY symbol, split_name
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's training bars in date order and assign them to three contiguous folds."""
    folds = splits.with_contiguous_folds(
        splits.get_train_rows(splits.split_by_time(read_bars(spark, data_dir)))
    )
    return folds.select(
        *BAR_KEY, F.row_number().over(symbol_history_window()).alias("row_no"), FOLD
    )


ASSIGN_FOLDS_SQL = f"""
WITH {sql.BARS}, {sql.split_by_time("bars")}
SELECT symbol, trade_date, row_number() OVER ({sql.DATE_WINDOW})::INT AS row_no,
       ntile(3) OVER ({sql.DATE_WINDOW})::INT - 1 AS fold
FROM split WHERE split_name = 'train'
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing inputs in all bars with their symbol's training medians."""
    imputed = preprocess.impute_per_symbol(
        splits.split_by_time(read_bars(spark, data_dir))
    )
    return imputed.select(*BAR_KEY, SPLIT, *MODEL_INPUTS, F.col(TARGET).alias(LABEL))


IMPUTE_MEDIAN_SQL = f"""
WITH {sql.BARS}, {sql.split_by_time("bars")}
SELECT symbol, trade_date, split_name, {sql.imputed_columns("symbol")}, close_price AS label FROM split
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the inputs of all bars using their symbol's training mean and standard deviation."""
    scaled = preprocess.standardize_per_symbol(
        splits.split_by_time(read_bars(spark, data_dir))
    )
    return scaled.select(*BAR_KEY, SPLIT, *preprocess.SCALED_INPUTS)


STANDARDIZE_SQL = f"""
WITH {sql.BARS}, {sql.split_by_time("bars")} SELECT symbol, trade_date, split_name, {sql.scaled("symbol")} FROM split
"""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bars with a close by time, then impute and scale with exact training statistics pooled across symbols."""
    split_bars = materialize(
        splits.split_by_time(get_labelled_bars(read_bars(spark, data_dir))), "split"
    )
    return ingest.PreparedBars.of(
        split_bars, preprocess.Preprocessor.fit(splits.get_train_rows(split_bars))
    ).rows


DESIGN_MATRIX_SQL = f"""
WITH {sql.BARS}, {sql.split_by_time("(SELECT *, 1 AS pool FROM bars WHERE close_price IS NOT NULL)")},
filled AS (SELECT * REPLACE ({sql.imputed_columns("pool")}) FROM split)
SELECT symbol, trade_date, split_name, {sql.scaled("pool")}, close_price AS label FROM filled
"""


def fit_preprocessor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the pooled preprocessor in a single scan, with approximate medians (0.01% rank error)."""
    train = splits.get_train_rows(splits.split_by_time(read_bars(spark, data_dir)))
    preprocessor = preprocess.Preprocessor.fit(train, rank_error=0.0001)
    ingest.save_preprocessor(
        spark, preprocessor, new_scratch_path(spark, "preprocessor")
    )
    return preprocessor.to_table(spark)


def ingest_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training period's bars to raw, train and test CSV folders, and read back the train and test splits."""
    folders = ingest.ingest(
        read_table(spark, data_dir, "daily_bars"),
        TRAINING_PERIOD,
        new_scratch_path(spark, "ingest"),
    )
    return folders.read(spark).select(*BAR_KEY, SPLIT, *BAR_VALUES)


def ingest_and_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training period through CSV, fit and save the preprocessor, and return the scaled rows."""
    source = read_table(spark, data_dir, "daily_bars")
    return ingest.prepare(
        source, TRAINING_PERIOD, new_scratch_path(spark, "prepare")
    ).rows


def split_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training period's six raw value columns, without keys, into train and test CSVs and read both back."""
    source = read_table(spark, data_dir, "daily_bars").filter(
        TRAINING_PERIOD.contains(F.col(TRADE_DATE))
    )
    values = nan_as_null(source.select(*BAR_VALUES))
    folders = ingest.ingest_table(values, new_scratch_path(spark, "ingest"))
    train, test = (
        read_csv(spark, path, values.schema) for path in (folders.train, folders.test)
    )
    combined = train.select(F.lit(TRAIN).alias(SPLIT), "*").union(
        test.select(F.lit(TEST), "*")
    )
    return combined.withColumns(
        {
            "n_train": F.lit(train.count()).cast("long"),
            "n_test": F.lit(test.count()).cast("long"),
        }
    )
