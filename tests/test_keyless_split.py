"""Tests that keyless train/test splits are exactly sized, uniform and independent of partitioning."""

from collections import Counter

import pandas as pd
import pytest
from barlytics.operators import splits
from barlytics.plans import preparation
from barlytics.schema import BAR_VALUES
from tests import brute_force
from tests.support import assert_same_rows, session_settings, to_pandas


def counted(rows):
    return Counter(map(repr, rows.collect()))


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(1, 0.3, 1), (10, 0.3, 3), (11, 0.3, 4), (100, 0.07, 7)],
)
def test_holdout_size_is_rounded_up(spark, n_rows, share, n_test):
    train_df, test_df = splits.split_keyless_rows(
        spark.range(n_rows).selectExpr("id % 2 AS value"), share
    )
    assert (train_df.count(), test_df.count()) == (n_rows - n_test, n_test)


def test_split_samples_duplicates_individually_and_is_invariant_to_partitioning_and_limits(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 10) AS count", "NULL AS row", "'x' AS ticket"
    )
    total_counts, (train_counts, test_counts) = counted(df), map(
        counted, splits.split_keyless_rows(df)
    )
    assert train_counts + test_counts == total_counts and test_counts.total() == 9_000
    assert [
        test_counts[row] / count for row, count in total_counts.items()
    ] == pytest.approx([0.3] * 11, abs=0.035)

    monkeypatch.setattr(splits, "COPIES_PER_TASK", 2_500)
    monkeypatch.setattr(splits, "WAITING_DEVIATIONS", 0.01)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert counted(splits.split_keyless_rows(df.repartition(5))[1]) == test_counts
    assert counted(splits.split_keyless_rows(df, seed=7)[1]) != test_counts


def test_split_preserves_duplicates_in_raw_bars(spark, data_dir):
    source_pdf = pd.read_parquet(f"{data_dir}/daily_bars.parquet")
    expected = source_pdf[
        source_pdf.trade_date.astype(str).between(*brute_force.TRAINING_PERIOD)
    ][list(BAR_VALUES)]
    actual = to_pandas(preparation.split_keyless_table(spark, data_dir))
    n_test = -(-3 * len(expected) // 10)
    assert_same_rows(actual[list(BAR_VALUES)], expected, list(BAR_VALUES), 0)
    assert set(zip(actual.n_train, actual.n_test)) == {(len(expected) - n_test, n_test)}
    assert (actual.split_name == "test").sum() == n_test and expected.duplicated().any()
