"""Tests that splits and folds have the expected sizes and are independent of row order and partitioning."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from barlytics.operators import splits
from tests.support import column, day, make_flat_bars

SERIES_LENGTHS = (1, 2, 3, 10, 11, 15, 100)


@pytest.fixture(scope="module")
def bars(spark):
    return make_flat_bars(spark, {f"S{n}": [1.0] * n for n in SERIES_LENGTHS})


@pytest.mark.parametrize("split", [splits.split_at_random, splits.split_by_time])
@pytest.mark.parametrize("share", ["0.07", "0.2", "0.3"])
def test_holdout_size_is_rounded_up_per_symbol(bars, split, share):
    test_sizes = dict(
        splits.get_test_rows(split(bars, float(share)))
        .groupBy("symbol")
        .count()
        .collect()
    )
    assert test_sizes == {
        f"S{n}": math.ceil(n * Fraction(share)) for n in SERIES_LENGTHS
    }


def test_random_split_depends_on_seed_not_row_order_or_partitioning(bars):
    baseline = column(splits.split_at_random(bars), "split_name")
    assert (
        column(
            splits.split_at_random(bars.orderBy(F.desc("trade_date")).repartition(7)),
            "split_name",
        )
        == baseline
    )
    assert column(splits.split_at_random(bars, seed=1), "split_name") != baseline


def test_random_split_samples_dates_uniformly(spark):
    test_df = splits.get_test_rows(
        splits.split_at_random(
            make_flat_bars(spark, {f"S{n}": [1.0] * 10 for n in range(1000)})
        )
    )
    assert all(
        250 < count < 350
        for _, count in test_df.groupBy("trade_date").count().collect()
    )


def test_time_split_holds_out_latest_bars(bars):
    test_df = splits.get_test_rows(splits.split_by_time(bars)).filter("symbol = 'S11'")
    assert column(test_df, "trade_date") == [day(8), day(9), day(10)]


def test_remainder_rows_are_assigned_to_earlier_folds(bars):
    folds_df = splits.with_contiguous_folds(bars)
    assert (
        column(folds_df.filter("symbol = 'S11'"), "fold") == [0] * 4 + [1] * 4 + [2] * 3
    )
    assert column(folds_df.filter("symbol = 'S2'"), "fold") == [0, 1]


def test_shuffled_folds_are_balanced_and_not_in_date_order(bars):
    folds = column(splits.with_shuffled_folds(bars).filter("symbol = 'S100'"), "fold")
    assert [folds.count(fold) for fold in range(3)] == [34, 33, 33] and folds != sorted(
        folds
    )


def test_hashed_folds_of_training_rows_are_approximately_balanced(spark):
    train_df = splits.get_train_rows(
        splits.split_at_random(make_flat_bars(spark, {"A": [1.0] * 9000}))
    )
    assert all(
        1950 < count < 2250
        for _, count in splits.with_hashed_folds(train_df)
        .groupBy("fold")
        .count()
        .collect()
    )


def test_rejects_out_of_range_holdout_fraction(bars):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_by_time(bars, 20)
