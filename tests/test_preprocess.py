"""Tests for median imputation, scaling and approximate quantiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlytics.models.preprocess import SCALED_INPUTS, GroupPreprocessors, Preprocessor
from barlytics.plans import exploration, preparation
from barlytics.session import create_local_dataframe
from barlytics.sources.tables import read_bars
from tests import brute_force
from tests.support import KEY, column, to_pandas


def test_scaling_statistics_are_computed_after_imputation(spark):
    rows = [(i, x, 0.1, None) for i, x in enumerate([1.0, 2.0, 4.0, 9.0, None])]
    train_df = create_local_dataframe(
        spark, rows, "id int, varying double, constant double, absent double"
    ).repartition(3)
    preprocessor = Preprocessor.fit(train_df, ["varying", "constant", "absent"])
    assert preprocessor.figures["varying"] == pytest.approx((4, 1, 3.0, 3.8, 2.785678))
    assert preprocessor.figures["constant"] == (5, 0, 0.1, 0.1, 1.0)
    assert preprocessor.figures["absent"] == (0, 5, None, None, None)
    assert preprocessor.usable_outputs == ("varying_scaled", "constant_scaled")
    scaled_df = preprocessor.transform(train_df)
    assert column(scaled_df, "constant_scaled", "id") == [0.0] * 5
    assert column(scaled_df, "absent_scaled", "id") == [None] * 5


def test_preprocessor_save_load_round_trip(spark, odd_dir, tmp_path):
    preprocessor = Preprocessor.fit(read_bars(spark, odd_dir))
    preprocessor.save(spark, str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)) == preprocessor


def test_scaling_uses_per_group_statistics(spark, odd_dir):
    bars = read_bars(spark, odd_dir)
    scaled_pdf = to_pandas(
        GroupPreprocessors.fit(
            bars.where(F.col("symbol") != "FUND"), "symbol"
        ).transform(bars),
        KEY,
    )
    for symbol, group_pdf in scaled_pdf.groupby("symbol"):
        expected = brute_force.fit_scaler(group_pdf)(group_pdf) * (
            np.nan if symbol == "FUND" else 1
        )
        np.testing.assert_allclose(group_pdf[list(SCALED_INPUTS)], expected, atol=1e-9)


def assert_near_rank(value, values, probability, relative_error):
    sorted_values, n = np.sort(values), len(values)
    min_rank = int(np.floor((probability - relative_error) * n - 1))
    max_rank = int(np.ceil((probability + relative_error) * n + 1))
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= value
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_mean_and_scale_are_exact_after_approximate_median_imputation(spark, data_dir):
    train_pdf, _ = brute_force.parts(
        brute_force.split_by_time(brute_force.bars(data_dir))
    )
    stats = preparation.fit_preprocessor_approx(spark, data_dir).collect()
    assert [row.field_name for row in stats] == brute_force.INPUTS
    for row in stats:
        values = train_pdf[row.field_name]
        imputed = values.fillna(row.fill_value)
        assert_near_rank(row.fill_value, values.dropna(), 0.5, 0.0001)
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        assert (row.mean_value, row.scale_value) == pytest.approx(
            (imputed.mean(), imputed.std(ddof=0)), rel=1e-12
        )


def test_feed_statistics_are_exact_except_quartiles(spark, data_dir):
    deliveries_by_symbol = brute_force.deliveries(data_dir).groupby("symbol")
    stats = exploration.describe_feed_approx(spark, data_dir).collect()
    assert len(stats) == 6 * len(deliveries_by_symbol)
    for row in stats:
        values = deliveries_by_symbol.get_group(row.symbol)[row.field_name].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert set(row[3:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.mean_value == pytest.approx(values.mean())
        expected_std = 0 if values.nunique() == 1 else pytest.approx(values.std())
        assert row.std_value == (expected_std if len(values) > 1 else None)
        for probability, quartile in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert_near_rank(quartile, values, probability, 0.001)
