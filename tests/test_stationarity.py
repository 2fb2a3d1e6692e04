"""Tests the augmented Dickey-Fuller (ADF) test against a reference that fits one regression per lag."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from barlytics.operators import stationarity
from barlytics.operators.series import Series
from barlytics.plans import exploration
from tests import brute_force
from tests.support import assert_same_rows, column, make_flat_bars, to_spark


def compute_expected_results(pdf, value_col, test_fn=brute_force.adf):
    return pd.DataFrame(
        [
            {"symbol": symbol, **test_fn(group[value_col].dropna())}
            for symbol, group in pdf.groupby("symbol")
        ]
    )


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-19, 0), (2.8, 1)],
)
def test_p_values_at_standard_critical_values(statistic, expected):
    assert stationarity.p_value(statistic) == pytest.approx(expected, rel=0.01)


def test_adf_on_daily_open_prices_matches_reference(spark, data_dir):
    expected = compute_expected_results(brute_force.bars(data_dir), "open_price")
    assert_same_rows(exploration.adf_test(spark, data_dir), expected, "symbol", 1e-7)


def test_adf_on_feed_close_prices_matches_reference(spark, data_dir):
    expected = compute_expected_results(brute_force.deliveries(data_dir), "close_price")
    assert_same_rows(
        exploration.adf_test_feed(spark, data_dir), expected, "symbol", 1e-7
    )


def test_differencing_repeats_only_while_non_stationary(spark, data_dir):
    def find_differencing_order(values, n_differences=0):
        result = brute_force.adf(values)
        if result["verdict"] == "non-stationary":
            return find_differencing_order(np.diff(values), n_differences + 1)
        return {"n_differences": n_differences, **result}

    result = exploration.differencing_order(spark, data_dir)
    expected = compute_expected_results(
        brute_force.bars(data_dir), "open_price", find_differencing_order
    )
    assert_same_rows(result, expected[result.columns], "symbol", 1e-7)


@pytest.mark.parametrize("chunk_values", [1, 97, 3000])
def test_adf_result_is_independent_of_chunk_size(spark, chunk_values):
    rng = np.random.default_rng(3)
    long_series = (
        100 + np.convolve(rng.normal(size=3000), [1, 0.6, 0.3], "same").cumsum()
    )
    long_series[rng.random(long_series.size) < 0.05] = np.nan
    series = {
        "LONG": long_series,
        "NOISE": rng.normal(size=195),
        "TINY": [1.0, 3.0],
        "NONE": [np.nan] * 700,
    }
    pdf = pd.concat(
        pd.DataFrame({"symbol": s, "tick": range(len(x)), "x": x})
        for s, x in series.items()
    )
    measured = Series.measured(
        to_spark(spark, pdf), "symbol", ["tick"], min_block_rows=500
    )
    assert_same_rows(
        stationarity.adf_per_series(measured, "x", chunk_values),
        compute_expected_results(pdf, "x"),
        "symbol",
    )


def test_degenerate_series_are_untestable(spark):
    series = {
        "constant": [7.1] * 40,
        "straight": [800 + n / 100 for n in range(40)],
        "alternating": [1.0, 2.0] * 20,
        "doubling": [1.0, 2.0, 4.0, 8.0],
        "short": [1.0, 5.0, 2.0],
        "empty": [None] * 9,
    }
    assert set(
        column(
            stationarity.adf_per_symbol(make_flat_bars(spark, series), "open_price"),
            "verdict",
            "symbol",
        )
    ) == {"untestable"}


def test_qr_factorization_does_not_materialize_full_regression_matrix():
    values = np.random.default_rng(0).normal(size=60_000).cumsum()
    lag = 40
    tracemalloc.start()
    factor = stationarity._compute_qr_factor(values, lag)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    matrix = stationarity._build_regression_matrix(values, lag)
    assert peak_bytes < matrix.nbytes / 2
    np.testing.assert_allclose(
        factor.T @ factor, matrix.T @ matrix, rtol=1e-9, atol=1e-6
    )
