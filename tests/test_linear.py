"""Tests for pooled and per-fold least-squares regression."""

import numpy as np
import pandas as pd
import pytest

from barlytics.models.base import FitError
from barlytics.models.linear import LinearModel, collect_factors
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import to_pandas, to_spark


def predict(train_pdf, test_pdf):
    return brute_force.predict_linear(
        train_pdf[FEATURES], train_pdf.label, test_pdf[FEATURES]
    )


def test_collinear_features_get_minimum_norm_slopes_in_original_units(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(100, 1, 50)
    volume = rng.integers(1, 100, 50) * 1e9
    train_pdf = pd.DataFrame(
        {"x": x, "double_x": 2 * x, "constant": 7e9, "volume": volume}
    )
    train_pdf["label"] = 3 + 5 * x + volume / 1e9
    model = LinearModel.fit(
        to_spark(spark, train_pdf).repartition(9),
        ["x", "double_x", "constant", "volume"],
    )
    np.testing.assert_allclose(
        [model.intercept, *model.slopes], [3, 1, 2, 0, 1e-9], rtol=1e-9
    )


def test_two_level_merge_of_partition_factors_includes_all_rows(spark):
    df = spark.range(900, numPartitions=30).selectExpr(
        "id % 3 AS fold", "double(id) AS x", "2d * id + fold AS label"
    )
    factors = collect_factors(df, ["x"], "fold")
    for fold in range(3):
        intercept, slopes = factors[fold].solve()
        np.testing.assert_allclose(
            [factors[fold].n_rows, intercept, *slopes], [300, fold, 2], atol=1e-9
        )


def test_fits_with_fewer_rows_than_features(spark):
    train_pdf = pd.DataFrame(
        {"a": [0.0, 1.0], "b": [0.0, 2.0], "c": [0.0, 2.0], "label": [1.0, 10.0]}
    )
    model = LinearModel.fit(to_spark(spark, train_pdf), ["a", "b", "c"])
    np.testing.assert_allclose([model.intercept, *model.slopes], [1, 1, 2, 2])


def test_fits_constant_label_exactly(spark):
    model = LinearModel.fit(
        to_spark(spark, pd.DataFrame({"x": np.arange(37.0), "label": 19.08})), ["x"]
    )
    assert (model.intercept, model.slopes) == (19.08, [0.0])


def test_empty_input_raises_fit_error(spark):
    with pytest.raises(FitError):
        LinearModel.fit(
            spark.range(0).selectExpr("double(id) AS x", "double(id) AS label"), ["x"]
        )
