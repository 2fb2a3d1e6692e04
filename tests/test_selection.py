"""Tests for model tuning, comparison and selection."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barlytics.models import families
from barlytics.models.tuning import best_score_index
from barlytics.sources.folders import require_latest_version
from barlytics.sources.tables import read_table
from tests.support import column, to_pandas

SMALL_FOREST = families.RANDOM_FOREST.with_grid(n_trees=(2, 8))
SMALL_BOOSTING = families.GRADIENT_BOOSTING.with_grid(
    learning_rate=(0.001, 0.3), n_trees=(4, 20), subsample=(0.8,)
)
SMALL_FAMILIES = (SMALL_FOREST, families.DECISION_TREE, SMALL_BOOSTING, families.LINEAR)


@pytest.fixture(scope="module")
def source(spark, odd_dir):
    return read_table(spark, odd_dir, "daily_bars")


def with_closes(df, close_expr):
    return df.withColumn("close_price", F.expr(close_expr))


def test_best_score_index_returns_first_maximum_and_ignores_missing_scores():
    assert best_score_index([None, -3.0, float("nan"), -1.0, -1.0]) == 3
    assert best_score_index([None]) is None
