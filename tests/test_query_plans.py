"""Tests for predicate pushdown, column pruning and shuffle counts in physical plans."""

import re

import pytest

from barlytics.plans import (
    evaluation,
    exports,
    panels,
    preparation,
    resampling,
    windows,
)
from tests.support import get_physical_plan, session_settings


def get_query_plan(spark, query, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return get_physical_plan(query(spark, data_dir))


def test_symbol_and_date_filters_are_pushed_down(spark, small_dir):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        get_query_plan(spark, panels.wide_panel, small_dir),
    )[1]
    assert (
        "In(symbol" in pushed_filters
        and "LessThan(trade_date,2024-01-01)" in pushed_filters
    )


def test_split_filter_is_pushed_down_through_deduplication(spark, small_dir):
    assert "EqualTo(split_name,test)" in get_query_plan(
        spark, evaluation.leaderboard, small_dir
    )


def test_unused_columns_are_pruned(spark, small_dir):
    plan = get_query_plan(spark, windows.rolling_max, small_dir)
    assert "ReadSchema: struct<symbol:string,trade_date:date,high_price:double>" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (exports.read_csv_exports, 0),
        (exports.infer_csv_schema, 0),
        (resampling.resample_month_max, 2),
        (preparation.feature_table, 2),
        (preparation.assign_folds, 2),
        (preparation.standardize, 2),
    ],
)
def test_plans_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, small_dir, query, n_shuffles
):
    plan = get_query_plan(spark, query, small_dir)
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)
