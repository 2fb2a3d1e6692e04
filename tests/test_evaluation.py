"""Edge-case tests for metrics, model ranking and the quality gate."""

import math

import pytest

from barlytics.operators import evaluation
from barlytics.schema import TABLE_SCHEMAS
from barlytics.session import create_local_dataframe
from tests.support import column, day, make_flat_bars


def make_prediction_log(spark, runs):
    """Build a test-split prediction log for symbol A from ``{run_id: {model: predictions}}``, duplicating each row."""
    rows = [
        (run_id, model, model_order, "test", "A", day(i), predicted)
        for run_id, models in runs.items()
        for model_order, (model, predictions) in enumerate(models.items(), 1)
        for i, predicted in enumerate(predictions)
    ]
    return create_local_dataframe(
        spark,
        [(i, None, *row) for i, row in enumerate(rows)] * 2,
        TABLE_SCHEMAS["prediction_log"],
    )


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1.0, 2.0, 3.0], [2.0, 3.0, 4.0], (3, 1.0, 1.0, 1.0, -0.5)),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], (3, 0.0, 0.0, 0.0, 1.0)),
        ([1.0, 1.0], [3.0, 1.0], (2, 1.0, 2.0, math.sqrt(2), 0.0)),
        (
            [1.0, None, 5.0, 6.0],
            [3.0, 1.0, math.nan, None, 9.0],
            (1, 2.0, 4.0, 2.0, None),
        ),
    ],
)
def test_metrics(spark, actual, predicted, expected):
    pairs_df = evaluation.get_complete_pairs(
        make_prediction_log(spark, {1: {"m": predicted}}),
        make_flat_bars(spark, {"A": actual}),
    )
    assert evaluation.score(pairs_df, []).first() == pytest.approx(expected)


def test_quality_gate_passes_at_threshold_and_breaks_ties_by_model_order(spark):
    at_threshold = [3.0, 2.0, 3.0, 4.0, 5.0]
    runs = {
        1: {"z_first": at_threshold, "a_second": at_threshold},
        2: {"just_below": [3.001, 2.0, 3.0, 4.0, 5.0], "one_pair": [1.0]},
        3: {"no_values": [math.nan, None]},
    }
    result_df = evaluation.apply_quality_gate(
        make_prediction_log(spark, runs),
        make_flat_bars(spark, {"A": [1.0, 2.0, 3.0, 4.0, 5.0]}),
    )
    assert column(result_df, "best_model", "run_id") == ["z_first", "just_below", None]
    assert column(result_df, "passed", "run_id") == [True, False, False]


def test_ranking_treats_rounding_differences_as_ties_and_sorts_nulls_last(spark):
    r2 = [None, 0.3, math.nextafter(0.3, 1), 0.3000001, None, -5.0]
    scores_df = create_local_dataframe(
        spark,
        [(1, order, score) for order, score in enumerate(r2)],
        "run int, order int, r2 double",
    )
    assert column(
        evaluation.with_model_rank(scores_df, ["run"], "r2", ["order"]),
        "place",
        "order",
    ) == [5, 2, 3, 1, 6, 4]


def test_report_uses_fixed_decimals_without_thousands_separators(spark):
    log_df = make_prediction_log(spark, {1: {"m": [1001.0, 1002.0, 1003.0]}})
    report_df = evaluation.format_metrics_report(
        evaluation.get_complete_pairs(
            log_df, make_flat_bars(spark, {"A": [1.0, 2.0, 3.0]})
        )
    )
    assert report_df.first()[2:] == (
        None,
        None,
        None,
        "1000.0000",
        "1000.0000",
        "-1499999.0000",
        "-149999900.00",
    )


def test_ties_within_tolerance_are_not_transitive(spark):
    rows = [
        (1, order, r2)
        for order, r2 in enumerate(
            [None, 0.5, 0.5 + 4e-11, 0.5 + 8e-11, 0.5 - 4e-11, None]
        )
    ]
    ranked_df = evaluation.with_model_rank(
        create_local_dataframe(spark, rows, "run int, model int, r2 double"),
        ["run"],
        "r2",
        ["model"],
    )
    assert column(ranked_df, "model", "place") == [2, 3, 1, 4, 0, 5]
