"""Tests that a scratch scope deletes only the intermediate tables created within it."""

from barlytics.session import map_concurrently
from barlytics.sources.folders import HadoopPath
from barlytics.sources.scratch import ScratchScope, materialize


def is_stored(df):
    return HadoopPath(df.sparkSession, df.inputFiles()[0]).exists()


def test_keep_newest_retains_only_latest_and_preexisting_tables(spark):
    input_df = materialize(spark.range(3), "given")
    with ScratchScope() as scratch:
        intermediate_df = materialize(input_df.selectExpr("id + 1 AS id"), "step")
        result_df = materialize(intermediate_df.selectExpr("2 * id AS id"), "result")
        scratch.keep_newest()
    assert is_stored(input_df) and not is_stored(intermediate_df)
    assert sorted(row.id for row in result_df.collect()) == [2, 4, 6]


def test_inner_scope_preserves_outer_tables_and_transfers_ownership_on_exit(spark):
    with ScratchScope() as outer:
        first_df = materialize(spark.range(1), "first")
        with ScratchScope() as inner:
            second_df = materialize(first_df, "second")
            inner.keep_newest()
        assert is_stored(first_df) and is_stored(second_df)
        third_df = materialize(second_df, "third")
        outer.keep_newest()
    assert [is_stored(df) for df in (first_df, second_df, third_df)] == [
        False,
        False,
        True,
    ]


def test_scope_preserves_tables_from_other_threads(spark):
    with ScratchScope() as scratch:
        (other_thread_df,) = map_concurrently(
            spark, lambda size: materialize(spark.range(size), "foreign"), [2]
        )
        materialize(spark.range(1), "own")
        scratch.keep_newest()
    assert other_thread_df.count() == 2


def test_discard_deletes_only_scope_owned_tables_read_by_plan(spark):
    input_df = materialize(spark.range(3), "given")
    with ScratchScope() as scratch:
        referenced_df, unreferenced_df = (
            materialize(input_df, purpose) for purpose in ("read", "unread")
        )
        scratch.discard(input_df.union(referenced_df).filter("id > 0"))
    assert [is_stored(df) for df in (input_df, referenced_df, unreferenced_df)] == [
        True,
        False,
        True,
    ]
