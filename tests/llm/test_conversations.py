"""Test that conversation repair matches an exhaustive search for any segment size. All turns are synthetic."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from barlytics.llm.conversations.grammar import EditCosts, SegmentParser
from barlytics.llm.conversations.repair import repair_conversations
from barlytics.session import create_local_dataframe
from barlytics.sources.scratch import new_scratch_path
from tests.llm import plain_repair
from tests.support import get_physical_plan, list_scratch_tables

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "agent", "User", "", None]
)


def generate_turns(seed, conv_id, n_turns):
    rng = random.Random(seed)
    for index in range(n_turns):
        text = rng.choice(
            [
                f"Said {index}.",
                f"Why {index}? \n",
                f"Cut {index}",
                "Again!",
                "Dot. ",
                " \t",
                None,
            ]
        )
        yield conv_id, rng.choice([index] * 5 + [index + 3, None]), rng.choice(
            ROLES
        ), text


def run_repair(df, **options):
    result = repair_conversations(df, **options)
    turns = defaultdict(list)
    for row in result.turns.orderBy("position").collect():
        assert row.position == len(turns[row.conv_id]) and (row.edit == "I") == (
            row.text == ""
        )
        turns[row.conv_id].append((row.role, row.text))
    return {
        row.conv_id: (row[1:], turns[row.conv_id]) for row in result.report.collect()
    }


@pytest.mark.parametrize("stretch_turns", [1, 5, 10_000])
def test_repair_matches_reference_on_skewed_random_conversations(spark, stretch_turns):
    rows = [
        row
        for conv_id in range(90)
        for row in generate_turns(conv_id, conv_id, 1 + conv_id % 8)
    ]
    rows += generate_turns(0, 1_000, len(rows) // 2)
    assert run_repair(
        create_local_dataframe(spark, rows, SCHEMA), stretch_turns=stretch_turns
    ) == plain_repair.repairs(rows)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [
        (None, None, None, None),
        (None, 3, "assistant", "No id."),
        (1, None, "user", "x" * 2_000_000),
    ]
    rows += [(2, 0, "user", "Twice.")] * 2 + [
        (3, -(2**63), "user", "First."),
        (3, 2**63 - 1, "assistant", "Last."),
    ]
    rows += [(4, 0, "user:a", "b."), (4, 1, "user", "a:b."), (5, 0, "system", "Alone.")]
    conflicting_cols = dict.fromkeys(
        ("row", "number", "fault", "edit", "cost", "position", "content"),
        F.lit("extra"),
    )
    assert run_repair(
        create_local_dataframe(spark, rows, SCHEMA).withColumns(conflicting_cols)
    ) == plain_repair.repairs(rows)


def test_texts_are_not_materialized_and_are_deduplicated_before_shuffle(spark):
    rng = random.Random(0)
    rows = [
        (n // 2, n % 2, ("user", "assistant")[n % 2], f"{rng.randbytes(50_000).hex()}.")
        for n in range(40)
    ]
    rows += [(99, 0, "user", "Again!")] * 300
    existing_tables = list_scratch_tables(spark)
    turns_df = repair_conversations(create_local_dataframe(spark, rows, SCHEMA)).turns
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    files = [
        file
        for name in list_scratch_tables(spark) - existing_tables
        for file in (scratch_dir / name).iterdir()
    ]
    assert 0 < sum(file.stat().st_size for file in files) < 50_000
    assert "partial_first(text" in get_physical_plan(turns_df)
    assert sorted(row.text for row in turns_df.collect()) == sorted(
        {text for *_, text in rows} | {""}
    )


def test_empty_input_returns_empty_results(spark):
    assert run_repair(create_local_dataframe(spark, [], SCHEMA)) == {}


@pytest.mark.parametrize(
    ("letters", "costs", "expected"),
    [
        ("suaua", EditCosts(), (0, "KKKKK")),
        ("uu", EditCosts(), (2, "KR")),
        ("uu", EditCosts(rerole=9), (4, "KIKI")),
        ("u-", EditCosts(), (5, "KDI")),
        ("U", EditCosts(), (3, "D")),
    ],
)
def test_minimizes_cost_and_breaks_ties_by_audit_string(letters, costs, expected):
    candidates = SegmentParser(costs).passages(letters, is_first=True, is_last=True)
    assert (
        min((candidate.cost, candidate.audit) for candidate in candidates) == expected
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
