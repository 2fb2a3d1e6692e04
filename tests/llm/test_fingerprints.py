"""Tests for comparing documents and locating edits with Merkle trees."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm.fingerprints import (
    edit_summary,
    fingerprint_documents,
    fingerprint_similarity,
    locate_edits,
    merkle_tree,
)
from barlytics.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

PARAGRAPHS = [generate_text(np.random.default_rng(seed), 8) for seed in range(200)]


def reference_merkle_root(text):
    def digest(*parts):
        return sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(f"{digest(paragraph)}{len(paragraph)}")
        if not paragraph or digest(paragraph)[0] in "01":
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_reference(odd_docs):
    actual = fingerprint_documents(odd_docs).select("doc_id", "fingerprint").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_merkle_root(text))
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_distinct_texts_have_distinct_root_hashes(spark):
    texts = [
        "",
        "\n",
        "a",
        "A",
        "a ",
        "a\n",
        "\na",
        "a\nb",
        "b\na",
        "a\r\nb",
        "a\n\nb",
        "a b",
        "a\nb\nb",
    ]
    assert fingerprint_documents(documents(spark, texts)).select(
        "fingerprint"
    ).distinct().count() == len(texts)


def test_insertion_changes_only_the_containing_section(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:3], "something new", *PARAGRAPHS[3:]]),
    ]
    trees = fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    before, after = ({section.hash for section in row.tree.sections} for row in trees)
    assert (
        len(before) > 10 and len(before - after) <= 1 and 1 <= len(after - before) <= 2
    )


def test_locate_edits_returns_added_and_removed_paragraphs(spark):
    edited = [
        *PARAGRAPHS[:20],
        "inserted",
        *PARAGRAPHS[20:90],
        "replaced!",
        *PARAGRAPHS[91:150],
        *PARAGRAPHS[151:],
    ]
    before_df = fingerprint_documents(
        documents(spark, ["\n".join(PARAGRAPHS), "same", "a\nb", "gone"])
    )
    after_df = fingerprint_documents(
        documents(spark, ["\n".join(edited), "same", "b\na"])
    )
    edits = (
        locate_edits(before_df.union(before_df), after_df)
        .select("doc_id", "change", "paragraph", "n_chars")
        .collect()
    )
    assert sorted(edits) == [
        (0, "added", 20, 8),
        (0, "added", 91, 9),
        (0, "removed", 90, len(PARAGRAPHS[90])),
        (0, "removed", 150, len(PARAGRAPHS[150])),
        (3, "removed", 0, 4),
    ]


def test_edit_summary_reports_new_paragraph_count_and_first_index(spark):
    original = "\n".join(PARAGRAPHS)
    edited = "\n".join([*PARAGRAPHS[:20], "inserted", *PARAGRAPHS[20:190], "replaced!"])
    cases = [(original, edited), (original, original), (None, "a"), ("a\nb", "b\na")]
    df = create_local_dataframe(spark, cases, "one string, other string")
    summaries = [
        summary
        for (summary,) in df.select(
            edit_summary(*map(merkle_tree, (df.one, df.other)))
        ).collect()
    ]
    assert [summary[1:] for summary in summaries] == [
        (2, 20),
        (0, None),
        (1, 0),
        (0, None),
    ]
    assert 2 <= summaries[0].sections <= 3 and summaries[1].sections == 0


def test_similarity_measures_paragraph_overlap(spark):
    cases = [(None, "", 1.0), ("", "a", 0.0), ("abc", "abd", 0.0)]
    cases += [("abc\nd", "abc\nefg", 8 / 14), ("a\na\nb", "a", 4 / 6)]
    df = create_local_dataframe(
        spark, cases, "one string, other string, expected double"
    )
    rows = df.select(
        fingerprint_similarity(merkle_tree(F.col("one")), merkle_tree(F.col("other"))),
        "expected",
    ).collect()
    assert [actual for actual, _ in rows] == pytest.approx(
        [expected for _, expected in rows]
    )


def test_empty_input_returns_no_edits(no_docs):
    assert (
        locate_edits(
            fingerprint_documents(no_docs), fingerprint_documents(no_docs)
        ).collect()
        == []
    )


def test_fingerprint_plan_has_no_python_udfs_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and "struct<doc_id:bigint,text:string>" in plan
    )
