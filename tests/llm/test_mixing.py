"""Tests that source mixing meets word and document targets and preserves inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm import mixing, queries
from barlytics.session import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, read, tokenize
from tests.support import get_physical_plan, session_settings, to_pandas


def reference_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping each source at 2x and redistributing the excess."""
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        remaining, total_weight = 1.5 * sum(sizes.values()) - sum(capped.values()), sum(
            weights[name] for name in sizes.keys() - capped
        )
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, share in shares.items()
                if share > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(sampled_rows, input_rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in input_rows:
        sizes[source] += len(tokenize(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize(text)))
    targets = reference_targets(sizes)
    assert len(sampled_rows) == len(input_rows)
    for row in sampled_rows:
        sampled_sizes[row.source] += row.copies * row["size"]
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 4) | st.integers(0, 10**6)),
        min_size=1,
        max_size=60,
    )
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_probabilities(
    units,
):
    probabilities, sizes = np.array(units, float).T
    result = mixing.run_flight_phase(probabilities, sizes, np.random.default_rng(0))
    assert np.count_nonzero(result % 1) <= 2 and 0 <= result.min() and result.max() <= 1
    assert (result.sum(), result @ sizes) == pytest.approx(
        (probabilities.sum(), probabilities @ sizes), abs=0.1
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = rng.random(12)
    sizes = rng.lognormal(4, 1, 12).round()
    samples = [mixing.run_flight_phase(probabilities, sizes, rng) for _ in range(1_500)]
    np.testing.assert_allclose(np.mean(samples, axis=0), probabilities, atol=0.045)


def test_landing_phase_error_is_small_relative_to_median_document_size():
    rng = np.random.default_rng(2)
    probabilities = np.full(100, 0.4)
    sizes = -np.sort(-rng.lognormal(5, 1, 100).round())
    errors = [
        abs(
            (
                mixing.run_landing_phase(
                    mixing.run_flight_phase(probabilities, sizes, rng), sizes
                )
                - probabilities
            )
            @ sizes
        )
        for _ in range(20)
    ]
    assert np.median(errors) < np.median(sizes) / 5


def test_block_sampling_balances_skewed_source_regardless_of_partitioning(spark):
    columns = (
        "id AS doc_id",
        "if(id % 10 = 0, 'cold', 'hot') AS source",
        "pmod(hash(id), 500L) AS size",
    )
    sizes = spark.range(1_500).selectExpr(*columns)
    weights = create_local_dataframe(
        spark, [("hot", 5.0), ("cold", 1.0)], "source string, weight double"
    )
    targets = mixing.compute_source_targets(sizes, weights, 0.7, 2)
    copy_counts = to_pandas(
        mixing.sample_copy_counts(sizes, targets, block_documents=32), "doc_id"
    )
    assert list(copy_counts.doc_id) == list(range(1_500))
    for _, group in copy_counts.groupby("source"):
        assert abs(group.copies @ group["size"] - group.target.iloc[0]) <= 250
        assert abs(group.copies.sum() - (group.target / group.source_size).sum()) < 2
    with session_settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert to_pandas(
            mixing.sample_copy_counts(
                sizes.repartition(5), targets, block_documents=32
            ),
            "doc_id",
        ).equals(copy_counts)
    assert not to_pandas(
        mixing.sample_copy_counts(sizes, targets, seed=1, block_documents=32), "doc_id"
    ).equals(copy_counts)


def test_duplicate_rows_are_distributed_across_blocks(spark, monkeypatch):
    original_fly_block = mixing._fly_block

    def fly_block_with_size_check(block):
        assert len(block) <= 64
        return original_fly_block(block)

    monkeypatch.setattr(mixing, "_fly_block", fly_block_with_size_check)
    sizes = spark.range(480).selectExpr(
        "7L AS doc_id", "'web' AS source", "10L AS size"
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, [1]), 0.25, 2
    )
    copy_counts = mixing.sample_copy_counts(
        sizes, targets, block_documents=32
    ).collect()
    assert Counter(row.copies for row in copy_counts) == {0: 360, 1: 120}


def test_targets_are_capped_and_zero_for_unlisted_sources(spark):
    sizes = create_local_dataframe(
        spark,
        [(0, "a", 10), (1, "b", 100), (2, "c", 50)],
        "doc_id long, source string, size long",
    )
    weights = create_local_dataframe(
        spark, [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )
    targets = mixing.compute_source_targets(sizes, weights, 9, 2)
    assert dict(targets.select("source", "target").collect()) == {
        "a": 20,
        "b": 200,
        "c": 0,
    }


def test_edge_case_rows_are_sampled_and_replicated_with_all_columns(odd_docs):
    copy_counts = queries.sample_standard_mix(odd_docs)
    assert_meets_targets(
        copy_counts.collect(),
        [(text, source) for _, text, _, source in make_edge_case_rows()],
    )
    mixed = mixing.replicate_documents(odd_docs, copy_counts).collect()
    assert set(mixed) <= set(odd_docs.collect())
    expected = Counter(
        row.doc_id for row in copy_counts.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed) == expected


def test_copies_are_split_evenly_across_rows_with_same_id_source_and_size(spark):
    columns = "nullif(id % 3, 2) AS doc_id", "'web' AS source", "hex(id) AS text"
    docs = spark.range(90, numPartitions=6).selectExpr(*columns)
    copy_counts = docs.selectExpr(
        "doc_id",
        "source",
        "1L AS size",
        "if(doc_id = 0 OR text < '2', 2L, 1L) AS copies",
    )
    mixed = mixing.replicate_documents(docs, copy_counts).collect()
    assert Counter(row.doc_id for row in mixed) == dict(
        copy_counts.groupBy("doc_id").sum("copies").collect()
    )
    assert set(mixed) == set(docs.collect()) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(
        mixing.replicate_documents(docs.repartition(5), copy_counts).collect()
    ) == Counter(mixed)


def test_replicate_documents_shuffles_each_side_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(
        mixing.replicate_documents(docs, queries.sample_standard_mix(docs))
    )
    assert plan.count("Exchange") == 2 and not any(
        operator in plan for operator in ("Window", "Sort", "Broadcast")
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert (
        mixing.replicate_documents(
            no_docs, queries.sample_standard_mix(no_docs)
        ).collect()
        == []
    )


def test_source_mix_meets_targets_on_corpus(spark, medium_dir):
    copy_counts = queries.source_mix(spark, medium_dir).collect()
    assert_meets_targets(
        copy_counts, read(medium_dir, "documents")[["text", "source"]].to_numpy()
    )
    assert all(row.taken == row.copies * row["size"] for row in copy_counts)
