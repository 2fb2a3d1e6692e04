"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm import queries
from barlytics.llm.components import connected_components
from barlytics.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from barlytics.llm.jaccard.signatures import SimilaritySettings, signatures
from barlytics.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read,
    tokenize,
)
from tests.support import get_physical_plan, session_settings

STRICT_SIMILARITY = SimilaritySettings(4, Fraction(85, 100))


def reference_shingle_sets(rows, size):
    sets = defaultdict(set)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        sets[doc_id] |= {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }
    sets.pop(None, None)
    return sets


def reference_similar_pairs(sets, threshold):
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), n_shingles))
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def assert_same_components(result, rows, similarity):
    sets = reference_shingle_sets(rows, similarity.shingle_words)
    roots = reference_connected_components(
        sets, reference_similar_pairs(sets, similarity.threshold)
    )
    expected = [(doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()]
    assert sorted(
        result.select("doc_id", "n_shingles", "component_id").collect()
    ) == sorted(expected)


@pytest.fixture(scope="module")
def near_copies():
    """Generate near-duplicate clusters around the threshold, a long chain of small edits, and texts sharing passages."""
    rng, texts = np.random.default_rng(1), []
    for n_words, n_copies in ((3, 4), (12, 10), (70, 120), (135, 20), (400, 8)):
        base = np.array(generate_text(rng, n_words).split(), object)
        for _ in range(n_copies):
            edited = np.where(
                rng.random(n_words) < 0.02, rng.choice(["a", "b", ""], n_words), base
            )
            texts.append(" ".join(edited[: n_words - rng.integers(0, 3)]))
    chain_words = generate_text(rng, 260).split()
    passages = [generate_text(rng, size) for size in (4, 8, 15, 40, 90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 5)]
    texts += [
        "\n".join(rng.choice(passages, rng.integers(1, 5))).upper() for _ in range(60)
    ]
    return list(rng.permutation(texts).astype(object))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_within_size_bounds(
    n_common, threshold, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilaritySettings(1, threshold)
    n_union = int(n_common / similarity.threshold)
    tokens = rng.integers(0, 2**62, n_union)
    classes = np.sort(rng.integers(rng.integers(1, 4), 4, n_union))
    # Tokens unique to one set tend to sort first, which is the worst case for prefix filtering.
    order = np.argsort(
        np.arange(n_union) * rng.choice([0.0, 1.0]) + rng.random(n_union)
    )
    n_left_only = rng.integers(0, n_union - n_common + 1)
    sets = [
        np.sort(np.r_[indices, order[n_union - n_common :]])
        for indices in np.split(order[: n_union - n_common], [n_left_only])
    ]
    left, right = (
        signatures(
            len(indices),
            tokens[indices].tolist(),
            bytes(classes[indices].tolist()),
            similarity,
        )
        for indices in sets
    )
    assert any(
        left[shared] >= len(sets[1]) and right[shared] >= len(sets[0])
        for shared in left.keys() & right.keys()
    )


def test_single_shared_frequent_token_yields_no_candidate_and_signature_count_is_bounded():
    rng = np.random.default_rng(0)
    sets = [[7, *rng.integers(0, 2**62, 9_999).tolist()] for _ in range(2)]
    for token_class, is_candidate in ((1, True), (2, False), (3, False)):
        left, right = (
            signatures(10_000, tokens, bytes([token_class]) * 10_000, STRICT_SIMILARITY)
            for tokens in sets
        )
        assert bool(left.keys() & right.keys()) == is_candidate and len(left) < 10_000


@pytest.mark.parametrize(
    ("similarity", "chunk_tokens"),
    [
        (STRICT_SIMILARITY, 250_000),
        (STRICT_SIMILARITY, 1_500),
        (SimilaritySettings(2, 0.5), 3_000),
    ],
)
def test_components_match_reference(spark, near_copies, similarity, chunk_tokens):
    result = find_similar_components(
        documents(spark, near_copies).repartition(3), similarity, chunk_tokens
    )
    assert_same_components(result, list(enumerate(near_copies)), similarity)


def test_class_pairs_expand_to_all_similar_document_pairs(spark, near_copies):
    pairs_df, classes_df = find_similar_pairs(
        documents(spark, near_copies), STRICT_SIMILARITY, chunk_tokens=4_000
    )
    members = defaultdict(list)
    for row in classes_df.orderBy("doc_id").collect():
        members[row.class_id].append(row.doc_id)
    actual = [
        tuple(sorted((a, b)))
        for left, right in pairs_df.collect()
        for a in members[left]
        for b in members[right]
    ]
    actual += [
        pair for doc_ids in members.values() for pair in combinations(doc_ids, 2)
    ]
    assert sorted(actual) == sorted(
        reference_similar_pairs(
            reference_shingle_sets(enumerate(near_copies), 4),
            STRICT_SIMILARITY.threshold,
        )
    )


def test_large_duplicate_cluster_and_shared_passage_cause_no_false_matches(spark):
    rng = np.random.default_rng(2)
    base = generate_text(rng, 60)
    passage = generate_text(rng, 55)
    texts = [base, f"{base} variant"] * 700 + [
        f"{base} number{n}" for n in range(1_500)
    ]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(1_200)]
    result = (
        find_similar_components(
            documents(spark, texts), STRICT_SIMILARITY, chunk_tokens=20_000
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0] * 2_900 + list(
        range(2_900, 4_100)
    )
    assert [row.class_id for row in result[:1_400]] == [0, 1] * 700


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    result = (
        find_similar_components(documents(spark, texts), SimilaritySettings(1, 0.85))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2]


def test_handles_edge_case_rows(spark, odd_docs):
    duplicate_id_df = odd_docs.filter("doc_id = 3").replace(
        "1234 !!", "same id but other words here"
    )
    rows = [*make_edge_case_rows(), (3, "same id but other words here")]
    assert_same_components(
        find_similar_components(odd_docs.union(duplicate_id_df), STRICT_SIMILARITY),
        rows,
        STRICT_SIMILARITY,
    )


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    expected_df = odd_docs.filter("doc_id IS DISTINCT FROM 7").distinct()
    assert to_sorted_tuples(
        drop_near_duplicates(odd_docs).collect()
    ) == to_sorted_tuples(expected_df.collect())


def test_hot_key_keeps_min_text_and_is_deduplicated_before_shuffle(spark):
    rows = [(1, f"text {n % 2}") for n in range(300)] + [
        (2, "twin"),
        (3, "twin"),
        (3, "twin"),
        (None, "twin"),
    ] * 2
    deduped_df = drop_near_duplicates(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert re.search(
            r"Exchange hashpartitioning\(doc_id.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(deduped_df),
        )
        assert to_sorted_tuples(deduped_df.collect()) == [
            (1, "text 0"),
            (2, "twin"),
            (None, "twin"),
            (None, "twin"),
        ]


def test_empty_input_returns_no_components(no_docs):
    assert find_similar_components(no_docs).collect() == []


def test_corpus_components_match_reference(spark, medium_dir):
    rows = read(medium_dir, "documents")[["doc_id", "text"]].to_numpy()
    assert_same_components(
        queries.near_duplicate_components(spark, medium_dir), rows, STRICT_SIMILARITY
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(3)
    path = rng.permutation(150).tolist()
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 700)), (-1, -1)]
    edges += rng.integers(200, 400, (120, 2)).tolist()
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "left long, right long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "fields", [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_similarity_settings(fields):
    with pytest.raises(ValueError):
        SimilaritySettings(**fields)
