"""Tests for near-duplicate clustering with Order MinHash and alignment against an all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import has_common_subsequence
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.order_minhash import OrderMinHash, hash_occurrences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.faults import inject_task_failures
from tests.support.rows import values


def longest_common_subsequence(left, right) -> int:
    right, row = np.array(right), np.zeros(len(right) + 1, int)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return int(row[-1])


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[endpoint] for endpoint in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [
            hash(tuple(tokens[pos : pos + 5])) for pos in range(max(len(tokens) - 4, 1))
        ]
        for doc_id, tokens in words.items()
    }
    shingle_counts = {
        doc_id: Counter(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }

    def are_similar(left_id: int, right_id: int) -> bool:
        min_overlap = 4 * (len(shingles[left_id]) + len(shingles[right_id])) / 9
        is_candidate = (
            shingle_counts[left_id] & shingle_counts[right_id]
        ).total() >= min_overlap
        return (
            is_candidate
            and longest_common_subsequence(shingles[left_id], shingles[right_id])
            >= min_overlap
        )

    return find_connected_components(
        texts, [pair for pair in combinations(texts, 2) if are_similar(*pair)]
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2, st.integers(1, 9))
def test_banded_alignment_is_exact_at_threshold_boundary(left, right, strip_size):
    lcs_length = longest_common_subsequence(left, right)
    assert has_common_subsequence(
        left, right, lcs_length, strip_size
    ) and not has_common_subsequence(left, right, lcs_length + 1, strip_size)


def test_repeated_shingles_are_hashed_by_occurrence_number():
    left_hashes, right_hashes = (
        hash_occurrences(np.array(shingles, np.uint64)).tolist()
        for shingles in ([7, 8, 7, 7], [8, 7, 8, 7])
    )
    assert len(set(left_hashes)) == len(set(right_hashes)) == 4
    assert set(left_hashes) & set(right_hashes) == set(left_hashes[:3])


def test_sketches_are_order_sensitive_for_similar_shingle_sets(spark):
    words = generate_random_words(Random(3), 4000)
    reordered = [
        word for pos in range(3800, -1, -200) for word in words[pos : pos + 200]
    ]
    rows = enumerate(
        map(" ".join, [words, apply_random_edits(Random(4), words, 20), reordered])
    )
    original, *variants = (
        set(row.sketches)
        for row in sorted(OrderMinHash().sketch(documents(spark, rows)).collect())
    )
    assert len(original & variants[0]) >= 12 and len(original & variants[1]) <= 1


@pytest.mark.usefixtures("as_if_large")
def test_component_root_is_minimum_node_for_chain_and_star_graphs(spark):
    nodes = Random(5).sample(range(1000), 300)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], node) for node in nodes[61:])]
    roots = find_component_roots(
        table(
            spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert dict(roots.collect()) == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }


@pytest.mark.parametrize("cell_texts", [1024, 3])
def test_clusters_match_brute_force_regardless_of_bucket_splitting(
    spark, request, cell_texts
):
    if cell_texts < 10:
        request.getfixturevalue("as_if_large")
    rng = Random(6)
    original, boilerplate, revision = (
        generate_random_words(rng, 120) for _ in range(3)
    )
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(50)]
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(10, 60))
        for _ in range(30)
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(15)]
    texts += [
        original[60:] + original[:60],
        ["again"] * 100,
        ["again"] * 95,
        ["again"] * 50,
    ]
    texts = dict(zip(rng.sample(range(500), len(texts)), map(" ".join, texts)))

    clusters = cluster_near_duplicates(
        inject_task_failures(documents(spark, texts.items())), cell_texts=cell_texts
    )
    assert dict(clusters.collect()) == cluster_by_brute_force(texts)


def test_similarity_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    short_words = generate_random_words(Random(7), 104)
    long_words = generate_random_words(Random(8), 30_000)
    texts = [
        short_words,
        short_words[:84],
        short_words[21:],
        long_words,
        apply_random_edits(Random(9), long_words, 200),
        long_words[:15_000] + generate_random_words(Random(10), 15_000),
    ]
    clusters = cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert [class_id for _, class_id in values(clusters, "doc_id", "class_id")] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_keeps_one_row_per_cluster_with_edge_case_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "Two  words"),
        (10, "Two  words"),
        (11, "two\nWORDS"),
        (None, "x"),
        (None, "x"),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "class_id", "row", "digest"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "class_id") for doc_id in (None, None, 0, 3, 4, 5, 10)
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_clustering_handles_heavily_duplicated_row(spark):
    words = generate_random_words(Random(11), 30)
    rows = [(1, " ".join(words))] * 200_000 + [(2, " ".join(words[:-1])), (3, "other")]
    counts = (
        cluster_near_duplicates(documents(spark, rows))
        .groupBy("doc_id", "class_id")
        .count()
    )
    assert values(counts, "doc_id", "class_id", "count") == [
        (1, 1, 200_000),
        (2, 1, 1),
        (3, 3, 1),
    ]


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    clusters = queries.near_duplicate_documents(spark, str(data_root / "sf0.001"))
    assert dict(values(clusters, "doc_id", "class_id")) == cluster_by_brute_force(texts)
