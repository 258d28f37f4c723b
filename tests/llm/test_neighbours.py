"""Tests that vantage-point tree search is exact with relaxation=1 and has high recall at the default."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import RELAXATION, find_nearest_neighbours
from tallyhouse.llm.vantage_tree import VantageTree
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support.rows import values


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def find_neighbours_by_brute_force(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple[int, int, int, float]]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: float(np.dot(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


@pytest.mark.parametrize("dimensions", [3, 12, 64])
def test_relaxed_search_reduces_comparisons_with_high_recall(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(16_000, dimensions))
    query_vectors = rng.normal(size=(200, dimensions))
    expected = {
        (query, row)
        for query, rows in enumerate(np.argsort(-query_vectors @ vectors.T)[:, :20])
        for row in rows
    }
    exact_tree = VantageTree(vectors)
    relaxed_tree = VantageTree(vectors)

    assert set(zip(*exact_tree.search(query_vectors, 20))) == expected
    assert len(
        set(zip(*relaxed_tree.search(query_vectors, 20, RELAXATION))) & expected
    ) >= 0.9 * len(expected)
    assert relaxed_tree.comparisons <= exact_tree.comparisons
    assert (
        dimensions > 3
        or relaxed_tree.comparisons
        < exact_tree.comparisons
        < 0.5 * len(vectors) * len(query_vectors)
    )


def test_search_is_exact_across_shards_and_blocks_with_ties_and_skew(spark):
    rng = np.random.default_rng(2)
    rows = [
        *rng.integers(-3, 4, (400, 4)).astype(float).tolist(),
        *[[3.0, 3.0, 1.0, 0.0]] * 200,
    ]
    vectors = {
        int(vec_id): row for vec_id, row in zip(rng.permutation(600), rows) if any(row)
    }
    input_df = embeddings(spark, vectors.items())
    result_df = find_nearest_neighbours(
        input_df,
        input_df.filter("vec_id % 3 = 0"),
        7,
        relaxation=1,
        shard_bytes=4000,
        leaf_size=8,
    )
    assert values(result_df, *result_df.columns) == find_neighbours_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 3 == 0], 7
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    input_df = with_clashing_columns(input_df, "score", "rank", "shard", "vector")
    result_df = find_nearest_neighbours(input_df, input_df, 20)
    assert values(result_df, *result_df.columns) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert find_nearest_neighbours(embeddings(spark, []), input_df, 20).collect() == []
    assert find_nearest_neighbours(input_df, embeddings(spark, []), 20).collect() == []


def test_nearest_embeddings_query_has_high_recall_against_brute_force(spark, data_root):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_sample_rows(data_root / "sf0.1", "embeddings")
    }
    expected = find_neighbours_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert len(actual) == len(expected)
    assert len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) >= 0.95 * len(expected)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in actual
    )
