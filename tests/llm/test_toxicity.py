"""Tests for maximal-scoring segments and toxic passage detection in unseen texts. The insults are synthetic."""

from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.segments import find_maximal_segments
from tallyhouse.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_by_key, values

INSULTS = ["grum", "snarp", "blurg"]
NON_TOXIC_WORDS = [f"word{number}" for number in range(400)]


def find_segments_by_brute_force(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    best_score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    before = find_segments_by_brute_force(scores[:start], offset)
    after = find_segments_by_brute_force(scores[end:], offset + end)
    return [*before, (offset + start, end - start, best_score), *after]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def prose(rng: Random, length: int, n_insults: int = 0) -> list[str]:
    words = rng.choices(NON_TOXIC_WORDS, k=length - n_insults) + rng.choices(
        INSULTS, k=n_insults
    )
    return rng.sample(words, length)


@pytest.fixture(scope="module")
def model(spark):
    """Fit on a 20% toxic corpus plus many exact and near duplicates of a toxic text, the only source of "teapot"."""
    rng = Random(1)
    texts = [prose(rng, 100, 3 * (doc_id % 5 == 0)) for doc_id in range(400)]
    duplicated_words = [*prose(rng, 100, 3), "teapot"]
    texts += [[*duplicated_words, f"copy{i}"] for i in range(100)]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(500)
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (600, None),
        (601, "grum"),
        (None, "grum"),
    ]
    rows += [rows[400]] * 100
    return fit_toxicity(
        documents(spark, rows),
        labels(spark, [*label_rows, (0, 0), (600, 1), (601, None), (None, 0)]),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    gains = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(gains) == find_segments_by_brute_force(scores)


def test_classifies_unseen_texts(spark, model):
    rng = Random(2)
    rows = [
        (doc_id, " ".join(prose(rng, rng.randrange(20, 300), 4 * (doc_id % 2))))
        for doc_id in range(100)
    ]
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in model.score(documents(spark, rows)).collect()
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = Random(3)
    toxic_passage = ["GRUM,", "word1", "snarp!", "blurg", "grum"]
    words = prose(rng, 5000) + toxic_passage + prose(rng, 100_000) + toxic_passage
    (row,) = model.score(documents(spark, [(1, " ".join(words))])).collect()
    assert [passage[:2] for passage in row.passages] == [(5000, 5), (105_005, 5)]
    assert row.score > 0.9 and row.n_words == len(words)


def test_does_not_flag_edge_case_rows_or_benign_words_from_duplicated_toxic_text(
    spark, model
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "teapot teapot teapot"),
        (10, "teapot"),
        (None, "word1"),
        (11, "grum snarp blurg"),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "score", "segments", "n_words"
    )
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns
    assert values(filtered_df, "doc_id") == [None, *range(len(EDGE_CASE_TEXTS)), 10, 10]
    assert all(0 <= score <= 1 for score in values(model.score(input_df), "score"))
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_finds_no_passages_when_training_labels_lack_a_class(spark, known):
    docs_df = documents(spark, [(1, "grum grum")])
    (row,) = fit_toxicity(docs_df, labels(spark, known)).score(docs_df).collect()
    assert row.passages == [] and row.score < 0.5


def test_toxicity_query_has_high_precision_and_recall_on_held_out_documents(
    spark, data_root
):
    predictions = collect_by_key(
        queries.toxicity_scores(spark, str(data_root / "sf0.1")), "doc_id"
    )
    held_out = [
        row
        for row in read_sample_rows(data_root / "sf0.1", "labels")
        if predictions[row["doc_id"]].held_out
    ]
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]].predicted) for row in held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    )
