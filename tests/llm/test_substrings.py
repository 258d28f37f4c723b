"""Tests that substring deduplication by relative Lempel-Ziv parsing matches a brute-force sliding-window search."""

from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.substrings import find_duplicate_factors, remove_duplicate_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    run_sql,
    with_clashing_columns,
)
from tests.support.comparison import assert_same_rows
from tests.support.faults import inject_task_failures
from tests.support.rows import collect_by_key, values


def deduplicate_substrings_by_brute_force(
    texts: dict[int, list[str]], width: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, words in sorted(texts.items()):
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(windows)
    return deduplicated


def make_corpus_df(spark, texts: dict[int, list[str]]):
    return documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("letters, width, block_words", [("ab", 11, 16), ("abc", 6, 3)])
def test_deduplication_matches_brute_force_on_small_alphabets(
    spark, letters, width, block_words
):
    rng = Random(width)
    texts = {
        doc_id: rng.choices(letters, k=rng.randrange(90))
        for doc_id in rng.sample(range(-40, 40), 45)
    }
    texts |= {50: ["a"] * 100, 51: ["a"] * 70, 52: ["a", "b"] * 40}
    actual = remove_duplicate_spans(
        inject_task_failures(make_corpus_df(spark, texts)), width, block_words
    ).collect()
    assert {
        row.doc_id: row.text.split() for row in actual
    } == deduplicate_substrings_by_brute_force(texts, width)
    assert all(
        row.n_words == len(texts[row.doc_id]) == len(row.text.split()) + row.n_removed
        for row in actual
    )


def test_finds_duplicate_and_source_when_overlapping_end_of_longer_factor(spark):
    words = generate_random_words(Random(1), 100)
    texts = {1: words[:80], 2: ["other", *words[45:95]], 3: words}
    factors_df = find_duplicate_factors(make_corpus_df(spark, texts))
    assert set(values(factors_df, *factors_df.columns)) == {
        (3, 0, 80, 1, 0),
        (3, 45, 50, 2, 1),
    }


def test_handles_boundaries_edge_case_rows_and_column_name_collisions(spark):
    rng = Random(2)
    passage = generate_random_words(rng, 50)
    long_passage = generate_random_words(rng, 60_000)
    rows = [
        (1, " ".join(passage * 2)),
        (2, " ".join(passage[:49])),
        *[(3, "  before\n" + "\t".join(passage) + "  after\n")] * 2,
        (3, "the same id with another text"),
        (None, " ".join(passage)),
        (4, " ".join(long_passage)),
        (5, " ".join(["new", *long_passage[100:]])),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "version", "spans", "n_words", "seed"
    )
    actual = remove_duplicate_spans(input_df).collect()

    expected = [
        *rows[:2],
        *[(3, "  before\nafter\n")] * 2,
        *rows[4:7],
        (5, "new "),
        *rows[8:],
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.doc_id, *span) for row in actual for span in row.removed_spans} == {
        (3, 1, 50),
        (5, 1, 59_900),
    }
    assert {(row.version, row.spans, row["a.b c"]) for row in actual} == {
        ("version", "spans", "a.b c")
    }


def test_empty_and_duplicate_free_inputs_are_unchanged(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
    assert collect_by_key(
        remove_duplicate_spans(documents(spark, [(1, "a b")])), "doc_id"
    )[1][1:] == ("a b", 2, 0, [])


def test_repeated_passages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        queries.repeated_passages(spark, str(data_dir)),
        run_sql(queries.REPEATED_PASSAGES_SQL, data_dir),
    )
