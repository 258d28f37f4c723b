"""Tests for suffix array benchmark decontamination against a brute-force reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support.comparison import assert_same_rows, get_physical_plan
from tests.support.rows import collect_by_key, values


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def find_contamination_by_brute_force(
    text: str, items: dict[int, str], window: int
) -> tuple[list, int, list]:
    """Return the maximal spans, matched word count and matched item IDs, treating each character as a word."""
    matches = {
        (start, end, str(item_id))
        for item_id, item in items.items()
        for start in range(len(text))
        for end in range(start + max(min(window, len(item)), 1), len(text) + 1)
        if text[start:end] in item
    }
    spans = {(start, end) for start, end, _ in matches}
    maximal_spans = [
        (a, b - a)
        for a, b in sorted(spans)
        if not any(c <= a and b <= d for c, d in spans - {(a, b)})
    ]
    return (
        maximal_spans,
        len({pos for span in spans for pos in range(*span)}),
        sorted({item for *_, item in matches}),
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 1, 2, 2]), max_size=80))
def test_suffixes_are_sorted_up_to_first_sentinel(tokens):
    tokens = [*tokens, SENTINEL]
    order = SuffixArray(np.array(tokens)).order.tolist()
    suffixes = [tokens[pos : tokens.index(SENTINEL, pos)] for pos in order]
    assert sorted(order) == [
        pos for pos, token in enumerate(tokens) if token != SENTINEL
    ]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("benchmark_bytes", [10**6, 120])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, benchmark_bytes
):
    rng = Random(1)
    items = {
        item_id: "".join(rng.choices("abc", k=rng.randrange(4, 20)))
        for item_id in range(12)
    }
    items |= {12: "", 13: items[0], 14: "a" * 15}
    texts = ["".join(rng.choices("aabbccd", k=rng.randrange(60))) for _ in range(40)]
    texts += [items[1] + items[2], items[3][:3], items[3][3:], "a" * 40]

    input_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    rows_by_id = collect_by_key(
        find_contamination(input_df, benchmark_df, 6, benchmark_bytes), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            [match[:2] for match in row.matches],
            row.n_hit,
            row.item_ids,
        ) == find_contamination_by_brute_force(text, items, 6)
        for start, length, item_id, item_start in row.matches:
            assert (
                text[start : start + length]
                == items[int(item_id)][item_start : item_start + length]
            )


def test_drop_contaminated_handles_edge_cases_without_shuffle(spark):
    item = generate_random_words(Random(2), 12)
    benchmark_df = benchmark(
        spark,
        [
            (1, " ".join(item)),
            (1, " ".join(item)),
            (None, "Nameless one"),
            (2, None),
            (3, "?!"),
        ],
    )
    contaminated_rows = [
        (20, "filler " * 100_000 + ", ".join(item[2:]).upper()),
        (None, " ".join(item)),
        (21, "the nameless-one"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, " ".join(item[:9]))] * 2,
        (11, " ".join(item[9:])),
    ]
    input_df = with_clashing_columns(
        documents(spark, contaminated_rows + clean_rows), "matches", "n_words"
    )

    decontaminated_df = drop_contaminated(input_df, benchmark_df)
    assert (
        decontaminated_df.columns == input_df.columns
        and "Exchange" not in get_physical_plan(decontaminated_df)
    )
    assert values(decontaminated_df, "doc_id", "text") == clean_rows
    hits = values(
        find_contamination(input_df, benchmark_df).filter("n_hit > 0"),
        "doc_id",
        "n_hit",
        "item_ids",
    )
    assert hits == [(None, 12, ["1"]), (20, 10, ["1"]), (21, 2, [])]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert values(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_benchmark_overlap_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.benchmark_overlap(spark, str(data_dir)),
        run_sql(queries.BENCHMARK_OVERLAP_SQL, data_dir),
    )
