"""Tests for rule-based URL filtering with a boosted-tree fallback. All URLs are synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.urls import Rule, fit_url_model, judge_urls, lexical_features
from tests.llm.support import table, with_clashing_columns
from tests.support.comparison import get_physical_plan
from tests.support.rows import values

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(rng: Random, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked for a numeric host name, an .invalid TLD, or a deep path with many parameters."""
    rows = []
    for _ in range(count):
        is_generated = rng.random() < 0.15
        suffix = rng.choice(["example"] * 4 + ["invalid", "test"])
        name = (
            str(rng.randrange(10**9))
            if is_generated
            else rng.choice(["news", "shop", "my-garden", "wiki2"])
        )
        depth = rng.randrange(6)
        n_params = rng.randrange(5)
        url = f"https://{name}.{suffix}/{'part/' * depth}?{'&'.join(['key=value'] * n_params)}"
        rows.append(
            (url, is_generated or suffix == "invalid" or depth > 3 and n_params > 2)
        )
    return rows


def test_lexical_features_match_reference_values(spark):
    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    host, path = "a-1.b22.test", "/é🙂/7/"
    url = f"http://{host}{path}?a=1&&b;c#d?e&f"
    features_df = table(
        spark, "url string, host string, path string", [(url, host, path)]
    ).select(*lexical_features().values())
    expected = [
        len(url),
        12,
        6,
        8,
        4,
        2,
        3,
        5 / len(url),
        3 / 12,
        entropy(url),
        entropy(host),
        3,
        1,
    ]
    assert list(features_df.first()) == pytest.approx(expected)


def test_decision_stump_uses_best_split_and_damped_newton_step(spark):
    train_df = table(
        spark,
        "x int, noise int, y boolean",
        [(x, x % 2, x >= 6) for x in range(10)] * 10,
    )
    model = fit_boosted_trees(train_df, ["noise", "x"], "y", trees=1, depth=1)
    (tree,), base_prob = model.trees, 1 / (1 + math.exp(-model.base))
    assert tree.splits == {1: ("x", 5.0)}
    assert tree.values[3] == pytest.approx(
        0.5 * 40 * (1 - base_prob) / (40 * base_prob * (1 - base_prob) + 1)
    )


def test_classifies_unseen_urls_accurately_without_python_udfs_or_shuffle(spark):
    rng = Random(1)
    model = fit_url_model(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [*generate_labelled_urls(rng, 2000), (None, True), ("http://a.test", None)],
        )
    )
    classified_df = judge_urls(
        table(
            spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(rng, 500)
        ).checkpoint(),
        model,
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(classified_df)
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 490


def test_longest_matching_rule_takes_precedence_for_edge_case_urls(spark):
    rules = [
        Rule("block", "test", "/"),
        Rule("allow", "shop.test", "/en/"),
        Rule("allow", "b.a", "/"),
        Rule("block", "a", "/x/"),
    ]
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "HTTP://WWW.Shop.TEST/en/Ä?x=/#y",
            "www.shop.test",
            "/en/Ä",
            "shop.test/en/",
            "allow",
        ),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
        ("http://shop.test?/en/", "shop.test", "", None, "allow"),
        ("://Älatest#://test/", "Älatest", "", None, "allow"),
        ("x://b.a/x/", "b.a", "/x/", "b.a/", "allow"),
        (f"ftp://test{long_path}", "test", long_path, "test/", "block"),
        *[(url, "", "", None, "allow") for url in ("shop.test/", "", None, None)],
    ]
    input_df = table(
        spark, "page_id int, url string", enumerate(row[0] for row in expected)
    )
    model = fit_url_model(table(spark, LABELLED_URLS_SCHEMA, []))
    classified_df = judge_urls(
        with_clashing_columns(input_df, "host", "row", "url_length"), model, rules
    )
    assert [
        row[1:]
        for row in values(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == expected
    assert set(values(classified_df, "row", "url_length")) == {("row", "url_length")}
    assert judge_urls(input_df.limit(0), model).collect() == []
