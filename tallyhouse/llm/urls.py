"""URL classification using explicit rules, with a fallback to boosted trees on lexical features.

Features, training and verdicts are all SQL expressions, so no row ever leaves the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import DEPTH, TREES, BoostedTrees, fit_boosted_trees

MAX_SUFFIXES = 2048

# Prior weight, in URLs, used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
# Maximum length of a DNS label.
_MAX_SUFFIX_LENGTH = 63


class Rule(NamedTuple):
    """Applies ``verdict`` (allow or block) to paths with the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class SuffixStatistics:
    """Share of labelled URLs and block rate for each suffix (the last label of a host)."""

    by_suffix: dict[str, tuple[float, float]]
    blocked_share: float

    def features(self) -> dict[str, Column]:
        suffixes = F.lit(list(self.by_suffix)).cast("array<string>")

        def lookup_stat(index: int, default: float) -> Column:
            values = F.lit([stats[index] for stats in self.by_suffix.values()]).cast(
                "array<double>"
            )
            return F.coalesce(
                F.try_element_at(F.map_from_arrays(suffixes, values), _suffix()),
                F.lit(default),
            )

        return {
            "suffix_share": lookup_stat(0, 0.0),
            "suffix_blocked_share": lookup_stat(1, self.blocked_share),
        }


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def fit_url_model(
    df: DataFrame,
    trees: int = TREES,
    depth: int = DEPTH,
    max_suffixes: int = MAX_SUFFIXES,
) -> UrlModel:
    """Fit on rows with a non-null ``url`` and boolean ``blocked``. If there are none, the model allows every URL.

    To bound the model size, only the ``max_suffixes`` most frequent suffixes get their own statistics.
    """
    train_df = _with_host_and_path(
        df.select("url", F.col("blocked").cast("boolean")).dropna()
    )
    aggs = F.count("*").alias("urls"), F.count_if("blocked")
    total_urls, total_blocked = train_df.agg(*aggs).first()
    block_rate = total_blocked / max(total_urls, 1)
    counts = (
        train_df.groupBy(_suffix().alias("suffix"))
        .agg(*aggs)
        .filter(F.length("suffix") <= _MAX_SUFFIX_LENGTH)
    )
    by_suffix = {
        suffix: (
            num_urls / total_urls,
            (num_blocked + _PRIOR_URLS * block_rate) / (num_urls + _PRIOR_URLS),
        )
        for suffix, num_urls, num_blocked in counts.orderBy(F.desc("urls"), "suffix")
        .limit(max_suffixes)
        .collect()
    }
    stats = SuffixStatistics(by_suffix, block_rate)
    features = lexical_features() | stats.features()
    return UrlModel(
        stats,
        fit_boosted_trees(
            train_df.withColumns(features), list(features), "blocked", trees, depth
        ),
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` and the model's ``block_score`` for each row's ``url``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. The path continues
    up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Null URLs are scored as empty strings.
    The longest matching rule applies and is reported as its host and path; ties prefer the longer host, then block.
    If no rule matches, URLs scoring at least ``threshold`` are blocked. URLs of any length and duplicate rows are
    supported. Input columns are preserved unless an output column has the same name.
    """
    base_df = pages.drop("host", "path", "rule", "verdict", "block_score")
    df = _with_host_and_path(
        base_df.select(
            F.struct("*").alias("row"), F.coalesce("url", F.lit("")).alias("url")
        )
    )
    df = df.withColumns(
        {
            **lexical_features(),
            **model.suffixes.features(),
            "fit": _longest_matching_rule(rules),
        }
    )
    df = df.withColumn("block_score", model.trees.probability())
    verdict = F.coalesce(
        "fit.verdict",
        F.when(F.col("block_score") >= threshold, "block").otherwise("allow"),
    )
    return df.select(
        "row.*", "host", "path", "fit.rule", verdict.alias("verdict"), "block_score"
    )


def lexical_features() -> dict[str, Column]:
    """Return numeric lexical features of the ``url``, ``host`` and ``path`` columns."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "suffix_length": F.length(_suffix()),
        "host_depth": _count_chars(host, "."),
        "path_depth": _count_chars(path, "/"),
        "url_digit_ratio": _count_chars(url, string.digits)
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_chars(host, string.digits)
        / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "host_hyphens": _count_chars(host, "-"),
    }


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""

    def add_term(acc: Column, char: Column) -> Column:
        prob = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - prob * F.log2(prob)

    return F.round(
        F.aggregate(
            F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
            F.lit(0.0),
            add_term,
        ),
        9,
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    matches = []
    for rule in sorted(rules, key=precedence, reverse=True):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), outcome)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
