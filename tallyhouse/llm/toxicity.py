"""Toxic passage detection using maximal scoring segments of per-word log-odds.

A word's score is the log-odds of it occurring in a toxic rather than a clean document, under a Dirichlet prior.
Words without significant odds are pooled and share one slightly negative score. A linear scan then finds every
maximal segment. In clean text of ``n`` words, the number of segments scoring at least ``s`` is approximately Poisson
with mean ``K n exp(-lambda s)`` (Karlin and Altschul, 1990), so the top score follows a Gumbel distribution. This
gives each segment a p-value adjusted for text length; their combined evidence is mapped to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    add_derived_columns,
    map_batches,
    is_run_start,
    slice_batches,
)
from tallyhouse.llm.order_minhash import OrderMinHash
from tallyhouse.llm.segments import find_maximal_segments
from tallyhouse.llm.words import LOWER_ALPHANUMERIC, Words
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import materialize, materialize_with_metrics

PRIOR_DOCUMENTS = 10.0
LEXICON_WORDS = 100_000
SIGNIFICANCE = 0.01

# A word gets its own score if its odds ratio is at least 2 and a likelihood-ratio test gives p < 0.0001.
_MIN_LOG_ODDS = math.log(2)
_MIN_DEVIANCE = 15.1
_MAX_WORD_BYTES = 256

# Calibration priors: two low-scoring segments in clean text, and a probability of 0.5 for the evidence
# of a single passage at the significance threshold.
_PRIOR_SEGMENTS = (math.log(2), math.log(8))
_PRIOR_LINK = (-2 * math.log1p(-math.log(SIGNIFICANCE)), 2.0)

_SCAN_BYTES = 2 * 1024**2
_COUNT_BYTES = 8 * 1024**2
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, length: long, score: double>>"
)


@dataclass(frozen=True)
class SegmentScoreDistribution:
    """Null distribution: clean text has ``exp(log_rate - decay * s)`` segments per word scoring at least ``s``."""

    log_rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log probability that clean text of ``n_words`` has a segment reaching this score."""
        log_expected = F.log("n_words") + self.log_rate - self.decay * segment["score"]
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self) -> Column:
        return F.log1p(
            F.aggregate(
                "segments",
                F.lit(0.0),
                lambda acc, segment: acc + self.surprise(segment),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. ``scores`` holds one score per ``lexicon`` word, followed by the out-of-vocabulary score."""

    lexicon: pa.Array
    scores: np.ndarray
    law: SegmentScoreDistribution
    intercept: float
    slope: float

    def score(
        self, documents: DataFrame, significance: float = SIGNIFICANCE
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` (the toxicity probability), ``n_words`` and ``passages`` for each row.

        Passages are the segments (start and length in words, score) whose ``p_value`` is at most ``significance``.
        Scores depend only on ``text``, which is never truncated, so duplicate rows and null ids are allowed. Null
        and empty texts get no passages and the lowest score. Other columns are not read.
        """

        def with_p_value(segment: Column) -> Column:
            return segment.withField("p_value", F.exp(-self.law.surprise(segment)))

        passages = F.filter(
            F.transform("segments", with_p_value),
            lambda segment: segment["p_value"] <= significance,
        )
        scanned = self._scan(documents.select("doc_id", "text"), keep_text=False)
        return scanned.select(
            "doc_id",
            self._probability().alias("score"),
            "n_words",
            passages.alias("passages"),
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose :meth:`score` is below the threshold, preserving all columns."""
        names = [
            name if name == "text" else f"other_{index}"
            for index, name in enumerate(documents.columns)
        ]
        scanned = self._scan(documents.toDF(*names), keep_text=True)
        return (
            scanned.filter(self._probability() < threshold)
            .select(*names)
            .toDF(*documents.columns)
        )

    def _scan(self, df: DataFrame, keep_text: bool) -> DataFrame:
        def scan(texts: pa.Array) -> Columns:
            words = Words(texts, LOWER_ALPHANUMERIC)
            return _find_segments(
                words, self.scores[_lookup_lexicon_indices(words, self.lexicon)]
            )

        return add_derived_columns(
            df,
            "text",
            scan,
            _SCAN_SCHEMA,
            keep_input=keep_text,
            slice_bytes=_SCAN_BYTES,
        )

    def _probability(self) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.law.evidence()))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior_documents: float = PRIOR_DOCUMENTS,
    lexicon_words: int = LEXICON_WORDS,
) -> ToxicityModel:
    """Fit on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Conflicting labels resolve to toxic.

    The prior adds ``prior_documents`` pseudo-counts per word, split in proportion to class size. To bound the model
    size, at most the ``lexicon_words`` most significant words get their own score. Only the first of each group of
    duplicates or near-duplicates is used; otherwise every word of a heavily duplicated toxic text would look
    toxic. Without examples of both classes, the model finds no passages in any text.
    """
    examples = _deduplicate_labelled_texts(documents, labels)
    counts = map_batches(examples, _count_words, "word string, clean long, toxic long")
    counts = counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts, total_clean, total_toxic = materialize_with_metrics(
        counts, F.sum("clean"), F.sum("toxic")
    )
    totals = np.array([total_clean or 0, total_toxic or 0]) + 1.0

    # Score training examples with leave-one-out counts to avoid an overconfident calibration.
    odds = _WordOdds(totals[1] / totals.sum(), prior_documents)
    clean, toxic = F.col("clean"), F.col("toxic")
    variants = {
        "without_clean": (clean - 1, toxic),
        "without_toxic": (clean, toxic - 1),
        "with_all": (clean, toxic),
    }
    table = (
        counts.withColumns(
            {name: odds.if_significant(*variant) for name, variant in variants.items()}
        )
        .filter(
            F.coalesce(*variants).isNotNull()
            & (F.octet_length("word") <= _MAX_WORD_BYTES)
        )
        .orderBy(odds.deviance(clean, toxic).desc(), "word")
        .limit(lexicon_words)
        .toArrow()
    )
    scored = table.filter(table["with_all"].is_valid())
    background_rates = (
        1
        - np.array([scored[name].to_numpy().sum() for name in ("clean", "toxic")])
        / totals
    )
    background = math.log(background_rates[1] / background_rates[0])
    scores = np.array(
        [
            np.append(table[name].fill_null(background).to_numpy(), background)
            for name in variants
        ]
    )
    lexicon = table["word"].combine_chunks()

    def scan_leave_one_out(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SCAN_BYTES):
            words = Words(batch["text"], LOWER_ALPHANUMERIC)
            word_labels = batch["toxic"].to_numpy()[words.owners()]
            yield [
                batch["toxic"],
                *_find_segments(
                    words, scores[word_labels, _lookup_lexicon_indices(words, lexicon)]
                ),
            ]

    scanned = materialize(
        map_batches(examples, scan_leave_one_out, f"toxic int, {_SCAN_SCHEMA}")
    )
    distribution = _fit_score_distribution(scanned.filter("toxic = 0"))
    return ToxicityModel(
        lexicon, scores[-1], distribution, *_fit_link(scanned, distribution)
    )


@dataclass(frozen=True)
class _WordOdds:
    """Computes a word's log-odds and deviance from its clean and toxic document frequencies."""

    toxic_share: float
    prior: float

    def deviance(self, clean: Column, toxic: Column) -> Column:
        def term(count: Column, share: float) -> Column:
            return F.when(
                count > 0, count * F.log(count / ((clean + toxic) * share))
            ).otherwise(0.0)

        return 2 * (term(clean, 1 - self.toxic_share) + term(toxic, self.toxic_share))

    def if_significant(self, clean: Column, toxic: Column) -> Column:
        clean = F.greatest(clean, F.lit(0))
        toxic = F.greatest(toxic, F.lit(0))
        log_odds = F.log(toxic / self.toxic_share + self.prior) - F.log(
            clean / (1 - self.toxic_share) + self.prior
        )
        return F.when(
            (log_odds >= _MIN_LOG_ODDS)
            & (self.deviance(clean, toxic) >= _MIN_DEVIANCE),
            log_odds,
        )


def _deduplicate_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct labelled texts that share no MinHash sketch with a lower ``doc_id`` of the same label."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        join_lookup(
            documents.select("doc_id", "text"), labels, ["doc_id"], "text", "inner"
        )
    )
    sketched = materialize(
        OrderMinHash().sketch(examples).select("doc_id", "toxic", "sketches")
    )
    members = sketched.select("doc_id", "toxic", F.explode("sketches").alias("sketch"))
    buckets = members.groupBy("sketch", "toxic").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    collisions = join_lookup(
        members, buckets.filter("first < last"), ["sketch", "toxic"], "doc_id", "inner"
    )
    near_duplicate_ids = collisions.filter("first < doc_id").select("doc_id").distinct()
    examples = join_lookup(
        examples, near_duplicate_ids, ["doc_id"], "text", "anti"
    ).select("toxic", "text")
    # The anti join misses duplicates with the same doc_id. distinct() shuffles the texts, so run it only if needed.
    repeated_ids = sketched.groupBy("doc_id").count().filter("count > 1")
    return examples if repeated_ids.isEmpty() else materialize(examples.distinct())


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield each word's clean and toxic document frequencies per batch."""
    for batch in slice_batches(batches, "text", _COUNT_BYTES):
        words = Words(batch["text"], LOWER_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        pairs = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
        text_ids, word_ids = np.divmod(pairs[is_run_start(pairs)], 2**32)
        counts = np.bincount(
            2 * word_ids + batch["toxic"].to_numpy()[text_ids],
            minlength=2 * len(encoded.dictionary),
        )
        yield [encoded.dictionary, counts[::2], counts[1::2]]


def _lookup_lexicon_indices(words: Words, lexicon: pa.Array) -> np.ndarray:
    return pc.index_in(words.strings(), lexicon).fill_null(len(lexicon)).to_numpy()


def _find_segments(words: Words, scores: np.ndarray) -> Columns:
    positives = np.flatnonzero(scores > 0)
    segments = []
    for start, (low, high) in zip(
        words.bounds.tolist(),
        pairwise(np.searchsorted(positives, words.bounds).tolist()),
    ):
        if low == high:
            segments.append([])
            continue
        positions = positives[low:high] - start
        sums_after = np.cumsum(scores[start : positives[high - 1] + 1])[positions]
        sums_before = sums_after - scores[positives[low:high]]
        segments.append(
            find_maximal_segments(
                zip(positions.tolist(), sums_before.tolist(), sums_after.tolist())
            )
        )
    return [words.counts, segments]


def _fit_score_distribution(clean_df: DataFrame) -> SegmentScoreDistribution:
    """Fit a shifted exponential to the segment scores of clean texts using the method of moments."""

    def sum_powers(power: int) -> Column:
        return F.sum(
            F.aggregate(
                "segments",
                F.lit(0.0),
                lambda acc, segment: acc + segment["score"] ** power,
            )
        )

    num_words, *sums = (
        value or 0
        for value in clean_df.agg(F.sum("n_words"), *map(sum_powers, range(3))).first()
    )
    count, total, sum_sq = (
        value + sum(score**power for score in _PRIOR_SEGMENTS)
        for power, value in enumerate(sums)
    )
    mean = total / count
    stddev = math.sqrt(sum_sq / count - mean**2)
    return SegmentScoreDistribution(
        math.log(count / (num_words + count)) + (mean - stddev) / stddev, 1 / stddev
    )


def _fit_link(
    scanned: DataFrame, distribution: SegmentScoreDistribution
) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence. Evidence is log-scaled, so the collected histogram is small."""
    histogram = (
        scanned.groupBy(F.round(distribution.evidence(), 2))
        .agg(F.count("*"), F.sum("toxic"))
        .collect()
    )
    evidence, counts, toxic_counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.array(_PRIOR_LINK)
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (toxic_counts - counts * probs) - (weights - _PRIOR_LINK)
        step = np.linalg.solve(
            (design.T * (counts * probs * (1 - probs))) @ design + np.eye(2), gradient
        )
        weights += step / (1 + np.linalg.norm(step))
    return float(weights[0]), max(float(weights[1]), 0.0)
