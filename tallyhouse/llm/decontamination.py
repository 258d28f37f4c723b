"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds word-level suffix arrays over shards of its documents and binary-searches them for every suffix
of every benchmark item. The documents are never shuffled, and a passage that occurs a million times costs one
search per shard. The benchmark is split into blocks by byte size, and the documents are scanned once per block.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    add_derived_columns,
    build_list_array,
    offsets,
    concat_ranges,
    build_struct_array,
)
from tallyhouse.llm.suffix_array import SENTINEL, SuffixArray
from tallyhouse.llm.words import LOWER_ALPHANUMERIC, Words
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 1024**2
BENCHMARK_BYTES = 8 * 1024**2

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_RESULT_SCHEMA = f"n_words long, matches {_MATCHES_SCHEMA}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Find the passages that each row of ``documents`` shares with the ``text`` of the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match spans at least
    ``window`` words, or all of a shorter item. The result has these columns:

    - ``doc_id`` and ``n_words``;
    - ``matches``: the maximal (non-nested) exact matches, with their word offsets in the document and the item;
    - ``n_hit``: the number of words covered by any match;
    - ``item_ids``: the ids of all matching items, as sorted strings.

    Null and empty texts have no words or matches, and there is no limit on text length. Rows are processed
    independently, so duplicates and null ids are allowed. Items with a null id are matched but omitted from
    ``item_ids``, and duplicate ids are listed once. A match shared by several items is attributed to the first.
    Other columns are not read.
    """
    results = _find_matches(
        documents.select("doc_id", "text"),
        benchmark,
        window,
        benchmark_bytes,
        keep_text=False,
    )
    return results.select(
        "doc_id",
        "n_words",
        "matches",
        _count_covered_words("matches").alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, preserving all columns."""
    aliases = [
        name if name == "text" else f"other_{index}"
        for index, name in enumerate(documents.columns)
    ]
    results = _find_matches(
        documents.toDF(*aliases), benchmark, window, benchmark_bytes, keep_text=True
    )
    return (
        results.where(F.size("matches") == 0).select(*aliases).toDF(*documents.columns)
    )


def _find_matches(
    df: DataFrame,
    benchmark: DataFrame,
    window: int,
    benchmark_bytes: int,
    keep_text: bool,
) -> DataFrame:
    if window < 1:
        raise ValueError("The window must hold at least one word")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / benchmark_bytes)

    def scan(df: DataFrame, block: int, keep_text: bool) -> DataFrame:
        matcher = _BenchmarkMatcher(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            ).toArrow(),
            window,
        )
        return add_derived_columns(
            df,
            "text",
            matcher.search,
            _RESULT_SCHEMA,
            keep_input=keep_text,
            slice_bytes=SHARD_BYTES,
        )

    if num_blocks == 1:
        return scan(df, 0, keep_text)

    # Scan for the blocks after the first sequentially, materializing only their matches, keyed by text digest.
    df = df.withColumn("digest", F.md5(F.coalesce("text", F.lit(""))))
    scans = (
        scan(df.select("digest", "text"), block, False).where("size(matches) > 0")
        for block in range(1, num_blocks)
    )
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("matches", "item_ids")
    ]
    extra_matches = (
        reduce(DataFrame.unionByName, map(materialize, scans))
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    joined = join_lookup(
        scan(df, 0, keep_text), extra_matches, ["digest"], df.columns[0], skewed_like=df
    )

    def merge_arrays(name: str) -> Column:
        return F.array_sort(F.array_union(name, F.coalesce(f"more_{name}", name)))

    return joined.withColumns(
        {
            "matches": _drop_nested_matches(merge_arrays("matches")),
            "item_ids": merge_arrays("item_ids"),
        }
    )


def _end(match: Column) -> Column:
    return match["start"] + match["length"]


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in another match. The input array must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        earlier = F.filter(acc, lambda other: other["start"] < match["start"])
        is_nested = _end(F.try_element_at(acc, F.lit(-1))) >= _end(match)
        return F.when(is_nested, acc).otherwise(F.array_append(earlier, match))

    return F.aggregate(matches, F.array().cast(_MATCHES_SCHEMA), add_match)


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match.

    Maximal matches are ordered by both start and end, so each contributes only the words past the previous one.
    """
    increments = F.transform(
        matches_col,
        lambda match, i: _end(match)
        - F.greatest(match["start"], _end(F.get(matches_col, i - 1))),
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)


class _TokenSequence:
    """Texts encoded as one sequence of token ids. ``SENTINEL`` marks out-of-vocabulary words and ends each text."""

    def __init__(self, words: Words, vocabulary: pa.Array) -> None:
        token_ids = pc.add(
            pc.index_in(words.strings(), vocabulary), pa.scalar(1, pa.int32())
        ).fill_null(SENTINEL)
        self.numbers = np.insert(token_ids.to_numpy(), words.bounds[1:], SENTINEL)
        self.bounds = offsets(words.counts + 1)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


class _BenchmarkMatcher:
    """Matches one tokenized block of benchmark items against document shards."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        words = Words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        self.window = window
        self.ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = words.strings().unique()
        self.items = _TokenSequence(words, self.vocabulary)
        # Minimum match length per suffix. In an item shorter than the window, only the first suffix can reach it.
        self.least_depth = np.full(len(self.items.numbers), window, np.int32)
        self.least_depth[self.items.bounds[:-1]] = np.minimum(words.counts, window)

    def search(self, texts: pa.Array) -> Columns:
        words = Words(texts, LOWER_ALPHANUMERIC)
        shard = _TokenSequence(words, self.vocabulary)
        suffix_array = SuffixArray(shard.numbers)
        lengths, item_positions = np.zeros((2, len(shard.numbers)), np.int64)
        id_codes = self.ids.indices.fill_null(-1).to_numpy()
        pairs = [np.empty((0, 2), np.int64)]

        for depth, starts, lows, highs in suffix_array.descend(self.items.numbers):
            hits = np.flatnonzero(self.least_depth[starts] <= depth)
            if not len(hits):
                continue
            # Suffixes with a common prefix share a suffix array range, so read each range only once.
            distinct = hits[np.unique(lows[hits], return_index=True)[1]]
            counts = highs[distinct] - lows[distinct]
            positions = suffix_array.order[concat_ranges(lows[distinct], counts)]
            lengths[positions], item_positions[positions] = depth, np.repeat(
                starts[distinct], counts
            )
            if depth <= self.window:
                text_hits = pd.DataFrame(
                    {
                        "range": np.repeat(lows[distinct], counts),
                        "text": shard.owners(positions),
                    }
                )
                item_hits = pd.DataFrame(
                    {
                        "range": lows[hits],
                        "item": id_codes[self.items.owners(starts[hits])],
                    }
                )
                joined = text_hits.drop_duplicates().merge(
                    item_hits[item_hits["item"] >= 0].drop_duplicates()
                )
                pairs.append(joined[["text", "item"]].drop_duplicates().to_numpy())

        text_indices, matched_codes = np.unique(np.concatenate(pairs), axis=0).T
        item_ids = build_list_array(
            text_indices, len(texts), self.ids.dictionary.take(matched_codes)
        )
        return [
            words.counts,
            self._outermost_matches(shard, lengths, item_positions),
            item_ids,
        ]

    def _outermost_matches(
        self, shard: _TokenSequence, lengths: np.ndarray, item_positions: np.ndarray
    ) -> pa.ListArray:
        starts = np.flatnonzero(lengths)
        starts = starts[
            np.diff(np.maximum.accumulate(starts + lengths[starts]), prepend=0) > 0
        ]
        text_indices = shard.owners(starts)
        item_indices = self.items.owners(item_positions[starts])
        matches = build_struct_array(
            start=starts - shard.bounds[text_indices],
            length=lengths[starts],
            item_id=self.ids.take(item_indices).dictionary_decode(),
            item_start=item_positions[starts] - self.items.bounds[item_indices],
        )
        return build_list_array(text_indices, len(shard.bounds) - 1, matches)
