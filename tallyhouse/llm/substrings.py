"""Exact substring deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words, and each block is greedily factorized against blocks
from earlier documents. A factor of at least ``min_words`` words is a duplicate span.

An index over all blocks selects the reference blocks that could produce such a factor, so no other pairs
are compared. It maps each *seed* to the first block that contains it, which is a simple min aggregation
regardless of how many documents share a passage. Two passes make the result exact:

1. The seed of a window of ``min_words`` words is its *anchor* (minimizer): the smallest hash among its n-grams
   of half that length. Equal windows have equal anchors and adjacent ones usually do, so this index is sparse.
2. The first block with an anchor may contain it in a different context. The few windows this leaves
   unresolved are indexed by their full hash, and their blocks are parsed again. The first occurrence of such
   a window is also unresolved, so the second pass finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    offsets,
    concat_ranges,
    is_run_start,
    slice_batches,
)
from tallyhouse.llm.words import Words, window_hashes, sliding_window_min
from tallyhouse.plans.lookups import join_lookup, salted_join
from tallyhouse.session import materialize

MIN_WORDS = 50
BLOCK_WORDS = 256

# The version is a hash of the text. It distinguishes rows that have the same id but different text.
_TEXT_KEY = ["doc_id", "version"]
_BLOCK_KEY = [*_TEXT_KEY, "block"]
_BLOCK_SCHEMA = "doc_id long, version int, block int"
_FACTORS_SCHEMA = (
    "array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_duplicate_spans(
    documents: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the original input,
    and repeats within a document are kept. Each row is returned with its deduplicated ``text``, plus ``n_words``,
    ``n_removed`` and the disjoint ``removed_spans`` (start and length, in words), which replace any existing
    columns with those names. Whitespace in the remaining text is preserved.

    Null and empty texts have no words and are unchanged. Rows with a null ``doc_id`` are also unchanged and are
    never used as a source. Rows with the same ``doc_id`` are not deduplicated against each other. Texts may be
    any length.
    """
    spans = _factorize_corpus(documents, min_words, block_words).groupBy(*_TEXT_KEY)
    spans = spans.agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans")
    )
    base = documents.drop("n_words", "n_removed", "removed_spans")
    columns = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(base.columns)
    ]
    renamed = base.toDF(*columns)
    joined = join_lookup(
        renamed.withColumn("version", F.hash("text")), spans, _TEXT_KEY, "version"
    ).select(*columns, "spans")

    def deduplicate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            text, *stats = _remove_spans(batch["text"], batch["spans"])
            yield [
                *(text if name == "text" else batch[name] for name in columns),
                *stats,
            ]

    stat_types = {
        "n_words": "long",
        "n_removed": "long",
        "removed_spans": "array<struct<start: long, length: long>>",
    }
    template = base.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in stat_types.items()}
    )
    return map_batches(joined, deduplicate_batches, template.schema)


def find_duplicate_factors(
    documents: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return duplicate spans and their sources as ``doc_id, start, length, source_id, source_start``.

    Offsets and lengths are in words. Factors overlap where a span changes source or crosses a block boundary.
    """
    return _factorize_corpus(documents, min_words, block_words).drop("version")


def _factorize_corpus(documents: DataFrame, width: int, block_words: int) -> DataFrame:
    if width < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be positive")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    ).dropna()
    anchors = map_batches(
        texts,
        partial(_extract_anchors, width, block_words),
        f"{_BLOCK_SCHEMA}, seed long",
    )
    links = _link_source_blocks(materialize(anchors))

    # Only blocks on either side of a link are materialized or shuffled.
    linked_keys = links.select(F.inline(F.array(F.struct(*_BLOCK_KEY), "source")))
    linked_texts = join_lookup(
        texts,
        linked_keys.groupBy(*_TEXT_KEY).agg(F.collect_set("block").alias("blocks")),
        _TEXT_KEY,
        "version",
        "inner",
    )
    blocks = map_batches(
        linked_texts,
        partial(_extract_blocks, width, block_words),
        f"{_BLOCK_SCHEMA}, start long, text string",
    )
    blocks = materialize(blocks)

    first_pass = materialize(_parse_blocks(blocks, links, width))
    second_pass = _parse_blocks(
        blocks,
        _link_source_blocks(
            first_pass.select(*_BLOCK_KEY, F.explode("open").alias("seed"))
        ),
        width,
    )
    return first_pass.unionByName(second_pass).select(*_TEXT_KEY, F.inline("factors"))


def _link_source_blocks(seeds: DataFrame) -> DataFrame:
    """Link each block to every other block (``source``) that has the first occurrence of one of its ``seeds``."""
    index = seeds.groupBy("seed").agg(
        F.min(F.struct(*_BLOCK_KEY)).alias("source"), F.count("*").alias("holders")
    )
    matches = salted_join(
        seeds, index.filter("holders > 1"), ["seed"], "doc_id", "inner"
    )
    cross_block_matches = matches.filter(F.col("source") != F.struct(*_BLOCK_KEY))
    return materialize(
        cross_block_matches.groupBy(*_BLOCK_KEY, "source").agg(
            F.collect_set("seed").alias("seeds")
        )
    )


def _parse_blocks(blocks: DataFrame, links: DataFrame, width: int) -> DataFrame:
    """Join each linked block to its reference blocks (at most one per window) and factorize it."""
    sources = blocks.select(
        F.struct(*_BLOCK_KEY).alias("source"),
        F.struct("doc_id", "start", "text").alias("reference"),
    )
    earlier_reference = F.when(
        F.col("source.doc_id") < F.col("doc_id"), F.col("reference")
    )
    references = (
        salted_join(links, sources, ["source"], "doc_id", "inner")
        .repartition(*_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.collect_set(earlier_reference).alias("references"),
            F.flatten(F.collect_set("seeds")).alias("seeds"),
        )
    )
    schema = f"{_BLOCK_SCHEMA}, factors {_FACTORS_SCHEMA}, open array<long>"
    return map_batches(
        blocks.join(references, _BLOCK_KEY), partial(_factorize_batches, width), schema
    )


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_size = (width + 1) // 2
    return sliding_window_min(
        window_hashes(hashes, ngram_size), width - ngram_size + 1
    ).view(np.int64)


def _assign_windows_to_blocks(
    words: Words, width: int, block_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, block id and anchor. Blocks end at an anchor change if one is close enough."""
    window_counts = np.maximum(words.counts - width + 1, 0)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    positions = concat_ranges(0, window_counts)
    windows = positions + words.bounds[text_idx]
    anchors = _window_anchors(words.hashes(), width)[windows]
    run_offsets = windows - np.maximum.accumulate(
        windows * is_run_start(text_idx, anchors)
    )
    return (
        text_idx,
        (positions - np.minimum(run_offsets, width)) // block_words,
        anchors,
    )


def _extract_anchors(
    width: int, block_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        text_idx, block_ids, anchors = _assign_windows_to_blocks(
            Words(batch["text"]), width, block_words
        )
        run_starts = np.flatnonzero(is_run_start(text_idx, block_ids, anchors))
        yield [
            *batch.select(_TEXT_KEY).take(text_idx[run_starts]).columns,
            block_ids[run_starts],
            anchors[run_starts],
        ]


def _extract_blocks(
    width: int, block_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        text_idx, block_ids, _ = _assign_windows_to_blocks(words, width, block_words)
        row_idx = pc.list_parent_indices(batch["blocks"]).to_numpy()
        target_blocks = batch["blocks"].flatten().to_numpy()
        keys = (text_idx << 32) + block_ids
        target_keys = (row_idx << 32) + target_blocks
        text_offsets = np.searchsorted(text_idx, row_idx)
        starts = np.searchsorted(keys, target_keys) - text_offsets
        ends = np.searchsorted(keys, target_keys + 1) - text_offsets + width - 1
        excerpts = list(map(words.excerpt, row_idx, starts, ends))
        yield [
            *batch.select(_TEXT_KEY).take(row_idx).columns,
            target_blocks,
            starts,
            pa.array(excerpts, pa.binary()).view(pa.string()),
        ]


def _factorize_batches(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield each block's factors and the hashes of its unresolved windows (with a linked anchor but in no factor)."""
    for batch in slice_batches(batches, "text", SLICE_BYTES // 4):
        references = batch["references"].flatten()
        source_ids = references.field("doc_id").to_numpy()
        source_starts = references.field("start").to_numpy()
        words = Words(pa.concat_arrays([references.field("text"), batch["text"]]))
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        hashes = words.hashes()
        text_idx = words.owners()
        keys = window_hashes(hashes, width).view(np.int64)
        anchors = _window_anchors(hashes, width)
        text_ends = words.bounds[text_idx + 1]
        reference_bounds = words.bounds[
            offsets(batch["references"].value_lengths().to_numpy())
        ]

        factors, unresolved_hashes = [], []
        for row, (start, seeds) in enumerate(
            zip(batch["start"].to_pylist(), batch["seeds"])
        ):
            block_start, block_end = words.bounds[
                len(references) + row : len(references) + row + 2
            ]
            windows = np.arange(block_start, block_end - width + 1)
            ref_windows = np.arange(*reference_bounds[row : row + 2])
            ref_windows = ref_windows[ref_windows + width <= text_ends[ref_windows]]
            is_unresolved = np.isin(anchors[windows], seeds.values.to_numpy())
            factors.append([])
            for pos, source_pos, length in _greedy_factors(
                word_ids, keys, text_ends, windows, ref_windows, width
            ):
                is_unresolved[
                    pos - block_start : pos - block_start + length - width + 1
                ] = False
                ref_idx = text_idx[source_pos]
                source_start = (
                    source_starts[ref_idx] + source_pos - words.bounds[ref_idx]
                )
                factors[-1].append(
                    (
                        start + pos - block_start,
                        length,
                        source_ids[ref_idx],
                        source_start,
                    )
                )
            unresolved_hashes.append(keys[windows[is_unresolved]])
        yield [*batch.select(_BLOCK_KEY).columns, factors, unresolved_hashes]


def _greedy_factors(
    word_ids: np.ndarray,
    keys: np.ndarray,
    text_ends: np.ndarray,
    windows: np.ndarray,
    ref_windows: np.ndarray,
    width: int,
) -> Iterator[tuple[int, int, int]]:
    """Greedily match ``windows`` against ``ref_windows`` and yield (position, source position, length) factors.

    Window hashes (``keys``) only identify candidates. A factor's length comes from comparing the actual words,
    bounded by ``text_ends``. Words that do not start a factor of at least ``width`` words are literals.
    """

    def common_prefix_length(pos: int, source_pos: int) -> int:
        max_length = min(text_ends[pos] - pos, text_ends[source_pos] - source_pos)
        mismatches = np.flatnonzero(
            word_ids[pos : pos + max_length]
            != word_ids[source_pos : source_pos + max_length]
        )
        return mismatches[0] if len(mismatches) else max_length

    ref_windows = ref_windows[np.argsort(keys[ref_windows])]
    lows, highs = (
        np.searchsorted(keys[ref_windows], keys[windows], side)
        for side in ("left", "right")
    )
    candidates = np.flatnonzero(lows < highs)
    while len(candidates):
        window_idx = candidates[0]
        source_positions = np.sort(ref_windows[lows[window_idx] : highs[window_idx]])
        lengths = [
            common_prefix_length(windows[window_idx], source_pos)
            for source_pos in source_positions
        ]
        longest = max(lengths)
        if longest >= width:
            yield windows[window_idx], source_positions[lengths.index(longest)], longest
        # Resume at the first window that crosses the factor's end, since it may match a different source.
        candidates = candidates[candidates > window_idx + max(longest - width, 0)]


def _remove_spans(texts: pa.Array, factors: pa.ListArray) -> Columns:
    """Remove sorted, possibly overlapping factors and return ``text, n_words, n_removed, removed_spans``."""
    words = Words(texts)
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[] for _ in range(len(texts))]
    new_texts = []
    for row, row_factors in enumerate(factors.to_pylist()):
        if row_factors is None:
            continue
        boundaries = []
        for factor in row_factors:
            start, end = factor["start"], factor["start"] + factor["length"]
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        spans[row] = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        n_removed[row] = sum(length for _, length in spans[row])
        keep_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], words.counts[row]])
        new_texts.append(
            b"".join(
                words.excerpt(row, start, end)
                for start, end in keep_ranges
                if start < end
            )
        )
    new_texts = pa.array(new_texts, pa.binary()).view(pa.string())
    return [
        pc.replace_with_mask(texts.cast(pa.string()), factors.is_valid(), new_texts),
        words.counts,
        n_removed,
        spans,
    ]
