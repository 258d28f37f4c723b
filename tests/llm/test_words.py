"""Tests that word tokenization matches reference regexes and that hashes are consistent with equality."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.words import (
    LOWER_ALPHANUMERIC,
    Words,
    mix64,
    window_hashes,
    sliding_window_min,
)

TEXTS = st.lists(
    st.none() | st.text("aB1_ \t\n\x0b\x00é\u00a0食."), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    batch = pa.array(["skipped", *texts], pa.string()).slice(1)
    whitespace_tokens = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    lowercase_tokens = [
        re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").replace("B", "b"))
        for text in texts
    ]
    for words, expected in (
        (Words(batch), whitespace_tokens),
        (Words(batch, LOWER_ALPHANUMERIC), lowercase_tokens),
    ):
        strings = words.strings().to_pylist()
        hashes = words.hashes().tolist()
        assert strings == sum(expected, [])
        assert list(words.counts) == list(map(len, expected))
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        *("a" * size for size in range(1, 40)),
    ]
    words += ["a" * i + "c" + "a" * (30 - i) for i in range(31)]
    assert len(set(Words(pa.array(words)).hashes())) == len(words)


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 13))
def test_window_hashes_match_only_for_equal_windows(symbols, width):
    values = mix64(np.array(symbols, np.uint64))
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(values, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert list(sliding_window_min(values, width)) == list(map(min, windows))


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["aaaa", None, "b" * 50, "", "cc", "dddddddd", "e"]
    batches = [
        pa.record_batch({"text": pa.array(rows, pa.string())}) for rows in ([], texts)
    ]
    slices = [batch["text"].to_pylist() for batch in slice_batches(batches, "text", 10)]
    assert sum(slices, []) == texts
    assert all(sum(len(text or "") for text in batch[:-1]) <= 10 for batch in slices)
