"""Vectorized word splitting, word hashing and sliding-window hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import offsets, concat_ranges

_SPACE = ord(" ")

# An alphabet is a translation table that maps delimiter bytes to a space and other bytes to their normalized form.
NON_BLANK = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Text ``t`` has ``counts[t]`` words, from index ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_BLANK) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self._text_starts = offsets(pc.binary_length(padded).to_numpy())
        self._source = padded.buffers()[2].to_pybytes()[: self._text_starts[-1]]
        self._bytes = np.frombuffer(
            self._source.translate(alphabet) + b" " * 8, np.uint8
        )
        edges = np.flatnonzero(np.diff(self._bytes != _SPACE, prepend=False))
        self._starts = edges[::2].copy()
        self._ends = edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.StringArray:
        bounds = offsets(self._ends - self._starts).astype(np.int32)
        data = self._bytes.tobytes().translate(None, b" ")
        return pa.StringArray.from_buffers(
            len(self._starts), pa.py_buffer(bounds), pa.py_buffer(data)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks and stable across batches and processes."""
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (np.maximum(8 - bytes_left, 0) * 8).view(np.uint64)
            return mix64(
                (blocks[starts] << excess_bits)
                + bytes_left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            )

        lengths = self._ends - self._starts
        hashes = hash_blocks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, num_extra_blocks)
        extra_hashes = hash_blocks(
            self._starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, offsets(num_extra_blocks)[:-1]
        )
        return hashes

    def excerpt(self, text_index: int, start: int, end: int) -> bytes:
        """Return a text's original bytes from word ``start`` up to the beginning of word ``end``.

        Leading and trailing delimiters are treated as part of the text's first and last word, respectively.
        """
        base = self.bounds[text_index]
        low = self._starts[base + start] if start else self._text_starts[text_index]
        high = (
            self._starts[base + end]
            if end < self.counts[text_index]
            else self._text_starts[text_index + 1] - 1
        )
        return self._source[low:high]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    return _sliding_window_reduce(
        hashes, width, lambda left, right: mix64(left) + right
    )


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_window_reduce(values, width, np.minimum)


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by doubling their size up to ``width``. The two halves may overlap in the last step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
