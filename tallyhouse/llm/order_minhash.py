"""Order MinHash (Marcais et al., 2019): sketches that match when texts share shingles in the same order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Columns, add_derived_columns, is_run_start
from tallyhouse.llm.words import Words, mix64, window_hashes

# Limits memory usage for very long texts.
_RANKS_PER_BATCH = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` order-sensitive hashes per text.

    Each sketch hashes the ``samples`` smallest shingles under one permutation, in text order. For texts with
    similarity ``s``, a sketch matches with probability of about ``s ** samples``. With the defaults, one in
    100,000 pairs with similarity 0.8 has no matching sketch.
    """

    shingle_words: int = 5
    samples: int = 3
    sketches: int = 16

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each lowercased text's shingle hashes. A text that is too short, or empty, counts as one shingle."""
        words = Words(pc.utf8_lower(texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.shingle_words)
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                yield windows[start : start + count - self.shingle_words + 1]
            else:
                yield (
                    window_hashes(hashes[start : start + count], count)
                    if count
                    else np.zeros(1, np.uint64)
                )

    def sketch(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``digest`` (a hash of all shingles), ``size`` (the shingle count) and ``sketches``."""
        schema = "digest binary, size long, sketches array<long>"
        return add_derived_columns(
            documents, "text", self._sketch_texts, schema, keep_input=False
        )

    def _sketch_texts(self, texts: pa.Array) -> Columns:
        permutations = mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
        ) | np.uint64(1)
        sampled = np.zeros((len(texts), self.sketches, self.samples), np.uint64)
        digests, sizes = [], []
        for row, shingles in enumerate(self.shingles(texts)):
            batch_size = max(_RANKS_PER_BATCH // len(shingles), 1)
            occurrence_hashes = hash_occurrences(shingles)
            for start in range(0, self.sketches, batch_size):
                indices = _k_smallest_indices(
                    np.multiply.outer(
                        permutations[start : start + batch_size], occurrence_hashes
                    ),
                    self.samples,
                )
                sampled[row, start : start + batch_size, : len(indices)] = shingles[
                    indices
                ].T
            digests.append(hashlib.blake2b(shingles, digest_size=16).digest())
            sizes.append(len(shingles))

        sketches = permutations
        for sample_idx in range(self.samples):
            sketches = mix64(sketches + sampled[:, :, sample_idx])
        return [digests, sizes, list(sketches.view(np.int64))]


def _k_smallest_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values in each row of ``ranks``, as one column per row."""
    indices = []
    for _ in range(min(k, ranks.shape[1])):
        indices.append(ranks.argmin(axis=1))
        ranks[np.arange(len(ranks)), indices[-1]] = 2**64 - 1
    return np.sort(indices, axis=0)


def hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence number so that each occurrence has a distinct hash."""
    if is_run_start(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    indices = np.arange(len(order), dtype=np.uint64)
    salted = shingles.copy()
    salted[order] += mix64(
        indices - np.maximum.accumulate(indices * is_run_start(shingles[order]))
    )
    return np.where(salted == shingles, shingles, mix64(salted))
