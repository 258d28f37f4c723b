"""Batched byte-level BPE tokenization that encodes each distinct word once."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Large batches contain more repeated words, which makes deduplication more effective.
ENCODE_BYTES = 8 * 1024**2

_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 512


class BytePairEncoder:
    """Produces the same token ids as ``tokenizers`` does with the file at ``path``, without adding special tokens.

    The path defaults to a vocabulary in the ``TOKENIZER_DIR`` directory and is only read on the driver. With
    ``plain_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, plain_text: bool = False
    ) -> None:
        config_json = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
        ).read_text("utf-8")
        _validate_tokenizer(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so a token's string length is its size in bytes.
        sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._plain_text = plain_text
        # Workers reuse their copy of a broadcast value across tasks, so it doubles as a per-worker word cache.
        words = pa.array([], pa.string())
        ids = pa.array([], pa.list_(pa.int32()))
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, sizes=sizes, words=words, ids=ids)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and per-text token counts. Nulls count as empty."""
        words, bounds = _split(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[bounds]
        return (
            np.insert(ids.values.to_numpy(), bounds[1:], end_id),
            np.diff(bounds).astype(np.int64) + 1,
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        cache = self._shared.value
        # Build the hash table from the batch's words, since the cache is the larger side.
        batch_indices = pc.index_in(cache.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cache.words) + np.arange(len(misses))
        ids = pa.concat_arrays([cache.ids, self._encode_words(words.take(misses))])
        if (
            len(cache.words) < _WORD_CACHE_SIZE
            and cache.ids.nbytes < 32 * _WORD_CACHE_SIZE
        ):
            cache.words, cache.ids = (
                pa.concat_arrays([cache.words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        tokenizer = self._shared.value.tokenizer
        sizes = self._shared.value.sizes
        tokenizer.encode_special_tokens = self._plain_text
        ids = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        bounds = np.searchsorted(
            offsets(sizes[ids]), offsets(pc.binary_length(words).to_numpy())
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_supported = all(
        re.fullmatch(r"[!-+\-/-~]+", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or not added_tokens_supported
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves the text and its spaces as they are"
        )


def _split(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts where the byte-level regex always splits. Return the words and each text's word offset.

    Splits occur before a space or line feed that follows a visible character, and before a comma or period
    that follows an ASCII letter. Visible characters are printable ASCII and two-byte characters from U+00C0 up.
    """
    texts = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "")
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[2:-1] |= is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
    )
    return words, np.searchsorted(word_offsets, text_offsets.astype(np.int32))
