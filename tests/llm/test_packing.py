"""Tests that sequence packing preserves tokens and their order, follows the sum-of-squares rule, and packs densely."""

import math
import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tallyhouse.llm.tokenizer import DEFAULT_VOCABULARY, BytePairEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.faults import inject_task_failures
from tests.support.rows import values

FRAGMENTS = [
    *"aB1.,!' \n\t\r\x00\x1c\x7f\x85\u00a0\u2028\u3000éЖ食🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")


@pytest.fixture(scope="module")
def encoder(spark) -> BytePairEncoder:
    return BytePairEncoder(spark)


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_gapless(pieces, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    token_ids, counts = encoder.encode(
        pa.array(["skipped", *texts], pa.string()).slice(1), 2
    )
    expected = [encode_with_eos(tokenizer, text) for text in texts]
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_rejects_tokenizer_that_normalizes_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_packer_selects_open_sequence_minimizing_sum_of_squares(lengths):
    def sum_of_squares(gaps: dict[int, int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    packer, gaps = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidate_costs = [
            sum_of_squares(gaps | {key: gap - length})
            for key, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (sequence_id in gaps) == bool(
            candidate_costs
        ) and offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = 12 - offset - length
        assert not candidate_costs or sum_of_squares(gaps) == min(candidate_costs)


def test_packing_round_trips_documents_regardless_of_input_order(
    spark, tokenizer, encoder
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " a" * size
            for size in [62, 63, 64, 127, 128, *rng.choices(range(200), k=60)]
        ),
    ]
    packed_df = pack_pieces(
        chunk_documents(documents(spark, enumerate(texts)), encoder, 2, 64),
        64,
        shard_pieces=300,
    )
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [
        encode_with_eos(tokenizer, text) for text in texts
    ]
    assert assert_gapless(pieces, 64) == len(sequences)

    shuffled_df = inject_task_failures(
        documents(spark, list(enumerate(texts))[::-1]).repartition(3)
    )
    assert (
        sorted(
            pack_pieces(
                chunk_documents(shuffled_df, encoder, 2, 64), 64, shard_pieces=300
            ).collect()
        )
        == pieces
    )


def test_pack_pieces_handles_edge_cases(spark, encoder):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    input_df = with_clashing_columns(
        table(spark, "doc_id long, piece int, length long", rows),
        "shard",
        "row",
        "offset",
    )
    actual = values(
        pack_pieces(input_df.selectExpr("*", "map(1, 2) AS tags"), 10),
        "doc_id",
        "offset",
        "shard",
    )
    assert [row[:2] for row in actual] == [
        (None, 8),
        (1, 0),
        (1, 4),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert {row[2] for row in actual} == {"shard"}
    assert (
        pack_pieces(chunk_documents(documents(spark, []), encoder, 2)).collect() == []
    )


def test_packed_documents_query_uses_near_minimal_sequence_count(
    spark, data_root, tokenizer
):
    token_ids = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in read_sample_rows(data_root / "sf0.01", "documents")
    }
    pieces = queries.packed_documents(spark, str(data_root / "sf0.01")).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
            )
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_gapless(pieces, 1024) <= 1.01 * math.ceil(total_tokens / 1024)
