"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

:func:`chunk_documents` tokenizes and splits documents, :func:`pack_pieces` assigns each chunk to a sequence, and
:func:`assemble_sequences` concatenates the token ids. Token ids are stored as binary, in little-endian uint32.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    offsets,
    concat_ranges,
    slice_batches,
)
from tallyhouse.llm.tokenizer import ENCODE_BYTES, BytePairEncoder
from tallyhouse.session import materialize_with_metrics

CAPACITY = 1024
SHARD_PIECES = 100_000

# A sequence id contains its shard number, shifted left by this many bits.
_SEQUENCE_BITS = 32


def chunk_documents(
    documents: DataFrame,
    encoder: BytePairEncoder,
    eos_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and return the chunks as ``doc_id, piece, start, length, ids``.

    Documents may be any length. Only those over ``capacity`` tokens are split: the first chunk holds the
    remainder and the others are full. A null or empty text produces just the EOS token. Rows are processed
    independently, so duplicates and null ids are allowed. Other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"], eos_id)
            chunk_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            ends = (
                token_counts[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            byte_offsets = (4 * offsets(ends - starts)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(token_ids.astype("<u4")),
            ]
            binary_ids = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
            yield [
                batch["doc_id"].take(row_idx),
                chunk_idx,
                starts,
                ends - starts,
                binary_ids,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), chunk_batches, schema)


def pack_pieces(
    chunks: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows and streamed through one packer per
    shard, ordered by descending length, then ``doc_id`` and ``piece``. The result is therefore independent of
    input order and task retries. Duplicate rows are assigned separately, and empty input produces no sequences.
    Both columns are null for chunks whose ``length`` is null or outside the range 1 to ``capacity``.
    """
    chunks, n_chunks = materialize_with_metrics(
        chunks.drop("sequence_id", "offset"), F.count("*")
    )
    n_shards = max(math.ceil(n_chunks / shard_pieces), 1)
    keyed = chunks.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    # Spark cannot hash map columns.
    row_hash = F.xxhash64(
        *(F.col("row")[name] for name, dtype in chunks.dtypes if "map<" not in dtype)
    )
    sharded = keyed.withColumn("shard", F.pmod(row_hash, F.lit(n_shards))).repartition(
        n_shards, "shard"
    )
    ordered = sharded.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece", row_hash
    )

    def assign_sequences(batches: Batches) -> Iterator[Columns]:
        packer, current_shard = None, None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    packer = SumOfSquaresPacker(capacity, shard << _SEQUENCE_BITS)
                    current_shard = shard
                assignments.append(
                    packer.place(length)
                    if 0 < (length or 0) <= capacity
                    else (None, None)
                )
            yield [*batch["row"].flatten(), *zip(*assignments)]

    schema = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    ).schema
    return map_batches(
        ordered.select("shard", "length", "row"), assign_sequences, schema
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed_chunks.dropna(subset="sequence_id").groupBy("sequence_id").agg(chunks)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Places each chunk to minimize the sum of squared counts of open sequences, grouped by remaining capacity.

    This keeps a range of gap sizes available, so later chunks tend to find an exact fit. Ties go to the tightest
    fit. The online algorithm may open a new sequence even when the chunk fits in an existing one. That only wastes
    space when chunks arrive longest first, so this version opens one only if the chunk fits nowhere else.
    """

    def __init__(self, capacity: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._next_id = first_id
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of the given length to a sequence and return ``(sequence_id, offset)``."""
        residuals = self._counts[length:].nonzero()[0]
        if len(residuals):
            # The old gap's count drops by one and the new gap's rises by one. Full sequences are not counted.
            cost_deltas = 2 * (
                self._counts[residuals] - self._counts[residuals + length]
            ) + (residuals > 0)
            gap = int(residuals[cost_deltas.argmin()]) + length
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap
