"""Count tokens per document in flat, unindexed token files.

Each file is a plain array of little-endian token ids, with a separator id after each document. Tasks scan
fixed-size blocks for separators, regardless of document boundaries. A prefix scan over one summary row per
block then gives each block the number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, Columns, map_batches
from tallyhouse.session import get_fixed_shuffle_partitions, materialize

BLOCK_TOKENS = 2**22


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a directory or matching a glob, without opening them."""
    files = spark.read.format("binaryFile").load(location)
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``, which lists each file's URI (``path``) and ``length``.

    The output columns are ``path``, ``document`` (zero-based index within the file), ``start`` (offset of the
    first token), ``n_tokens`` (excluding the separator) and ``terminated`` (whether it ends with a separator).

    Consecutive separators produce an empty document, and a document may span any number of blocks. Tokens
    after a file's last separator form an unterminated document; a trailing partial token is ignored.
    Empty files and rows with nulls are skipped, and files are deduplicated by path.
    """
    dtype = np.dtype(f"<u{token_bytes}")
    if not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            f"The separator {separator} does not fit in {token_bytes} bytes"
        )

    def scan_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path, file_tokens, start in zip(*batch.to_pydict().values()):
                count = min(block_tokens, file_tokens - start)
                file_system, file_path = resolve_uri(path)
                with file_system.open_input_file(file_path) as file:
                    tokens = np.frombuffer(
                        file.read_at(count * token_bytes, start * token_bytes),
                        dtype,
                        count,
                    )
                ends = np.flatnonzero(tokens == separator) + start
                if start + count == file_tokens and tokens[-1] != separator:
                    ends = np.append(ends, file_tokens)
                yield [[path], [file_tokens], [start], [ends]]

    sizes = (
        files.groupBy("path")
        .agg(F.expr(f"max(length) div {token_bytes}").alias("size"))
        .dropna()
        .filter("size > 0")
    )
    blocks = sizes.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens)))
    )
    blocks = blocks.repartition(
        get_fixed_shuffle_partitions(files.sparkSession), "path", "first"
    )
    return _merge_block_extents(
        materialize(
            map_batches(
                blocks,
                scan_blocks,
                "path string, size long, first long, ends array<long>",
            )
        )
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path that a task can read."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _merge_block_extents(blocks: DataFrame) -> DataFrame:
    def build_extent(end: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get("ends", index - 1), "end_before")
        return F.struct((previous_end + 1).alias("start"), end.alias("end"))

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "path",
        "first",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    extents = F.transform("ends", build_extent)
    documents = blocks.join(block_offsets, ["path", "first"]).select(
        "*", F.posexplode(extents).alias("number", "extent")
    )
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("number")).alias("document"),
        "extent.start",
        (F.col("extent.end") - F.col("extent.start")).alias("n_tokens"),
        (F.col("extent.end") < F.col("size")).alias("terminated"),
    )
