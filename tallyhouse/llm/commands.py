"""CLI commands for the corpus operators. Output written with ``--save-to`` can be read by the next command."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import build_parser, run_command
from tallyhouse.llm import (
    chat,
    decontamination,
    extraction,
    near_duplicates,
    neighbours,
    packing,
    substrings,
    token_counts,
    toxicity,
    urls,
)
from tallyhouse.llm.tokenizer import BytePairEncoder
from tallyhouse.sources.inputs import read_location

Documents = Annotated[str, "location of documents, with doc_id and text"]


def drop_toxic(
    spark: SparkSession,
    documents: Documents,
    labels: Annotated[str, "location of labels, with doc_id and toxic"],
    examples: Annotated[
        str | None, "location of the labelled documents, if they are not among these"
    ] = None,
    threshold: Annotated[float, "probability from which a document is dropped"] = 0.5,
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled examples."""
    model = toxicity.fit_toxicity(
        read_location(spark, examples or documents), read_location(spark, labels)
    )
    return model.drop_toxic(read_location(spark, documents), threshold)


def drop_near_duplicates(
    spark: SparkSession,
    documents: Documents,
    threshold: Annotated[
        float, "similarity from which two texts are duplicates"
    ] = near_duplicates.THRESHOLD,
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(
        read_location(spark, documents), threshold
    )


def cut_repeats(
    spark: SparkSession,
    documents: Documents,
    min_words: Annotated[
        int, "length from which a repeated passage is cut"
    ] = substrings.MIN_WORDS,
) -> DataFrame:
    """Remove text spans that already appear in an earlier document."""
    return substrings.remove_duplicate_spans(read_location(spark, documents), min_words)


def decontaminate(
    spark: SparkSession,
    documents: Documents,
    benchmark: Annotated[str, "location of test items, with item_id and text"],
    window: Annotated[
        int, "consecutive words of an item that count as a leak"
    ] = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that have n-gram overlap with the benchmark."""
    return decontamination.drop_contaminated(
        read_location(spark, documents), read_location(spark, benchmark), window
    )


def pack(
    spark: SparkSession,
    documents: Documents,
    end_id: Annotated[int, "token id that ends each document"],
    tokenizer: Annotated[
        str | None, "byte-level BPE file; by default the one in TOKENIZER_DIR"
    ] = None,
    capacity: Annotated[int, "most tokens in a sequence"] = packing.CAPACITY,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    chunks_df = packing.chunk_documents(
        read_location(spark, documents),
        BytePairEncoder(spark, tokenizer),
        end_id,
        capacity,
    )
    return packing.assemble_sequences(packing.pack_pieces(chunks_df, capacity))


def count_tokens(
    spark: SparkSession,
    files: Annotated[str, "folder or pattern of flat token files"],
    separator: Annotated[int, "token id that ends each document"],
    token_bytes: Annotated[Literal[2, 4], "width of an id"] = 2,
) -> DataFrame:
    """Compute the start offset and token count of each document in flat token files."""
    return token_counts.count_tokens(
        token_counts.list_token_files(spark, files), separator, token_bytes
    )


def find_neighbours(
    spark: SparkSession,
    vectors: Annotated[
        str, "location of the vectors to search, with vec_id and embedding"
    ],
    queries: Annotated[
        str, "location of the vectors to search for, with the same columns"
    ],
    count: Annotated[int, "neighbours for each query"],
    relaxation: Annotated[
        float, "1 is exact, and more prunes more"
    ] = neighbours.RELAXATION,
) -> DataFrame:
    """Find each query's nearest neighbours by maximum inner product."""
    vectors_df = read_location(spark, vectors)
    queries_df = read_location(spark, queries)
    return neighbours.find_nearest_neighbours(vectors_df, queries_df, count, relaxation)


def format_chats(
    spark: SparkSession,
    turns: Annotated[
        str, "location of turns, with conv_id, turn, role, and text or parts"
    ],
) -> DataFrame:
    """Apply the chat template to conversations, returning the text with its loss spans and attachments."""
    return chat.format_conversations(read_location(spark, turns))


def extract_text(
    spark: SparkSession, pages: Annotated[str, "location of web pages, with html"]
) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    pages_df = read_location(spark, pages)
    return extraction.extract_main_text(
        pages_df, extraction.fit_block_labeller(pages_df)
    )


def judge_urls(
    spark: SparkSession,
    pages: Annotated[str, "location of web pages, with url"],
    labels: Annotated[str, "location of examples, with url and blocked"],
    allow: Annotated[
        str, "hosts or host/path prefixes to allow in any case, separated by spaces"
    ] = "",
    block: Annotated[
        str, "hosts or host/path prefixes to block in any case, separated by spaces"
    ] = "",
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a model trained on the labelled URLs."""
    rules = [_parse_rule("allow", pattern) for pattern in allow.split()] + [
        _parse_rule("block", pattern) for pattern in block.split()
    ]
    return urls.judge_urls(
        read_location(spark, pages),
        urls.fit_url_model(read_location(spark, labels)),
        rules,
    )


def _parse_rule(action: str, pattern: str) -> urls.Rule:
    host, slash, path = pattern.partition("/")
    return urls.Rule(action, host.lower(), slash + path)


COMMANDS = (
    drop_toxic,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    pack,
    count_tokens,
    find_neighbours,
    format_chats,
    extract_text,
    judge_urls,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser(
        "python -m tallyhouse.llm", "Prepare text corpora on Spark.", COMMANDS
    )
    return run_command(parser.parse_args(argv))
