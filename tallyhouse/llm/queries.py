"""Queries that run the operators with production settings on a directory of ``NAME.parquet`` corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.extraction import extract_main_text, fit_block_labeller
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import chunk_documents, pack_pieces
from tallyhouse.llm.substrings import remove_duplicate_spans
from tallyhouse.llm.tokenizer import BytePairEncoder
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.sources.inputs import table_location

END_ID = 2
NEIGHBOURS = 20
QUERY_STRIDE = 20

# Brute-force reference implementations of two of the queries, in DuckDB SQL.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([md5(array_to_string(words[first:first + 49], ' '))
                   FOR first IN range(1, len(words) - 48)]) AS passage
    FROM texts
),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[first:first + width - 1], ' ')
                   FOR first IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM windows found JOIN windows item USING (passage) WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document chunk to a 1024-token sequence, replacing its token ids with a checksum."""
    chunks = chunk_documents(documents, BytePairEncoder(documents.sparkSession), END_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and flag the document to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on the markup of a sample of pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
