"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus table directory. All but the last preserve the
input columns. See the underlying operators for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import (
    read_corpus_table,
    build_packing_plan,
    train_toxicity_model,
)
from tallyhouse.llm.substrings import remove_duplicate_spans
from tallyhouse.session import new_scratch_dir
from tallyhouse.sources.files import remove_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept."""
    return train_toxicity_model(spark, data_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for each modified text.
    """
    columns = [
        name if name in ("doc_id", "text", "n_chars") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped = remove_duplicate_spans(docs.toDF(*columns)).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")),
        )
    return deduped.select(*columns).toDF(*docs.columns)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence and offset. A null or empty text counts as one token."""
    return build_packing_plan(docs)


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order. Each output stays in the shared scratch directory until the next is written."""
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_path = None
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        output_path = new_scratch_dir(spark, name)
        result.write.parquet(output_path)
        if previous_path:
            remove_folder(spark, previous_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
        previous_path = output_path
    return docs
