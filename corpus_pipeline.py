"""Pipeline that filters and deduplicates raw documents, then packs them into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.without_near_duplicates),
    ("repeated_passages", stages.without_repeated_passages),
    ("decontamination", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return each remaining document chunk's position in the 1024-token sequences."""
    return stages.run_stages(spark, STAGES, sf_dir)
