"""A random forest classifier that predicts a spending label from a transaction's memo text."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.categories import MODEL_LABELS
from tallyhouse.models.base import SavedModel
from tallyhouse.plans.balance import task_count
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import (
    get_fixed_shuffle_partitions,
    materialize,
    materialize_with_metrics,
)

TREES = 100
MAX_DEPTH = 16
FOREST_ROWS = 25_000
VOCABULARY_SIZE = 100
TEST_SHARE = 0.2
SEED = 42
MISSING_MEMO = "transaction"

LABELS = list(MODEL_LABELS.categories)

# IDs are hashed into this many buckets to bound the memory used by the split's exact percentile.
_HASH_BUCKETS = 2**14


def build_labelled_examples(
    df: DataFrame, id_column: str, test_fraction: float = TEST_SHARE
) -> DataFrame:
    """Return each row's ID, ``description``, ``label`` (derived from its code) and ``data_split``.

    Rows with the lowest ID hashes form the test set, so the split is deterministic. It is stratified
    by label so that rare labels are also tested.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(SEED), id_column), _HASH_BUCKETS).alias(
        "draw"
    )
    examples = df.select(
        id_column, "description", MODEL_LABELS.category().alias("label"), hash_bucket
    )
    label_cutoffs = (
        examples.groupBy("label").agg(F.percentile("draw", test_fraction)).collect()
    )
    is_test = F.lit(False)
    for label, cutoff in label_cutoffs:
        is_test |= (F.col("label") == label) & (F.col("draw") < cutoff)
    return examples.withColumn(
        "data_split", F.when(is_test, "test").otherwise("train")
    ).drop("draw")


@dataclass(frozen=True)
class MemoClassifier(SavedModel):
    """A random forest trained on TF-IDF features of the most frequent words."""

    vocabulary: list[str]
    idf: list[float]
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        forest_rows: int = FOREST_ROWS,
        max_depth: int = MAX_DEPTH,
    ) -> MemoClassifier:
        """Fit the classifier on rows with ``description`` and ``label`` columns.

        The vocabulary and IDF weights use all rows. To bound training cost, the trees bootstrap from a
        hash-based sample of at most ``forest_rows`` rows.
        """
        memo_counts, num_documents = materialize_with_metrics(
            examples.groupBy("description").count(), F.sum("count")
        )
        if not num_documents:
            raise NotEnoughDataError("There are no memos to learn from")
        vocabulary, idf = _fit_vocabulary(memo_counts, num_documents)
        hashed_df = examples.select(
            F.xxhash64(*examples.columns).alias("draw"), "description", "label"
        )
        # Pre-filter, leaving ample rows for the sample, so each task does not send its own full top-k.
        candidates = hashed_df.filter(
            F.col("draw") / 2.0**64 + 0.5 <= (2 * forest_rows + 100) / num_documents
        )
        # Work scales with rows times trees. Bootstrapping is positional, so a fixed row order makes it reproducible.
        num_tasks = task_count(
            examples.sparkSession, min(num_documents, forest_rows) * TREES
        )
        sample = (
            candidates.orderBy("draw")
            .limit(forest_rows)
            .repartition(num_tasks, "draw")
            .sortWithinPartitions("draw")
        )
        label_index = (F.array_position(F.lit(LABELS), F.col("label")) - 1).cast(
            "double"
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
        train_df = _with_features(
            sample.select("label", _filter_to_vocabulary(vocabulary)), vocabulary, idf
        )
        train_df = materialize(
            train_df.select(
                "features", label_index.alias("label", metadata=label_metadata)
            )
        )
        return cls(
            vocabulary,
            idf,
            RandomForestClassifier(numTrees=TREES, maxDepth=max_depth, seed=SEED).fit(
                train_df
            ),
        )

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add the ``predicted`` label and drop ``description``.

        Inference costs far more than a lookup, so each distinct bag of words is scored once and joined back.
        """
        tokenized_df = materialize(
            df.withColumn("words", _filter_to_vocabulary(self.vocabulary)).drop(
                "description"
            )
        )
        distinct_df = (
            tokenized_df.select("words")
            .distinct()
            .repartition(get_fixed_shuffle_partitions(df.sparkSession), "words")
        )
        predicted = F.get(F.lit(LABELS), F.col("prediction").cast("int")).alias(
            "predicted"
        )
        predictions = self.forest.transform(
            _with_features(distinct_df, self.vocabulary, self.idf)
        )
        return join_lookup(
            tokenized_df, predictions.select("words", predicted), ["words"], id_column
        ).drop("words")

    def to_document(self, model_dir: str) -> dict[str, Any]:
        self.forest.save(f"{model_dir}/forest")
        return {"vocabulary": self.vocabulary, "idf": self.idf}

    @classmethod
    def from_document(cls, document: dict[str, Any], model_dir: str) -> MemoClassifier:
        return cls(
            **document,
            forest=RandomForestClassificationModel.load(f"{model_dir}/forest"),
        )


def _tokenize_memo() -> Column:
    memo = F.lower(F.coalesce("description", F.lit(MISSING_MEMO)))
    return F.regexp_extract_all(memo, F.lit(r"(?U)\w\w+"), 0)


def _filter_to_vocabulary(vocabulary: list[str]) -> Column:
    """Return the memo's in-vocabulary tokens as a sorted, space-separated string, the model's only input."""
    known_tokens = F.filter(_tokenize_memo(), lambda word: word.isin(vocabulary))
    return F.array_join(F.sort_array(known_tokens), " ").alias("words")


def _fit_vocabulary(
    memo_counts: DataFrame, num_documents: int
) -> tuple[list[str], list[float]]:
    """Compute the vocabulary and its smoothed inverse document frequencies from memo counts."""
    # Append each memo's distinct tokens to its tokens to count term and document frequencies in one pass.
    exploded_tokens = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = F.col("position") < F.col("length")
    count = F.col("count")
    top_terms = (
        memo_counts.withColumn("words", _tokenize_memo())
        .withColumn("length", F.size("words"))
        .select("count", "length", exploded_tokens)
        .groupBy("word")
        .agg(
            F.sum(F.when(is_occurrence, count)).alias("uses"),
            F.sum(F.when(~is_occurrence, count)).alias("documents"),
        )
        .orderBy(F.desc("uses"), "word")
        .take(VOCABULARY_SIZE)
    )
    if not top_terms:
        return [MISSING_MEMO], [1.0]
    return (
        [row.word for row in top_terms],
        [math.log((1 + num_documents) / (1 + row.documents)) + 1 for row in top_terms],
    )


def _with_features(df: DataFrame, vocabulary: list[str], idf: list[float]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="word_list", outputCol="word_counts"
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="word_counts", outputCol="features"
    )
    return idf_scaler.transform(
        vectorizer.transform(df.withColumn("word_list", F.split("words", " ")))
    )
