"""Category prediction for transactions whose code matches no rule, trained on those that match one.

One-hot encoding merchants would make the model grow with the table. Instead, each merchant is target encoded
as the category distribution of rows with similar names, so the coefficient count is independent of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.categories import CURATION_RULES
from tallyhouse.plans.balance import task_count
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import materialize, materialize_with_metrics

MAX_ITERATIONS = 100
TOLERANCE = 1e-6
REGULARIZATION = 1e-4

_MERCHANT_KEYS = ["rule_category", "name"]


def with_predicted_category(transactions: DataFrame) -> DataFrame:
    """Add ``rule_category`` and ``category``, where a logistic regression prediction replaces the fallback category.

    The model uses ``normalized_merchant`` and the log-scaled amount as inputs, and is fitted to convergence.
    """
    merchant_name = F.coalesce("normalized_merchant", F.lit("?"))
    df = transactions.withColumns(
        {"rule_category": CURATION_RULES.category(), "name": merchant_name}
    )
    is_unmatched = F.col("rule_category") == CURATION_RULES.fallback
    known_labels = F.sort_array(
        F.collect_set(F.when(~is_unmatched, F.col("rule_category")))
    )
    merchant_counts, labels, num_examples = materialize_with_metrics(
        df.groupBy(*_MERCHANT_KEYS).count(),
        known_labels,
        F.sum(F.when(~is_unmatched, F.col("count"))),
    )

    if len(labels) < 2:
        predicted = F.lit(labels[0] if labels else CURATION_RULES.fallback)
    else:
        df = join_lookup(
            df, _target_encode(merchant_counts, labels), _MERCHANT_KEYS, "tx_id"
        )
        predicted = _fit(
            df.filter(~is_unmatched).coalesce(
                task_count(df.sparkSession, num_examples)
            ),
            labels,
        )
    category = F.when(is_unmatched, predicted).otherwise(F.col("rule_category"))
    return df.select(*transactions.columns, "rule_category", category.alias("category"))


def _fit(examples: DataFrame, labels: Sequence[str]) -> Column:
    """Fit a logistic regression and return a native column expression for the highest-scoring label."""
    features = [
        *(F.col("shares")[index] for index in range(len(labels))),
        F.signum("amount") * F.log1p(F.abs("amount")),
    ]
    label_index = F.array_position(F.lit(labels), F.col("rule_category")) - 1
    train_df = materialize(
        examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            label_index.alias("label"),
        )
    )
    regression = LogisticRegression(
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=REGULARIZATION,
    )
    model = regression.fit(train_df)
    scores = [
        sum(feature * weight for feature, weight in zip(features, weights)) + intercept
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(), model.interceptVector.tolist()
        )
    ]
    scored_labels = [
        F.struct(score.alias("score"), F.lit(label).alias("label"))
        for score, label in zip(scores, labels)
    ]
    return F.greatest(*scored_labels)["label"]


def _name_parts() -> Column:
    """Return name parts from least to most specific: last word, first word, name without branch number, full name."""
    chain_name = F.trim(F.translate("name", "0123456789", ""))
    return F.array(
        F.substring_index(chain_name, " ", -1),
        F.substring_index(chain_name, " ", 1),
        chain_name,
        "name",
    )


def _target_encode(merchant_counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute leave-one-out label proportions (``shares``) per merchant key from rows with matching name parts.

    Each level is smoothed with the more general level as a prior of weight one, which matters only for rare names.
    """

    def smooth_with_prior(prior: Column, counts: Column) -> Column:
        total = sum(counts[index] for index in range(len(labels)))
        return F.zip_with(
            prior, counts, lambda prior_prob, count: (count + prior_prob) / (total + 1)
        )

    label_indicators = [
        (F.col("rule_category") == label).cast("int") for label in labels
    ]
    name_parts = merchant_counts.select(
        "*", F.posexplode(_name_parts()).alias("level", "part")
    )
    label_counts = name_parts.groupBy("level", "part").agg(
        F.array(
            *[F.sum(indicator * F.col("count")) for indicator in label_indicators]
        ).alias("tally")
    )
    leave_one_out_counts = F.array(
        *[
            F.col("tally")[index] - indicator
            for index, indicator in enumerate(label_indicators)
        ]
    ).alias("others")
    counts_by_level = F.sort_array(
        F.collect_list(F.struct("level", leave_one_out_counts))
    )["others"]
    proportions = F.aggregate(
        counts_by_level, F.lit([1 / len(labels)] * len(labels)), smooth_with_prior
    ).alias("shares")
    return (
        join_lookup(name_parts, label_counts, ["level", "part"], "name")
        .groupBy(*_MERCHANT_KEYS)
        .agg(proportions)
    )
