"""Transaction categorization using MCC rules, the merchant lookup table and stored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.categories import CURATION_RULES, MODEL_LABELS
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.ranking import first_row

DEFAULT_MERCHANT_CATEGORY = "other"


def with_merchant_category(
    transactions: DataFrame,
    merchant_categories: DataFrame,
    output_col: str,
    salt_col: str = "tx_id",
) -> DataFrame:
    """Add ``output_col`` with the category looked up by exact merchant name, defaulting to ``other``."""
    lookup_df = merchant_categories.select(
        "merchant", F.col("category").alias(output_col)
    )
    return join_lookup(transactions, lookup_df, ["merchant"], salt_col).select(
        *transactions.columns,
        F.coalesce(output_col, F.lit(DEFAULT_MERCHANT_CATEGORY)).alias(output_col)
    )


def categorize_transactions(
    transactions: DataFrame, merchant_categories: DataFrame
) -> DataFrame:
    """Categorize each transaction using both MCC rule sets and the merchant lookup table."""
    return with_merchant_category(
        transactions, merchant_categories, "merchant_category"
    ).select(
        "tx_id",
        CURATION_RULES.category().alias("rule_category"),
        MODEL_LABELS.category().alias("model_label"),
        "merchant_category",
    )


def overlay_predicted_categories(
    transactions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Replace the fallback label with the transaction's latest stored prediction, if one exists."""
    candidates_df = filter_not_null(
        predictions, "transaction_id", "predicted_category"
    ).select("transaction_id", "predicted_category", "prediction_timestamp", "id")
    latest_df = first_row(
        candidates_df,
        ["transaction_id"],
        [F.desc("prediction_timestamp"), F.desc("id")],
    )
    labeled_df = transactions.select(
        "tx_id", MODEL_LABELS.category().alias("base_category")
    )
    is_fallback = F.col("base_category") == MODEL_LABELS.fallback
    predicted_df = labeled_df.filter(is_fallback).join(
        latest_df, F.col("tx_id") == F.col("transaction_id"), "left"
    )
    return predicted_df.unionByName(
        labeled_df.filter(~is_fallback), allowMissingColumns=True
    ).select(
        "tx_id",
        "base_category",
        F.coalesce("predicted_category", "base_category").alias("category"),
        F.col("id").alias("prediction_id"),
    )
