"""Spending aggregations by merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import full_days_between
from tallyhouse.functions.stats import mean, sample_std
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.plans.ranking import top_n_per_group, with_ranks


def top_merchants(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's top merchants by total spending."""
    totals_df = (
        filter_not_null(transactions, "account_id", "merchant", "amount")
        .groupBy("account_id", "merchant")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("transaction_count"),
        )
    )
    return top_n_per_group(
        totals_df,
        ["account_id"],
        [F.desc("total_amount"), "merchant"],
        limit,
        "spend_rank",
    ).select(
        "account_id", "spend_rank", "merchant", "total_amount", "transaction_count"
    )


def merchant_analysis(transactions: DataFrame) -> DataFrame:
    """Compute spending statistics, amount consistency and visit frequency per merchant, ranked by total spending."""
    avg_amount = F.col("avg_amount")
    stats_df = (
        filter_complete_transactions(transactions, "merchant")
        .groupBy("merchant")
        .agg(
            F.sum("amount").alias("total_spent"),
            F.count("*").alias("transaction_count"),
            mean().alias("avg_amount"),
            sample_std().alias("amount_std"),
            F.min("tx_time").alias("first_visit"),
            F.max("tx_time").alias("last_visit"),
        )
        .withColumn(
            "spending_consistency",
            F.when(avg_amount > 0, 1 / (1 + F.col("amount_std") / avg_amount)),
        )
        .withColumn(
            "days_active",
            full_days_between(F.col("first_visit"), F.col("last_visit")) + 1,
        )
        .withColumn("frequency", F.col("transaction_count") / F.col("days_active"))
    )
    return with_ranks(stats_df, spend_rank=[F.desc("total_spent"), "merchant"])
