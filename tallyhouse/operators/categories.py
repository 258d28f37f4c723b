"""Spending aggregations by category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.categories import MODEL_LABELS
from tallyhouse.functions.dates import in_date_range, period_start
from tallyhouse.functions.stats import (
    mean,
    coalesce_zero,
    percent,
    safe_divide,
    sample_std,
    total,
)
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.plans.ranking import with_ranks
from tallyhouse.session import materialize_with_metrics

# Warning thresholds for a category's percentage of total spending.
RED_ABOVE_PCT = 30
AMBER_ABOVE_PCT = 20


def category_analytics(transactions: DataFrame) -> DataFrame:
    """Spending per label derived from the merchant category code."""
    return (
        filter_complete_transactions(transactions)
        .groupBy(MODEL_LABELS.category().alias("category"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_spent"),
            mean().alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        )
    )


def category_statistics(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics for each stored category, ranked by total amount and by transaction count."""
    valid_df = filter_not_null(transactions, "category", "amount")
    stats_df = valid_df.groupBy("category").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.abs(F.sum("amount")).alias("abs_total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        mean().alias("mean_amount"),
        sample_std().alias("std_amount"),
        F.count_distinct("merchant").alias("merchant_count"),
    )
    return with_ranks(
        stats_df.join(
            exact_quantiles(valid_df, ["category"], "amount", {"median_amount": 0.5}),
            "category",
        ),
        rank_by_total=[F.desc("total_amount"), "category"],
        rank_by_count=[F.desc("transaction_count"), "category"],
    ).select(
        "category",
        "transaction_count",
        "total_amount",
        "abs_total",
        "min_amount",
        "max_amount",
        "mean_amount",
        "median_amount",
        "std_amount",
        "merchant_count",
        F.col("rank_by_total").cast("int"),
        F.col("rank_by_count").cast("int"),
    )


def top_categories(transactions: DataFrame, limit: int = 5) -> DataFrame:
    """The largest categories with their share of all spending, uncategorized included, and a band."""
    totals_df, grand_total = materialize_with_metrics(
        filter_not_null(transactions, "amount")
        .groupBy("category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        ),
        total("total_amount"),
    )
    order_by = [F.desc("total_amount"), "category"]
    share = F.col("share_pct")
    band = (
        F.when(share > RED_ABOVE_PCT, "red")
        .when(share > AMBER_ABOVE_PCT, "amber")
        .otherwise("green")
    )
    return (
        filter_not_null(totals_df, "category")
        .orderBy(*order_by)
        .limit(limit)
        .select(
            "category",
            F.row_number().over(Window.orderBy(*order_by)).alias("spend_rank"),
            "transaction_count",
            "total_amount",
            percent(F.col("total_amount"), F.lit(grand_total)).alias("share_pct"),
        )
        .withColumn("band", band)
    )


def month_category_matrix(transactions: DataFrame) -> DataFrame:
    """Return each category's total for every month that has transactions, filling missing combinations with 0.

    The number of distinct months is small, so they are collected into an array and exploded for each category.
    """
    valid_df = filter_complete_transactions(transactions, "category").withColumn(
        "month_start", period_start("month")
    )
    monthly_df = valid_df.groupBy("category", "month_start").agg(
        F.sum("amount").alias("amount")
    )
    months = (
        valid_df.select("month_start")
        .distinct()
        .agg(F.collect_list("month_start"))
        .scalar()
    )
    return (
        monthly_df.groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "amount"))).alias(
                "by_month"
            )
        )
        .withColumn("months", months)
        .withColumn("month_start", F.explode("months"))
        .withColumn(
            "total_amount", coalesce_zero(F.col("by_month")[F.col("month_start")])
        )
        .select("month_start", "category", "total_amount")
    )


def category_growth(transactions: DataFrame) -> DataFrame:
    """Compute spending growth per category between each account's two most recent active months."""
    monthly_df = (
        filter_complete_transactions(transactions, "account_id", "category")
        .groupBy("account_id", "category", period_start("month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    account_window = Window.partitionBy("account_id")
    last_two_months_df = (
        monthly_df.withColumn(
            "age", F.dense_rank().over(account_window.orderBy(F.desc("month")))
        )
        .filter("age <= 2")
        .withColumn("last_month", F.max("month").over(account_window))
        .withColumn("previous_month", F.min("month").over(account_window))
        .filter("previous_month < last_month")
    )
    last_total = F.col("last_total")
    previous_total = F.col("previous_total")
    return (
        last_two_months_df.groupBy(
            "account_id", "category", "last_month", "previous_month"
        )
        .agg(
            total(where=F.col("age") == 1).alias("last_total"),
            total(where=F.col("age") == 2).alias("previous_total"),
        )
        .filter((last_total != 0) | (previous_total != 0))
        .withColumns(
            {
                "growth": safe_divide(last_total - previous_total, previous_total),
                "is_new": previous_total == 0,
            }
        )
    )


def period_comparison(transactions: DataFrame, today: date) -> DataFrame:
    """Compare month-to-date spending as of ``today`` with the full previous month, per account and category."""
    month_start = today.replace(day=1)
    previous_month_start = (month_start - timedelta(days=1)).replace(day=1)
    is_current = in_date_range(month_start, None)
    totals_df = (
        filter_complete_transactions(transactions, "account_id", "category")
        .filter(in_date_range(previous_month_start, today))
        .groupBy("account_id", "category")
        .agg(
            total(where=is_current).alias("current_amount"),
            total(where=~is_current).alias("previous_amount"),
            F.count_if(is_current).alias("current_transactions"),
            F.count_if(~is_current).alias("previous_transactions"),
        )
    )

    def avg_amount(period: str) -> Column:
        return coalesce_zero(
            safe_divide(F.col(f"{period}_amount"), F.col(f"{period}_transactions"))
        )

    def pct_change(metric: str) -> Column:
        current = F.col(f"current_{metric}")
        previous = F.col(f"previous_{metric}")
        return F.when(current == previous, 0.0).otherwise(
            percent(current - previous, previous)
        )

    return totals_df.withColumns(
        {
            "current_avg": avg_amount("current"),
            "previous_avg": avg_amount("previous"),
            "amount_change_pct": pct_change("amount"),
            "transaction_change_pct": pct_change("transactions"),
        }
    )
