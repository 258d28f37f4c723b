"""Metrics for the dashboard overview and executive summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import period_start
from tallyhouse.functions.formatting import format_dollars, coalesce_na, format_integer
from tallyhouse.functions.stats import highest, coalesce_zero, safe_divide, total
from tallyhouse.operators.selection import (
    TransactionFilter,
    filter_not_null,
    filter_complete_transactions,
)


def dashboard_overview(
    transactions: DataFrame, filters: TransactionFilter, top_n: int = 10
) -> DataFrame:
    """Build the overview panels for the given filters: total, categories, top merchants, days and months."""
    filtered_df = filters.apply(filter_complete_transactions(transactions))

    def aggregate_daily_by(column: str) -> DataFrame:
        return filtered_df.groupBy(period_start("day").alias("tx_date"), column).agg(
            F.count("*").alias("rows"), F.sum("amount").alias("amount")
        )

    def aggregate_panels(daily_df: DataFrame, day_count: Column) -> DataFrame:
        return (
            filter_not_null(daily_df, "label")
            .groupBy("panel", "label")
            .agg(
                coalesce_zero(F.sum("rows")).alias("transaction_count"),
                total().alias("total_amount"),
                coalesce_zero(safe_divide(total(), F.sum("rows"))).alias(
                    "avg_transaction"
                ),
                coalesce_zero(safe_divide(total(), day_count)).alias("avg_daily"),
            )
        )

    labels = {
        "total": F.lit("all"),
        "day": F.date_format("tx_date", "yyyy-MM-dd"),
        "month": F.date_format("tx_date", "yyyy-MM"),
    }
    unpivoted_df = (
        aggregate_daily_by("category")
        .withColumns(labels)
        .unpivot(["tx_date", "rows", "amount"], ["category", *labels], "panel", "label")
    )
    total_placeholder_df = filtered_df.sparkSession.sql(
        "SELECT 'total' AS panel, 'all' AS label"
    )
    unpivoted_df = unpivoted_df.unionByName(
        total_placeholder_df, allowMissingColumns=True
    )
    merchant_df = aggregate_daily_by("merchant").withColumns(
        {"panel": F.lit("merchant"), "label": F.col("merchant")}
    )
    top_merchants_df = (
        aggregate_panels(merchant_df, F.count("*"))
        .orderBy(F.desc("total_amount"), "label")
        .limit(top_n)
    )
    return aggregate_panels(unpivoted_df, F.size(F.collect_set("tx_date"))).unionByName(
        top_merchants_df
    )


def executive_summary(transactions: DataFrame) -> DataFrame:
    """Return six KPIs as rows of ``metric`` and formatted ``metric_value``; empty if there are no transactions."""
    valid_df = filter_complete_transactions(transactions)

    def top_by_spend(column: str) -> Column:
        totals_df = (
            filter_not_null(valid_df, column)
            .groupBy(column)
            .agg(F.sum("amount").alias("amount"))
        )
        return coalesce_na(totals_df.agg(highest(column, "amount")).scalar())

    total_spent = F.col("spent")
    row_count = F.col("rows")
    metrics = {
        "Total Spending": format_dollars(total_spent),
        "Total Transactions": format_integer(row_count),
        "Average Transaction": format_dollars(F.try_divide(total_spent, row_count)),
        "Top Category": top_by_spend("category"),
        "Top Merchant": top_by_spend("merchant"),
        "Date Range": F.concat_ws(" to ", "first_date", "last_date"),
    }
    return (
        valid_df.agg(
            total().alias("spent"),
            F.count("*").alias("rows"),
            F.min("tx_time").cast("date").alias("first_date"),
            F.max("tx_time").cast("date").alias("last_date"),
        )
        .filter(row_count > 0)
        .withColumns(metrics)
        .unpivot([], list(metrics), "metric", "metric_value")
    )
