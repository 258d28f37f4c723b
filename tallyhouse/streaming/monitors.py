"""Streaming daily aggregates. State holds one row per calendar day and is republished after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import explode_periods, period_start
from tallyhouse.functions.stats import safe_divide, total
from tallyhouse.operators.quality import quality_by_arrival_day
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import start_complete_mode_query, result_location


def track_spending(
    transactions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily and weekly spending."""
    result_table = Table(transactions.sparkSession, result_location(output))
    daily_stats = (
        filter_complete_transactions(transactions)
        .groupBy(period_start("day").alias("tx_date"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    return start_complete_mode_query(
        daily_stats,
        lambda df: result_table.replace(_aggregate_by_day_and_week(df)),
        output,
        interval,
    )


def _aggregate_by_day_and_week(daily_stats: DataFrame) -> DataFrame:
    return (
        daily_stats.select("*", explode_periods(("day", "week"), "tx_date"))
        .groupBy("grain", F.col("period_start").alias("window_start"))
        .agg(
            F.sum("rows").alias("transaction_count"),
            total().alias("total_amount"),
            safe_divide(total(), F.sum("rows")).alias("avg_amount"),
            F.min("low").alias("min_amount"),
            F.max("high").alias("max_amount"),
        )
    )


def track_quality(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the feed's data quality rule failures by arrival date."""
    result_table = Table(feed.sparkSession, result_location(output))
    return start_complete_mode_query(
        quality_by_arrival_day(feed), result_table.replace, output, interval
    )
