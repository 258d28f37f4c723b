"""Time-based spending aggregations across all accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_name, period_start
from tallyhouse.functions.stats import (
    mean,
    coalesce_zero,
    safe_divide,
    sample_std,
    total,
)
from tallyhouse.operators.selection import filter_complete_transactions


def daily_totals(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``total_amount`` and ``transaction_count`` by ``keys`` and ``tx_date``, without filling gaps."""
    return (
        filter_complete_transactions(transactions, *keys)
        .groupBy(*keys, period_start("day").alias("tx_date"))
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("transaction_count"),
        )
    )


def daily_spending(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics of transaction amounts per day."""
    return (
        filter_complete_transactions(transactions)
        .groupBy(period_start("day").alias("transaction_date"))
        .agg(
            F.sum("amount").alias("daily_total"),
            F.count("*").alias("transaction_count"),
            mean().alias("avg_transaction"),
            F.max("amount").alias("max_transaction"),
            F.min("amount").alias("min_transaction"),
            sample_std().alias("std_transaction"),
        )
    )


def weekly_spending(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics of transaction amounts per week (Monday to Sunday)."""
    return _period_spending(transactions, "week")


def monthly_spending(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics of transaction amounts per calendar month."""
    return _period_spending(transactions, "month")


def _period_spending(transactions: DataFrame, grain: str) -> DataFrame:
    return (
        filter_complete_transactions(transactions)
        .groupBy(period_start(grain).alias(f"{grain}_start"))
        .agg(
            F.count("*").alias(f"{grain}ly_transaction_count"),
            F.sum("amount").alias(f"{grain}ly_total"),
            mean().alias(f"{grain}ly_avg"),
            F.max("amount").alias(f"{grain}ly_max"),
            F.min("amount").alias(f"{grain}ly_min"),
            sample_std().alias(f"{grain}ly_std"),
        )
    )


def moving_averages(
    transactions: DataFrame, points: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return daily totals with a trailing moving average for each window size in ``points``.

    Windows count only dates with transactions, and each average is null until its window is full.
    """

    def moving_average(size: int):
        window = Window.orderBy("tx_date").rowsBetween(1 - size, 0)
        is_full = F.count("*").over(window) == size
        return F.when(
            is_full, safe_divide(F.sum("total_amount").over(window), F.lit(size))
        ).alias(f"avg_{size}")

    return daily_totals(transactions).select(
        "tx_date",
        F.col("total_amount").alias("daily_total"),
        *map(moving_average, points),
    )


def time_patterns(transactions: DataFrame) -> DataFrame:
    """Aggregate spending by weekday, by hour and by month of the year in a single scan."""
    time_parts = {
        "weekday": F.weekday("tx_time"),
        "hour": F.hour("tx_time"),
        "month": F.month("tx_time"),
    }
    pre_aggregated = (
        filter_complete_transactions(transactions)
        .groupBy(*[expr.alias(name) for name, expr in time_parts.items()])
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    return (
        pre_aggregated.unpivot(["rows", "amount"], list(time_parts), "pattern", "slot")
        .groupBy("pattern", "slot")
        .agg(
            F.when(F.col("pattern") == "weekday", day_name(F.col("slot"))).alias(
                "day_name"
            ),
            F.sum("rows").alias("transaction_count"),
            total().alias("total_amount"),
            safe_divide(total(), F.sum("rows")).alias("avg_amount"),
        )
    )


def weekday_hour_heatmap(transactions: DataFrame) -> DataFrame:
    """Pivot the sum and mean of amounts into two weekday-by-hour grids, filling empty cells with 0."""
    cells = (
        filter_complete_transactions(transactions)
        .groupBy(
            F.weekday("tx_time").alias("day_of_week"), F.hour("tx_time").alias("hour")
        )
        .agg(F.sum("amount").cast("double").alias("sum"), mean().alias("mean"))
    )
    values_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "value")))
    return (
        cells.unpivot(["day_of_week", "hour"], ["sum", "mean"], "statistic", "value")
        .groupBy("statistic", "day_of_week")
        .agg(values_by_hour.alias("by_hour"))
        .select(
            "statistic",
            "day_of_week",
            day_name(F.col("day_of_week")).alias("day_name"),
            *[
                coalesce_zero(F.col("by_hour")[hour]).alias(f"h{hour:02d}")
                for hour in range(24)
            ],
        )
    )
