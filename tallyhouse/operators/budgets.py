"""Track spending against monthly budgets."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_date_range, period_start
from tallyhouse.functions.stats import coalesce_zero, percent, safe_divide, total
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.slices import SlicedGroups

DEFAULT_MONTHLY_BUDGET = 2000
DEFAULT_ALERT_THRESHOLD_PCT = 80


def _with_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "monthly_budget": F.coalesce(
                "monthly_budget", F.lit(DEFAULT_MONTHLY_BUDGET)
            ),
            "alert_threshold": F.coalesce(
                "alert_threshold", F.lit(DEFAULT_ALERT_THRESHOLD_PCT)
            ),
        }
    )


def month_to_date_spend(today: date) -> Column:
    """Return the ``monthly_spend`` aggregate: total spending from the first of the month up to ``today``."""
    return total(where=in_date_range(today.replace(day=1), today)).alias(
        "monthly_spend"
    )


def with_budget_usage(
    spending: DataFrame, budgets: DataFrame, today: date
) -> DataFrame:
    """Compare each account's ``monthly_spend`` with its budget. The full outer join keeps unmatched accounts."""
    budget = F.col("monthly_budget")
    monthly_spend = coalesce_zero(F.col("monthly_spend"))
    projection_numerator = (
        monthly_spend * calendar.monthrange(today.year, today.month)[1]
    )
    return _with_defaults(spending.join(budgets, "account_id", "full")).withColumns(
        {
            "monthly_spend": monthly_spend,
            "projected_monthly": safe_divide(projection_numerator, F.lit(today.day)),
            "used_pct": coalesce_zero(
                F.when(budget > 0, percent(monthly_spend, budget))
            ),
            "projected_pct": coalesce_zero(
                F.when(budget > 0, percent(projection_numerator, budget * today.day))
            ),
            "remaining": budget - monthly_spend,
        }
    )


def budget_status(
    transactions: DataFrame, budgets: DataFrame, today: date
) -> DataFrame:
    """Return month-to-date spending, the month-end projection and budget usage for every known account."""
    spending = (
        filter_not_null(transactions, "account_id")
        .groupBy("account_id")
        .agg(month_to_date_spend(today))
    )
    return with_budget_usage(spending, budgets, today).select(
        "account_id",
        "monthly_budget",
        "monthly_spend",
        "projected_monthly",
        "used_pct",
        "projected_pct",
        "remaining",
    )


def monthly_charges(transactions: DataFrame) -> DataFrame:
    """Select the transactions and columns needed for budget tracking, and add ``month_start``."""
    return filter_complete_transactions(transactions, "account_id").select(
        "account_id",
        period_start("month").alias("month_start"),
        "tx_time",
        "tx_id",
        "amount",
    )


def find_budget_breaches(charges: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the first charge per account and month at which cumulative spending exceeds the alert limit.

    ``charges`` is the output of :func:`monthly_charges`.
    """
    group_columns = ["account_id", "month_start"]
    running_totals = SlicedGroups(
        charges, group_columns, ["tx_time", "tx_id"]
    ).running_sums({"spent": F.col("amount")})
    alert_limit = (F.col("monthly_budget") * F.col("alert_threshold") / 100).cast(
        "decimal(25,4)"
    )
    charge = F.struct(
        "tx_time", "tx_id", F.col("spent").cast("decimal(25,2)").alias("spend_at_alert")
    )
    return (
        _with_defaults(
            join_lookup(
                running_totals, budgets, ["account_id"], "tx_id", skewed_like=charges
            )
        )
        .filter("monthly_budget > 0")
        .withColumn("alert_limit", alert_limit)
        .groupBy(*group_columns, "alert_limit")
        .agg(
            F.min(F.when(F.col("spent") > F.col("alert_limit"), charge)).alias("first"),
            total().alias("month_spend"),
        )
        .filter("first IS NOT NULL")
        .select(
            *group_columns,
            "alert_limit",
            "first.tx_id",
            "first.tx_time",
            "first.spend_at_alert",
            "month_spend",
        )
    )
