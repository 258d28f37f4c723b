"""Alerts, recommendations and plain-text reports for account holders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import format_dollars, coalesce_na, format_integer
from tallyhouse.operators import accounts
from tallyhouse.operators.budgets import month_to_date_spend, with_budget_usage
from tallyhouse.operators.categories import category_growth
from tallyhouse.session import materialize

# Thresholds that a metric must exceed to trigger an alert or recommendation.
PROJECTED_BUDGET_PCT = 100
WEEKEND_PREMIUM_PCT = 50
VOLATILITY_FOR_ALERT = 1.5
VOLATILITY_FOR_REPORT = 1
TOP_CATEGORY_PCT = 40
RISK_SCORE = 70
ANOMALY_RATE_PCT = 5
SEASONAL_VARIATION_PCT = 50
CATEGORY_GROWTH = 0.2


def _explode_messages(metrics: DataFrame, *messages: Column) -> DataFrame:
    return metrics.select("account_id", F.inline(F.array_compact(F.array(*messages))))


def spending_alerts(
    transactions: DataFrame, budgets: DataFrame, today: date
) -> DataFrame:
    """Generate budget and spending pattern alerts. A ``budget_used`` alert suppresses ``projected_overspend``."""

    def build_alert(
        name: str, severity: str, metric_column: str, threshold: Column | float
    ) -> Column:
        message = F.struct(
            F.lit(name).alias("alert"),
            F.lit(severity).alias("severity"),
            F.col(metric_column).alias("alert_value"),
        )
        return F.when(F.col(metric_column) > threshold, message)

    by_account = accounts.select_account_transactions(transactions).groupBy(
        "account_id"
    )
    spending = by_account.agg(month_to_date_spend(today), *accounts.amount_aggregates())
    return _explode_messages(
        with_budget_usage(spending, budgets, today),
        F.coalesce(
            build_alert("budget_used", "danger", "used_pct", F.col("alert_threshold")),
            build_alert(
                "projected_overspend", "warning", "projected_pct", PROJECTED_BUDGET_PCT
            ),
        ),
        build_alert(
            "weekend_premium", "warning", "weekend_premium", WEEKEND_PREMIUM_PCT
        ),
        build_alert("high_volatility", "warning", "volatility", VOLATILITY_FOR_ALERT),
    )


def account_recommendations(transactions: DataFrame) -> DataFrame:
    """Generate prioritized recommendations from each account's risk, anomalies, seasonality and category growth."""
    monthly_totals = materialize(accounts.account_monthly_totals(transactions))
    growing_categories = (
        category_growth(monthly_totals)
        .filter(
            (F.col("growth") > CATEGORY_GROWTH)
            | (F.col("is_new") & (F.col("last_total") > 0))
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("growing_count"),
            F.array_join(F.sort_array(F.collect_list("category")), ", ").alias(
                "growing"
            ),
        )
    )
    metrics = (
        accounts.risk_profile(transactions, monthly_totals)
        .join(accounts.seasonality_from_totals(monthly_totals), "account_id", "left")
        .join(growing_categories, "account_id", "left")
    )

    def build_advice(
        name: str,
        advice_type: str,
        priority: str,
        metric_column: str,
        threshold: float,
        categories_column: str = "",
    ) -> Column:
        message = F.struct(
            F.lit(name).alias("advice"),
            F.lit(advice_type).alias("advice_type"),
            F.lit(priority).alias("priority"),
            F.col(metric_column).cast("double").alias("advice_value"),
            (
                F.col(categories_column)
                if categories_column
                else F.lit(None).cast("string")
            ).alias("categories"),
        )
        return F.when(F.col(metric_column) > threshold, message)

    return _explode_messages(
        metrics,
        build_advice("high_risk", "warning", "high", "risk_score", RISK_SCORE),
        build_advice(
            "unusual_spending", "info", "medium", "anomaly_rate_pct", ANOMALY_RATE_PCT
        ),
        build_advice(
            "seasonal_pattern",
            "info",
            "low",
            "seasonal_variation",
            SEASONAL_VARIATION_PCT,
        ),
        build_advice(
            "rapid_growth",
            "warning",
            "medium",
            "growing_count",
            0,
            categories_column="growing",
        ),
    )


def spending_report(transactions: DataFrame) -> DataFrame:
    """Return a plain-text report for each account, along with summary metrics and recommendation flags."""
    recommendations = {
        "reduce_weekend": (
            F.col("weekend_premium") > WEEKEND_PREMIUM_PCT,
            "Weekends cost much more than weekdays; a weekend allowance would help.",
        ),
        "diversify": (
            F.col("top_category_pct") > TOP_CATEGORY_PCT,
            "One category takes a large part of the money; look there first for savings.",
        ),
        "steady_spending": (
            F.col("volatility") > VOLATILITY_FOR_REPORT,
            "Amounts swing widely; planning large purchases would steady them.",
        ),
    }

    def format_line(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), value)

    def format_score(column: str) -> Column:
        return F.concat(F.bround(column).cast("int").cast("string"), F.lit("/100"))

    report = F.concat_ws(
        "\n",
        format_line("Period", F.concat_ws(" to ", "first_date", "last_date")),
        format_line("Total spending", format_dollars(F.col("total_amount"))),
        format_line("Transactions", format_integer(F.col("transaction_count"))),
        format_line("Average transaction", format_dollars(F.col("avg_transaction"))),
        format_line("Average per active day", format_dollars(F.col("avg_daily"))),
        format_line("Top category", coalesce_na(F.col("top_category"))),
        format_line("Top merchant", coalesce_na(F.col("top_merchant"))),
        format_line("Weekend premium", F.format_string("%+.1f%%", "weekend_premium")),
        format_line("Volatility", F.format_string("%.2f", "volatility")),
        format_line("Financial health score", format_score("health_score")),
        *[
            format_line("  " + name.replace("_", " ").title(), format_score(name))
            for name in accounts.HEALTH_COMPONENTS
        ],
        *[
            F.when(condition, f"Recommendation: {text}")
            for condition, text in recommendations.values()
        ],
    )
    return accounts.account_profile(transactions, ("category", "merchant")).select(
        "account_id",
        "total_amount",
        "transaction_count",
        "top_category",
        "top_merchant",
        "first_date",
        "last_date",
        *[
            condition.eqNullSafe(True).alias(name)
            for name, (condition, _) in recommendations.items()
        ],
        report.alias("report"),
    )
