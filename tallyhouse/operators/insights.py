"""Metrics for the dashboard's insight pages, treating all filtered transactions as a single account."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators import accounts, advice, budgets, categories
from tallyhouse.operators.selection import (
    TransactionFilter,
    as_single_account,
    filter_complete_transactions,
)
from tallyhouse.schemas import BUDGETS
from tallyhouse.session import run_concurrently

PORTFOLIO_ACCOUNT_ID = "all"

_COMPARISON_METRICS = """
    current_amount previous_amount current_transactions previous_transactions current_avg previous_avg
    amount_change_pct transaction_change_pct
"""


def dashboard_insights(
    transactions: DataFrame,
    filters: TransactionFilter,
    today: date,
    budget: Decimal = Decimal(budgets.DEFAULT_MONTHLY_BUDGET),
    alert_threshold: int = budgets.DEFAULT_ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute anomaly, seasonality, budget, period comparison, growth and advice metrics as of ``today``.

    The result is in long format, with columns ``panel``, ``label`` (the line item within the panel), ``metric``
    and ``metric_value``. It is empty if no transactions match the filters.
    """
    spark = transactions.sparkSession
    portfolio_df = as_single_account(
        filter_complete_transactions(filters.apply(transactions)), PORTFOLIO_ACCOUNT_ID
    )
    budget_row = {
        "account_id": PORTFOLIO_ACCOUNT_ID,
        "monthly_budget": budget,
        "alert_threshold": alert_threshold,
    }
    budget_df = create_literal_df(
        spark, [] if portfolio_df.isEmpty() else [budget_row], BUDGETS
    )
    anomaly_rates_df, recommendations_df = run_concurrently(
        spark,
        lambda: accounts.account_anomaly_rates(portfolio_df),
        lambda: advice.account_recommendations(portfolio_df),
    )

    def build_panel(
        name: str, df: DataFrame, label_col: str, metrics: str
    ) -> DataFrame:
        def to_metric_struct(metric: str) -> Column:
            return F.struct(
                F.lit(metric).alias("metric"),
                F.col(metric).cast("double").alias("metric_value"),
            )

        unpivoted_metrics = F.inline(F.array(*map(to_metric_struct, metrics.split())))
        return df.select(
            F.lit(name).alias("panel"),
            F.col(label_col).alias("label"),
            unpivoted_metrics,
        )

    status_df = budgets.budget_status(portfolio_df, budget_df, today)
    panels = [
        build_panel(
            "account_anomaly_rates",
            anomaly_rates_df,
            "account_id",
            "transaction_count anomaly_count anomaly_rate_pct anomalous_days",
        ),
        build_panel(
            "account_seasonality",
            accounts.account_seasonality(portfolio_df),
            "account_id",
            "peak_month low_month seasonal_variation",
        ),
        build_panel(
            "budget_status",
            status_df,
            "account_id",
            "monthly_spend projected_monthly used_pct remaining",
        ),
        build_panel(
            "period_comparison",
            categories.period_comparison(portfolio_df, today),
            "category",
            _COMPARISON_METRICS,
        ),
        build_panel(
            "category_growth",
            categories.category_growth(portfolio_df),
            "category",
            "growth",
        ),
        build_panel(
            "account_recommendations", recommendations_df, "advice", "advice_value"
        ),
        build_panel(
            "spending_alerts",
            advice.spending_alerts(portfolio_df, budget_df, today),
            "alert",
            "alert_value",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)
