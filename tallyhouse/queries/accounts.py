"""Account-level queries: metrics, scores, budgets and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    accounts,
    advice,
    budgets,
    categories,
    merchants,
    recurring,
)
from tallyhouse.queries.support import load_budgets, ledger, today


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent transactions for each account."""
    return accounts.latest_transactions(ledger(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten merchants by spending."""
    return merchants.top_merchants(ledger(spark, data_dir))


def account_recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recurring charges with their cost and frequency."""
    return recurring.account_recurring_charges(ledger(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth per category between each account's last two active months."""
    return categories.category_growth(ledger(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current-month and previous-month spending by account and category."""
    return categories.period_comparison(ledger(spark, data_dir), today())


def spending_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full set of spending metrics for each account."""
    return accounts.spending_insights(ledger(spark, data_dir))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's financial health score (0 to 100) and its four components."""
    return accounts.health_score(ledger(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's spending risk score and its underlying metrics."""
    return accounts.risk_score(ledger(spark, data_dir))


def account_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak month, lowest month and seasonal variation for each account."""
    return accounts.account_seasonality(ledger(spark, data_dir))


def account_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction-level and daily anomaly rates for each account."""
    return accounts.account_anomaly_rates(ledger(spark, data_dir))


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date and projected spending with each account's budget."""
    return budgets.budget_status(
        ledger(spark, data_dir), load_budgets(spark, data_dir), today()
    )


def spending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate budget and spending pattern alerts for each account."""
    return advice.spending_alerts(
        ledger(spark, data_dir), load_budgets(spark, data_dir), today()
    )


def account_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate prioritized recommendations for each account."""
    return advice.account_recommendations(ledger(spark, data_dir))


def spending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a human-readable spending report with recommendations for each account."""
    return advice.spending_report(ledger(spark, data_dir))
