"""Portfolio-level versions of the account queries, treating all transactions as a single household account."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import accounts, advice, trends
from tallyhouse.operators.selection import as_single_account
from tallyhouse.queries.support import ledger


def _load_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_single_account(ledger(spark, data_dir))


def portfolio_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending metrics across all transactions."""
    return accounts.spending_insights(_load_portfolio(spark, data_dir)).drop(
        "account_id"
    )


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spending risk score and its underlying metrics across all transactions."""
    return accounts.risk_score(_load_portfolio(spark, data_dir)).drop("account_id")


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one human-readable report for all transactions, with the health score and recommendations."""
    return advice.spending_report(_load_portfolio(spark, data_dir)).drop("account_id")


def portfolio_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily spending with a 30-day linear trend forecast and the projected change."""
    return trends.linear_trend_forecast(_load_portfolio(spark, data_dir)).drop(
        "account_id"
    )
