"""Spending queries across all accounts, aggregated by time, category and merchant."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import categories, merchants, sketches, spending
from tallyhouse.queries.support import ledger


def daily_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending totals and summary statistics per day."""
    return spending.daily_spending(ledger(spark, data_dir))


def weekly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending totals and summary statistics per week."""
    return spending.weekly_spending(ledger(spark, data_dir))


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending totals and summary statistics per calendar month."""
    return spending.monthly_spending(ledger(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spending with 7-point and 30-point moving averages."""
    return spending.moving_averages(ledger(spark, data_dir))


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by weekday, by hour and by month of the year."""
    return spending.time_patterns(ledger(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday-by-hour matrices of total and average spending."""
    return spending.weekday_hour_heatmap(ledger(spark, data_dir))


def category_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per label derived from the merchant category code."""
    return categories.category_analytics(ledger(spark, data_dir))


def category_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detailed statistics and ranks for each stored category."""
    return categories.category_statistics(ledger(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest categories with their share of spending and a warning band."""
    return categories.top_categories(ledger(spark, data_dir))


def month_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense matrix of monthly totals per category, for trend lines."""
    return categories.month_category_matrix(ledger(spark, data_dir))


def merchant_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending, consistency and visit frequency per merchant, ranked by total."""
    return merchants.merchant_analysis(ledger(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of amounts per category and month."""
    return sketches.approx_amount_percentiles(ledger(spark, data_dir))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active merchants and accounts per day, week and month."""
    return sketches.approx_distinct_merchants(ledger(spark, data_dir))
