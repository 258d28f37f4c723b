"""Dashboard and analyst queries with representative filters."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import analytics_store, exports
from tallyhouse.operators import dashboard, insights, selection
from tallyhouse.operators.selection import ALL_CATEGORIES, TransactionFilter
from tallyhouse.queries.support import ledger, today
from tallyhouse.session import new_scratch_dir

EVERYDAY_PURCHASES_2024 = TransactionFilter(
    date(2024, 1, 1), date(2024, 12, 31), ALL_CATEGORIES, Decimal(5), Decimal(500)
)
ANNUAL_GROCERY_FILTER = TransactionFilter(
    date(2024, 3, 1), date(2025, 2, 28), "grocery", Decimal(10), Decimal(1000)
)
INSIGHTS_DAY = date(2024, 11, 28)

MONTHLY_SPENDING_BY_CATEGORY = """
    SELECT category,
           trunc(tx_time, 'month') AS month_start,
           sum(amount) AS total_spending,
           count(*) AS transaction_count,
           try_divide(double(sum(amount)), count(amount)) AS avg_amount
    FROM transactions
    WHERE tx_time >= TIMESTAMP '2024-01-01'
    GROUP BY ALL
"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values and ranges for the dashboard filters."""
    return selection.filter_domains(ledger(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all overview panels for 2024 purchases with amounts from 5 to 500."""
    return dashboard.dashboard_overview(
        ledger(spark, data_dir), EVERYDAY_PURCHASES_2024
    )


def dashboard_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all portfolio-level insight pages as of 2024-11-28 for year-to-date purchase amounts from 5 to 500."""
    as_of = today(INSIGHTS_DAY)
    return insights.dashboard_insights(
        ledger(spark, data_dir),
        replace(EVERYDAY_PURCHASES_2024, last_date=as_of),
        as_of,
    )


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one year of grocery purchases to CSV and read the result back."""
    output_dir = new_scratch_dir(spark, "export")
    return exports.export_transactions(
        ledger(spark, data_dir), ANNUAL_GROCERY_FILTER, output_dir
    )


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the executive summary to CSV and read the result back."""
    return exports.export_summary(
        ledger(spark, data_dir), new_scratch_dir(spark, "summary")
    )


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query for monthly spending by category since 2024."""
    tables = {"transactions": ledger(spark, data_dir)}
    return analytics_store.run_sql(spark, MONTHLY_SPENDING_BY_CATEGORY, tables)
