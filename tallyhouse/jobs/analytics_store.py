"""Sync the analytics store from the warehouse, publish its views, and run ad hoc SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import QueryError
from tallyhouse.functions.stats import coalesce_zero, total
from tallyhouse.jobs.checks import has_row_count
from tallyhouse.operators import categories, features, spending
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table

ANALYTICS_TABLE = "transactions_analytics"


class View(NamedTuple):
    """A view definition, with SQL expressions for each row's transaction count and amount."""

    define: Callable[[DataFrame], DataFrame]
    transactions: str
    amount: str


VIEWS = {
    "daily_spending": View(spending.daily_spending, "transaction_count", "daily_total"),
    "weekly_spending": View(
        spending.weekly_spending, "weekly_transaction_count", "weekly_total"
    ),
    "monthly_spending": View(
        spending.monthly_spending, "monthly_transaction_count", "monthly_total"
    ),
    "category_analytics": View(
        categories.category_analytics, "transaction_count", "total_spent"
    ),
    "transaction_features": View(features.transaction_features, "1", "amount"),
}


def sync_store(warehouse: DataFrame, store: Table) -> None:
    """Overwrite the store from the warehouse. Readers see the old data until the new row count is validated."""
    store.replace(warehouse, check=has_row_count(warehouse.count()))


def validate_store(warehouse: DataFrame, store: DataFrame) -> None:
    """Raise if the store and warehouse row counts differ."""
    has_row_count(warehouse.count())(store)


def build_analytics_views(transactions: DataFrame, table: Table) -> None:
    """Overwrite the analytics table with the complete transactions and publish its views."""
    table.replace(filter_complete_transactions(transactions))
    publish_views(table.read())


def publish_views(transactions: DataFrame, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Register ``transactions`` and the named ``VIEWS`` as session-scoped temporary views."""
    transactions.createOrReplaceTempView(ANALYTICS_TABLE)
    for name in names:
        VIEWS[name].define(transactions).createOrReplaceTempView(name)


def compute_view_coverage(spark: SparkSession) -> DataFrame:
    """Return the row count, transaction count and total amount for each published view."""
    summaries = [
        spark.table(name).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum(F.expr(view.transactions))).alias("transaction_count"),
            total(view.amount).alias("total_amount"),
        )
        for name, view in VIEWS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    eager: bool = False,
) -> DataFrame:
    """Run an ad hoc SQL query that can reference ``tables`` and any published views by name.

    If ``eager``, materialize the result so that runtime data errors also raise :class:`QueryError`.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        df = spark.sql(query)
        return materialize(df) if eager else df
    except PySparkException as error:
        raise QueryError(
            f"The query cannot be run: {str(error).strip().splitlines()[0]}"
        ) from error
