"""Commands for the analytics store, the dashboard and ad hoc analysis."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.cli.options import (
    Landing,
    MerchantCategories,
    Output,
    Store,
    Transactions,
    Warehouse,
)
from tallyhouse.errors import QueryError
from tallyhouse.jobs import analytics_store, exports
from tallyhouse.jobs.ingest import load_first_available
from tallyhouse.operators import stores
from tallyhouse.operators.advice import spending_report
from tallyhouse.operators.budgets import (
    DEFAULT_ALERT_THRESHOLD_PCT,
    DEFAULT_MONTHLY_BUDGET,
)
from tallyhouse.operators.dashboard import dashboard_overview
from tallyhouse.operators.insights import dashboard_insights
from tallyhouse.operators.selection import TransactionFilter, as_single_account
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.support import QueryScope
from tallyhouse.sources.inputs import (
    read_if_present,
    read_location,
    read_tables,
    read_transactions,
)
from tallyhouse.sources.tables import Table


def sync(
    spark: SparkSession,
    warehouse: Warehouse,
    store: Store,
    sync: Annotated[bool, "replace the store with the warehouse"] = False,
    validate: Annotated[bool, "fail unless both have the same number of rows"] = False,
    stats: Annotated[bool, "show the store's statistics by month"] = False,
) -> DataFrame | None:
    """Copy the warehouse to the analytics store, validate the replica and show its statistics.

    All three steps run if none is selected.
    """
    if not (sync or validate or stats):
        sync = validate = stats = True
    if sync:
        analytics_store.sync_store(
            read_transactions(spark, warehouse), Table(spark, store)
        )
    replica_df = read_location(spark, store, schemas.LEDGER_REPLICA)
    if validate:
        analytics_store.validate_store(read_transactions(spark, warehouse), replica_df)
    return stores.period_statistics(replica_df).orderBy("period") if stats else None


def status(spark: SparkSession, warehouse: Warehouse, store: Store) -> DataFrame:
    """Show each store's size, time range and latest rows, or report it as unavailable."""
    warehouse_df = read_if_present(spark, warehouse, schemas.LEDGER)
    replica_df = read_if_present(spark, store, schemas.LEDGER_REPLICA)
    return stores.store_status(
        spark, {"warehouse": warehouse_df, "analytics": replica_df}
    )


def reconcile(spark: SparkSession, warehouse: Warehouse, store: Store) -> DataFrame:
    """List the transactions that differ between the analytics store and the warehouse."""
    replica_df = read_location(spark, store, schemas.LEDGER_REPLICA)
    return stores.reconcile_replica(read_transactions(spark, warehouse), replica_df)


def build_views(
    spark: SparkSession, transactions: Transactions, output: Output
) -> DataFrame:
    """Rebuild the analytics table and show the coverage of each view."""
    analytics_store.build_analytics_views(
        read_transactions(spark, transactions), Table(spark, output)
    )
    return analytics_store.compute_view_coverage(spark)


def sql(
    spark: SparkSession,
    text: Annotated[str, "the query, in Spark SQL"],
    transactions: Annotated[
        str | None, "location to offer as 'transactions', with the views on it"
    ] = None,
    data_dir: Annotated[
        str | None, "folder of standard tables to offer under their names"
    ] = None,
) -> DataFrame:
    """Run a SQL query against the analytics tables and views."""
    tables = read_tables(spark, data_dir) if data_dir else {}
    if transactions:
        tables["transactions"] = read_transactions(spark, transactions)
        analytics_store.publish_views(
            tables["transactions"],
            [view for view in analytics_store.VIEWS if view in text.lower()],
        )
    return analytics_store.run_sql(spark, text, tables)


def list_queries(spark: SparkSession) -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:30}{query_fn.__doc__}")


def query(
    spark: SparkSession,
    name: Annotated[str, "one of those that list-queries shows"],
    data_dir: Annotated[str, "folder that holds the standard tables as NAME.parquet"],
    filters: TransactionFilter,
    as_of: Annotated[
        date | None, "the day that budgets, alerts and comparisons call today"
    ] = None,
    whole_book: Annotated[bool, "take all transactions as one account"] = False,
) -> DataFrame:
    """Run a predefined query. Filters apply to the ledger, except in streaming queries."""
    if name not in QUERIES:
        raise QueryError(f"There is no query {name!r}; list-queries shows them")
    return QueryScope(filters, whole_book, as_of).run(QUERIES[name], spark, data_dir)


def load(
    spark: SparkSession,
    store: Store,
    warehouse: Warehouse,
    landing: Landing,
    merchant_categories: MerchantCategories,
) -> DataFrame:
    """Load transactions from the first non-empty source: store, warehouse or uploads."""
    lookup_df = read_location(spark, merchant_categories, schemas.MERCHANT_CATEGORIES)
    transactions_df = schemas.to_ledger_schema(
        load_first_available(spark, store, warehouse, landing, lookup_df)
    )
    return transactions_df.select(*schemas.column_names(schemas.LEDGER), "source_name")


def overview(
    spark: SparkSession, transactions: Transactions, filters: TransactionFilter
) -> DataFrame:
    """Compute the dashboard's overview panels for a date range, category and amount range."""
    return dashboard_overview(read_transactions(spark, transactions), filters).orderBy(
        "panel", "label"
    )


def insights(
    spark: SparkSession,
    transactions: Transactions,
    filters: TransactionFilter,
    today: Annotated[date, "the day up to which the current month counts"],
    budget: Annotated[Decimal, "the monthly budget of the whole book"] = Decimal(
        DEFAULT_MONTHLY_BUDGET
    ),
    alert_threshold: Annotated[
        int, "percent of the budget that raises an alert"
    ] = DEFAULT_ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the dashboard's insight pages for the filtered transactions, aggregated across accounts."""
    df = read_transactions(spark, transactions)
    return dashboard_insights(df, filters, today, budget, alert_threshold).orderBy(
        "panel", "label", "metric"
    )


def report(
    spark: SparkSession, transactions: Transactions, filters: TransactionFilter
) -> None:
    """Print a combined spending report, with health score and advice, for the filtered transactions."""
    portfolio_df = as_single_account(
        filters.apply(read_transactions(spark, transactions))
    )
    report_row = spending_report(portfolio_df).select("report").first()
    print(report_row.report if report_row else "No transactions pass the filters.")


def export(
    spark: SparkSession,
    transactions: Transactions,
    output: Output,
    filters: TransactionFilter,
) -> None:
    """Export the filtered transactions as CSV, newest first."""
    exports.export_transactions(read_transactions(spark, transactions), filters, output)


def export_summary(
    spark: SparkSession,
    transactions: Transactions,
    output: Output,
    filters: TransactionFilter,
) -> None:
    """Export the executive summary of the filtered transactions as CSV."""
    exports.export_summary(
        filters.apply(read_transactions(spark, transactions)), output
    )


COMMANDS = (
    sync,
    status,
    reconcile,
    build_views,
    sql,
    list_queries,
    query,
    load,
    overview,
    insights,
    report,
    export,
    export_summary,
)
