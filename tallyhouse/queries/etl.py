"""ETL queries that clean the feed and load the data stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs import analytics_store, curate, erasure, predictions, warehouse
from tallyhouse.jobs.daily_etl import DailyEtl
from tallyhouse.operators import categorize, cleaning, stores
from tallyhouse.queries.support import RUN_TIME, feed, ledger, scratch_table
from tallyhouse.session import run_concurrently, new_scratch_dir
from tallyhouse.sources.inputs import read_table

ACCOUNTS_TO_ERASE = ("acc_pool_01", "acc_00000002", "acc_00000007")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, standardize and deduplicate the feed to one row per transaction."""
    return cleaning.clean_transactions(feed(spark, data_dir))


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated zone: the cleaned feed enriched with categories and recurring charges."""
    return curate.curate_transactions(
        feed(spark, data_dir), new_scratch_dir(spark, "curated")
    ).read()


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each transaction using both sets of code rules and the merchant lookup table."""
    lookup_df = read_table(spark, data_dir, "merchant_categories")
    return categorize.categorize_transactions(ledger(spark, data_dir), lookup_df)


def overlay_predicted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's label, replacing the fallback category with its latest stored prediction."""
    predictions_df = read_table(spark, data_dir, "stored_predictions")
    return categorize.overlay_predicted_categories(
        ledger(spark, data_dir), predictions_df
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load twice and return the new warehouse. It is already populated on the second run."""
    table = scratch_table(spark, "warehouse")
    rejected_table = scratch_table(spark, "rejected")
    feed_df = feed(spark, data_dir)
    lookup_df = read_table(spark, data_dir, "merchant_categories")
    for _ in range(2):
        warehouse.init_warehouse(feed_df, lookup_df, table, rejected_table)
    return table.read().drop("created_at")


def reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the warehouse and reload it from the feed, enforcing the strict schema."""
    table = scratch_table(spark, "warehouse", ledger(spark, data_dir))
    warehouse.reload_warehouse(
        feed(spark, data_dir), table, scratch_table(spark, "rejected")
    )
    return table.read()


def upsert_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed rows into a copy of the warehouse and return each row with its change type."""
    table = scratch_table(spark, "warehouse")
    warehouse.upsert_warehouse(
        feed(spark, data_dir), table, seed=ledger(spark, data_dir)
    )
    return table.read().select(
        "tx_id", *cleaning.FEED_VALUE_COLUMNS, "category", "change_type"
    )


def sync_analytics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the stale analytics store with the warehouse and return monthly statistics."""
    source_df = ledger(spark, data_dir)
    store = scratch_table(
        spark, "analytics", read_table(spark, data_dir, "ledger_replica")
    )
    before_df = store.read()
    analytics_store.sync_store(source_df, store)
    return stores.sync_statistics(source_df, before_df, store.read())


def build_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the analytics table, publish its five views and report each view's coverage."""
    analytics_store.build_analytics_views(
        ledger(spark, data_dir), scratch_table(spark, "analytics")
    )
    return analytics_store.compute_view_coverage(spark)


def predict_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction and return the rows appended to a copy of the predictions table."""
    table = scratch_table(
        spark, "predictions", read_table(spark, data_dir, "stored_predictions")
    )
    stored_df = predictions.store_predictions(
        predictions.predict_with_rules(ledger(spark, data_dir)), table, RUN_TIME
    )
    return stored_df.select(
        "transaction_id",
        "id",
        "predicted_category",
        "anomaly_score",
        "is_anomaly",
        "prediction_timestamp",
    )


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the feed to stored predictions and return the size of each output."""
    root_dir = new_scratch_dir(spark, "daily-etl")
    return DailyEtl(
        feed(spark, data_dir), root_dir, RUN_TIME, seed=ledger(spark, data_dir)
    ).run()


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests for three accounts to a copy of each table and return the deleted row counts."""
    copy_tasks = [
        partial(scratch_table, spark, name, read_table(spark, data_dir, name))
        for name in erasure.ERASED_TABLES
    ]
    accounts_df = create_literal_df(
        spark,
        [{"account_id": account} for account in ACCOUNTS_TO_ERASE],
        "account_id string",
    )
    return erasure.erase_accounts(
        dict(zip(erasure.ERASED_TABLES, run_concurrently(spark, *copy_tasks))),
        accounts_df,
    )
