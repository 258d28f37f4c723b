"""Data quality checks for the feed and reconciliation between the data stores."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import quality
from tallyhouse.operators import stores
from tallyhouse.queries.support import feed, ledger, scratch_table
from tallyhouse.sources.inputs import read_if_present, read_table, table_location


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every data quality rule against the feed and the warehouse."""
    sources = {"raw": feed(spark, data_dir), "warehouse": ledger(spark, data_dir)}
    return quality.validate_sources(sources, scratch_table(spark, "validation"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return them with the rules they violate."""
    quarantine_table = scratch_table(spark, "quarantine")
    quality.quarantine_invalid_rows(
        feed(spark, data_dir), scratch_table(spark, "accepted"), quarantine_table
    )
    return quarantine_table.read().select(
        "row_id", "tx_id", "tx_time", "amount", "source_file", "reasons"
    )


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that differ between the analytics store and the warehouse."""
    return stores.reconcile_replica(
        ledger(spark, data_dir), read_table(spark, data_dir, "ledger_replica")
    )


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, time range and latest rows of both stores. A missing store has no metrics."""
    warehouse_df = read_if_present(
        spark, table_location(data_dir, "ledger"), schemas.LEDGER
    )
    analytics_df = read_if_present(
        spark, table_location(data_dir, "ledger_replica"), schemas.LEDGER_REPLICA
    )
    return stores.store_status(
        spark, {"warehouse": warehouse_df, "analytics": analytics_df}
    ).drop("available")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data: size, time range and summary statistics for each numeric column."""
    return stores.dataset_profile(ledger(spark, data_dir))
