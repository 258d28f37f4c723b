"""Queries that run a streaming job over the available input files and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.support import ledger
from tallyhouse.session import new_scratch_dir
from tallyhouse.sources.inputs import read_table, stream_table
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import feed, monitors
from tallyhouse.streaming.account_totals import AccountTotals
from tallyhouse.streaming.budget_alerts import BudgetAlerts
from tallyhouse.streaming.runner import result_location


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving rows per source file and transaction date in the processed zone."""
    output_dir = new_scratch_dir(spark, "stream-ingest")
    feed.ingest_feed(
        stream_table(spark, data_dir, "raw_transactions"), output_dir
    ).awaitTermination()
    return feed.count_arrivals_by_file(Table(spark, result_location(output_dir)).read())


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, keeping one valid row per transaction."""
    output_dir = new_scratch_dir(spark, "stream-deduplicate")
    feed.deduplicate_feed(
        stream_table(spark, data_dir, "raw_transactions"), output_dir
    ).awaitTermination()
    return spark.read.schema(feed.DEDUPLICATED_SCHEMA).parquet(
        result_location(output_dir)
    )


def stream_window_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and weekly spending incrementally as transactions arrive."""
    output_dir = new_scratch_dir(spark, "stream-spending")
    monitors.track_spending(
        stream_table(spark, data_dir, "ledger"), output_dir
    ).awaitTermination()
    return Table(spark, result_location(output_dir)).read()


def stream_upsert_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account totals over the latest version of each transaction in the live feed."""
    totals = AccountTotals(spark, new_scratch_dir(spark, "stream-totals"))
    totals.start(stream_table(spark, data_dir, "raw_transactions")).awaitTermination()
    return totals.read()


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first transaction that takes each account's monthly spending over its alert threshold."""
    alerts = BudgetAlerts(
        read_table(spark, data_dir, "budgets"), new_scratch_dir(spark, "stream-budgets")
    )
    alerts.start(stream_table(spark, data_dir, "ledger")).awaitTermination()
    return alerts.read()


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's rows that are anomalous relative to their account's history."""
    output_dir = new_scratch_dir(spark, "stream-scoring")
    stream_df = stream_table(spark, data_dir, "raw_transactions")
    feed.score_feed(stream_df, ledger(spark, data_dir), output_dir).awaitTermination()
    return spark.read.schema(feed.ALERTS_SCHEMA).parquet(result_location(output_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's data quality rule failures per arrival date."""
    output_dir = new_scratch_dir(spark, "stream-quality")
    monitors.track_quality(
        stream_table(spark, data_dir, "raw_transactions"), output_dir
    ).awaitTermination()
    return Table(spark, result_location(output_dir)).read()
