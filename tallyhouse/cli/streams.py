"""Commands that stream from a Parquet directory. Without a trigger interval, they process available files and stop."""

from __future__ import annotations

from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.options import Feed, Interval, Output, Transactions
from tallyhouse.schemas import BUDGETS, LEDGER, RAW_TRANSACTIONS
from tallyhouse.sources.inputs import read_location, read_transactions, stream_location
from tallyhouse.streaming.account_totals import AccountTotals
from tallyhouse.streaming.budget_alerts import BudgetAlerts
from tallyhouse.streaming.feed import deduplicate_feed, ingest_feed, score_feed
from tallyhouse.streaming.monitors import track_quality, track_spending


def stream_ingest(
    spark: SparkSession, feed: Feed, output: Output, interval: Interval = None
) -> None:
    """Append every feed row exactly once to the processed zone."""
    ingest_feed(
        stream_location(spark, feed, RAW_TRANSACTIONS), output, interval
    ).awaitTermination()


def stream_deduplicate(
    spark: SparkSession, feed: Feed, output: Output, interval: Interval = None
) -> None:
    """Clean the feed and deduplicate its transactions."""
    deduplicate_feed(
        stream_location(spark, feed, RAW_TRANSACTIONS), output, interval
    ).awaitTermination()


def stream_quality(
    spark: SparkSession, feed: Feed, output: Output, interval: Interval = None
) -> None:
    """Track the feed's data quality failures by arrival date."""
    track_quality(
        stream_location(spark, feed, RAW_TRANSACTIONS), output, interval
    ).awaitTermination()


def stream_scoring(
    spark: SparkSession,
    feed: Feed,
    history: Transactions,
    output: Output,
    interval: Interval = None,
) -> None:
    """Alert on feed rows that are anomalous relative to their account's history."""
    stream_df = stream_location(spark, feed, RAW_TRANSACTIONS)
    score_feed(
        stream_df, read_transactions(spark, history), output, interval
    ).awaitTermination()


def stream_spending(
    spark: SparkSession,
    transactions: Transactions,
    output: Output,
    interval: Interval = None,
) -> None:
    """Maintain daily and weekly spending aggregates."""
    track_spending(
        stream_location(spark, transactions, LEDGER), output, interval
    ).awaitTermination()


def stream_totals(
    spark: SparkSession, feed: Feed, output: Output, interval: Interval = None
) -> DataFrame:
    """Update per-account totals as new and corrected transactions arrive."""
    totals = AccountTotals(spark, output)
    totals.start(
        stream_location(spark, feed, RAW_TRANSACTIONS), interval
    ).awaitTermination()
    return totals.read()


def stream_budgets(
    spark: SparkSession,
    transactions: Transactions,
    budgets: Annotated[str, "location of the account holders' budgets"],
    output: Output,
    interval: Interval = None,
) -> DataFrame:
    """Update monthly budget alerts as transactions arrive."""
    alerts = BudgetAlerts(read_location(spark, budgets, BUDGETS), output)
    alerts.start(
        stream_location(spark, transactions, LEDGER), interval
    ).awaitTermination()
    return alerts.read()


COMMANDS = (
    stream_ingest,
    stream_deduplicate,
    stream_quality,
    stream_scoring,
    stream_spending,
    stream_totals,
    stream_budgets,
)
