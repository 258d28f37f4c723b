"""Commands for transaction ingestion, validation and warehouse maintenance."""

from __future__ import annotations

import json
from pathlib import Path
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.cli.options import (
    Feed,
    Landing,
    MerchantCategories,
    Output,
    Rejected,
    RunTime,
    Transactions,
    Warehouse,
)
from tallyhouse.errors import MissingInputError, VerificationError
from tallyhouse.jobs import erasure, quality
from tallyhouse.jobs import warehouse as warehouse_jobs
from tallyhouse.jobs.curate import curate_transactions
from tallyhouse.jobs.daily_etl import DailyEtl
from tallyhouse.jobs.ingest import ingest_uploads
from tallyhouse.jobs.predictions import predict_with_rules, store_predictions
from tallyhouse.sources.inputs import read_feed, read_location, read_transactions
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.tables import Table

Seed = Annotated[
    str | None, "transactions with which a warehouse that does not exist yet starts"
]
Url = Annotated[str, "JDBC address of the database"]
DatabaseTable = Annotated[str, "name of the table in the database"]
Properties = Annotated[
    Path | None, "local JSON file of connection properties, such as the user"
]


def ingest(spark: SparkSession, landing: Landing, output: Output) -> None:
    """Append records from new CSV uploads to the processed zone."""
    ingest_uploads(spark, landing, output)


def curate(spark: SparkSession, feed: Feed, output: Output) -> None:
    """Clean and categorize the feed, flag recurring charges and overwrite the curated zone."""
    curate_transactions(read_feed(spark, feed), output)


def validate(
    spark: SparkSession,
    output: Output,
    feed: Annotated[str | None, "raw feed rows to check"] = None,
    warehouse: Annotated[str | None, "typed transactions to check"] = None,
) -> None:
    """Run the data quality suite, save the results and list the failed rules.

    The command fails unless all blocking rules pass.
    """
    sources = {}
    if feed:
        sources["raw"] = read_feed(spark, feed)
    if warehouse:
        sources["warehouse"] = read_transactions(spark, warehouse)
    if not sources:
        raise MissingInputError("Name a feed, a warehouse or both")
    succeeded, failures = quality.verdict(
        quality.validate_sources(sources, Table(spark, output))
    )
    if not succeeded:
        raise VerificationError("\n".join(["Validation failed", *failures]))
    print("Validation succeeded", *failures, sep="\n")


def quarantine(
    spark: SparkSession,
    feed: Feed,
    accepted: Annotated[str, "location of the good rows"],
    rejected: Rejected,
) -> None:
    """Split the feed into accepted rows and quarantined rows tagged with the rules they failed."""
    quality.quarantine_invalid_rows(
        read_feed(spark, feed), Table(spark, accepted), Table(spark, rejected)
    )


def init_warehouse(
    spark: SparkSession,
    feed: Feed,
    merchant_categories: MerchantCategories,
    warehouse: Warehouse,
    rejected: Rejected,
) -> None:
    """Create the warehouse and load it from the feed, unless it is already populated."""
    lookup_df = read_location(spark, merchant_categories, schemas.MERCHANT_CATEGORIES)
    feed_df = read_feed(spark, feed)
    warehouse_jobs.init_warehouse(
        feed_df, lookup_df, Table(spark, warehouse), Table(spark, rejected)
    )


def reload_warehouse(
    spark: SparkSession, feed: Feed, warehouse: Warehouse, rejected: Rejected
) -> None:
    """Overwrite the warehouse with the feed, enforcing the strict schema."""
    warehouse_jobs.reload_warehouse(
        read_feed(spark, feed), Table(spark, warehouse), Table(spark, rejected)
    )


def upsert_warehouse(
    spark: SparkSession, feed: Feed, warehouse: Warehouse, seed: Seed = None
) -> None:
    """Upsert new and corrected feed rows into the warehouse by transaction ID."""
    seed_df = read_transactions(spark, seed) if seed else None
    warehouse_jobs.upsert_warehouse(
        read_feed(spark, feed), Table(spark, warehouse), seed_df
    )


def predict(
    spark: SparkSession, transactions: Transactions, output: Output, run_time: RunTime
) -> None:
    """Append a category and an anomaly score for every transaction to the predictions table."""
    predictions_df = predict_with_rules(read_transactions(spark, transactions))
    store_predictions(predictions_df, Table(spark, output), run_time)


def daily_etl(
    spark: SparkSession,
    feed: Feed,
    output: Output,
    run_time: RunTime,
    seed: Seed = None,
) -> DataFrame:
    """Run or resume the daily pipeline, from the day's feed to stored predictions."""
    seed_df = read_transactions(spark, seed) if seed else None
    return DailyEtl(read_feed(spark, feed), output, run_time, seed_df).run()


def erase(
    spark: SparkSession,
    lake: Annotated[
        str, "folder that holds the published tables under their standard names"
    ],
    accounts: Annotated[str, "location of text files with one account id on each line"],
) -> DataFrame:
    """Remove accounts from the feed, both stores and the tables derived from them."""
    tables = {name: Table(spark, f"{lake}/{name}") for name in erasure.ERASED_TABLES}
    return erasure.erase_accounts(tables, spark.read.text(accounts).toDF("account_id"))


def import_table(
    spark: SparkSession,
    kind: Annotated[
        Literal[*schemas.TABLES], "which of the standard tables the files hold"
    ],
    source: Annotated[str, "location of plain Parquet files"],
    output: Output,
) -> None:
    """Import plain Parquet files into a table that jobs can update."""
    Table(spark, output).replace(read_location(spark, source, schemas.TABLES[kind]))


def pull_database(
    spark: SparkSession,
    url: Url,
    table: DatabaseTable,
    output: Output,
    split_by: Annotated[
        str, "numeric or time column by which tasks share the rows"
    ] = "tx_time",
    properties: Properties = None,
) -> None:
    """Overwrite the output table with a database table read over JDBC."""
    Table(spark, output).replace(
        _build_jdbc_table(url, table, properties).read(spark, split_by)
    )


def push_database(
    spark: SparkSession,
    transactions: Transactions,
    url: Url,
    table: DatabaseTable,
    properties: Properties = None,
) -> None:
    """Append transactions to a database table over JDBC."""
    _build_jdbc_table(url, table, properties).append(
        read_transactions(spark, transactions)
    )


def _build_jdbc_table(url: str, table: str, properties: Path | None) -> JdbcTable:
    return JdbcTable(
        url, table, json.loads(properties.read_text()) if properties else {}
    )


COMMANDS = (
    ingest,
    curate,
    validate,
    quarantine,
    init_warehouse,
    reload_warehouse,
    upsert_warehouse,
    predict,
    daily_etl,
    erase,
    import_table,
    pull_database,
    push_database,
)
