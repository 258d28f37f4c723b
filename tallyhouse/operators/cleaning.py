"""Parsing, validation and deduplication of raw feed rows into one typed row per transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.dates import DAY_PARTITIONS, partition_columns
from tallyhouse.functions.parsing import normalize_merchant, parse_amount, parse_time
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.plans.ranking import first_row

FEED_VALUE_COLUMNS = ("tx_time", "amount", "currency", "merchant", "mcc", "account_id")


def to_processed_schema(df: DataFrame) -> DataFrame:
    """Convert to the processed zone schema: parse ``tx_time``, then add ``ingested_at`` and date partition columns.

    No rows are dropped. Rows with an unparseable timestamp go to the null date partition.
    """
    return (
        df.withColumn("tx_time", _parse_tx_time(df))
        .withColumn("ingested_at", F.current_timestamp())
        .withColumns(partition_columns(DAY_PARTITIONS))
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Parse ``tx_time`` and ``amount`` in feed or processed rows, keeping rows that have an ID and both values."""
    # Parse inside a generator to block predicate pushdown. Filters pushed below a projection would parse twice.
    parsed = F.struct(
        _parse_tx_time(feed).alias("tx_time"),
        parse_amount(F.col("amount")).alias("amount"),
    )
    other_cols = [name for name in feed.columns if name not in ("tx_time", "amount")]
    return filter_complete_transactions(
        feed.select(*other_cols, F.inline(F.array(parsed))), "tx_id"
    )


def _parse_tx_time(df: DataFrame) -> Column:
    """Parse ``tx_time`` if it is a string, as in the raw feed. In the processed zone it is already a timestamp."""
    tx_time = F.col("tx_time")
    return (
        parse_time(tx_time)
        if isinstance(df.schema["tx_time"].dataType, StringType)
        else tx_time
    )


def clean_transactions(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the earliest valid row per transaction, with its normalized merchant and the ``keep`` columns.

    Invalid rows are dropped first, so a malformed record cannot displace a valid one with the same ID.
    """
    valid_df = filter_valid_rows(feed).select(
        *dict.fromkeys(["tx_id", "row_id", *FEED_VALUE_COLUMNS, *keep])
    )
    return first_row(valid_df, ["tx_id"], ["tx_time", "row_id"]).select(
        "tx_id",
        "tx_time",
        "amount",
        "currency",
        "merchant",
        normalize_merchant(F.col("merchant")).alias("normalized_merchant"),
        "mcc",
        "account_id",
        *keep,
    )


def get_latest_versions(
    feed: DataFrame, value_cols: Sequence[str] = FEED_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest valid version of each transaction by ``row_id``, which supersedes all earlier versions."""
    return first_row(
        filter_valid_rows(feed).select("tx_id", "row_id", *value_cols),
        ["tx_id"],
        [F.desc("row_id")],
    )
