"""Append-only streaming jobs on the live bank feed: ingestion, deduplication and anomaly alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import period_start
from tallyhouse.functions.parsing import parse_amount
from tallyhouse.operators.anomalies import Z_LIMIT, account_baselines, z_score
from tallyhouse.operators.cleaning import to_processed_schema, filter_valid_rows
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.schemas import column_names
from tallyhouse.sources.tables import daily_partitioned_table
from tallyhouse.streaming.runner import (
    append_to_files,
    start_foreach_batch,
    result_location,
)

LATE_AFTER_HOURS = 48

DEDUPLICATED_SCHEMA = """
    tx_id string, row_id bigint, tx_time timestamp, amount decimal(15,2), merchant string, account_id string
"""
ALERTS_SCHEMA = "row_id bigint, tx_id string, account_id string, amount decimal(15,2), z_score double"


def ingest_feed(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each feed row exactly once to a processed table partitioned by day."""
    processed_table = daily_partitioned_table(
        feed.sparkSession, result_location(output)
    )
    return start_foreach_batch(
        to_processed_schema(feed), processed_table.append, output, interval
    )


def count_arrivals_by_file(processed_df: DataFrame) -> DataFrame:
    """Count total and late-arriving rows per source file and transaction date."""
    is_late = F.col("landed_at") > F.col("tx_time") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    return processed_df.groupBy(
        "source_file", period_start("day").alias("tx_date")
    ).agg(F.count("*").alias("row_count"), F.count_if(is_late).alias("late_rows"))


def deduplicate_feed(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Emit the first valid row for each transaction. Previously seen IDs are kept in the state store."""
    valid_df = filter_valid_rows(feed).select(*column_names(DEDUPLICATED_SCHEMA))
    return append_to_files(_deduplicate_by_key(valid_df, "tx_id"), output, interval)


def score_feed(
    feed: DataFrame,
    history: DataFrame,
    output: str,
    interval: str | None = None,
    z_threshold: float = Z_LIMIT,
) -> StreamingQuery:
    """Emit one alert per feed row whose amount is a z-score outlier relative to its account's ``history``.

    The baselines are computed once at startup. State is kept only for rows that triggered an alert.
    """
    transactions = filter_not_null(feed, "account_id").select(
        "row_id", "tx_id", "account_id", parse_amount(F.col("amount")).alias("amount")
    )
    score = z_score(F.col("amount"), F.col("mean_amount"), F.col("std_amount"))
    alerts = (
        join_lookup(
            transactions,
            account_baselines(history),
            ["account_id"],
            "row_id",
            "inner",
            skewed_like=history,
        )
        .select(*transactions.columns, score.alias("z_score"))
        .filter(F.abs("z_score") > z_threshold)
    )
    return append_to_files(_deduplicate_by_key(alerts, "row_id"), output, interval)


def _deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Return one row for each value of ``key``.

    Unlike its batch form, a streaming ``dropDuplicates`` shuffles every duplicate. Deduplicating each Arrow
    batch before the shuffle prevents a hot key from overloading the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
