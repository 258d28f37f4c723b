"""Ingest uploaded CSV files into the processed zone, and load transactions with source fallback."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.cleaning import to_processed_schema
from tallyhouse.operators.conform import UPLOADED_FIELDS, conform_records
from tallyhouse.session import run_concurrently
from tallyhouse.sources import uploads
from tallyhouse.sources.inputs import read_if_present
from tallyhouse.sources.tables import Table, daily_partitioned_table
from tallyhouse.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

# Upload fields that are loaded into the processed zone.
PROCESSED_FIELDS = (
    "tx_id",
    "timestamp",
    "amount",
    "currency",
    "merchant",
    "mcc",
    "account_id",
    "description",
)

_IDS_PER_BATCH = 2**40


def ingest_uploads(spark: SparkSession, landing_path: str, output_path: str) -> Table:
    """Append records from new files in ``landing_path`` to ``output_path/processed``, partitioned by day.

    Malformed lines go to ``output_path/rejected`` with a reason. Spark's file source tracks processed
    files, so retries and later runs never ingest a line twice. ``row_id`` increases with ingestion order,
    so downstream jobs can use the table as their feed.
    """
    processed_table = daily_partitioned_table(spark, f"{output_path}/processed")
    rejected_table = Table(spark, f"{output_path}/rejected")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = uploads.parse_uploads(batch_df, PROCESSED_FIELDS)
        row_id = (F.col("position") + batch_id * _IDS_PER_BATCH).alias("row_id")
        valid_df = parsed_df.filter("reason IS NULL").select(
            row_id, "file_name", "record.*"
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line_text", "reason"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: processed_table.append(
                to_processed_schema(valid_df.withColumnRenamed("timestamp", "tx_time")),
                batch_id,
            ),
            lambda: rejected_table.append(invalid_df, batch_id),
        )

    with uploads.limit_listing_parallelism(spark):
        stream_df = uploads.read_upload_text(spark, landing_path, streaming=True)
        processed_table.create(schemas.PROCESSED_UPLOADS)
        start_foreach_batch(stream_df, write_batch, output_path).awaitTermination()
    return processed_table


def load_first_available(
    spark: SparkSession,
    analytics_path: str,
    warehouse_path: str,
    landing_path: str,
    merchant_categories: DataFrame,
) -> DataFrame:
    """Return the transactions from the first non-empty source, tagged with its ``source_name``.

    Tries the analytics store, then the warehouse, and finally falls back to the uploaded files.
    """
    sources = (
        ("analytics", analytics_path, schemas.LEDGER_REPLICA),
        ("warehouse", warehouse_path, schemas.LEDGER),
    )
    for name, path, schema in sources:
        df = read_if_present(spark, path, schema)
        if df is not None and not df.isEmpty():
            return schemas.to_ledger_schema(df).withColumn("source_name", F.lit(name))
        log.info(
            "Passing over the %s store, which is %s",
            name,
            "missing" if df is None else "empty",
        )
    uploads_df = uploads.read_records(spark, landing_path, UPLOADED_FIELDS)
    return conform_records(uploads_df, merchant_categories).withColumn(
        "source_name", F.lit("files")
    )
