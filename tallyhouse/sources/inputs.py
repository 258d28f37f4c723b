"""Batch and streaming readers for input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.schemas import LEDGER, RAW_TRANSACTIONS, TABLES, to_ledger_schema
from tallyhouse.session import use_utc
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table

# Caps the micro-batch size, which also bounds the rows a task receives for one key when replaying a backlog.
MAX_BYTES_PER_BATCH = 4 * 1024**3


def read_location(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the published table at ``path``, falling back to plain Parquet with the optional ``schema``."""
    use_utc(spark)
    table = Table(spark, path)
    if table.exists():
        return table.read()
    if not files.exists(spark, path) or table.was_started():
        raise MissingInputError(f"No table at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions from the warehouse, analytics store or curated zone, conformed to the ledger schema."""
    return to_ledger_schema(read_location(spark, path, LEDGER))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_location(spark, path, RAW_TRANSACTIONS)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Like :func:`read_location`, but return None if the table is missing."""
    try:
        return read_location(spark, path, schema)
    except MissingInputError:
        return None


def stream_location(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    use_utc(spark)
    if not files.exists(spark, path):
        raise MissingInputError(f"No files to stream at {path}")
    if Table(spark, path).was_started():
        raise MissingInputError(
            f"{path} is a published table; only a folder of plain files can be streamed"
        )
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(path)
    )


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table, stored in ``data_dir`` as ``NAME.parquet``."""
    return read_location(spark, table_location(data_dir, name), TABLES[name])


def read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the standard tables that exist in ``data_dir``, keyed by name."""
    existing_names = [
        name for name in TABLES if files.exists(spark, table_location(data_dir, name))
    ]
    return {name: read_table(spark, data_dir, name) for name in existing_names}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a stream."""
    return stream_location(spark, table_location(data_dir, name), TABLES[name])
