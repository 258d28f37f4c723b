"""CSV exports for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dashboard import executive_summary
from tallyhouse.operators.selection import TransactionFilter
from tallyhouse.sources.exports import read_csv, write_csv


def export_transactions(
    transactions: DataFrame, filters: TransactionFilter, output_dir: str
) -> DataFrame:
    """Write the transactions matching ``filters`` as CSV to a new directory and read them back.

    The sort range-partitions the rows, so reading the files in name order yields newest to oldest.
    """
    write_csv(
        filters.apply(transactions).orderBy(F.desc("tx_time"), "tx_id"), output_dir
    )
    return read_csv(transactions.sparkSession, output_dir, transactions.schema)


def export_summary(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write the six-row executive summary as a single CSV file in a new directory and read it back."""
    summary = executive_summary(transactions)
    write_csv(summary.coalesce(1), output_dir)
    return read_csv(transactions.sparkSession, output_dir, summary.schema)
