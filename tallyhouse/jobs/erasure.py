"""Right-to-erasure job: delete account data from the feed, both stores and their derived tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

TRANSACTION_TABLES = ("ledger", "ledger_replica", "raw_transactions")
ACCOUNT_TABLES = (
    *TRANSACTION_TABLES,
    "budgets",
    "model_runs",
    "model_versions",
    "evaluation_reports",
    "incoming_lines",
)
DEPENDENT_TABLES = ("stored_predictions", "forecast_points")
ERASED_TABLES = (*ACCOUNT_TABLES, *DEPENDENT_TABLES)

RESULT_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
)

_PARENT_FOLDERS_SQL = "transform(regexp_extract_all(file_path, '/', 0), (_, at) -> substring_index(file_path, '/', at + 1))"


def erase_accounts(tables: Mapping[str, Table], accounts: DataFrame) -> DataFrame:
    """Delete the rows of each ``account_id`` in ``accounts`` from ``ERASED_TABLES`` and return per-table counts.

    Predictions and forecast points have no account ID, so they are matched through their transactions and runs.
    They are deleted first so that a retry after an interruption can still find them. Superseded files are purged
    only if the given table instances wrote them. Files owned by earlier runs are kept and logged in a warning.
    """
    spark = accounts.sparkSession
    accounts = materialize(
        filter_not_null(accounts, "account_id").select("account_id").distinct()
    )

    def get_keys_for_accounts(name: str, column: str) -> DataFrame:
        return join_lookup(
            tables[name].read(), accounts, ["account_id"], column, "semi"
        ).select(column)

    def get_delete_keys(name: str, df: DataFrame) -> DataFrame:
        """Return a single-column DataFrame of keys identifying the rows to delete."""
        if name == "stored_predictions":
            tx_ids = (
                get_keys_for_accounts(source, "tx_id") for source in TRANSACTION_TABLES
            )
            return reduce(DataFrame.union, tx_ids).toDF("transaction_id")
        if name == "forecast_points":
            return get_keys_for_accounts("model_runs", "run_id")
        if name == "evaluation_reports":
            return find_account_references(df, "file_path", _PARENT_FOLDERS_SQL)
        if name == "incoming_lines":
            return find_account_references(
                df, "line_text", """split(replace(line_text, '"'), ',')"""
            )
        return accounts

    def find_account_references(
        df: DataFrame, column: str, tokens_expr: str
    ) -> DataFrame:
        exploded = df.selectExpr(column, f"explode({tokens_expr}) AS account_id")
        return join_lookup(exploded, accounts, ["account_id"], column, "semi").select(
            column
        )

    def erase_from_table(name: str) -> dict[str, str | int]:
        table, df = tables[name], tables[name].read()
        delete_keys = get_delete_keys(name, df).distinct()
        rows_before = df.count()
        salt_column = next(
            column for column in df.columns if column not in delete_keys.columns
        )
        retained = join_lookup(
            df, delete_keys, delete_keys.columns, salt_column, "anti"
        ).select(*df.columns)
        if retained.count() < rows_before:
            table.replace(retained)
        if stale_dirs := table.purge():
            log.warning(
                "These folders are no longer read, but may hold erased rows until they are deleted: %s",
                stale_dirs,
            )
        rows_after = table.read().count()
        return {
            "table_name": name,
            "rows_before": rows_before,
            "rows_erased": rows_before - rows_after,
            "rows_after": rows_after,
        }

    counts = []
    for table_names in (DEPENDENT_TABLES, ACCOUNT_TABLES):
        counts += run_concurrently(
            spark, *[partial(erase_from_table, name) for name in table_names]
        )
    return create_literal_df(spark, counts, RESULT_SCHEMA)
