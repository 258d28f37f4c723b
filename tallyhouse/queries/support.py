"""Shared helpers for the built-in queries."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date, datetime
from functools import wraps
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.selection import TransactionFilter, as_single_account
from tallyhouse.schemas import column_names
from tallyhouse.session import new_scratch_dir
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.tables import Table

Query = Callable[[SparkSession, str], DataFrame]

# The as-of date for budgets and retention, and the nightly run timestamp. Both are fixed so that
# results are reproducible; the operators and jobs accept other values.
TODAY = date(2025, 3, 20)
RUN_TIME = datetime(2025, 3, 22, 4)


@dataclass(frozen=True)
class QueryScope:
    """Batch query context: ledger filters, whether to treat all accounts as one, and the as-of date."""

    filters: TransactionFilter = TransactionFilter()
    whole_book: bool = False
    as_of: date | None = None

    def run(self, query: Query, spark: SparkSession, data_dir: str) -> DataFrame:
        token = _SCOPE.set(self)
        try:
            return query(spark, data_dir)
        finally:
            _SCOPE.reset(token)


_SCOPE = ContextVar("scope", default=QueryScope())


def today(default: date = TODAY) -> date:
    return _SCOPE.get().as_of or default


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    scope = _SCOPE.get()
    filtered_df = scope.filters.apply(read_table(spark, data_dir, "ledger"))
    return as_single_account(filtered_df) if scope.whole_book else filtered_df


def load_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-account budgets. With ``whole_book``, return no rows so that the default budget applies."""
    return read_table(spark, data_dir, "budgets").filter(
        F.lit(not _SCOPE.get().whole_book)
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def scratch_table(
    spark: SparkSession, name: str, rows: DataFrame | None = None
) -> Table:
    """Return a new table in the checkpoint directory, initialized with ``rows`` if provided."""
    table = Table(spark, new_scratch_dir(spark, name))
    if rows is not None:
        table.replace(rows)
    return table


def create_scratch_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_dir(spark, "models"))


def model_result(schema: str) -> Callable[[Query], Query]:
    """Decorate a model query to select the ``schema`` columns, or return no rows on insufficient training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(*column_names(schema))
            except NotEnoughDataError:
                return create_literal_df(spark, [], schema)

        return wrapper

    return decorator


def load_reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL that a query is tested against.

    Each ``${other}`` placeholder expands to the contents of ``other.sql`` as a subquery.
    """
    template = (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
