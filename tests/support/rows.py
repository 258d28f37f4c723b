"""Helpers for building small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

Record = dict[str, Any]

FIRST_DAY = date(2023, 1, 2)

_id_counter = itertools.count(1)


def to_money(value: float | str | None) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 2)


def transaction(
    time: str | datetime | None, amount: float | str | None, **overrides: Any
) -> Record:
    """Build a ledger row with a unique transaction ID."""
    timestamp = datetime.fromisoformat(time) if isinstance(time, str) else time
    defaults = {"tx_id": f"t{next(_id_counter):06d}", "account_id": "a"}
    return {**defaults, "tx_time": timestamp, "amount": to_money(amount), **overrides}


def make_daily_transactions(totals: Iterable[float], **overrides: Any) -> list[Record]:
    """Build one transaction per day, starting at ``FIRST_DAY``, with the amounts in ``totals``."""
    return [
        transaction(f"{FIRST_DAY + timedelta(days=day)} 12:00", total, **overrides)
        for day, total in enumerate(totals)
    ]


def delivery(
    tx_id: str | None,
    time: str | None = "2025-03-01",
    amount: str | None = "10",
    **overrides,
) -> Record:
    """Build a raw feed row whose ``row_id`` orders it after all previously built rows."""
    ingestion_metadata = {
        "row_id": next(_id_counter),
        "source_file": "feed.csv",
        "landed_at": datetime(2025, 3, 2),
    }
    return {
        **ingestion_metadata,
        "tx_id": tx_id,
        "tx_time": time,
        "amount": amount,
        **overrides,
    }


def make_df(spark: SparkSession, schema: str, rows: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    )


def ledger(spark: SparkSession, rows: Sequence[Record]) -> DataFrame:
    return make_df(spark, schemas.LEDGER, rows)


def feed(spark: SparkSession, rows: Sequence[Record]) -> DataFrame:
    return make_df(spark, schemas.RAW_TRANSACTIONS, rows)


def write_parquet(path: Path, schema: str, rows: Sequence[Record]) -> str:
    """Write a single Parquet file with timezone-naive timestamps, matching the standard tables."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.replace(" timestamp", " timestamp_ntz"))
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def collect_by_key(df: DataFrame, key: str) -> dict[Any, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}
