"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import column_names
from tests.support.rows import make_df

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "é 食堂 🙂\x00 a\u00a0b", "w" * 70_000]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    names = column_names(schema)
    return make_df(spark, schema, [dict(zip(names, row)) for row in rows])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting. Each holds its own name as a literal."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "a.b c")))


def generate_random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'").fetchall()
        return connection.sql(sql).to_arrow_table()
