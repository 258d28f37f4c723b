"""Test that catalog queries match their reference SQL, where available, and that all handle empty input."""

import re
from importlib import resources
from pathlib import Path

import pytest

from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.support import load_reference_sql
from tallyhouse.schemas import TABLES
from tests.support import awkward
from tests.support.comparison import assert_same_rows, get_physical_plan, run_duckdb
from tests.support.rows import write_parquet

SQL_FILES = resources.files("tallyhouse.queries") / "sql"
WITH_SQL = [name for name in QUERIES if (SQL_FILES / f"{name}.sql").is_file()]


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])
    return data_dir


def assert_matches_sql(spark, query_name: str, data_dir: Path) -> None:
    result_df = QUERIES[query_name](spark, str(data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    assert_same_rows(result_df, run_duckdb(load_reference_sql(query_name), data_dir))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_scale_plans(
    spark, awkward_tables, name
):
    assert_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_tables, name):
    if name in WITH_SQL:
        assert_matches_sql(spark, name, empty_tables)
    else:
        rows = QUERIES[name](spark, str(empty_tables)).collect()
        assert all(row.status == "failed" for row in rows)
