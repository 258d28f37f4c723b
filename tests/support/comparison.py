"""Helpers for comparing results with DuckDB and NumPy references and inspecting query plans and input metrics."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.autoencoder import NOISE
from tallyhouse.schemas import TABLES
from tallyhouse.session import configured


def get_physical_plan(df: DataFrame) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with configured(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its stages read from files and caches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting rows")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def compute_denoising_errors(
    matrix: np.ndarray, rank: int, train_rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return per-row reconstruction MSE for a linear denoiser of the given rank, fit on min-max scaled training rows."""
    ranges = np.ptp(matrix, axis=0)
    centered = (matrix - matrix[train_rows].mean(axis=0)) / np.where(
        ranges > 0, ranges, 1
    )
    covariance = np.cov(centered[train_rows].T)
    weights = np.linalg.solve(
        covariance + NOISE * covariance.diagonal().mean() * np.eye(len(covariance)),
        covariance,
    )
    u, singular_values, vt = np.linalg.svd(weights)
    return np.mean(
        (centered - centered @ (u[:, :rank] * singular_values[:rank]) @ vt[:rank]) ** 2,
        axis=1,
    )


def run_duckdb(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            if Path(f"{data_dir}/{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                ).fetchall()
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the rows match in any order, with a rounding tolerance only for float and numeric list columns."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    list_columns = [
        field.name for field in actual.schema if pa.types.is_list(field.type)
    ]
    exact_columns = [
        name for name in actual.column_names if name not in float_columns + list_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )

    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns + list_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        arrays = [
            np.array(table[name].to_pylist(), dtype=float)
            for table in (actual, expected)
        ]
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
