"""Tests that account erasure cascades to dependent rows and physically deletes the data from storage."""

import pytest

from tallyhouse.jobs.erasure import ERASED_TABLES, erase_accounts
from tallyhouse.schemas import TABLES
from tallyhouse.sources.tables import Table
from tests.support.faults import SimulatedDriverFailure, failing_publication
from tests.support.rows import make_df, values


def test_retry_after_failure_erases_target_accounts_and_retains_other_rows(
    spark, tmp_path
):
    target_row = {"account_id": "x"}
    other_rows = [{"account_id": "X"}, {"account_id": "X"}, {}]
    rows_by_table = {
        "ledger": ([target_row | {"tx_id": "t1"}], other_rows),
        "ledger_replica": ([target_row | {"tx_id": "t2"}, target_row], other_rows),
        "raw_transactions": ([target_row | {"tx_id": "t3"}] * 2, other_rows),
        "budgets": ([target_row], other_rows),
        "model_runs": ([target_row | {"run_id": "r1"}], other_rows),
        "model_versions": ([], other_rows),
        "stored_predictions": (
            [{"transaction_id": f"t{n}"} for n in (1, 2, 3)],
            [{"transaction_id": "t4"}, {}],
        ),
        "forecast_points": ([{"run_id": "r1"}] * 2, [{"run_id": "r2"}]),
        "evaluation_reports": (
            [{"file_path": p} for p in ("x/a/b", "y/z/c")],
            [{"file_path": p} for p in ("x", "a/x/b")],
        ),
        "incoming_lines": (
            [{"line_text": t} for t in ('1,"x"', "x")],
            [{"line_text": t} for t in ("1, x", "xx", None)],
        ),
    }
    tables = {name: Table(spark, str(tmp_path / name)) for name in ERASED_TABLES}
    for name, (erased, retained) in rows_by_table.items():
        tables[name].replace(make_df(spark, TABLES[name], erased + retained))
    accounts_df = make_df(
        spark, "account_id string", [target_row, target_row, {"account_id": "y/z"}, {}]
    )

    with failing_publication("stored_predictions"), pytest.raises(
        SimulatedDriverFailure
    ):
        erase_accounts(tables, accounts_df)
    counts = {
        name: tuple(row_counts)
        for name, *row_counts in erase_accounts(tables, accounts_df).collect()
    }

    rows_by_table["forecast_points"][0].clear()
    assert counts == {
        name: (len(erased + retained), len(erased), len(retained))
        for name, (erased, retained) in rows_by_table.items()
    }
    for name, (_, retained) in rows_by_table.items():
        expected_df = make_df(spark, TABLES[name], retained)
        assert values(
            spark.read.parquet(tables[name].path), *expected_df.columns
        ) == values(expected_df, *expected_df.columns)
