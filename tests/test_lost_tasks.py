"""Test that results are unchanged when tasks fail partway through and are retried."""

from datetime import datetime

import pytest

from tallyhouse.jobs.predictions import predict_with_rules, store_predictions
from tallyhouse.operators.categories import category_statistics, top_categories
from tallyhouse.operators.features import account_rolling_features, transaction_features
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.tables import Table
from tests.support.comparison import assert_same_rows
from tests.support.faults import inject_task_failures
from tests.support.rows import collect_by_key, values


@pytest.fixture
def transactions(spark, data_root):
    return read_table(spark, str(data_root / "sf0.001"), "ledger").repartition(
        3, "tx_id"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "operator",
    [
        transaction_features,
        account_rolling_features,
        category_statistics,
        top_categories,
    ],
)
def test_multi_pass_operators_are_unaffected_by_task_retries(transactions, operator):
    assert_same_rows(
        operator(inject_task_failures(transactions)), operator(transactions).toArrow()
    )


def test_write_with_task_retries_stores_each_row_once_with_unique_id(
    spark, transactions, tmp_path
):
    predictions_df = predict_with_rules(inject_task_failures(transactions))
    stored_df = store_predictions(
        predictions_df, Table(spark, str(tmp_path)), datetime(2025, 3, 22)
    )
    assert sorted(
        row.transaction_id for row in collect_by_key(stored_df, "id").values()
    ) == values(filter_complete_transactions(transactions), "tx_id")
