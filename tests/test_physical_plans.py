"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tallyhouse.functions.dates import MONTH_PARTITIONS, partition_columns
from tallyhouse.operators.conform import merge_transactions
from tallyhouse.operators.selection import TransactionFilter
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.tables import Table
from tests.support.comparison import get_physical_plan, count_rows_read
from tests.support.rows import ledger, transaction, values


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_daily_spending_prunes_columns_and_partially_aggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of("daily_spending")
    assert "ReadSchema: struct<tx_time:timestamp,amount:decimal(15,2)>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["dashboard_overview", "period_comparison", "run_sql_query"]
)
def test_date_filters_are_pushed_down_to_every_scan(plan_of, name):
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan_of(name))
    assert pushed_filters and all(
        "GreaterThanOrEqual(tx_time" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["clean_transactions", "latest_transactions", "overlay_predicted_categories"],
)
def test_window_group_limit_reduces_hot_keys_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["cash_flow_forecast", "resample_spending", "sequence_windows", "category_growth"],
)
def test_account_series_shuffle_once_to_aggregate_and_once_to_regroup(plan_of, name):
    assert plan_of(name).count("Exchange") == 2


@pytest.mark.parametrize(
    "name",
    ["spending_insights", "spending_report", "account_recommendations", "risk_score"],
)
def test_account_profiles_scan_ledger_at_most_three_times(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    rows_read = count_rows_read(spark, lambda: QUERIES[name](spark, data_dir).collect())
    assert 0 < rows_read <= 3 * read_table(spark, data_dir, "ledger").count()


def test_small_lookup_join_avoids_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("categorize_transactions")


@pytest.mark.usefixtures("as_if_large")
def test_lookup_above_broadcast_threshold_uses_salted_join(plan_of):
    assert re.search(
        r"SortMergeJoin \[merchant#\d+, _salt", plan_of("categorize_transactions")
    )


def test_small_merge_does_not_shuffle_warehouse(spark, data_root):
    warehouse_df = read_table(spark, str(data_root / "sf0.001"), "ledger")
    plan = get_physical_plan(
        merge_transactions(warehouse_df, ledger(spark, [transaction("2025-03-01", 1)]))
    )
    assert "Exchange hashpartitioning" not in plan


def test_date_filter_prunes_month_partitions(spark, tmp_path):
    days = ["2024-11-30", "2024-12-15", "2025-01-10", "2025-02-01"]
    df = ledger(spark, [transaction(day, 1, tx_id=day) for day in days])
    table = Table(spark, str(tmp_path), MONTH_PARTITIONS)
    table.replace(df.withColumns(partition_columns(MONTH_PARTITIONS)))
    for month in (11, 2):
        for pruned_file in tmp_path.glob(f"*/*/tx_month={month}/*.parquet"):
            pruned_file.write_text(
                "Deliberately corrupted for the test: reading this file would fail."
            )

    filtered_df = TransactionFilter(date(2024, 12, 15), date(2025, 1, 10)).apply(
        table.read()
    )
    assert values(filtered_df, "tx_id") == days[1:3]
