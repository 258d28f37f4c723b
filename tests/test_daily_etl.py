"""Tests that the daily ETL pipeline is idempotent across failures and reruns."""

from datetime import datetime

import pytest

from tallyhouse.jobs.curate import curate_transactions
from tallyhouse.jobs.daily_etl import CLASSIFIER, DETECTOR, REGRESSION, DailyEtl
from tests.support.faults import SimulatedDriverFailure, failing_publication
from tests.support.rows import delivery, feed, ledger, transaction, values

MONDAY = datetime(2025, 3, 10, 4)
TUESDAY = datetime(2025, 3, 11, 4)


def test_run_resumes_after_failures_without_duplicates(spark, tmp_path):
    rows = [
        delivery(
            f"t{n}", f"2025-03-0{1 + n % 5}", str(n), mcc="5411", description="food"
        )
        for n in range(20)
    ]
    feed_df = feed(spark, [*rows, rows[0], delivery("broken", "never")])
    seed_df = ledger(
        spark, [transaction("2024-01-01", 1, tx_id=tx_id) for tx_id in ("t0", "old")]
    )

    def run_etl() -> dict[str, int]:
        return dict(DailyEtl(feed_df, str(tmp_path), MONDAY, seed_df).run().collect())

    # The first failure occurs after the rows are ingested but before the stage is marked complete.
    for failing_table in ("finished_stages", "warehouse"):
        with failing_publication(failing_table), pytest.raises(SimulatedDriverFailure):
            run_etl()
    with failing_publication("predictions", times=1):
        counts = run_etl()

    assert counts == run_etl()
    assert counts == {
        "processed": 22,
        "curated": 20,
        "warehouse": 21,
        "daily_spending": 5,
        "weekly_spending": 2,
        "monthly_spending": 1,
        "category_analytics": 1,
        "transaction_features": 20,
        "predictions": 20,
        "models": 3,
    }
    runs_df = (
        DailyEtl(feed_df, str(tmp_path), MONDAY)
        .models.runs()
        .filter("size(metrics) > 0")
    )
    assert values(runs_df, "model_name") == sorted([CLASSIFIER, DETECTOR, REGRESSION])


def test_run_without_valid_rows_trains_no_models_and_does_not_block_next_run(
    spark, tmp_path
):
    monday_job = DailyEtl(
        feed(spark, [delivery("a", amount="broken")]), str(tmp_path), MONDAY
    )
    assert dict(monday_job.run().collect())["models"] == 0
    assert values(monday_job.models.runs(), "status") == ["failed"] * 3

    tuesday_job = DailyEtl(
        feed(spark, [delivery("a"), delivery("b")]), str(tmp_path), TUESDAY
    )
    counts = dict(tuesday_job.run().collect())
    assert [
        counts[name] for name in ("processed", "curated", "predictions", "models")
    ] == [3, 2, 2, 2]


def test_incremental_load_rewrites_only_affected_months_and_is_idempotent(
    spark, tmp_path
):
    def make_charge(tx_id: str, day: str, source_file: str) -> dict:
        return delivery(tx_id, day, merchant="Gym", source_file=source_file)

    dates_by_id = {
        "far": "2024-06-01",
        "before": "2024-12-20",
        "edge": "2025-01-10",
        "near": "2025-02-25",
        "moves": "2025-03-20",
    }
    first_batch = [
        make_charge(tx_id, day, "monday.csv") for tx_id, day in dates_by_id.items()
    ]
    second_batch = [
        make_charge("moves", "2025-02-20", "tuesday.csv"),
        make_charge("new", "2025-03-01", "tuesday.csv"),
    ]
    second_batch.append(make_charge("far", "2024-06-02", "tuesday.csv"))
    DailyEtl(feed(spark, first_batch), str(tmp_path), MONDAY).run()
    for run_time in (MONDAY, TUESDAY):
        job = DailyEtl(feed(spark, first_batch + second_batch), str(tmp_path), run_time)
        counts = dict(job.run().collect())
        assert [
            counts[name]
            for name in ("processed", "curated", "warehouse", "predictions")
        ] == [8, 6, 6, 6]

    columns = ["tx_id", "tx_time", "transaction_count", "is_recurring"]
    full_load = curate_transactions(
        feed(spark, first_batch + second_batch), str(tmp_path / "at once")
    )
    assert values(job.curated.read(), *columns) == values(full_load.read(), *columns)
    assert values(job.curated.versions().filter("commit = 1"), "tx_id") == [
        "before",
        "far",
    ]
    assert values(job.warehouse.versions().filter("commit = 1"), "tx_id") == [
        "before",
        "edge",
        "far",
    ]
    assert job.predictions.versions().count() == 7
