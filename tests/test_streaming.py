"""Tests that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.budgets import monthly_charges
from tallyhouse.schemas import BUDGETS, LEDGER, RAW_TRANSACTIONS
from tallyhouse.sources.inputs import stream_location
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import feed, monitors
from tallyhouse.streaming.account_totals import AccountTotals
from tallyhouse.streaming.budget_alerts import BudgetAlerts
from tallyhouse.streaming.runner import result_location
from tests.support.comparison import count_rows_read
from tests.support.faults import failing_publication
from tests.support.rows import (
    Record,
    delivery,
    make_df,
    ledger,
    to_money,
    transaction,
    values,
    write_parquet,
)

HISTORY_ROWS = 200_000


@dataclass
class StreamingJobHarness:
    """Test harness that restarts a streaming job for each new input file."""

    spark: SparkSession
    folder: Path
    schema: str
    start: Callable[[DataFrame], StreamingQuery]

    def deliver(self, rows: Sequence[Record], stop_at: str | None = None) -> None:
        """Write ``rows`` to a new input file and run the job.

        If ``stop_at`` names a table, the micro-batch first fails before publishing it and is then replayed.
        """
        write_parquet(
            self.folder / f"{len(list(self.folder.glob('*')))}.parquet",
            self.schema,
            rows,
        )
        if stop_at:
            with failing_publication(stop_at), pytest.raises(StreamingQueryException):
                self.run()
        self.run()

    def run(self) -> None:
        self.start(
            stream_location(self.spark, str(self.folder), self.schema)
        ).awaitTermination()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def job(spark, tmp_path) -> Callable[..., StreamingJobHarness]:
    return lambda schema, start: StreamingJobHarness(
        spark, tmp_path / "arrivals", schema, start
    )


@pytest.fixture(params=["small", "large"])
def any_batch_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def delete_last_checkpoint_commit(output_path: str) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max(Path(output_path, "progress/commits").glob("[0-9]*"))
    last_commit.unlink()
    for checksum in last_commit.parent.glob(f".{last_commit.name}.crc"):
        checksum.unlink()


def test_ingests_rows_exactly_once_including_late_and_malformed_rows(
    spark, job, output
):
    ingest_job = job(RAW_TRANSACTIONS, lambda df: feed.ingest_feed(df, output))
    duplicate_row = delivery("a", "2025-02-28")
    ingest_job.deliver(
        [duplicate_row, duplicate_row, delivery("b", "never")], stop_at="result"
    )
    ingest_job.deliver([delivery("c", "2025-02-27 23:59:59")])
    delete_last_checkpoint_commit(output)
    ingest_job.run()

    arrivals_df = feed.count_arrivals_by_file(
        Table(spark, result_location(output)).read()
    )
    actual = values(
        arrivals_df.selectExpr("day(tx_date) AS day", "*"),
        "day",
        "row_count",
        "late_rows",
    )
    assert actual == [(None, 1, 0), (27, 1, 1), (28, 2, 0)]


def test_deduplicates_by_id_regardless_of_event_time_gap(spark, job, output):
    dedup_job = job(RAW_TRANSACTIONS, lambda df: feed.deduplicate_feed(df, output))
    dedup_job.deliver(
        [
            *[delivery("a", "2052-01-01", "1")] * 50,
            delivery("b", amount="broken"),
            delivery(None),
        ]
    )
    dedup_job.deliver(
        [delivery("a", "1970-01-01", "2"), delivery("b", "1970-01-01", "3")]
    )
    delete_last_checkpoint_commit(output)
    dedup_job.run()
    assert values(spark.read.parquet(result_location(output)), "tx_id", "amount") == [
        ("a", 1),
        ("b", 3),
    ]


def test_emits_one_alert_per_anomaly(spark, job, output):
    baseline_rows = [transaction(None, amount) for amount in (8, 10, 12)]
    history_df = ledger(
        spark,
        [
            *baseline_rows,
            *[transaction(None, 0.1, account_id="constant") for _ in range(3)],
        ],
    )
    scoring_job = job(
        RAW_TRANSACTIONS, lambda df: feed.score_feed(df, history_df, output)
    )
    outlier = delivery(None, None, "15.01", account_id="a")
    scoring_job.deliver(
        [outlier, outlier, delivery("edge", amount="15", account_id="a")]
    )
    scoring_job.deliver(
        [
            outlier,
            delivery("low", amount="0", account_id="a"),
            delivery("x", account_id="constant"),
        ]
    )

    alerts = values(spark.read.parquet(result_location(output)), "tx_id", "z_score")
    assert alerts == [(None, pytest.approx(2.505)), ("low", -5)]


def test_late_rows_are_aggregated_into_their_event_time_windows(spark, job, output):
    def read_totals():
        result_df = Table(spark, result_location(output)).read()
        return values(
            result_df.selectExpr("*", "string(window_start) AS start"),
            "grain",
            "start",
            "total_amount",
        )

    spending_job = job(LEDGER, lambda df: monitors.track_spending(df, output))
    spending_job.deliver([transaction("2025-03-09 23:59:59", 1), transaction(None, 9)])
    assert read_totals() == [("day", "2025-03-09", 1), ("week", "2025-03-03", 1)]
    spending_job.deliver(
        [transaction("2025-03-03", 2), transaction("2025-03-09", 4)], stop_at="result"
    )
    assert read_totals() == [
        ("day", "2025-03-03", 2),
        ("day", "2025-03-09", 5),
        ("week", "2025-03-03", 7),
    ]


def test_daily_rule_failure_counts_accumulate_across_batches(spark, job, output):
    def read_counters():
        return values(
            Table(spark, result_location(output)).read(),
            "row_count",
            "bad_amount",
            "success",
        )

    quality_job = job(RAW_TRANSACTIONS, lambda df: monitors.track_quality(df, output))
    quality_job.deliver([delivery("a")])
    assert read_counters() == [(1, 0, True)]
    quality_job.deliver([delivery("b", amount="1e3")] * 2, stop_at="result")
    assert read_counters() == [(3, 2, False)]


@pytest.mark.usefixtures("any_batch_size")
def test_correction_retracts_previous_version_even_when_account_changes(
    spark, job, output
):
    totals = AccountTotals(spark, output)
    upsert_job = job(RAW_TRANSACTIONS, totals.start)
    stale_row = delivery("moved", "2025-03-30", "1000", account_id="a")
    initial_rows = [
        delivery("stays", "2025-03-01", "1", account_id="a"),
        delivery("moved", "2025-03-09", "10", account_id="a"),
        delivery("orphaned", "2025-03-02", "100", account_id="c"),
    ]
    corrections = [
        delivery("moved", "2025-03-05", "20", account_id="b"),
        delivery("orphaned"),
    ]

    upsert_job.deliver(initial_rows)
    assert values(totals.read(), "account_id", "total_amount") == [
        ("a", 11),
        ("c", 100),
    ]
    upsert_job.deliver(
        [*corrections, delivery("stays", amount="broken")], stop_at="result"
    )
    upsert_job.deliver([stale_row, *corrections])
    assert values(totals.read(), *totals.read().columns) == [
        ("a", 1, 1, datetime(2025, 3, 1)),
        ("b", 1, 20, datetime(2025, 3, 5)),
    ]


@pytest.mark.usefixtures("any_batch_size")
def test_late_row_updates_or_retracts_budget_alert(spark, job, output):
    budget_rows = [
        {"account_id": "a", "monthly_budget": to_money(100), "alert_threshold": 50}
    ]
    alerts = BudgetAlerts(make_df(spark, BUDGETS, budget_rows), output)
    alert_job = job(LEDGER, alerts.start)

    def read_alerts():
        return values(alerts.read(), "tx_id", "spend_at_alert", "month_spend")

    march_rows = [
        transaction("2025-03-10", 50, tx_id="exact"),
        transaction("2025-03-20", 5, tx_id="over"),
    ]
    alert_job.deliver([*march_rows, transaction("2025-04-01", 51, tx_id="april")])
    assert read_alerts() == [("april", 51, 51), ("over", 55, 55)]
    alert_job.deliver([transaction("2025-03-05", 1)], stop_at="result")
    assert read_alerts() == [("april", 51, 51), ("exact", 51, 56)]
    alert_job.deliver([transaction("2025-03-01", -6)])
    assert read_alerts() == [("april", 51, 51)]


def test_small_batch_avoids_full_history_scan(spark, output):
    history_df = spark.range(HISTORY_ROWS).selectExpr(
        "id AS row_id",
        "string(id) AS tx_id",
        "timestamp_seconds(1740787200 + id) AS tx_time",
        "CAST(100 AS DECIMAL(15, 2)) AS amount",
        "string(id % 10000) AS account_id",
    )
    totals = AccountTotals(spark, f"{output}/totals")
    alerts = BudgetAlerts(make_df(spark, BUDGETS, []), f"{output}/alerts")
    totals.apply(history_df, 0)
    alerts.apply(monthly_charges(history_df), 0)

    # Reassign an account's latest transaction to another account, forcing its latest timestamp to be recomputed.
    correction_df = make_df(
        spark,
        RAW_TRANSACTIONS,
        [delivery(str(HISTORY_ROWS - 1), row_id=HISTORY_ROWS, account_id="1")],
    )
    refund_df = monthly_charges(
        ledger(spark, [transaction("2025-03-01", -1000, account_id="1")])
    )
    assert (
        0
        < count_rows_read(spark, lambda: totals.apply(correction_df, 1))
        < HISTORY_ROWS / 10
    )
    assert (
        0
        < count_rows_read(spark, lambda: alerts.apply(refund_df, 1))
        < HISTORY_ROWS / 10
    )
    assert totals.read().filter("account_id = '9999'").first()[1:] == (
        19,
        1900,
        datetime(2025, 3, 3, 4, 46, 39),
    )
    assert alerts.read().count() == 9999


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, output):
    for file_index in range(3):
        write_parquet(
            tmp_path / f"backlog/{file_index}.parquet",
            RAW_TRANSACTIONS,
            [delivery("a")],
        )
    backlog_df = stream_location(
        spark, str(tmp_path / "backlog"), RAW_TRANSACTIONS, max_bytes_per_batch=1
    )
    query = feed.ingest_feed(backlog_df, output)
    query.awaitTermination()
    assert (
        len(query.recentProgress)
        == Table(spark, result_location(output)).read().count()
        == 3
    )
