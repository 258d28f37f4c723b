"""Tests for feed cleaning and the warehouse load, validation and sync jobs."""

from datetime import datetime

import pytest

from tallyhouse import schemas
from tallyhouse.errors import QueryError, VerificationError
from tallyhouse.jobs import analytics_store, quality
from tallyhouse.jobs.predictions import predict_with_rules, store_predictions
from tallyhouse.jobs.warehouse import (
    init_warehouse,
    merge_into_warehouse,
    reload_warehouse,
    upsert_warehouse,
)
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.stores import store_status
from tallyhouse.sources.inputs import read_transactions
from tallyhouse.sources.tables import Table
from tests.support.faults import SimulatedDriverFailure, failing_publication
from tests.support.rows import (
    collect_by_key,
    delivery,
    feed,
    make_df,
    ledger,
    to_money,
    transaction,
    values,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def aside(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "aside"))


def test_cleaning_keeps_earliest_valid_row_per_id(spark):
    rows = [
        delivery("a", "2025-01-01", "unreadable"),
        delivery("a", "2025-03-02", "1"),
        delivery("a", "2025-03-01", "2"),
        delivery("a", "2025-03-01", "3"),
        delivery("A", "2025-03-01", "4"),
        delivery(None),
        delivery("b", None),
    ]
    assert values(clean_transactions(feed(spark, rows * 2)), "tx_id", "amount") == [
        ("A", 4),
        ("a", 2),
    ]


def test_initial_load_is_atomic_and_runs_only_once(spark, warehouse, aside):
    lookup_df = make_df(
        spark, schemas.MERCHANT_CATEGORIES, [{"merchant": "Shop", "category": "fun"}]
    )
    rows = [
        delivery("a", merchant="Shop"),
        delivery("b", merchant="shop"),
        delivery("c", mcc="12345"),
    ]

    with failing_publication("aside"), pytest.raises(SimulatedDriverFailure):
        init_warehouse(feed(spark, rows), lookup_df, warehouse, aside)
    assert not warehouse.has_rows()

    assert init_warehouse(feed(spark, rows), lookup_df, warehouse, aside)
    assert not init_warehouse(
        feed(spark, [delivery("later")]), lookup_df, warehouse, aside
    )
    assert values(warehouse.read(), "tx_id", "category", "state") == [
        ("a", "fun", "CA"),
        ("b", "other", "CA"),
    ]
    assert None not in values(warehouse.read(), "created_at")
    assert values(aside.read(), "tx_id", "reasons") == [("c", "mcc_width")]


def test_reload_overwrites_all_existing_rows(spark, warehouse, aside):
    warehouse.replace(ledger(spark, [transaction("2024-01-01", 1)]))
    rows = [
        delivery("a", merchant="", mcc="0742"),
        delivery("b"),
        delivery("c", amount="100000000", merchant="x"),
    ]
    for _ in range(2):
        reload_warehouse(feed(spark, rows), warehouse, aside)

    assert values(warehouse.read(), "tx_id", "currency", "mcc") == [("a", "USD", 742)]
    assert values(aside.read(), "tx_id", "reasons") == [
        ("b", "merchant_present"),
        ("c", "amount_width"),
    ]


def test_upsert_applies_latest_valid_record_and_recovers_from_failure(spark, warehouse):
    existing_rows = [
        transaction("2025-03-01", 10, tx_id=key, category="kept")
        for key in ("same", "fixed", "quiet")
    ]
    warehouse.replace(ledger(spark, existing_rows))
    corrections = [delivery("fixed", amount=amount) for amount in ("1", "2", "broken")]
    updates_df = feed(
        spark, [*corrections, delivery("same", account_id="a"), delivery("new")]
    )

    with failing_publication("warehouse"), pytest.raises(SimulatedDriverFailure):
        upsert_warehouse(updates_df, warehouse)
    assert values(warehouse.read(), "amount") == [10, 10, 10]

    upsert_warehouse(updates_df, warehouse)
    merged_df = warehouse.read()
    assert values(merged_df, "tx_id", "amount", "category", "change_type") == [
        ("fixed", 2, "kept", "updated"),
        ("new", 10, None, "inserted"),
        ("quiet", 10, "kept", "unchanged"),
        ("same", 10, "kept", "unchanged"),
    ]

    upsert_warehouse(updates_df, warehouse)
    columns = schemas.column_names(schemas.LEDGER)
    assert values(warehouse.read(), *columns) == values(merged_df, *columns)


def test_incremental_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    tx_times = {
        "quiet": "2025-01-05",
        "resent": "2024-12-01",
        "moved": "2025-02-05",
        "beside": "2025-03-05",
        "timeless": None,
    }
    seed_df = ledger(
        spark,
        [transaction(tx_time, 10, tx_id=tx_id) for tx_id, tx_time in tx_times.items()],
    )
    upsert_warehouse(feed(spark, []), warehouse, seed_df)
    upsert_warehouse(
        feed(
            spark,
            [
                delivery("moved"),
                delivery("timeless"),
                delivery("resent", "2024-12-01", account_id="a"),
            ],
        ),
        warehouse,
    )
    assert values(warehouse.versions(), "tx_id", "tx_month", "commit") == [
        ("beside", 3, 2),
        ("moved", 3, 2),
        ("quiet", 1, 1),
        ("resent", 12, 1),
        ("timeless", 3, 2),
    ]
    with pytest.raises(VerificationError, match="twin"):
        merge_into_warehouse(
            ledger(
                spark, [transaction(f"2025-0{n}-01", 1, tx_id="twin") for n in (1, 2)]
            ),
            warehouse,
        )


def test_strict_warehouse_uses_standard_schema_for_reads_and_upserts(
    spark, warehouse, aside
):
    rows = [delivery("a", merchant="x", mcc="0742"), delivery("b", merchant="x")]
    reload_warehouse(feed(spark, rows), warehouse, aside)
    assert read_transactions(spark, warehouse.path).dtypes == ledger(spark, []).dtypes

    upsert_warehouse(feed(spark, [delivery("c", mcc="ab")]), warehouse)
    assert values(warehouse.read(), "tx_id", "mcc") == [
        ("a", "0742"),
        ("b", None),
        ("c", "ab"),
    ]


def test_derived_category_fills_nulls_without_overwriting_bank_category(
    spark, warehouse
):
    def make_input_df(**categories):
        rows = [
            transaction("2025-03-01", 1, tx_id=tx_id, category=category)
            for tx_id, category in categories.items()
        ]
        return ledger(spark, rows)

    merge_into_warehouse(
        make_input_df(a="derived", b="derived", c="derived"),
        warehouse,
        seed=make_input_df(a="bank", b=None),
    )
    assert values(warehouse.read(), "tx_id", "category") == [
        ("a", "bank"),
        ("b", "derived"),
        ("c", "derived"),
    ]


def test_merge_rejects_duplicate_ids(spark, warehouse):
    with pytest.raises(VerificationError, match="twin"):
        merge_into_warehouse(
            ledger(spark, [transaction("2025-03-01", 1, tx_id="twin")] * 2), warehouse
        )
    assert not warehouse.has_rows()


def test_every_distinct_row_is_accepted_or_quarantined(spark, warehouse, aside):
    valid = delivery("a", amount=" $1,000,000.00")
    invalid = delivery(None, "2025-02-30", "1000000.01", mcc="12")
    quality.quarantine_invalid_rows(
        feed(spark, [valid, valid, invalid, invalid, delivery("a")]), warehouse, aside
    )

    assert values(warehouse.read(), "amount") == [" $1,000,000.00", "10"]
    assert values(aside.read(), "tx_time", "reasons") == [
        ("2025-02-30", "tx_id_present,time_readable,amount_range,mcc_format")
    ]


def test_advisory_rule_failures_are_reported_without_failing_suite(spark, aside):
    refund_sources = {"books": ledger(spark, [transaction("2025-03-01", -5)])}
    yen_sources = {
        "books": ledger(spark, [transaction("2025-03-01", 5, currency="JPY")])
    }
    results = [
        quality.verdict(quality.validate_sources(sources, aside))
        for sources in (refund_sources, yen_sources)
    ]
    assert results == [
        (True, ["books: amount_documented failed for 1 of 1"]),
        (False, ["books: currency_known failed for 1 of 1"]),
    ]


def test_readers_see_previous_snapshot_until_sync_commits(spark, aside):
    source_df = ledger(spark, [transaction("2025-03-01", 1), transaction(None, None)])
    aside.replace(source_df.limit(1))

    with failing_publication("aside"), pytest.raises(SimulatedDriverFailure):
        analytics_store.sync_store(source_df, aside)
    with pytest.raises(VerificationError):
        analytics_store.validate_store(source_df, aside.read())

    analytics_store.sync_store(source_df, aside)
    assert collect_by_key(aside.read(), "tx_id") == collect_by_key(source_df, "tx_id")


def test_missing_store_is_reported_as_unavailable(spark):
    stores = {"here": ledger(spark, [transaction("2025-03-01", 1)]), "gone": None}
    actual = values(
        store_status(spark, stores), "store_name", "available", "row_count", "in_sync"
    )
    assert actual == [("gone", False, None, False), ("here", True, 1, False)]


def test_analytics_views_can_be_queried_by_name(spark, aside):
    rows = [
        transaction("2024-12-30", 1),
        transaction("2025-01-05", 2),
        transaction(None, 4),
    ]
    analytics_store.build_analytics_views(ledger(spark, rows), aside)
    weekly_df = analytics_store.run_sql(
        spark, "SELECT string(week_start), weekly_total FROM weekly_spending", {}
    )
    assert list(map(tuple, weekly_df.collect())) == [("2024-12-30", to_money(3))]


@pytest.mark.parametrize(
    "text", ["SELEC 1", "SELECT * FROM nowhere", "SELECT nothing FROM numbers"]
)
def test_invalid_sql_raises_query_error(spark, text):
    with pytest.raises(QueryError, match="cannot be run"):
        analytics_store.run_sql(spark, text, {"numbers": spark.range(1)})


def test_runtime_failure_raises_query_error_in_eager_mode(spark):
    with pytest.raises(QueryError, match="DIVIDE_BY_ZERO"):
        analytics_store.run_sql(
            spark, "SELECT 1 / id FROM numbers", {"numbers": spark.range(1)}, eager=True
        )


def test_store_predictions_appends_idempotently_with_increasing_ids(spark, aside):
    rows = [transaction("2025-03-01", 1, mcc="4121") for _ in range(9)] + [
        transaction(None, 1)
    ]
    predictions_df = predict_with_rules(
        ledger(spark, [*rows, transaction("2025-03-01", 11, tx_id="odd")])
    )
    aside.replace(
        make_df(
            spark, schemas.STORED_PREDICTIONS, [{"id": 70, "transaction_id": "odd"}]
        )
    )
    run_time = datetime(2025, 3, 22, 4)

    with failing_publication("aside"), pytest.raises(SimulatedDriverFailure):
        store_predictions(predictions_df, aside, run_time)
    store_predictions(predictions_df, aside, run_time)
    stored_by_tx_id = collect_by_key(
        store_predictions(predictions_df, aside, run_time), "transaction_id"
    )

    assert len(collect_by_key(aside.read(), "id")) == 11
    assert min(row.id for row in stored_by_tx_id.values()) > 70
    anomalous_row = stored_by_tx_id["odd"]
    normal_row = stored_by_tx_id[rows[0]["tx_id"]]
    assert anomalous_row[2:] == ("other", pytest.approx(9 / 10**0.5), True, run_time)
    assert normal_row[2:] == ("transport", pytest.approx(1 / 10**0.5), False, run_time)
