"""Tests for CSV export filtering, sort order and lossless round trips."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.errors import LocationInUseError
from tallyhouse.jobs.exports import export_summary, export_transactions
from tallyhouse.operators.selection import TransactionFilter
from tallyhouse.session import configured
from tests.support.rows import collect_by_key, ledger, transaction, values


def test_round_trip_preserves_special_characters_and_microseconds(spark, tmp_path):
    # Synthetic merchant names that exercise edge cases in CSV writers and readers.
    names = [
        None,
        "",
        " ",
        ' "a", b ',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "null",
        "é食😀",
        "\t",
    ]
    ledger_df = ledger(
        spark,
        [
            transaction("2025-03-01 01:02:03.000004", -0.5, merchant=name)
            for name in names
        ],
    )
    exported_df = export_transactions(ledger_df, TransactionFilter(), str(tmp_path))
    assert collect_by_key(exported_df, "tx_id") == collect_by_key(ledger_df, "tx_id")


def test_rows_are_sorted_newest_first_across_part_files(spark, tmp_path):
    rows = [
        transaction(datetime(2025, 1, 1) + timedelta(hours=n * 7 % 50), 1)
        for n in range(200)
    ]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        export_transactions(ledger(spark, rows), TransactionFilter(), str(tmp_path))

    part_files = sorted(tmp_path.glob("*.csv"))
    exported_ids = [
        record["tx_id"]
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert exported_ids == [
        row["tx_id"]
        for row in sorted(rows, key=lambda row: row["tx_time"], reverse=True)
    ]


def test_filter_bounds_are_inclusive_and_exclude_nulls(spark):
    day = date(2025, 3, 1)
    included_rows = [
        transaction("2025-03-01", 5),
        transaction("2025-03-01 23:59:59.999999", 6),
    ]
    excluded_rows = [
        transaction("2025-03-02", 5),
        transaction("2025-03-01", 6.01),
        transaction(None, 5),
    ]
    ledger_df = ledger(
        spark, [*included_rows, *excluded_rows, transaction("2025-03-01", None)]
    )
    filtered_df = TransactionFilter(day, day, "All", Decimal(5), Decimal(6)).apply(
        ledger_df
    )
    assert values(filtered_df, "tx_id") == [row["tx_id"] for row in included_rows]


def test_summary_export_writes_single_file_and_does_not_overwrite(spark, tmp_path):
    ledger_df = ledger(
        spark,
        [
            transaction("2025-03-01", 1234.5, merchant="b"),
            transaction("2025-03-04", -0.01),
        ],
    )
    assert dict(export_summary(ledger_df, str(tmp_path)).collect()) == {
        "Total Spending": "$1,234.49",
        "Total Transactions": "2",
        "Average Transaction": "$617.25",
        "Top Category": "N/A",
        "Top Merchant": "b",
        "Date Range": "2025-03-01 to 2025-03-04",
    }
    (summary_file,) = tmp_path.glob("*.csv")
    assert summary_file.read_text().startswith("metric,metric_value\n")
    with pytest.raises(LocationInUseError):
        export_summary(ledger_df, str(tmp_path))
