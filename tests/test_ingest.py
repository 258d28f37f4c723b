"""Test ingestion of uploaded CSV files into tables. All files, including malformed lines, are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.errors import MissingInputError
from tallyhouse.jobs.ingest import ingest_uploads, load_first_available
from tallyhouse.operators.cleaning import clean_transactions, get_latest_versions
from tallyhouse.session import configured
from tallyhouse.sources.tables import Table
from tallyhouse.sources.uploads import read_records
from tests.support.faults import failing_publication
from tests.support.rows import (
    collect_by_key,
    make_df,
    ledger,
    to_money,
    transaction,
    values,
)

CSV_WITH_IDS = """tx_id,timestamp,amount,merchant
u1,2025-03-01T08:00:00,"$1,200.50"," Say ""Cheese"" "

tx_id,timestamp,amount,merchant
u2,2025-02-30,5,""
u3,2025-03-01,"cut
u4,2025-03-01,1,shop,surplus
u2,2025-02-30,5,""
"""
CSV_WITHOUT_IDS = (
    "amount,merchant,city,is_recurring\r\n3,Listed,,TRUE\r\nshort\r\n4,Other,Oslo,maybe"
)


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    uploads = {
        "usual.csv": CSV_WITH_IDS,
        "no ids+50%.csv": CSV_WITHOUT_IDS,
        "only.csv": "tx_id\n",
        "blank.csv": "\nb1,2\n",
    }
    for name, text in uploads.items():
        (landing_dir / name).write_bytes(text.encode())
    return landing_dir


def test_ingest_partitions_by_day_and_quarantines_malformed_lines(
    spark, landing, tmp_path
):
    processed_df = ingest_uploads(spark, str(landing), str(tmp_path / "out")).read()

    assert values(
        processed_df, "file_name", "tx_id", "tx_time", "amount", "merchant", "tx_day"
    ) == [
        ("no ids+50%.csv", None, None, "3", "Listed", None),
        ("no ids+50%.csv", None, None, "4", "Other", None),
        ("usual.csv", "u1", datetime(2025, 3, 1, 8), "$1,200.50", ' Say "Cheese" ', 1),
        ("usual.csv", "u2", None, "5", None, None),
        ("usual.csv", "u2", None, "5", None, None),
    ]
    assert processed_df.filter("ingested_at IS NULL").isEmpty()
    assert list(
        tmp_path.glob("out/processed/*/tx_year=2025/tx_month=3/tx_day=1/*.parquet")
    )
    assert values(
        Table(spark, str(tmp_path / "out/rejected")).read(),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("blank.csv", 2, "no_header"),
        ("no ids+50%.csv", 3, "field_count"),
        ("usual.csv", 6, "broken_quoting"),
        ("usual.csv", 7, "field_count"),
    ]


def test_ingest_is_idempotent_across_retries_and_reruns(spark, landing, tmp_path):
    def ingest_and_count() -> int:
        return ingest_uploads(spark, str(landing), str(tmp_path / "out")).read().count()

    with failing_publication("rejected"), pytest.raises(StreamingQueryException):
        ingest_and_count()
    assert (ingest_and_count(), ingest_and_count()) == (5, 5)

    (landing / "later.csv").write_text("tx_id\nl1\n")
    assert ingest_and_count() == 6
    assert Table(spark, str(tmp_path / "out/rejected")).read().count() == 4


def test_processed_records_are_deduplicated_by_ingestion_order(spark, tmp_path):
    def write_upload(file_name: str, *records: str) -> None:
        lines = [
            "tx_id,amount,timestamp",
            *[f"{record},2025-03-01" for record in records],
        ]
        (tmp_path / "in" / file_name).write_text("\n".join(lines))

    (tmp_path / "in").mkdir()
    write_upload("b.csv", "by line,1", "by line,2", "by file,1", "by run,1")
    write_upload("c.csv", "by file,2")
    ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_upload("a.csv", "by run,2")
    processed_df = ingest_uploads(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).read()

    assert values(clean_transactions(processed_df), "amount") == [1, 1, 1]
    assert values(get_latest_versions(processed_df), "amount") == [2, 2, 2]


@pytest.mark.usefixtures("as_if_large")
def test_line_and_record_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines = [f"{n},x" if n % 10 else "broken" for n in range(2, 300)]
    (tmp_path / "large.csv").write_text("\n".join(["line,other", *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        records_df = read_records(spark, str(tmp_path), ["tx_id", "line"]).selectExpr(
            "*", "int(record.line) line"
        )

    valid_line_numbers = [n for n in range(2, 300) if n % 10]
    assert values(records_df, "record_no", "line_no", "line") == [
        (i, n, n) for i, n in enumerate(valid_line_numbers, 1)
    ]


def test_missing_landing_dir_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="landing"):
        ingest_uploads(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_loads_first_non_empty_source(spark, landing, tmp_path):
    analytics, warehouse = (
        Table(spark, str(tmp_path / name)) for name in ("store", "warehouse")
    )
    lookup_df = make_df(
        spark, schemas.MERCHANT_CATEGORIES, [{"merchant": "Listed", "category": "fun"}]
    )

    def load():
        return load_first_available(
            spark, analytics.path, warehouse.path, str(landing), lookup_df
        )

    warehouse.create(schemas.LEDGER)
    rows_by_id = collect_by_key(load().filter("file_name != 'usual.csv'"), "tx_id")
    columns = (
        "source_name",
        "amount",
        "normalized_amount",
        "category",
        "city",
        "state",
        "is_recurring",
    )
    assert {
        tx_id: tuple(row[name] for name in columns) for tx_id, row in rows_by_id.items()
    } == {
        "1": ("files", to_money(3), to_money(3), "fun", None, "CA", True),
        "2": ("files", to_money(4), to_money(4), "other", "Oslo", "CA", None),
    }

    warehouse.replace(ledger(spark, [transaction("2025-03-01", 1)]))
    assert values(load(), "source_name") == ["warehouse"]
    analytics.replace(warehouse.read())
    assert values(load(), "source_name") == ["analytics"]
