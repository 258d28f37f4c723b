"""Test parsing of text fields in bank feeds. All malformed values are synthetic."""

import csv
import io
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.formatting import format_dollars
from tests.support.rows import make_df


def apply(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_amount_rounds_half_away_from_zero(spark):
    cases = {
        "12": "12.00",
        " $1,234.5 ": "1234.50",
        "-$8.00": "-8.00",
        "12.505": "12.51",
        "-0.005": "-0.01",
    }
    cases |= {
        "+007": "7.00",
        "9999999999999.994": "9999999999999.99",
        "0.00" + "4" * 60: "0.00",
    }
    assert apply(spark, parsing.parse_amount, cases) == {
        text: Decimal(amount) for text, amount in cases.items()
    }


def test_parse_amount_returns_null_for_malformed_or_overflowing_values(spark):
    texts = [
        None,
        "",
        "$",
        "1e3",
        ".5",
        "5.",
        "1 2",
        "\t4",
        "4\n",
        "--4",
        "١٢",
        "NaN",
        "9999999999999.995",
        "9" * 60,
    ]
    assert set(apply(spark, parsing.parse_amount, texts).values()) == {None}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**12), 10**12, places=5), min_size=30))
def test_parse_amount_matches_python_decimal(spark, amounts):
    expected = {
        f"{amount:,f}": amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    assert apply(spark, parsing.parse_amount, expected) == expected


def test_parse_comparable_amount_preserves_threshold_comparisons(spark):
    cases = {
        "1000000": False,
        "1000000.000": False,
        "1000000." + "0" * 30 + "1": True,
        "999999." + "9" * 30: False,
    }
    assert (
        apply(
            spark, lambda text: parsing.parse_comparable_amount(text) > 1_000_000, cases
        )
        == cases
    )


def test_parse_time_accepts_supported_formats(spark):
    timestamp = datetime(2024, 2, 29, 8, 15)
    cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-02-29 08:15:00": timestamp,
        "2024-02-29T08:15:00": timestamp,
    }
    assert apply(spark, parsing.parse_time, cases) == cases


def test_parse_time_returns_null_for_invalid_values_and_unsupported_formats(spark):
    texts = [
        "2025-02-29",
        "2025-13-01",
        "2025-3-1",
        "2025-03-01 24:00:00",
        "2025-03-01 08:15",
        "0000-01-01",
    ]
    texts += [
        "2025-03-01T08:15:00Z",
        "2025-03-01 08:15:00.5",
        "2025-03-01\n",
        "today",
        "",
        None,
    ]
    assert set(apply(spark, parsing.parse_time, texts).values()) == {None}


def test_parses_codes_and_flags(spark):
    codes = {
        "0742": 742,
        "999999999": 999999999,
        "1234567890": None,
        "-1": None,
        " 1": None,
        "٥": None,
    }
    flags = {"TRUE": True, "fAlse": False, "yes": None, "1": None, " true": None}
    assert apply(spark, parsing.parse_code, codes) == codes
    assert apply(spark, parsing.parse_flag, flags) == flags


def test_normalize_merchant_lowercases_strips_punctuation_and_preserves_spaces(spark):
    cases = {" Bob's Café #12 ": " bobs caf 12 ", "A&B": "ab", "食堂": "", None: None}
    assert apply(spark, parsing.normalize_merchant, cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé', max_size=5), min_size=2, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    expected = {
        to_csv_line(fields): [field or None for field in fields] for fields in records
    }
    assert apply(spark, parsing.csv_fields, expected) == expected


def test_csv_fields_detects_malformed_quoting_regardless_of_line_length(spark):
    long_field = 'x""' * 50_000
    malformed_lines = ['a,"cut', 'a"b,c', '"a"b,c', '"a"",c', f'a,"{long_field}']
    result = apply(spark, parsing.csv_fields, [*malformed_lines, f'a,"{long_field}"'])
    assert [result.pop(line) for line in malformed_lines] == [None] * len(
        malformed_lines
    )
    assert list(result.values()) == [["a", 'x"' * 50_000]]


def test_format_dollars(spark):
    cases = {"1234.5": "$1,234.50", "-8": "$-8.00", "0.125": "$0.13", "-0.001": "$0.00"}
    assert (
        apply(spark, lambda text: format_dollars(text.cast("decimal(20,3)")), cases)
        == cases
    )
