"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.sketches import (
    PERCENTILES,
    approx_amount_percentiles,
    approx_distinct_merchants,
)
from tests.support.rows import ledger, transaction


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = np.random.default_rng(8)
    rows = [
        transaction(
            datetime(2024, 12, 25) + timedelta(days=n % 12),
            rng.lognormal(3, 1.5) if n % 3 else 9.99,
            category="hot" if n % 500 else "rare",
            merchant=f"m{rng.integers(20_000)}",
            account_id=f"a{n % 700}",
        )
        for n in range(40_000)
    ]
    edge_cases = [
        transaction("2025-03-01", None, merchant=name) for name in ("", " ", None)
    ]
    return [
        *rows,
        *edge_cases,
        transaction("2025-04-01", -1, category="", account_id=None),
        transaction(None, 1),
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, records):
    pdf = pd.DataFrame(records).dropna(subset=["category", "tx_time", "amount"])
    periods_pdf = pd.concat(
        [pdf.assign(period="all"), pdf.assign(period=pdf.tx_time.dt.strftime("%Y-%m"))]
    )
    groups = periods_pdf.groupby(["category", "period"]).amount
    actual_rows = approx_amount_percentiles(ledger(spark, records)).collect()

    assert len(actual_rows) == groups.ngroups
    for row in actual_rows:
        amounts = sorted(map(float, groups.get_group((row.category, row.period))))
        size = len(amounts)
        assert row.transaction_count == size
        for column, quantile in PERCENTILES.items():
            low = math.floor((quantile - 0.002) * size) - 1
            high = math.ceil((quantile + 0.002) * size)
            assert amounts[max(low, 0)] <= row[column] <= amounts[min(high, size - 1)]


def test_approx_distinct_counts_are_within_three_percent(spark, records):
    pdf = pd.DataFrame(records).dropna(subset=["tx_time"])
    actual = {
        (row.grain, row.period_start): row
        for row in approx_distinct_merchants(ledger(spark, records)).collect()
    }

    for grain, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        for period, group in pdf.groupby(pdf.tx_time.dt.to_period(frequency)):
            row = actual.pop((grain, period.start_time.date()))
            assert row.transaction_count == len(group)
            assert row.merchant_estimate == pytest.approx(
                group.merchant.nunique(), rel=0.03
            )
            assert row.account_estimate == pytest.approx(
                group.account_id.nunique(), rel=0.03
            )
    assert not actual
