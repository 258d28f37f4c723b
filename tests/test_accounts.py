"""Tests for account metrics, alerts and reports, using inputs small enough to verify by hand."""

from datetime import date
from statistics import stdev

import pytest

from tallyhouse import schemas
from tallyhouse.operators import accounts, advice, budgets, recurring
from tallyhouse.queries.accounts import spending_report
from tallyhouse.queries.portfolio import portfolio_report
from tests.support.rows import (
    collect_by_key,
    make_df,
    ledger,
    to_money,
    transaction,
    values,
)

AMOUNTS = (100, 300, 800)


@pytest.fixture(scope="module")
def week(spark):
    """Return a ledger with two Monday purchases, a larger Saturday purchase and two invalid rows."""
    days = ("2025-03-03", "2025-03-03", "2025-03-08")
    categories = ("food", None, "fun")
    rows = [
        transaction(*row[:2], category=row[2], merchant=row[2])
        for row in zip(days, AMOUNTS, categories)
    ]
    return ledger(
        spark,
        [
            *rows,
            transaction("2025-03-04", 10**6, account_id=None),
            transaction(None, 10**6),
        ],
    )


def test_spending_insights(week):
    assert accounts.spending_insights(week).first().asDict() == {
        "account_id": "a",
        "total_amount": 1200,
        "transaction_count": 3,
        "avg_transaction": 400,
        "median_transaction": 300,
        "std_dev": pytest.approx(stdev(AMOUNTS)),
        "active_days": 2,
        "avg_daily": 600,
        "transactions_per_day": 1.5,
        "volatility": pytest.approx(stdev(AMOUNTS) / 400),
        "max_day": date(2025, 3, 8),
        "max_day_amount": 800,
        "min_day": date(2025, 3, 3),
        "min_day_amount": 400,
        "weekend_premium": 300,
        "top_category": "fun",
        "top_category_pct": pytest.approx(200 / 3),
        "concentration": pytest.approx(65 / 144),
    }


def test_health_and_risk_scores(week):
    components = [100 - stdev(AMOUNTS) / 8, 100 - 200 * 65 / 144, 0, 100 - 50 / 6]
    assert accounts.health_score(week).first()[1:] == pytest.approx(
        (*components, sum(components) / 4)
    )
    expected_risk = (100 * stdev([400, 800]) / 600 + 0 + 100 * 65 / 144 + 300) / 4
    assert accounts.risk_score(week).first().risk_score == pytest.approx(expected_risk)


def test_spending_report_includes_metrics_and_applicable_recommendations(week):
    lines = advice.spending_report(week).first().report.splitlines()
    expected = [
        "Total spending: $1,200.00",
        "Transactions: 3",
        "Top category: fun",
        "Financial health score: 39/100",
    ]
    assert set(expected) < set(lines)
    assert "  Weekend Control: 0/100" in lines
    assert sum(line.startswith("Recommendation") for line in lines) == 2


@pytest.mark.parametrize(
    "budget, expected",
    [
        ("1499.99", ["budget_used"]),
        ("1500", ["projected_overspend"]),
        ("3720", []),
        ("0", []),
    ],
)
def test_budget_alert_thresholds_are_exclusive(spark, week, budget, expected):
    budgets_df = make_df(
        spark,
        schemas.BUDGETS,
        [{"account_id": "a", "monthly_budget": to_money(budget)}],
    )
    alerts_df = advice.spending_alerts(week, budgets_df, date(2025, 3, 10))
    assert values(alerts_df, "alert") == [*expected, "weekend_premium"]


def test_budget_projection_uses_actual_days_in_month(spark):
    ledger_df = ledger(
        spark, [transaction("2024-02-10 23:59", 100), transaction("2024-02-11", 5000)]
    )
    status = budgets.budget_status(
        ledger_df, make_df(spark, schemas.BUDGETS, []), date(2024, 2, 10)
    ).first()
    assert status[1:] == (2000, 100, 290, 5, 14.5, 1900)


def test_recurring_charge_window_is_thirty_days_inclusive(spark):
    times = {
        "first": "2025-01-01",
        "second": "2025-01-31",
        "too late": "2025-03-02 00:00:00.000001",
    }
    merchants = ("Stream+", "STREAM", "stream")
    ledger_df = ledger(
        spark,
        [
            transaction(times[tx_id], 9.99, tx_id=tx_id, merchant=m)
            for tx_id, m in zip(times, merchants)
        ],
    )

    rows_by_id = collect_by_key(recurring.detect_recurring(ledger_df), "tx_id")
    assert [rows_by_id[tx_id].transaction_count for tx_id in times] == [2, 2, 1]
    charge = recurring.account_recurring_charges(ledger_df).first()
    assert (charge.charge_count, charge.recurring_count, charge.median_gap_days) == (
        3,
        2,
        pytest.approx(30),
    )
