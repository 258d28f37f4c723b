"""Operator tests against hand-calculated results on small inputs, covering ties, nulls and boundary values."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.operators import (
    accounts,
    advice,
    anomalies,
    categories,
    categorize,
    features,
    merchants,
    runs,
    scores,
    selection,
    series,
    spending,
    stores,
    trends,
)
from tests.support.rows import (
    FIRST_DAY,
    make_df,
    ledger,
    make_daily_transactions,
    transaction,
    values,
)

INVALID_TRANSACTIONS = [
    transaction(None, None, category="x", merchant="x"),
    transaction("2030-01-01", None, category="x"),
]


def assert_rows(actual_df, columns: str, *expected) -> None:
    """Assert that the values of ``columns``, in sorted row order, match ``expected`` within float tolerance."""
    approx_rows = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert values(actual_df, *columns.split()) == approx_rows


def make_ledger_df(spark, columns: str, *rows):
    """Build a ledger from (time, amount, *columns) tuples, plus two invalid rows that totals must exclude."""
    return ledger(
        spark,
        [
            *(
                transaction(*row[:2], **dict(zip(columns.split(), row[2:])))
                for row in rows
            ),
            *INVALID_TRANSACTIONS,
        ],
    )


def listed(spark, schema: str, columns: str, *rows):
    return make_df(spark, schema, [dict(zip(columns.split(), row)) for row in rows])


@pytest.fixture(scope="module")
def week(spark):
    """Ledger spanning a month boundary, from just before midnight on a Sunday to the Monday eight days later."""
    return make_ledger_df(
        spark,
        "tx_id merchant category mcc",
        ("2025-02-23 23:59:59", 10, "t1", "m", "food", "5411"),
        ("2025-02-24", 20, "t3", "m", "food", "5912"),
        ("2025-02-24", -4, "t2", None, None, "54 1"),
        ("2025-03-03", 30, "t4", "", "Food", None),
    )


def test_category_growth_and_resulting_recommendations(spark):
    previous_rows = [
        ("2024-11-30", 100, name) for name in ("exact", "over", "gone")
    ] + [("2024-10-01", 100, "old")]
    current_rows = [
        ("2025-01-02", amount, name)
        for name, amount in {"exact": 120, "over": 120.01, "New": 90, "zero": 0}.items()
    ]
    df = make_ledger_df(
        spark, "category", *previous_rows, *current_rows, ("2025-02-03", 100, None)
    )
    assert_rows(
        categories.category_growth(df),
        "category previous_month growth is_new",
        *[
            (name, date(2024, 11, 1), growth, growth is None)
            for name, growth in (
                ("New", None),
                ("exact", 0.2),
                ("gone", -1.0),
                ("over", 0.2001),
            )
        ],
    )
    # The zero amount is 2.56 standard deviations below the mean of the nine amounts.
    expected = ("rapid_growth", 2, "New, over"), ("unusual_spending", 100 / 9, None)
    assert_rows(
        advice.account_recommendations(df), "advice advice_value categories", *expected
    )


def test_unusual_spending_recommendation_requires_anomaly_rate_above_threshold(spark):
    df = ledger(
        spark,
        [
            *make_daily_transactions([1] * 19 + [2], account_id="a"),
            *make_daily_transactions([1] * 9 + [2], account_id="b"),
            *INVALID_TRANSACTIONS,
        ],
    )
    rates_df = accounts.account_anomaly_rates(df)
    assert_rows(
        rates_df,
        "account_id anomaly_rate_pct active_days anomalous_days",
        ("a", 5, 20, 1),
        ("b", 10, 10, 1),
    )
    assert_rows(
        advice.account_recommendations(df),
        "account_id advice priority",
        ("b", "unusual_spending", "medium"),
    )


def test_replica_reconciliation_reports_first_matching_status(spark):
    source_df = ledger(
        spark,
        [
            {"tx_id": tx_id, "amount": 1}
            for tx_id in ("close", "far", "lost", "nan", "twice")
        ],
    )
    replica = [
        ("close", 1.004),
        ("far", 1.006, ""),
        ("nan", math.nan),
        ("twice", 1.0),
        ("twice", 9.0),
        (None,),
        (None,),
    ]
    assert_rows(
        stores.reconcile_replica(
            source_df,
            listed(spark, schemas.LEDGER_REPLICA, "tx_id amount category", *replica),
        ),
        "tx_id status replica_rows changed_columns",
        (None, "extra", 2, None),
        ("far", "changed", 1, "amount,category"),
        ("lost", "missing", 0, None),
        ("nan", "changed", 1, "amount"),
        ("twice", "repeated", 2, None),
    )


def test_best_run_ties_break_by_earliest_start_then_smallest_id(spark):
    run_rows = [
        ("a", 2, 1.0),
        ("c", 1, 1.0),
        ("b", 1, 1.0),
        ("d", 1, math.nan),
        ("e", 1, None),
    ]
    run_rows = [
        (run_id, datetime(2025, 1, day), forecast_std, "arima")
        for run_id, day, forecast_std in run_rows
    ] + [("f", None, 0.0, "ARIMA")]
    best_df = runs.select_best_runs(
        listed(
            spark,
            schemas.MODEL_RUNS,
            "run_id started_at forecast_std model_family",
            *run_rows,
        )
    )
    assert_rows(best_df, "run_id runs_tested runs_usable", ("b", 5, 3))


def test_dataset_profile_and_filter_domains_include_all_rows(week):
    assert_rows(
        stores.dataset_profile(week),
        "column_name null_count mean_value n_rows span_days",
        ("amount", 2, 14, 6, 1772),
        ("mcc", 4, 5661.5, 6, 1772),
        ("normalized_amount", 6, None, 6, 1772),
    )
    expected = [
        (index, name, date(2030, 1, 1), -4)
        for index, name in enumerate(["All", "Food", "food", "x"])
    ]
    assert_rows(
        selection.filter_domains(week),
        "choice_no category max_date min_amount",
        *expected,
    )


def test_ranking_ties_break_by_code_point_order(week):
    assert_rows(
        categories.category_statistics(week),
        "rank_by_total rank_by_count category median_amount std_amount merchant_count",
        (1, 2, "Food", 30, None, 1),
        (2, 1, "food", 15, 50**0.5, 1),
    )
    assert_rows(
        merchants.top_merchants(week, limit=1), "merchant total_amount", ("", 30)
    )
    assert_rows(
        merchants.merchant_analysis(week),
        "spend_rank merchant spending_consistency days_active frequency",
        (1, "", None, 1, 1),
        (2, "m", 15 / (15 + 50**0.5), 1, 2),
    )
    assert_rows(
        accounts.latest_transactions(week, limit=3),
        "recency_rank amount",
        (1, None),
        (2, 30),
        (3, -4),
    )


def test_spend_share_at_threshold_gets_lower_severity_band(spark):
    df = make_ledger_df(
        spark,
        "category",
        *[
            (None, *row)
            for row in ((31, "r"), (30, "a"), (20, "h"), (20, "g"), (-1, None))
        ],
    )
    assert_rows(
        categories.top_categories(df, limit=3),
        "spend_rank category band",
        (1, "r", "red"),
        (2, "a", "amber"),
        (3, "g", "green"),
    )


def test_categorizes_by_rules_merchant_lookup_and_predictions(spark, week):
    df = week.filter("amount IS NOT NULL")
    lookup_df = listed(
        spark,
        schemas.MERCHANT_CATEGORIES,
        "merchant category",
        ("M", "upper"),
        ("", "blank"),
    )
    assert_rows(
        categorize.categorize_transactions(df, lookup_df),
        "tx_id rule_category model_label merchant_category",
        ("t1", "Groceries", "grocery", "other"),
        ("t2", "Other", "other", "other"),
        ("t3", "Other", "grocery", "other"),
        ("t4", "Other", "other", "blank"),
    )
    noon = datetime(2025, 3, 3, 12)
    predictions = [
        (1, "t1", "grocery", noon),
        (2, "t2", "a", noon),
        (3, "t2", "b", noon),
        (4, "t2", "c", None),
        (5, "t4", None, noon),
    ]
    predictions = listed(
        spark,
        schemas.STORED_PREDICTIONS,
        "id transaction_id predicted_category prediction_timestamp",
        *predictions,
    )
    overlaid_df = categorize.overlay_predicted_categories(df, predictions)
    assert_rows(
        overlaid_df,
        "tx_id prediction_id",
        ("t1", None),
        ("t2", 3),
        ("t3", None),
        ("t4", None),
    )
    assert_rows(
        scores.prediction_drift(predictions, df),
        "matched_count accuracy accuracy_drift data_age_hours",
        (3, 1 / 3, None, 12),
    )


def test_rolling_window_excludes_rows_exactly_seven_days_old(week):
    assert_rows(
        features.account_rolling_features(week),
        "tx_id rows_7d rolling_avg_7d category_frequency log_amount",
        ("t1", 1, 10, 2, math.log(11)),
        ("t2", 3, 26 / 3, 0, None),
        ("t3", 3, 26 / 3, 2, math.log(21)),
        ("t4", 1, 30, 1, math.log(31)),
    )


def test_day_week_and_month_buckets_end_at_midnight(week):
    daily_df = features.daily_features(week)
    assert_rows(
        daily_df,
        "amount_sum amount_abs_sum amount_std unique_merchants",
        (10, 10, 0, 1),
        (16, 24, 288**0.5, 1),
        (30, 30, 0, 1),
    )
    resampled = values(
        series.resample_spending(week), "grain", "period_start", "amount_sum"
    )
    assert [total for *_, total in resampled] == [
        10,
        16,
        *[0] * 6,
        30,
        *[26, 30],
        *[10, 16, 30],
    ]
    expected_slots = [
        ("hour", 0, 46),
        ("hour", 23, 10),
        ("month", 2, 26),
        ("month", 3, 30),
        ("weekday", 0, 46),
        ("weekday", 6, 10),
    ]
    assert_rows(
        spending.time_patterns(week), "pattern slot total_amount", *expected_slots
    )
    expected_cells = [
        ("mean", "Monday", 46 / 3, 0),
        ("mean", "Sunday", 0, 10),
        ("sum", "Monday", 46, 0),
        ("sum", "Sunday", 0, 10),
    ]
    assert_rows(
        spending.weekday_hour_heatmap(week),
        "statistic day_name h00 h23",
        *expected_cells,
    )
    matrix_rows = values(
        categories.month_category_matrix(week),
        "month_start",
        "category",
        "total_amount",
    )
    assert [total for *_, total in matrix_rows] == [0, 30, 30, 0]
    assert_rows(
        spending.moving_averages(week, points=[2]),
        "daily_total avg_2",
        (10, None),
        (16, 13),
        (30, 23),
    )


def test_period_comparison_time_series_and_seasonality(spark, week):
    comparison_df = categories.period_comparison(week, date(2025, 3, 3))
    assert_rows(
        comparison_df,
        "category current_avg previous_avg amount_change_pct",
        ("Food", 30, 0, None),
        ("food", 0, 15, -100),
    )
    df = make_ledger_df(
        spark, "", ("2025-01-31", 4), ("2025-01-30 23:59:59", 4), ("2025-02-14", 4)
    )
    stats_df = series.series_statistics(df)
    assert_rows(
        stats_df,
        "data_points mean_value std_value min_value total_14d total_30d",
        (16, 0.75, 2.6**0.5, 0, 8, 12),
    )
    assert_rows(
        accounts.account_seasonality(df),
        "peak_month low_month seasonal_variation",
        (1, 1, 0),
    )
    assert_rows(
        accounts.account_seasonality(week),
        "peak_month low_month seasonal_variation",
        (3, 2, 100 * 64 / 58),
    )
    windows = values(
        series.sequence_windows(week, lookback=7),
        "target_date",
        "lookback",
        "target_value",
    )
    assert [row[1:] for row in windows] == [
        ([1 / 3, 16 / 30, *[0] * 5], 0),
        ([16 / 30, *[0] * 6], 1),
    ]


def test_anomalies_with_equal_absolute_z_scores_rank_by_time(spark):
    df = ledger(
        spark, [*make_daily_transactions([4, *[10] * 17, 16]), *INVALID_TRANSACTIONS]
    )
    assert_rows(
        anomalies.zscore_anomalies(df), "recency_rank z_score", (1, 3.0), (2, -3.0)
    )
    anomalous_days_df = anomalies.daily_anomaly_monitor(df).filter("is_anomaly")
    assert_rows(
        anomalous_days_df,
        "anomaly_rank z_score anomaly_rate_pct mean_score",
        (1, -3.0, 200 / 19, 6 / 19),
        (2, 3.0, 200 / 19, 6 / 19),
    )


def test_only_finite_scores_are_summarized_and_binned(spark):
    rows = [
        (0.0, False),
        (0.5, None),
        (1.0, True),
        (math.nan, True),
        (math.inf, True),
        (None, True),
    ]
    predictions_df = listed(
        spark, schemas.STORED_PREDICTIONS, "anomaly_score is_anomaly", *rows
    )
    expected_summary = [(day, 1 / 3, 6**-0.5, 0.95) for day in ("all", "unknown")]
    assert_rows(
        scores.score_summary(predictions_df),
        "run_day anomaly_ratio std_score p95_score",
        *expected_summary,
    )
    expected_bins = [
        ("all", 0, 1),
        ("all", 0.5, 2),
        ("anomaly", 0.5, 0),
        ("anomaly", 1, 1),
        ("normal", -0.5, 0),
        ("normal", 0, 1),
    ]
    assert_rows(
        scores.score_histogram(predictions_df, 2, 2),
        "score_group bin_low score_count",
        *expected_bins,
    )


def test_linear_trend_forecast_is_clipped_at_zero_but_cash_flow_is_not(spark):
    df = ledger(
        spark,
        [
            *make_daily_transactions(range(32, 2, -1)),
            *make_daily_transactions([1] * 6, account_id="short"),
            *INVALID_TRANSACTIONS,
        ],
    )
    trend_df = trends.linear_trend_forecast(df, horizon=4).filter(
        "row_type = 'Predicted'"
    )
    dates = [FIRST_DAY + timedelta(days=offset) for offset in range(30, 34)]
    change_pct = 100 * (0.75 / 17.5 - 1)
    assert_rows(
        trend_df,
        "series_date amount trend_change_pct",
        *zip(dates, [2.0, 1.0, 0.0, 0.0], [change_pct] * 4),
    )
    margin = 1.96 * (899 / 12) ** 0.5
    expected_flow = [
        (day, float(value), value + margin)
        for day, value in zip(dates, range(2, -2, -1))
    ]
    assert_rows(
        trends.cash_flow_forecast(df, horizon=4),
        "forecast_date forecast_value upper_bound",
        *expected_flow,
    )


def test_forecast_accuracy_skips_null_and_nan_points(spark):
    points = [
        ("a", 2.0, 1.0),
        ("a", 4.0, 7.0),
        ("a", math.nan, 1.0),
        ("flat", 0.0, 0.0),
        ("none", None, 1.0),
    ]
    assert_rows(
        trends.forecast_accuracy(
            listed(spark, schemas.FORECAST_POINTS, "run_id actual predicted", *points),
            ["run_id"],
        ),
        "run_id skipped_count mape rmse mae r2",
        ("a", 1, 62.5, 5**0.5, 2, -4.0),
        ("flat", 0, 0, 0, 0, None),
        ("none", 1, None, None, None, None),
    )


def test_as_single_account_includes_rows_with_null_account_id(spark):
    account_ids = ["a", "b", None, "a", "b", None, "a"]
    rows = [
        row | {"account_id": account_id}
        for row, account_id in zip(
            make_daily_transactions([1, 2, 3, 4, 5, 6, 7], category="x"), account_ids
        )
    ]
    df = selection.as_single_account(ledger(spark, [*rows, *INVALID_TRANSACTIONS]))
    assert_rows(
        accounts.spending_insights(df),
        "total_amount median_transaction weekend_premium",
        (28, 4, 350 / 3),
    )
    assert_rows(
        accounts.risk_score(df),
        "large_ratio risk_score",
        (0, (25 * (14 / 3) ** 0.5 + 100 + 350 / 3) / 4),
    )
    assert values(
        trends.linear_trend_forecast(df, horizon=2), "amount"
    ) == pytest.approx(range(1, 10))
