"""Test daily spending forecasters against known series and NumPy least-squares fits."""

import resource
from datetime import timedelta
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.jobs import forecasting
from tallyhouse.models import account_seasonal
from tallyhouse.models.backtest import forecast_backtest
from tallyhouse.models.daily_regression import ensemble_forecast
from tallyhouse.models.least_squares import fit_least_squares
from tallyhouse.models.seasonal import SeasonalModel, decompose
from tallyhouse.operators.series import daily_series, holiday_dates
from tallyhouse.queries import forecasts
from tallyhouse.schemas import PUBLIC_HOLIDAYS
from tallyhouse.session import configured
from tests.support.rows import (
    FIRST_DAY,
    make_df,
    ledger,
    make_daily_transactions,
    transaction,
    values,
)


def make_spending_df(spark, totals):
    return ledger(
        spark,
        [
            *make_daily_transactions(totals),
            transaction(None, 10**6),
            transaction("2030-01-01", None),
        ],
    )


def table(df, sort_by: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .sort_values(sort_by, ignore_index=True)
    )


def generate_sine_wave(days: np.ndarray, period: float) -> np.ndarray:
    return np.sin(2 * np.pi * days / period + 1)


def generate_noisy_trend(num_days: int) -> np.ndarray:
    return (
        500 + np.arange(num_days) + np.random.default_rng(1).normal(0, 40, num_days)
    ).round(2)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_daily_series_fills_missing_days_with_zero(spark):
    rows = [
        transaction("2024-02-28 23:59", 1),
        transaction("2024-03-02", 2),
        transaction("2024-03-02", -5),
    ]
    assert [
        total for _, total in values(daily_series(ledger(spark, rows)), "ds", "actual")
    ] == [1, 0, 0, -3]


def test_least_squares_handles_multiple_partitions_and_collinear_features(spark):
    df = spark.range(50, numPartitions=8).selectExpr(
        "array(1, id, 2 * id, 0) AS terms", "7 + 3 * id AS y"
    )
    intercept, coef_x, coef_2x, _ = fit_least_squares(df, F.col("terms"), F.col("y"))
    assert (intercept, coef_x + 2 * coef_2x) == pytest.approx((7, 3))


def test_daily_regression_matches_least_squares_fit_on_train_split(spark, store):
    totals = generate_noisy_trend(73)
    result = table(
        forecasting.train_daily_regression(make_spending_df(spark, totals), store),
        "tx_date",
    )

    dates = result.tx_date.dt
    rolling_means = [pd.Series(totals).rolling(n, min_periods=1).mean() for n in (3, 7)]
    features = np.column_stack(
        [np.ones(73), dates.weekday, dates.month, dates.day, *rolling_means]
    )
    predicted = features @ np.linalg.lstsq(features[:58], totals[:58])[0]
    test_rmse = rmse((totals - predicted)[58:])
    assert list(result.data_split) == ["train"] * 58 + ["test"] * 15
    assert list(result.predicted) == pytest.approx(predicted)
    assert (result.rmse[0], result.r2[0]) == pytest.approx(
        (test_rmse, 1 - test_rmse**2 / totals[58:].var())
    )
    assert store.runs().first().metrics["rmse"] == result.rmse[0]


def test_ensemble_averages_quadratic_and_random_forest_predictions(spark):
    totals = generate_noisy_trend(450)
    result = table(ensemble_forecast(make_spending_df(spark, totals)), "forecast_date")

    dates = pd.date_range(FIRST_DAY, periods=480)
    predictors = np.array(
        [np.ones(480), np.arange(480), dates.weekday, dates.day, dates.month]
    )
    features = np.column_stack(
        [a * b for a, b in combinations_with_replacement(predictors, 2)]
    )
    assert list(result.polynomial_pred) == pytest.approx(
        features[450:] @ np.linalg.lstsq(features[:450], totals)[0]
    )
    assert result.rf_pred.between(np.median(totals), totals.max()).all()
    assert list(result.predicted_amount) == pytest.approx(
        list((result.polynomial_pred + result.rf_pred) / 2)
    )
    assert (result.confidence_upper - result.predicted_amount).between(30, 120).all()


def test_short_declining_series_has_no_confidence_interval_or_negative_forecast(spark):
    result = table(
        ensemble_forecast(make_spending_df(spark, range(0, -200, -10))), "forecast_date"
    )
    assert result.confidence_lower.isna().all()
    assert set(result.rf_pred) == {0} and result.predicted_amount.min() == 0


@pytest.mark.parametrize("mode", ["additive", "multiplicative"])
def test_seasonal_model_extrapolates_trend_and_seasonality(spark, store, mode):
    days = np.arange(760)
    trend = 1000 + 2 * days
    seasonality = (
        0.2 * generate_sine_wave(days, 365.25)
        + 0.1 * generate_sine_wave(days, 30.5 / 2)
        + 0.3 * generate_sine_wave(days, 7)
    )
    totals = (
        trend + 1000 * seasonality if mode == "additive" else trend * (1 + seasonality)
    )
    result = table(
        forecasting.train_seasonal_model(
            make_spending_df(spark, totals[:730]), store, mode=mode
        ),
        "ds",
    )

    assert list(result.actual.isna()) == [False] * 730 + [True] * 30
    assert list(result.yhat[730:]) == pytest.approx(
        totals[730:], abs=0.05 * totals.mean()
    )
    (export_path,) = Path(store.root).glob("forecasts/seasonal/1/*.csv")
    assert list(pd.read_csv(export_path).yhat) == pytest.approx(list(result.yhat[730:]))
    reloaded_forecast = table(
        forecasting.forecast_with_saved_model(store, "seasonal", horizon=45), "ds"
    )
    assert len(reloaded_forecast) == 45 and list(reloaded_forecast.yhat[:30]) == list(
        result.yhat[730:]
    )


def test_seasonal_forecast_is_stable_between_365_and_366_days_of_history(spark):
    totals = generate_noisy_trend(366) + 200 * generate_sine_wave(
        np.arange(366), 365.25
    )
    models = [
        SeasonalModel.fit(daily_series(make_spending_df(spark, totals[:days])))
        for days in (365, 366)
    ]
    forecast_365, forecast_366 = (
        table(model.forecast(spark, 30), "ds") for model in models
    )
    assert np.hypot(*models[0].wave_weights[:2]) > 100
    assert list(forecast_365.yhat[1:]) == pytest.approx(
        list(forecast_366.yhat[:-1]), rel=0.02
    )
    assert (np.diff(forecast_365.yhat_upper - forecast_365.yhat_lower) > 0).all()


def test_forecast_applies_recurring_holiday_effects_and_ignores_unseen_holidays(
    spark, store
):
    days = np.arange(760)
    totals = 1000 + days + 200 * generate_sine_wave(days, 7) + 3000 * (days % 365 == 10)
    entries = [("US", "Feast", day) for day in (10, 375, 740, 740)] + [
        ("US", "Debut", 740),
        ("us", "Feast", 745),
        ("US", None, 746),
    ]
    calendar = [
        {"country": c, "holiday_name": name, "holiday_date": FIRST_DAY + timedelta(day)}
        for c, name, day in entries
    ]
    holidays = holiday_dates(make_df(spark, PUBLIC_HOLIDAYS, calendar), "US")
    result = table(
        forecasting.train_seasonal_model(
            make_spending_df(spark, totals[:730]), store, holidays=holidays
        ),
        "ds",
    )

    assert result.holidays.dropna().to_dict() == {
        10: "Feast",
        375: "Feast",
        740: "Debut, Feast",
    }
    assert list(result.holiday_effect) == pytest.approx(
        3000 * (days % 365 == 10), rel=0.01
    )
    assert list(result.yhat[730:]) == pytest.approx(totals[730:], rel=0.01)
    assert list(
        table(forecasting.forecast_with_saved_model(store, "seasonal"), "ds").yhat
    ) == list(result.yhat[730:])


def test_account_seasonal_models_match_individually_trained_models(spark, store):
    series = {
        "long": generate_noisy_trend(400),
        "twin": generate_noisy_trend(400)[::-1],
        "two days": [5, 7],
        "one day": [3],
    }
    rows = [
        row
        for account_id, totals in series.items()
        for row in make_daily_transactions(totals, account_id=account_id)
    ]
    result = table(
        forecasting.train_account_seasonal_models(ledger(spark, rows), store), "ds"
    )

    assert result.groupby("account_id").size().to_dict() == {
        "long": 430,
        "twin": 430,
        "two days": 32,
    }
    for account_id in ("twin", "two days"):
        expected = table(
            forecasting.train_seasonal_model(
                make_spending_df(spark, series[account_id]), store
            ),
            "ds",
        )
        pd.testing.assert_frame_equal(
            result[result.account_id == account_id][expected.columns].reset_index(
                drop=True
            ),
            expected,
        )
    assert (
        forecasting.forecast_with_saved_model(
            store, "account_seasonal", horizon=45
        ).count()
        == 3 * 45
    )
    assert values(store.table("account_seasonal_metrics").read(), "series_max")[0] == 7


def test_python_worker_memory_stays_bounded_as_account_count_grows(
    spark, store, monkeypatch
):
    # Spark pools Python workers by environment, so a unique value avoids reusing workers from other tests.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", store.root)
    peak_rss_udf = F.pandas_udf(
        lambda ids: ids * 0 + resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, "long"
    )

    def measure_peak_rss(num_accounts: int) -> int:
        date_bounds = ("2015-01-01", "2024-12-31")
        rows = [
            transaction(day, 5, account_id=str(i))
            for i in range(num_accounts)
            for day in date_bounds
        ]
        with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
            forecast_df = forecasting.train_account_seasonal_models(
                ledger(spark, rows), store
            )
        assert forecast_df.agg(F.count("yhat")).first()[0] == num_accounts * (3653 + 30)
        return (
            spark.range(16, numPartitions=16).agg(F.max(peak_rss_udf("id"))).first()[0]
        )

    baseline_rss = measure_peak_rss(50)
    assert measure_peak_rss(500) < 1.3 * baseline_rss


@pytest.mark.parametrize("cells", [1, 150])
def test_account_forecasts_are_independent_of_slice_size(
    spark, store, monkeypatch, cells
):
    series = [
        generate_noisy_trend(days) * (i + 1)
        for i, days in enumerate([60, 2, 60, 45, 60, 60, 9, 60, 45])
    ]
    rows = [
        row
        for i, totals in enumerate(series)
        for row in make_daily_transactions(totals, account_id=str(i))
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        expected = table(
            forecasting.train_account_seasonal_models(
                ledger(spark, rows), store, horizon=5
            ),
            ["account_id", "ds"],
        )
        monkeypatch.setattr(account_seasonal, "CELLS_PER_SLICE", cells)
        result = table(
            forecasting.train_account_seasonal_models(
                ledger(spark, rows), store, horizon=5
            ),
            ["account_id", "ds"],
        )
    pd.testing.assert_frame_equal(result, expected)


def test_random_forest_captures_recent_level_shift(spark):
    result = table(
        ensemble_forecast(make_spending_df(spark, [100] * 796 + [900] * 4)),
        "forecast_date",
    )
    assert result.rf_pred.min() > 800


def test_decompose_recovers_trend_and_seasonal_components(spark):
    days = np.arange(1100)
    components = {
        "trend": 900 + days,
        "yearly": 80 * generate_sine_wave(days, 365.25),
        "monthly": 0 * days,
        "weekly": 50 * generate_sine_wave(days, 7),
    }
    result = table(
        decompose(daily_series(make_spending_df(spark, sum(components.values())))), "ds"
    )
    for name, component in {**components, "residual": 0 * days}.items():
        assert list(result[name]) == pytest.approx(component, abs=0.5), name


def test_sequence_model_forecasts_weekly_seasonality(spark, store):
    totals = np.tile([10, 20, 30, 40, 50, 200, 100], 30)
    result = table(
        forecasting.train_sequence_model(make_spending_df(spark, totals[:180]), store),
        "ds",
    )
    assert result.ds[0].date() == FIRST_DAY + timedelta(days=30)
    assert list(result.predicted_amount) == pytest.approx(totals[30:], abs=1)
    reloaded_forecast = table(
        forecasting.forecast_with_saved_model(store, "sequence"), "ds"
    )
    assert list(reloaded_forecast.yhat) == list(result.predicted_amount[150:])


def test_backtest_does_not_leak_holdout_data(spark):
    totals = generate_noisy_trend(120)
    result = table(
        forecast_backtest(make_spending_df(spark, totals)), ["model_name", "ds"]
    )
    perturbed = table(
        forecast_backtest(make_spending_df(spark, [*totals[:90], *totals[90:] * 9])),
        ["model_name", "ds"],
    )
    assert list(result.predicted) == pytest.approx(list(perturbed.predicted))

    results_by_model = dict(list(result.groupby("model_name")))
    linear_forecast = np.polyval(
        np.polyfit(np.arange(90), totals[:90], 1), np.arange(90, 120)
    )
    assert list(results_by_model["mean"].predicted) == pytest.approx(
        [totals[:90].mean()] * 30
    )
    assert list(results_by_model["linear"].predicted) == pytest.approx(linear_forecast)
    rmse_by_model = {
        name: rmse(totals[90:] - pdf.predicted)
        for name, pdf in results_by_model.items()
    }
    assert dict(zip(result.model_name, result.rmse)) == pytest.approx(rmse_by_model)
    assert list(result.sort_values("model_rank").model_name.unique()) == sorted(
        rmse_by_model, key=rmse_by_model.get
    )


@pytest.mark.parametrize(
    "forecast, days", [(ensemble_forecast, 13), (forecast_backtest, 89)]
)
def test_short_series_raises_not_enough_data_error(spark, forecast, days):
    with pytest.raises(NotEnoughDataError):
        forecast(make_spending_df(spark, generate_noisy_trend(days)))


def test_seasonal_and_sequence_models_beat_naive_baselines_on_sample_data(
    spark, data_root
):
    seasonal = table(
        forecasts.seasonal_forecast(spark, str(data_root / "sf0.01")), "ds"
    ).dropna()
    sequence = table(
        forecasts.sequence_forecast(spark, str(data_root / "sf0.01")), "ds"
    ).dropna()
    actual = seasonal.actual.astype(float)

    assert rmse(actual - seasonal.yhat) < rmse(
        actual - actual.groupby(seasonal.ds.dt.weekday).transform("mean")
    )
    assert actual.between(
        seasonal.yhat_lower, seasonal.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.01)
    targets = actual[30:].to_numpy()
    assert rmse(targets - sequence.predicted_amount) < min(
        targets.std(), rmse(actual.diff()[30:])
    )


def test_residual_histogram_matches_numpy(spark, data_root):
    residuals = values(
        forecasts.seasonal_components(spark, str(data_root / "sf0.001")), "residual"
    )
    result = table(
        forecasts.forecast_residual_histogram(spark, str(data_root / "sf0.001")),
        "bin_no",
    )
    counts, edges = np.histogram(residuals, 30)
    assert list(result.day_count) == list(counts)
    assert list(result.bin_low) == pytest.approx(edges[:-1])
