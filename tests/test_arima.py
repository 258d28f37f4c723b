"""Tests that ARIMA fits match a grid search and that forecasts are consistent with the fitted parameters."""

import math

import numpy as np
import pytest

from tallyhouse.jobs.forecasting import forecast_with_saved_model, train_account_arima
from tallyhouse.models import arma_estimation
from tallyhouse.models.arima import SEARCHED_ORDERS, Orders, fit_account_models
from tests.support.rows import collect_by_key, ledger, make_daily_transactions, values


def simulate_arima(seed: int, num_days: int, ar=(), ma=()) -> np.ndarray:
    shocks = np.convolve(np.random.default_rng(seed).normal(0, 10, num_days), [1, *ma])[
        :num_days
    ]
    series = np.zeros(num_days)
    for day in range(num_days):
        series[day] = shocks[day] + sum(
            coef * series[day - lag] for lag, coef in enumerate(ar[:day], 1)
        )
    return series.round(2)


def accounts(spark, series: dict[str, np.ndarray]):
    rows = [
        row
        for account, totals in series.items()
        for row in make_daily_transactions(totals, account_id=account)
    ]
    return ledger(spark, [row for row in rows if row["amount"]])


def compute_arima_residuals(totals: np.ndarray, phi, theta) -> np.ndarray:
    """Compute ARIMA(1,1,1) residuals from the model equation. The coefficients may be scalars or grids."""
    residuals, prev_diff = [0 * phi * theta], 0.0
    for diff in np.diff(totals):
        residuals.append(diff - phi * prev_diff - theta * residuals[-1])
        prev_diff = diff
    return np.array(residuals[1:])


def test_fits_match_grid_search_and_forecasts_match_model_equation(spark, store):
    sparse_totals = np.random.default_rng(2).exponential(50, 300).round(2) * (
        np.arange(300) % 23 == 0
    )
    series = {
        "drifting": simulate_arima(1, 200, [0.6], [0.3]).cumsum().round(2),
        "steady": 100 + simulate_arima(2, 30),
        "rare": sparse_totals,
        "alternating": np.tile([5.0, 50.0], 20) + simulate_arima(3, 40),
        "two days": np.array([9.0, *[0] * 40, 4.0]),
        "one step": np.array([5.0, *[7.0] * 40]),
    }
    skipped_series = {
        "short": 100 + simulate_arima(4, 29),
        "constant": np.full(60, 3.0),
    }
    forecasts_df = train_account_arima(accounts(spark, series | skipped_series), store)
    models = collect_by_key(store.table("account_arima").read(), "account_id")
    predictions = values(
        forecasts_df, "account_id", "forecast_date", "predicted_amount"
    )

    assert set(models) == set(series)
    assert forecast_with_saved_model(
        store, "account_arima", horizon=45
    ).count() == 45 * len(series)
    grid = np.linspace(-0.99, 0.99, 199)
    for account_id, totals in series.items():
        model = models[account_id]
        num_obs = len(totals) - 1
        (phi,), (theta,) = model.ar, model.ma
        residuals = compute_arima_residuals(totals, phi, theta)
        assert model.sse == pytest.approx(np.sum(residuals**2))
        assert (
            model.sse
            <= 1.002
            * np.sum(
                compute_arima_residuals(totals, grid[:, None], grid) ** 2, axis=0
            ).min()
        )
        assert model.aic == pytest.approx(
            num_obs * math.log(2 * math.pi * model.sse / num_obs) + num_obs + 6
        )

        next_diff = phi * (totals[-1] - totals[-2]) + theta * residuals[-1]
        expected = totals[-1] + np.cumsum(next_diff * phi ** np.arange(30))
        assert [
            amount for account, _, amount in predictions if account == account_id
        ] == pytest.approx(expected)


def test_higher_order_fits_recover_coefficients_on_average(spark):
    """Average 16 fits to reduce the standard error of each coefficient, about 0.05 per series, by a factor of four."""
    series = {
        str(seed): 10**4 + simulate_arima(seed, 4000, [0.5, -0.4], [0.4, 0.3]).cumsum()
        for seed in range(16)
    }
    models = fit_account_models(
        accounts(spark, series), Orders.fixed(2, 1, 2)
    ).collect()
    mean_coefs = np.mean([[*model.ar, *model.ma] for model in models], axis=0)
    assert list(mean_coefs) == pytest.approx([0.5, -0.4, 0.4, 0.3], abs=0.04)


def test_order_search_distinguishes_random_walk_stationary_and_seasonal_series(spark):
    series = {
        "wandering": 1000 + (1 + simulate_arima(6, 400)).cumsum(),
        "weekly": 500
        + simulate_arima(7, 400, [0] * 6 + [0.5])
        + np.resize([0, 0, 0, 0, 0, 90, 60], 400),
        "steady": 500 + simulate_arima(8, 400, [-0.7]),
    }
    models = collect_by_key(
        fit_account_models(accounts(spark, series), SEARCHED_ORDERS), "account_id"
    )
    assert (models["wandering"].d, models["steady"].d) == (1, 0)
    assert models["weekly"].seasonal
    assert models["steady"].sse / 400 == pytest.approx(100, rel=0.2)


def test_accelerating_series_is_differenced_twice_and_forecast_follows_trend(
    spark, store
):
    totals = (1 + simulate_arima(9, 310) / 10).cumsum().cumsum() + 100
    forecasts_df = train_account_arima(
        accounts(spark, {"a": totals[:300]}), store, horizon=10, orders=SEARCHED_ORDERS
    )
    assert set(values(forecasts_df, "d")) == {2}
    assert values(forecasts_df, "predicted_amount") == pytest.approx(
        totals[300:], rel=0.002
    )


def test_stricter_tolerance_barely_improves_aic(monkeypatch):
    series = np.column_stack(
        [simulate_arima(seed, 400, [0.6], [-0.5, 0.4, 0.5]) for seed in range(20)]
    )
    default_fit = arma_estimation.fit_arma(series, np.full(20, 400), [[1]], [3])
    monkeypatch.setattr(arma_estimation, "TOLERANCE", 1e-6)
    strict_fit = arma_estimation.fit_arma(series, np.full(20, 400), [[1]], [3])
    assert (
        np.median(default_fit.aic - strict_fit.aic) < 0.01
        and np.max(default_fit.aic - strict_fit.aic) < 0.5
    )


def test_prediction_intervals_cover_most_held_out_days(spark, store):
    series = {
        f"a{seed:02d}": 500 + simulate_arima(seed, 330, [0.5], [0.3])
        for seed in range(20)
    }
    train_df = accounts(
        spark, {account_id: totals[:300] for account_id, totals in series.items()}
    )
    forecasts_df = train_account_arima(train_df, store, orders=SEARCHED_ORDERS)

    bounds_df = forecasts_df.orderBy("account_id", "forecast_date").select(
        "lower_bound", "upper_bound"
    )
    lower, upper = np.array(bounds_df.collect()).T
    held_out = np.concatenate([totals[300:] for totals in series.values()])
    assert 0.9 < np.mean((lower <= held_out) & (held_out <= upper)) < 0.99
