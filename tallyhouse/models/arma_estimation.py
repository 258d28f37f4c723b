"""Conditional least squares estimation of ARMA models, vectorized over a task's batch of series.

For fixed MA coefficients the residuals are linear in the AR coefficients, which therefore have a closed form.
Only the MA coefficients are optimized numerically: the first by grid search, then all of them by Gauss-Newton
iterations, with convergence checked per series.

The last axis of every array indexes the series, and the first indexes time or lags. Shorter series are
left-padded with zeros, which matches the model's assumption for pre-sample values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the modulus of the characteristic roots, which keeps the models stationary and invertible.
MAX_ROOT_MODULUS = 0.99

# The grid is densest near the bounds, where the residuals change fastest.
INITIAL_MA_GRID = MAX_ROOT_MODULUS * np.sin(np.linspace(-np.pi / 2, np.pi / 2, 25))

# A series has converged when its AIC improves by less than TOLERANCE or its step size drops below MIN_STEP_SIZE.
TOLERANCE = 0.01
MIN_STEP_SIZE = 0.01


class ArmaFit(NamedTuple):
    """Fitted ARMA models. ``choice`` indexes each series' selected AR lag set; ``aic`` omits the constant term."""

    ar: np.ndarray
    ma: np.ndarray
    errors: np.ndarray
    choice: np.ndarray
    ma_order: np.ndarray
    aic: np.ndarray


def fit_arma(
    series: np.ndarray,
    lengths: np.ndarray,
    ar_lag_sets: Sequence[Sequence[int]],
    ma_orders: Sequence[int],
) -> ArmaFit:
    """Fit the candidate AR lag sets and MA orders, and return the lowest-AIC model for each series."""
    lags = np.array(sorted(set().union(*ar_lag_sets)), dtype=int)
    lag_masks = np.array([np.isin(lags, lag_set) for lag_set in ar_lag_sets])

    def fit_ar_given_ma(
        ma: np.ndarray, order: int, series_idx: np.ndarray | slice = slice(None)
    ) -> ArmaFit:
        filtered = _inverse_ma_filter(series[:, series_idx], ma[:order])
        num_obs = lengths[series_idx]
        lagged = _build_lag_matrix(filtered, lags)
        weights, sse = _regress(lagged, filtered, lag_masks[:, None])
        choice = _aic(sse, num_obs, lag_masks.sum(axis=1)[:, None]).argmin(axis=0)
        ar = np.zeros((lags.max(initial=0), len(num_obs)))
        ar[lags - 1] = weights[choice, np.arange(len(num_obs))].T
        ar = _stabilize_coefficients(ar)
        residuals = filtered - np.einsum("ks,kts->ts", ar[lags - 1], lagged)
        aic = _aic(
            np.sum(residuals**2, axis=0), num_obs, lag_masks[choice].sum(axis=1) + order
        )
        return ArmaFit(ar, ma, residuals, choice, np.full(len(num_obs), order), aic)

    def refine_fit(initial_fit: ArmaFit, order: int) -> ArmaFit:
        result = ArmaFit(*map(np.copy, initial_fit))
        active, step_size = np.arange(len(lengths)), np.ones(len(lengths))
        while len(active):
            fit = ArmaFit(*(values[..., active] for values in result))
            ma_jacobian = _build_lag_matrix(
                _inverse_ma_filter(fit.errors, fit.ma[:order]), range(1, order + 1)
            )
            jacobian = np.concatenate(
                [
                    ma_jacobian,
                    _build_lag_matrix(
                        _inverse_ma_filter(series[:, active], fit.ma[:order]), lags
                    ),
                ]
            )
            is_free = np.hstack(
                [np.ones((len(active), order), dtype=bool), lag_masks[fit.choice]]
            )
            ma = fit.ma.copy()
            ma[:order] += (
                step_size * _regress(jacobian, fit.errors, is_free)[0].T[:order]
            )
            candidate = fit_ar_given_ma(-_stabilize_coefficients(-ma), order, active)
            for values, best_values in zip(result, _select_lower_aic(fit, candidate)):
                values[..., active] = best_values
            improvement = fit.aic - candidate.aic
            step_size = np.where(improvement > 0, step_size, step_size / 4)
            not_converged = np.where(
                improvement > 0, improvement >= TOLERANCE, step_size >= MIN_STEP_SIZE
            )
            active, step_size = active[not_converged], step_size[not_converged]
        return result

    zero_ma = np.zeros((max(ma_orders), len(lengths)))
    fits = [fit_ar_given_ma(zero_ma, 0)]
    for order in range(1, max(ma_orders) + 1):
        start_params = (
            [fits[-1].ma]
            if order > 1
            else [zero_ma + np.eye(len(zero_ma), 1) * coef for coef in INITIAL_MA_GRID]
        )
        fits.append(
            refine_fit(
                reduce(
                    _select_lower_aic,
                    (fit_ar_given_ma(ma, order) for ma in start_params),
                ),
                order,
            )
        )
    return reduce(_select_lower_aic, [fits[order] for order in ma_orders])


def _select_lower_aic(fit: ArmaFit, other: ArmaFit) -> ArmaFit:
    return ArmaFit(
        *(
            np.where(other.aic < fit.aic, candidate, current)
            for current, candidate in zip(fit, other)
        )
    )


def _aic(sse: np.ndarray, lengths: np.ndarray, num_params: np.ndarray) -> np.ndarray:
    return lengths * np.log(np.maximum(sse, sys.float_info.min)) + 2 * num_params


def _inverse_ma_filter(series: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Filter each series by the inverse of its MA polynomial."""
    filtered = series.copy()
    rows, weights = list(filtered), list(ma)
    for t, row in enumerate(rows):
        for lag, weight in enumerate(weights[:t], start=1):
            row -= weight * rows[t - lag]
    return filtered


def _build_lag_matrix(series: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    lag_matrix = np.zeros((len(lags), *series.shape))
    for lagged, lag in zip(lag_matrix, lags):
        lagged[lag:] = series[:-lag]
    return lag_matrix


def _regress(
    regressors: np.ndarray, target: np.ndarray, is_free: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' least-squares weights (regressors on the last axis, 0 unless ``is_free``) and SSE."""
    gram = (
        np.einsum("its,jts->sij", regressors, regressors)
        * is_free[..., None]
        * is_free[..., None, :]
    )
    moments = np.einsum("its,ts->si", regressors, target) * is_free
    regularization = (1e-10 * gram + 1e-30) * np.eye(len(regressors))
    weights = np.linalg.solve(gram + regularization, moments[..., None])[..., 0]
    return weights, np.einsum("ts,ts->s", target, target) - np.sum(
        weights * moments, axis=-1
    )


def _stabilize_coefficients(weights: np.ndarray) -> np.ndarray:
    """Rescale recurrence coefficients so no characteristic root exceeds ``MAX_ROOT_MODULUS`` in modulus."""
    order, num_series = weights.shape
    companion = np.tile(np.eye(order, k=-1), (num_series, 1, 1))
    companion[:, :1] = weights.T[:, None]
    radius = np.abs(np.linalg.eigvals(companion)).max(axis=1, initial=MAX_ROOT_MODULUS)
    return weights * (MAX_ROOT_MODULUS / radius) ** np.arange(1, order + 1)[:, None]
