"""Additive seasonal models fitted to each account's daily series.

Spark aggregates the transactions into one array of daily totals per account. The design matrix depends only on
series length, so each task solves equal-length series together. Fitted models are ordinary DataFrame rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.seasonal import (
    NUM_CHANGEPOINTS,
    CHANGEPOINT_RANGE,
    HARMONICS,
    INTERVAL_WIDTH,
    sum_squared_slope_changes,
    ridge_penalties,
    with_prediction_interval,
)
from tallyhouse.operators.series import account_series
from tallyhouse.schemas import TOTAL

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of cells (days x accounts) a task processes at once, which limits its arrays to a few megabytes.
CELLS_PER_SLICE = 200_000


def fit_account_seasonal_models(transactions: DataFrame) -> DataFrame:
    """Fit each account spanning multiple dates. Return ``first_date``, daily ``totals``, ``weights`` and ``margin``."""
    model = F.arrow_udf(_fit, "weights array<double>, margin double")(
        F.col("totals").cast("array<double>")
    )
    series = account_series(transactions, TOTAL).filter(F.size("totals") > 1)
    return series.withColumn("model", model).select(*series.columns, "model.*")


def predict_account_seasonal(models: DataFrame, horizon: int) -> DataFrame:
    """Return ``actual``, ``yhat`` and its interval per account and ``ds``, over the history plus ``horizon`` days."""

    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Predictions are much larger than their models, so process each batch in slices.
        for days, weights in batches:
            lengths = days.to_numpy()
            weight_matrix = _to_matrix(weights)
            fourier_terms = _wave_terms(lengths.max() + horizon)
            for indices in _split_into_batches(
                np.arange(len(lengths)), len(fourier_terms)
            ):
                yield _predict(
                    lengths[indices], weight_matrix[indices], horizon, fourier_terms
                )

    # Compute per-account scalars before exploding; otherwise every row would carry its account's arrays.
    days, day = F.col("days"), F.col("day")
    scalars = {
        "days": F.size("totals"),
        "bent": sum_squared_slope_changes(F.col("weights")),
    }
    daily_df = (
        models.withColumns(
            {
                **scalars,
                "yhat": F.arrow_udf(predict, "array<double>")(
                    scalars["days"], "weights"
                ),
            }
        )
        .select(
            "account_id",
            "first_date",
            "margin",
            *scalars,
            F.posexplode(F.arrays_zip("totals", "yhat")).alias("day", "on"),
        )
        .withColumns(
            {
                "ds": F.date_add("first_date", day),
                "actual": F.col("on.totals"),
                "yhat": F.col("on.yhat"),
            }
        )
    )
    forecast_df = with_prediction_interval(
        daily_df, F.col("margin"), F.col("bent"), days, day - (days - 1)
    )
    return forecast_df.select(
        "account_id", "ds", "actual", "yhat", "yhat_lower", "yhat_upper"
    )


def _fit(totals: pa.Array) -> pa.Array:
    """Fit each daily series by ridge regression and return its ``weights`` and ``margin``."""
    lengths = totals.value_lengths().to_numpy()
    fourier_terms = _wave_terms(lengths.max())
    weights = np.empty((len(totals), 2 + NUM_CHANGEPOINTS + fourier_terms.shape[1]))
    margins = np.empty(len(totals))
    for days in np.unique(lengths).tolist():
        design = _terms(days, 0, fourier_terms)
        penalized_gram = design.T @ design + np.diag(ridge_penalties(days))
        for indices in _split_into_batches(np.flatnonzero(lengths == days), days):
            series = np.column_stack(_to_matrix(totals.take(indices)))
            coefficients = np.linalg.solve(penalized_gram, design.T @ series)
            weights[indices] = coefficients.T
            margins[indices] = np.quantile(
                np.abs(series - design @ coefficients), INTERVAL_WIDTH, axis=0
            )
    return pa.StructArray.from_arrays([list(weights), margins], ["weights", "margin"])


def _predict(
    lengths: np.ndarray, weights: np.ndarray, horizon: int, waves: np.ndarray
) -> pa.Array:
    """Return each model's predictions over its history plus ``horizon`` days."""
    predictions = {}
    for days in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == days)
        predictions.update(
            zip(indices, weights[indices] @ _terms(days, horizon, waves).T)
        )
    return pa.array([predictions[index] for index in range(len(lengths))])


def _split_into_batches(accounts: np.ndarray, days: int) -> list[np.ndarray]:
    """Split ``accounts`` of up to ``days`` days into batches of at most ``CELLS_PER_SLICE`` cells, or one account."""
    batch_size = max(1, CELLS_PER_SLICE // days)
    return [
        accounts[start : start + batch_size]
        for start in range(0, len(accounts), batch_size)
    ]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _wave_terms(days: int) -> np.ndarray:
    """Return the Fourier terms for the first ``days`` days. They do not depend on the history length."""
    angles = np.arange(days)[:, None] * np.array(
        [frequency for _, frequency in HARMONICS]
    )
    return np.dstack([np.sin(angles), np.cos(angles)]).reshape(days, -1)


def _terms(history_days: int, horizon: int, waves: np.ndarray) -> np.ndarray:
    """Build the :class:`SeasonalModel` design matrix for history plus ``horizon`` days, which ``waves`` must cover."""
    time = np.arange(history_days + horizon)[:, None] / history_days
    changepoint_terms = np.maximum(
        time
        - np.arange(1, NUM_CHANGEPOINTS + 1) * (CHANGEPOINT_RANGE / NUM_CHANGEPOINTS),
        0,
    )
    return np.hstack([np.ones_like(time), time, changepoint_terms, waves[: len(time)]])
