"""Distributed ARIMA fitting and forecasting for many daily series.

Spark aggregates the transactions into one array of daily totals per series and distributes these across the
cluster. Each task fits its series in batches. The fitted models are ordinary DataFrame rows that can be stored,
and forecasts are computed from them with SQL expressions.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.functions.vectors import dot, evaluate_recurrence
from tallyhouse.models.arma_estimation import fit_arma
from tallyhouse.models.base import SavedModel
from tallyhouse.operators.series import account_series
from tallyhouse.operators.trends import Z_95_PERCENT

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DAYS = 30
SEASON_DAYS = 7

# Number of cells (days x series) fitted per batch, which limits the arrays to tens of megabytes.
CELLS_PER_BATCH = 200_000

# The 5% critical value of the KPSS test for level stationarity.
KPSS_LIMIT = 0.463

# ``weights`` are the AR coefficients with differencing, applied to ``recent`` (totals minus ``level``, newest first).
# ``pending`` holds the MA contribution of the latest residuals to each upcoming day.
MODEL_SCHEMA = """
    account_id string, last_date date, p int, d int, q int, seasonal boolean, ar array<double>,
    ma array<double>, level double, observations int, sse double,
    weights array<double>, recent array<double>, pending array<double>
"""


@dataclass(frozen=True)
class Orders:
    """Candidate ARIMA orders, selected by AIC. For ``d``, the smallest value that passes a stationarity test is used.

    A seasonal model has an extra AR term for the same weekday of the previous week.
    """

    p: tuple[int, ...]
    d: tuple[int, ...]
    q: tuple[int, ...]
    seasonal: tuple[bool, ...] = (False,)

    def __post_init__(self) -> None:
        if not set(self.d) <= {0, 1, 2}:
            raise ValueError("A series is differenced at most twice")

    @classmethod
    def fixed(cls, p: int, d: int, q: int) -> Orders:
        return cls((p,), (d,), (q,))


DEFAULT_ORDERS = Orders.fixed(1, 1, 1)
SEARCHED_ORDERS = Orders(
    p=(0, 1, 2, 3), d=(0, 1, 2), q=(0, 1, 2, 3), seasonal=(False, True)
)


def fit_account_models(
    transactions: DataFrame, orders: Orders = DEFAULT_ORDERS
) -> DataFrame:
    """Fit one model per account whose daily series has at least ``MIN_DAYS`` days and is not constant."""
    series = account_series(transactions)
    is_non_constant = F.array_min("totals") < F.array_max("totals")
    return fit_series(
        series.where((F.size("totals") >= MIN_DAYS) & is_non_constant), orders
    )


def fit_series(series: DataFrame, orders: Orders) -> DataFrame:
    """Fit rows of ``account_id``, ``first_date`` and ``totals``. Return ``MODEL_SCHEMA`` plus ``aic`` and ``bic``."""

    def fit_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            remaining = frame.sort_values(
                "totals", key=lambda totals: totals.map(len), ascending=False
            )
            while len(remaining):
                batch_size = max(1, CELLS_PER_BATCH // len(remaining["totals"].iloc[0]))
                yield _fit_batch(remaining.iloc[:batch_size], orders)
                remaining = remaining.iloc[batch_size:]

    last_date = F.date_add("first_date", F.size("totals") - 1).alias("last_date")
    models = series.select("account_id", last_date, "totals").mapInPandas(
        fit_partition, MODEL_SCHEMA
    )
    num_obs = F.col("observations")
    deviance = num_obs * F.log(2 * math.pi * F.col("sse") / num_obs) + num_obs
    num_params = F.expr("p + q + int(seasonal) + int(d = 0) + 1")
    return models.withColumns(
        {
            "aic": deviance + 2 * num_params,
            "bic": deviance + num_params * F.log(num_obs),
        }
    )


def _needs_differencing(totals: np.ndarray) -> bool:
    """Return whether the KPSS test rejects level stationarity, meaning the series needs differencing."""
    centered = totals - totals.mean()
    window = int(4 * (len(totals) / 100) ** 0.25) + 1
    long_run_variance = np.sum(np.convolve(centered, np.ones(window)) ** 2) / (
        window * len(totals)
    )
    return bool(
        np.sum(np.cumsum(centered) ** 2)
        > KPSS_LIMIT * len(totals) ** 2 * long_run_variance
    )


def _fit_batch(batch: pd.DataFrame, orders: Orders) -> pd.DataFrame:
    """Make each series stationary, fit the whole batch at once, and return one model row per series."""
    *lower_d, max_d = sorted(orders.d)
    diff_orders = [
        next((d for d in lower_d if not _needs_differencing(np.diff(totals, d))), max_d)
        for totals in batch["totals"]
    ]
    stationary = [
        np.diff(totals, d) if d else totals - totals.mean()
        for totals, d in zip(batch["totals"], diff_orders)
    ]
    lengths = np.array([len(values) for values in stationary])
    padded = np.column_stack(
        [np.pad(values, (lengths.max() - len(values), 0)) for values in stationary]
    )

    ar_choices = [(p, seasonal) for seasonal in orders.seasonal for p in orders.p]
    lags = [
        [*range(1, p + 1), *([SEASON_DAYS] if seasonal else [])]
        for p, seasonal in ar_choices
    ]
    fit = fit_arma(padded, lengths, lags, orders.q)

    models = []
    for index, (account_id, last_date, totals) in enumerate(
        batch.itertuples(index=False)
    ):
        choice, d, q = fit.choice[index], diff_orders[index], fit.ma_order[index]
        p, seasonal = ar_choices[choice]
        ar = fit.ar[: max(lags[choice], default=0), index]
        ma = fit.ma[:q, index]
        metadata = {
            "account_id": account_id,
            "last_date": last_date,
            "p": p,
            "d": d,
            "q": q,
            "seasonal": seasonal,
        }
        models.append(
            metadata
            | _build_model_state(
                totals, d, ar, ma, fit.errors[-lengths[index] :, index]
            )
        )
    return pd.DataFrame(models)


def _build_model_state(
    totals: np.ndarray, d: int, ar: np.ndarray, ma: np.ndarray, residuals: np.ndarray
) -> dict[str, Any]:
    """Return the coefficients, fit statistics and state :func:`forecast_series` needs to continue from the last day."""
    level = 0.0 if d else totals.mean()
    weights = -np.convolve([1.0, *-ar], np.poly([1] * d))[1:]
    latest_residuals = np.pad(residuals[::-1], (0, len(ma)))
    return {
        "ar": ar,
        "ma": ma,
        "level": level,
        "observations": len(residuals),
        "sse": np.sum(residuals**2),
        "weights": weights,
        "recent": totals[::-1][: len(weights)] - level,
        "pending": [
            ma[step:] @ latest_residuals[: len(ma) - step] for step in range(len(ma))
        ],
    }


def forecast_series(models: DataFrame, horizon: int) -> DataFrame:
    """Expand each model row to the next ``horizon`` dates ``ds``, adding ``yhat`` and its 95% prediction interval."""
    forecast = evaluate_recurrence(
        F.col("weights"), F.col("recent"), F.col("pending"), horizon
    )
    # The psi weights (impulse response) propagate one day's error to later days, which widens the interval.
    psi_weights = evaluate_recurrence(
        F.col("weights"), F.array(), F.array_prepend("ma", 1.0), horizon
    )
    psi_prefix = F.slice("carry_over", 1, F.col("step") + 1)
    margin = Z_95_PERCENT * F.sqrt(
        dot(psi_prefix, psi_prefix) * F.col("sse") / F.col("observations")
    )
    yhat = F.col("level") + F.col("value")
    return (
        models.withColumn("carry_over", psi_weights)
        .select("*", F.posexplode(forecast).alias("step", "value"))
        .select(
            *models.columns,
            F.date_add("last_date", F.col("step") + 1).alias("ds"),
            yhat.alias("yhat"),
            (yhat - margin).alias("yhat_lower"),
            (yhat + margin).alias("yhat_upper"),
        )
    )


@dataclass(frozen=True)
class ArimaModel(SavedModel):
    """ARIMA model for a single series, stored as one output row of :func:`fit_series`."""

    row: dict[str, Any]

    @classmethod
    def fit(cls, series: DataFrame, orders: Orders = DEFAULT_ORDERS) -> ArimaModel:
        """Fit a series with ``ds`` and ``actual`` columns. It must have a row for every date."""
        days = F.sort_array(
            F.collect_list(
                F.struct("ds", F.col("actual").cast("double").alias("total"))
            )
        )
        aggregated_df = series.agg(
            F.lit("all").alias("account_id"),
            F.min("ds").alias("first_date"),
            days["total"].alias("totals"),
        )
        fitted = fit_series(
            aggregated_df.where(F.size("totals") > max(1, *orders.d)), orders
        ).collect()
        if not fitted:
            raise NotEnoughDataError(
                "An ARIMA model needs at least two days, and three to difference twice"
            )
        return cls({**fitted[0].asDict(), "last_date": fitted[0].last_date.isoformat()})

    def forecast(self, spark: SparkSession, horizon: int) -> DataFrame:
        """Return ``yhat`` and its prediction interval for the ``horizon`` dates after the training series."""
        model = create_literal_df(spark, [self.row], MODEL_SCHEMA)
        return forecast_series(model, horizon).select(
            "ds", "yhat", "yhat_lower", "yhat_upper"
        )
