"""Forecaster training jobs. Each job saves its model, records its run and returns its results."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import UnknownModelError
from tallyhouse.models import arima, daily_regression
from tallyhouse.models.account_seasonal import (
    predict_account_seasonal,
    fit_account_seasonal_models,
)
from tallyhouse.models.daily_regression import DailyRegression, build_training_data
from tallyhouse.models.seasonal import SeasonalModel
from tallyhouse.models.sequence import SequenceModel
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.series import daily_series
from tallyhouse.operators.trends import HORIZON_DAYS, accuracy_metrics
from tallyhouse.session import run_concurrently, configured, materialize
from tallyhouse.sources.exports import write_csv
from tallyhouse.sources.tables import Table

# Spark's default Arrow batch size assumes narrow rows, but each row here holds an account's full history.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def train_daily_regression(
    transactions: DataFrame, store: ModelStore, name: str = "daily_regression"
) -> DataFrame:
    """Fit daily totals on a chronological training split. Returns predictions for all days, with test metrics."""
    dataset = materialize(build_training_data(transactions))
    model = DailyRegression.fit(dataset.filter("data_split = 'train'"))
    predictions = dataset.withColumn("predicted", model.prediction())
    metric_exprs = accuracy_metrics("total_amount", "predicted")
    rmse, r2 = (
        predictions.filter("data_split = 'test'")
        .agg(metric_exprs["rmse"], metric_exprs["r2"])
        .first()
    )
    metrics = {"mse": rmse**2, "rmse": rmse, "r2": r2}
    params = {"version": store.save(name, model), "features": daily_regression.FEATURES}
    store.record_run(name, params, metrics)
    return predictions.select(
        "tx_date",
        "total_amount",
        "transaction_count",
        "rolling_3d",
        "rolling_7d",
        "data_split",
        "predicted",
        *[
            F.lit(value).cast("double").alias(metric)
            for metric, value in metrics.items()
        ],
    )


def train_seasonal_model(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "seasonal",
    horizon: int = HORIZON_DAYS,
    mode: str = "additive",
    holidays: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Fit the seasonal model to daily totals. Returns in-sample predictions and a ``horizon``-day forecast.

    The forecast is also written as CSV to ``forecasts/NAME/VERSION`` in the store. If ``holidays`` dates are
    given, a separate effect is fitted for each holiday and included in the result.
    """
    series = materialize(daily_series(transactions))
    model = SeasonalModel.fit(series, mode, holidays)
    forecast = model.forecast(store.spark, horizon)
    predictions = model.predict(series).unionByName(forecast, allowMissingColumns=True)
    version = store.save(name, model)
    params = {
        "version": version,
        "mode": mode,
        "horizon": horizon,
        "first_date": model.first_date,
    }
    run_concurrently(
        store.spark,
        lambda: write_csv(forecast, f"{store.root}/forecasts/{name}/{version}"),
        lambda: store.record_run(
            name, params, predictions.agg(*_forecast_metrics()).first().asDict()
        ),
    )
    return predictions if holidays is None else model.holiday_effects(predictions)


def train_account_seasonal_models(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "account_seasonal",
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit a seasonal model per account. Returns in-sample predictions and a ``horizon``-day forecast for each.

    Models are written to the store's ``NAME`` table, per-account statistics and error metrics to
    ``NAME_metrics``, and forecasts as CSV to ``forecasts/NAME/RUN``.
    """
    models = store.table(name)
    with configured(transactions.sparkSession, _SMALL_BATCH_CONF):
        models.replace(fit_account_seasonal_models(transactions))
    predictions = predict_account_seasonal(models.read(), horizon)
    run_id = store.record_run(name, {"horizon": horizon}, {})
    run_concurrently(
        store.spark,
        lambda: write_csv(
            _forecast_accounts(models, horizon),
            f"{store.root}/forecasts/{name}/{run_id}",
        ),
        lambda: store.table(f"{name}_metrics").replace(
            predictions.groupBy("account_id").agg(*_forecast_metrics())
        ),
    )
    return predictions


def train_sequence_model(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "sequence",
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit the sequence model to daily totals. Returns in-sample predictions and a ``horizon``-day forecast."""
    series = materialize(daily_series(transactions))
    model = SequenceModel.fit(series)
    predictions = model.predict(series).unionByName(
        model.forecast(store.spark, horizon), allowMissingColumns=True
    )
    params = {
        "version": store.save(name, model),
        "lookback": len(model.weights),
        "horizon": horizon,
    }
    store.record_run(
        name, params, predictions.agg(*_forecast_metrics()).first().asDict()
    )
    return predictions.withColumnRenamed("yhat", "predicted_amount")


def _forecast_metrics() -> list[Column]:
    """Return aggregate expressions for training series statistics, in-sample errors and forecast statistics."""
    forecast = F.when(F.col("actual").isNull(), F.col("yhat"))
    statistics = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    return [
        *[
            agg_fn(F.col("actual").cast("double")).alias(f"series_{name}")
            for name, agg_fn in statistics.items()
        ],
        *[
            metric.alias(f"train_{name}")
            for name, metric in accuracy_metrics("actual", "yhat").items()
        ],
        *[
            agg_fn(forecast).alias(f"forecast_{name}")
            for name, agg_fn in statistics.items()
        ],
    ]


def train_account_arima(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "account_arima",
    horizon: int = HORIZON_DAYS,
    orders: arima.Orders = arima.DEFAULT_ORDERS,
) -> DataFrame:
    """Fit an ARIMA model per account, save the models as a table and forecast from that table."""
    store.table(name).replace(arima.fit_account_models(transactions, orders))
    store.record_run(name, {**asdict(orders), "horizon": horizon}, {})
    return _forecast_accounts(store.table(name), horizon)


def _forecast_accounts(models: Table, horizon: int) -> DataFrame:
    models_df = models.read()
    if "margin" in models_df.columns:
        return (
            predict_account_seasonal(models_df, horizon)
            .filter("actual IS NULL")
            .drop("actual")
        )
    return arima.forecast_series(models_df, horizon).withColumnsRenamed(
        {
            "ds": "forecast_date",
            "yhat": "predicted_amount",
            "yhat_lower": "lower_bound",
            "yhat_upper": "upper_bound",
        }
    )


def forecast_with_saved_model(
    store: ModelStore, name: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the next ``horizon`` days using the saved forecaster or per-account model table ``name``."""
    if store.table(name).exists():
        return _forecast_accounts(store.table(name), horizon)
    model = store.load(name)
    if not hasattr(model, "forecast"):
        raise UnknownModelError(
            f"The model {name!r} is a {type(model).__name__}, not a forecaster"
        )
    return model.forecast(store.spark, horizon)
