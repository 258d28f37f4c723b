"""Regression models that predict daily totals from calendar and rolling features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.stats import safe_divide
from tallyhouse.functions.vectors import dot
from tallyhouse.models.base import SavedModel
from tallyhouse.models.least_squares import fit_least_squares
from tallyhouse.models.regression_forest import fit_predict_forest
from tallyhouse.operators.series import generate_future_dates
from tallyhouse.operators.spending import daily_totals
from tallyhouse.operators.trends import HORIZON_DAYS
from tallyhouse.session import run_concurrently, materialize_with_metrics

FEATURES = (
    "day_of_week",
    "month_no",
    "day_of_month",
    "rolling_3d",
    "rolling_7d",
    "transaction_count",
)
TRAIN_PERCENT = 80

ENSEMBLE_MIN_DAYS = 14
ENSEMBLE_BAND_ABOVE_DAYS = 20


def build_training_data(transactions: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for each date with transactions. ``data_split`` marks the latest 20% as the test set."""
    date_window = Window.orderBy("tx_date")

    def rolling_mean(num_days: int) -> Column:
        trailing_window = date_window.rowsBetween(1 - num_days, 0)
        return safe_divide(
            F.sum("total_amount").over(trailing_window),
            F.count("*").over(trailing_window),
        )

    total_days = F.count("*").over(Window.partitionBy())
    is_train = F.row_number().over(date_window) * 100 <= total_days * TRAIN_PERCENT
    return daily_totals(transactions).withColumns(
        {
            "day_of_week": F.weekday("tx_date"),
            "month_no": F.month("tx_date"),
            "day_of_month": F.dayofmonth("tx_date"),
            "rolling_3d": rolling_mean(3),
            "rolling_7d": rolling_mean(7),
            "data_split": F.when(is_train, "train").otherwise("test"),
        }
    )


@dataclass(frozen=True)
class DailyRegression(SavedModel):
    """Ordinary least squares model. ``weights`` holds the intercept, then one coefficient for each of ``FEATURES``."""

    weights: list[float]

    @classmethod
    def fit(cls, daily_df: DataFrame) -> DailyRegression:
        return cls(fit_least_squares(daily_df, cls._terms(), F.col("total_amount")))

    def prediction(self) -> Column:
        return dot(self._terms(), F.lit(self.weights))

    @staticmethod
    def _terms() -> Column:
        return F.array(F.lit(1.0), *FEATURES)


def ensemble_forecast(
    transactions: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily totals by averaging a quadratic regression and a random forest on calendar features.

    The confidence band's half-width is a forest's mean absolute error on a holdout of the latest 20% of days.
    """
    spark = transactions.sparkSession
    daily_df = build_training_data(transactions).select(
        "tx_date", "total_amount", "data_split"
    )
    daily_df, num_days, first_date, last_date = materialize_with_metrics(
        daily_df, F.count("*"), F.min("tx_date"), F.max("tx_date")
    )
    if num_days < ENSEMBLE_MIN_DAYS:
        raise NotEnoughDataError(
            f"There are {num_days} days with spending, but {ENSEMBLE_MIN_DAYS} are needed"
        )
    history = _with_calendar_terms(
        daily_df.withColumnRenamed("tx_date", "ds"), first_date
    )
    future = _with_calendar_terms(
        generate_future_dates(spark, last_date, horizon), first_date
    )
    total = F.col("total_amount")

    def compute_holdout_mae() -> float | None:
        if num_days <= ENSEMBLE_BAND_ABOVE_DAYS:
            return None
        test_predictions = fit_predict_forest(
            history.withColumn("target", F.when(F.col("data_split") == "train", total))
        )
        return (
            history.join(test_predictions, "ds")
            .agg(F.avg(F.abs(total - F.col("prediction"))))
            .first()[0]
        )

    weights, mae = run_concurrently(
        spark,
        lambda: fit_least_squares(history, F.col("quadratic_terms"), total),
        compute_holdout_mae,
    )
    forest_forecast = fit_predict_forest(
        history.withColumn("target", total).unionByName(
            future, allowMissingColumns=True
        )
    )
    quadratic_pred = dot(F.col("quadratic_terms"), F.lit(weights))
    forest_pred = F.col("prediction")
    zero = F.lit(0.0)
    margin = F.lit(mae).cast("double")
    predicted = F.greatest((quadratic_pred + forest_pred) / 2, zero)
    return future.join(forest_forecast, "ds").select(
        F.col("ds").alias("forecast_date"),
        F.greatest(quadratic_pred, zero).alias("polynomial_pred"),
        F.greatest(forest_pred, zero).alias("rf_pred"),
        predicted.alias("predicted_amount"),
        (predicted - margin).alias("confidence_lower"),
        (predicted + margin).alias("confidence_upper"),
    )


def _with_calendar_terms(df: DataFrame, first_date: date) -> DataFrame:
    calendar_features = (
        F.datediff("ds", F.lit(first_date)),
        F.weekday("ds"),
        F.dayofmonth("ds"),
        F.month("ds"),
    )
    predictors = [predictor.cast("double") for predictor in calendar_features]
    quadratic_terms = [
        a * b for a, b in combinations_with_replacement([F.lit(1.0), *predictors], 2)
    ]
    return df.withColumns(
        {"features": F.array(*predictors), "quadratic_terms": F.array(*quadratic_terms)}
    )
