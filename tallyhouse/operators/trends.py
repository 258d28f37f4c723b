"""Per-account linear trend forecasts and general forecast accuracy metrics."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.stats import is_finite, mean, coalesce_zero, population_std
from tallyhouse.operators.spending import daily_totals

HORIZON_DAYS = 30
Z_95_PERCENT = 1.96


def linear_trend_forecast(
    transactions: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = 7
) -> DataFrame:
    """Return each account's historical daily totals and a least-squares linear forecast, clipped at 0.

    ``trend_change_pct`` is the percentage change from the historical mean to the forecast mean.
    """

    def make_point(day: Column, amount: Column) -> Column:
        return F.struct(day.alias("series_date"), amount.alias("amount"))

    def predict(days_ahead: Column) -> Column:
        day = F.date_add("last_date", days_ahead)
        trend_value = F.col("level") + F.col("slope") * (
            F.unix_date(day) - F.col("middle_day")
        )
        return make_point(day, F.greatest(trend_value, F.lit(0.0)))

    amount = F.col("total_amount").cast("double")
    epoch_day = F.unix_date("tx_date")
    trends = (
        daily_totals(transactions, ["account_id"])
        .groupBy("account_id")
        .agg(
            F.collect_list(make_point(F.col("tx_date"), amount)).alias("history"),
            F.max("tx_date").alias("last_date"),
            F.avg(epoch_day).alias("middle_day"),
            mean("total_amount").alias("level"),
            F.regr_slope(amount, epoch_day).alias("slope"),
        )
        .filter(F.size("history") >= min_days)
        .withColumn(
            "future", F.transform(F.sequence(F.lit(1), F.lit(horizon)), predict)
        )
    )
    level = F.col("level")
    forecast_level = (
        F.aggregate("future", F.lit(0.0), lambda acc, point: acc + point.amount)
        / horizon
    )
    row_type = F.when(F.col("series_date") > F.col("last_date"), "Predicted").otherwise(
        "Historical"
    )
    return (
        trends.withColumn(
            "trend_change_pct",
            coalesce_zero(F.when(level > 0, 100 * (forecast_level - level) / level)),
        )
        .select("*", F.inline(F.concat("history", "future")))
        .select(
            "account_id",
            "series_date",
            row_type.alias("row_type"),
            "amount",
            "trend_change_pct",
        )
    )


def cash_flow_forecast(
    transactions: DataFrame, horizon: int = HORIZON_DAYS, recent_days: int = 30
) -> DataFrame:
    """Extrapolate each account's latest daily total using the slope of its recent active days, with a 95% interval."""
    recency_window = Window.partitionBy("account_id").orderBy(F.desc("tx_date"))
    amount = F.col("total_amount").cast("double")
    trends = (
        daily_totals(transactions, ["account_id"])
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= recent_days)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("days"),
            F.max("tx_date").alias("last_date"),
            F.max_by(amount, "tx_date").alias("last_total"),
            F.regr_slope(amount, -F.col("age")).alias("trend"),
            (Z_95_PERCENT * population_std(amount)).alias("margin"),
        )
        .filter(F.col("days") == recent_days)
    )
    forecast = F.col("last_total") + F.col("trend") * F.col("ahead")
    return trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "account_id",
        F.date_add("last_date", "ahead").alias("forecast_date"),
        "trend",
        forecast.alias("forecast_value"),
        (forecast - F.col("margin")).alias("lower_bound"),
        (forecast + F.col("margin")).alias("upper_bound"),
    )


def forecast_accuracy(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`accuracy_metrics` per ``keys`` group from the ``actual`` and ``predicted`` columns."""
    metrics = accuracy_metrics("actual", "predicted")
    return predictions.groupBy(*keys).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def accuracy_metrics(actual_col: str, predicted_col: str) -> dict[str, Column]:
    """Return aggregate expressions for MAPE, RMSE, MAE and R-squared over rows where both values are finite."""
    actual = F.when(
        is_finite(actual_col) & is_finite(predicted_col),
        F.col(actual_col).cast("double"),
    )
    error = actual - F.col(predicted_col)
    mse = F.avg(error**2)
    return {
        "point_count": F.count(error),
        "skipped_count": F.count("*") - F.count(error),
        "mape": 100
        * F.avg(
            F.abs(error) / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
        ),
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": 1 - F.try_divide(mse, population_std(actual) ** 2),
    }
