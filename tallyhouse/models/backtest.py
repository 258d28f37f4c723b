"""Backtesting of forecast models on a holdout period."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.stats import mean
from tallyhouse.models.arima import ArimaModel
from tallyhouse.models.seasonal import SeasonalModel
from tallyhouse.operators.series import daily_series, generate_future_dates
from tallyhouse.operators.trends import HORIZON_DAYS
from tallyhouse.session import run_concurrently, materialize_with_metrics


def forecast_backtest(
    transactions: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the last ``horizon`` daily totals and return four models' predictions and error metrics.

    The mean and a linear trend serve as baselines for the seasonal and ARIMA models.
    """
    spark = transactions.sparkSession
    series, num_days, last_date = materialize_with_metrics(
        daily_series(transactions), F.count("*"), F.max("ds")
    )
    if num_days < 3 * horizon:
        raise NotEnoughDataError(
            f"The series has {num_days} days, but {3 * horizon} are needed"
        )
    cutoff_date = last_date - timedelta(days=horizon)
    train_df = series.filter(F.col("ds") <= cutoff_date)

    day_offset = F.datediff("ds", F.lit(cutoff_date))
    baselines = train_df.agg(
        mean("actual"),
        F.regr_intercept("actual", day_offset),
        F.regr_slope("actual", day_offset),
    )
    (level, intercept, slope), seasonal, arima = run_concurrently(
        spark,
        baselines.first,
        lambda: SeasonalModel.fit(train_df),
        lambda: ArimaModel.fit(train_df),
    )
    future = generate_future_dates(spark, cutoff_date, horizon)
    forecasts = {
        "mean": future.withColumn("yhat", F.lit(level)),
        "linear": future.withColumn(
            "yhat", F.greatest(intercept + slope * day_offset, F.lit(0.0))
        ),
        "seasonal": seasonal.forecast(spark, horizon),
        "arima": arima.forecast(spark, horizon),
    }
    predictions = reduce(
        DataFrame.unionByName,
        [
            forecast.select(
                F.lit(name).alias("model_name"), "ds", F.col("yhat").alias("predicted")
            )
            for name, forecast in forecasts.items()
        ],
    )
    error = F.col("actual") - F.col("predicted")
    model_window = Window.partitionBy("model_name")
    return (
        predictions.join(series.filter(F.col("ds") > cutoff_date), "ds")
        .select("model_name", "ds", "actual", "predicted")
        .withColumns(
            {
                "rmse": F.sqrt(F.avg(error**2).over(model_window)),
                "mae": F.avg(F.abs(error)).over(model_window),
            }
        )
        .withColumn(
            "model_rank", F.dense_rank().over(Window.orderBy("rmse", "model_name"))
        )
    )
