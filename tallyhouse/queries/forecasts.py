"""Spending forecasts and their accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import forecasting
from tallyhouse.models import backtest, daily_regression, seasonal
from tallyhouse.models.arima import SEARCHED_ORDERS
from tallyhouse.operators import scores, trends
from tallyhouse.operators.series import daily_series, holiday_dates
from tallyhouse.queries.support import ledger, model_result, create_scratch_model_store
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import read_table

RESIDUAL_BINS = 30
HOLIDAY_COUNTRY = "US"


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily history with a 30-day linear trend forecast and the projected change."""
    return trends.linear_trend_forecast(ledger(spark, data_dir))


def cash_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each account's recent cash flow 30 days ahead, with a 95% interval."""
    return trends.cash_flow_forecast(ledger(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each logged forecast run."""
    return trends.forecast_accuracy(
        read_table(spark, data_dir, "forecast_points"), ["run_id"]
    )


@model_result(
    "tx_date date, total_amount decimal(25,2), transaction_count bigint, rolling_3d double, "
    "rolling_7d double, data_split string, predicted double, mse double, rmse double, r2 double"
)
def train_daily_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily spending on calendar and rolling features, holding out the last 20% of days for testing."""
    return forecasting.train_daily_regression(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "forecast_date date, polynomial_pred double, rf_pred double, predicted_amount double, "
    "confidence_lower double, confidence_upper double"
)
def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of total spending by averaging a quadratic regression and a random forest."""
    return daily_regression.ensemble_forecast(ledger(spark, data_dir))


@model_result(
    "ds date, actual decimal(25,2), yhat double, yhat_lower double, yhat_upper double"
)
def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily spending and a 30-day forecast from trend and seasonality, with an 80% interval."""
    return forecasting.train_seasonal_model(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "ds date, actual decimal(25,2), holidays string, holiday_effect double, yhat double, yhat_lower double, "
    "yhat_upper double"
)
def holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals and a 30-day forecast from trend, seasonality and US holidays, with an 80% interval."""
    holidays = holiday_dates(
        read_table(spark, data_dir, "public_holidays"), HOLIDAY_COUNTRY
    )
    return forecasting.train_seasonal_model(
        ledger(spark, data_dir), create_scratch_model_store(spark), holidays=holidays
    )


def account_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spending and a 30-day forecast from one seasonal model per account, with an 80% interval."""
    return forecasting.train_account_seasonal_models(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "ds date, actual decimal(25,2), trend double, yearly double, monthly double, weekly double, "
    "residual double"
)
def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose total daily spending into trend, seasonality (yearly, monthly and weekly) and residuals."""
    return seasonal.decompose(materialize(daily_series(ledger(spark, data_dir))))


def forecast_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the seasonal model's in-sample residuals."""
    components_df = seasonal_components(spark, data_dir).withColumn(
        "model_name", F.lit("seasonal")
    )
    return scores.histograms(
        materialize(components_df),
        "model_name",
        "residual",
        F.lit(RESIDUAL_BINS),
        "day_count",
    )


@model_result("ds date, actual decimal(25,2), predicted_amount double")
def sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each daily total from the previous 30 days, then forecast 30 days ahead recursively."""
    return forecasting.train_sequence_model(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of spending with one ARIMA(1,1,1) model per account."""
    return forecasting.train_account_arima(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    ).select(
        "account_id",
        "forecast_date",
        "predicted_amount",
        F.col("ar")[0].alias("phi"),
        F.col("ma")[0].alias("theta"),
        "sse",
        "aic",
        "bic",
    )


def auto_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of spending with a 95% interval, selecting the best ARIMA order for each account."""
    df = ledger(spark, data_dir)
    store = create_scratch_model_store(spark)
    return forecasting.train_account_arima(df, store, orders=SEARCHED_ORDERS).select(
        "account_id",
        "forecast_date",
        "predicted_amount",
        "lower_bound",
        "upper_bound",
        "p",
        "d",
        "q",
        "seasonal",
        "aic",
    )


@model_result(
    "model_name string, ds date, actual decimal(25,2), predicted double, rmse double, mae double, "
    "model_rank int"
)
def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four forecasting models, using the last 30 days as the holdout set."""
    return backtest.forecast_backtest(ledger(spark, data_dir))
