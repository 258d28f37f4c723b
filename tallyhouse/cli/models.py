"""Commands that train, apply and manage models."""

from __future__ import annotations

from datetime import date
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.cli.options import (
    Contamination,
    Feed,
    Horizon,
    ModelName,
    Models,
    Output,
    Runs,
    RunTime,
    Transactions,
)
from tallyhouse.jobs import evaluation, forecasting, registry, training
from tallyhouse.jobs.daily_models import run_daily_models
from tallyhouse.jobs.experiments import run_experiments
from tallyhouse.models import (
    arima,
    autoencoder,
    isolation_forest,
    memo_classifier,
    seasonal,
)
from tallyhouse.models.backtest import forecast_backtest
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.features import FEATURE_SETS
from tallyhouse.operators.reports import RETENTION_DAYS
from tallyhouse.operators.selection import TransactionFilter
from tallyhouse.operators.series import holiday_dates
from tallyhouse.operators.trends import HORIZON_DAYS
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.sources.inputs import read_feed, read_location, read_transactions
from tallyhouse.sources.tables import Table


def train_classifier(
    spark: SparkSession,
    feed: Feed,
    models: Models,
    name: ModelName = "category_classifier",
    forest_rows: Annotated[
        int, "most rows that the trees are grown on"
    ] = memo_classifier.FOREST_ROWS,
    max_depth: Annotated[int, "greatest depth of a tree"] = memo_classifier.MAX_DEPTH,
) -> DataFrame:
    """Train a classifier that predicts a transaction's category from its memo."""
    df = read_feed(spark, feed)
    store = ModelStore(spark, models)
    return training.train_category_classifier(
        df, store, name=name, forest_rows=forest_rows, max_depth=max_depth
    )


def train_forest(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "isolation_forest",
    features: Annotated[Literal[*FEATURE_SETS], "the features to learn from"] = "full",
    contamination: Contamination = isolation_forest.CONTAMINATION,
) -> DataFrame:
    """Train an isolation forest that flags anomalous transactions."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return training.train_isolation_forest(
        df, store, name, FEATURE_SETS[features], contamination
    )


def train_autoencoder(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "autoencoder",
    encoding_dim: Annotated[
        int, "numbers that a row is compressed to"
    ] = autoencoder.ENCODING_DIM,
    contamination: Contamination = autoencoder.CONTAMINATION,
) -> DataFrame:
    """Train an autoencoder that flags the transactions with the highest reconstruction error."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return training.train_autoencoder(df, store, name, encoding_dim, contamination)


def train_regression(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "daily_regression",
) -> DataFrame:
    """Fit a regression of daily totals on calendar and rolling features."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return forecasting.train_daily_regression(df, store, name)


def train_seasonal(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "seasonal",
    horizon: Horizon = HORIZON_DAYS,
    mode: Annotated[
        Literal[*seasonal.MODES], "how the waves combine with the trend"
    ] = "additive",
    holidays: Annotated[str | None, "location of a calendar of public holidays"] = None,
    country: Annotated[str, "whose holidays in that calendar count"] = "US",
) -> DataFrame:
    """Fit a trend with yearly, monthly and weekly seasonality to the daily totals."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    dates = (
        holiday_dates(read_location(spark, holidays, schemas.PUBLIC_HOLIDAYS), country)
        if holidays
        else None
    )
    return forecasting.train_seasonal_model(df, store, name, horizon, mode, dates)


def train_account_seasons(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "account_seasonal",
    horizon: Horizon = HORIZON_DAYS,
) -> DataFrame:
    """Fit a seasonal model per account and generate forecasts."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return forecasting.train_account_seasonal_models(df, store, name, horizon)


def train_sequence(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "sequence",
    horizon: Horizon = HORIZON_DAYS,
) -> DataFrame:
    """Train a sequence model that predicts each daily total from the previous 30."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return forecasting.train_sequence_model(df, store, name, horizon)


def train_arima(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    name: ModelName = "account_arima",
    horizon: Horizon = HORIZON_DAYS,
    ar_terms: Annotated[int, "the order p"] = 1,
    differences: Annotated[Literal[0, 1, 2], "the order d"] = 1,
    ma_terms: Annotated[int, "the order q"] = 1,
    search: Annotated[bool, "search each account's orders instead"] = False,
) -> DataFrame:
    """Fit an ARIMA model per account and generate forecasts."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    orders = (
        arima.SEARCHED_ORDERS
        if search
        else arima.Orders.fixed(ar_terms, differences, ma_terms)
    )
    return forecasting.train_account_arima(df, store, name, horizon, orders)


def score(
    spark: SparkSession, transactions: Transactions, models: Models, name: ModelName
) -> DataFrame:
    """Score transactions with a saved anomaly detector."""
    df = read_transactions(spark, transactions)
    store = ModelStore(spark, models)
    return training.score_transactions(df, store, name)


def forecast(
    spark: SparkSession,
    models: Models,
    name: ModelName,
    horizon: Horizon = HORIZON_DAYS,
) -> DataFrame:
    """Forecast with a saved model; the training data is not required."""
    return forecasting.forecast_with_saved_model(
        ModelStore(spark, models), name, horizon
    )


def backtest(
    spark: SparkSession, transactions: Transactions, horizon: Horizon = HORIZON_DAYS
) -> DataFrame:
    """Compare the forecasting models on a holdout set of the most recent days."""
    return forecast_backtest(read_transactions(spark, transactions), horizon)


def diagnose_detectors(
    spark: SparkSession, transactions: Transactions, models: Models
) -> DataFrame:
    """Train both detectors and save their score histograms."""
    return evaluation.compute_detector_diagnostics(
        read_transactions(spark, transactions), ModelStore(spark, models)
    )


def evaluate_detectors(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    known: Annotated[
        str, "location of text files with the id of one true anomaly on each line"
    ],
) -> DataFrame:
    """Train both detectors and measure their precision, recall and F1 on known anomalies."""
    anomalies_df = (
        spark.read.text(known)
        .selectExpr("value AS tx_id", "true AS is_known")
        .distinct()
    )
    df = join_lookup(
        read_transactions(spark, transactions), anomalies_df, ["tx_id"], "tx_id"
    ).fillna({"is_known": False})
    return evaluation.evaluate_detectors(df, ModelStore(spark, models), "is_known")


def validate_models(
    spark: SparkSession, transactions: Transactions, models: Models
) -> DataFrame:
    """Compute validation loss for the autoencoder and the sequence model on the latest 20% of examples."""
    return evaluation.validate_models(
        read_transactions(spark, transactions), ModelStore(spark, models)
    )


def daily_models(
    spark: SparkSession,
    transactions: Transactions,
    models: Models,
    run_time: RunTime,
    filters: TransactionFilter,
) -> DataFrame:
    """Train the detector and two forecasters, write the daily report and expire old reports."""
    df = filters.apply(read_transactions(spark, transactions))
    return run_daily_models(df, ModelStore(spark, models), run_time)


def experiments(
    spark: SparkSession, transactions: Transactions, models: Models
) -> DataFrame:
    """Sweep detector and forecaster hyperparameters and promote the best models."""
    return run_experiments(
        read_transactions(spark, transactions), ModelStore(spark, models)
    )


def list_runs(spark: SparkSession, models: Models) -> DataFrame:
    """Show the recorded training runs, newest first."""
    return ModelStore(spark, models).runs().orderBy(F.desc("recorded_at"))


def compare_runs(spark: SparkSession, runs: Runs, output: Output) -> DataFrame:
    """Write a JSON report of the best logged run per sweep and model family."""
    return registry.compare_model_runs(
        read_location(spark, runs, schemas.MODEL_RUNS), output
    )


def promote(
    spark: SparkSession,
    runs: Runs,
    versions: Annotated[str, "location of the registry"],
) -> None:
    """Register the best models from each account's latest sweep as Production versions."""
    registry.promote_best_models(
        read_location(spark, runs, schemas.MODEL_RUNS), Table(spark, versions)
    )


def expire_reports(
    spark: SparkSession,
    reports: Annotated[str, "location of the table of evaluation reports"],
    run_date: Annotated[date, "the day from which ages are counted"],
    keep_days: Annotated[int, "days for which a report is kept"] = RETENTION_DAYS,
) -> None:
    """Remove dated evaluation reports past the retention period and list the folders that can be deleted."""
    for folder in registry.expire_old_reports(
        Table(spark, reports), run_date, keep_days
    ):
        print(folder)


COMMANDS = (
    train_classifier,
    train_forest,
    train_autoencoder,
    train_regression,
    train_seasonal,
    train_account_seasons,
    train_sequence,
    train_arima,
    score,
    forecast,
    backtest,
    diagnose_detectors,
    evaluate_detectors,
    validate_models,
    daily_models,
    experiments,
    list_runs,
    compare_runs,
    promote,
    expire_reports,
)
