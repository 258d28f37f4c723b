"""Feature tables and regularly spaced time series for model training."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import features, recurring, series
from tallyhouse.queries.support import ledger


def detect_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag charges whose merchant and amount recur within 30 days."""
    return recurring.detect_recurring(ledger(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features, the change from the previous transaction and the rank within the day."""
    return features.transaction_features(ledger(spark, data_dir))


def account_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log amount, the account's seven-day rolling mean and the category frequency."""
    return features.account_rolling_features(ledger(spark, data_dir))


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 features used to train the anomaly detectors."""
    return features.anomaly_features(ledger(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for monitoring and anomaly detection."""
    return features.daily_features(ledger(spark, data_dir))


def resample_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each account's spending into gap-filled daily, weekly and monthly time series."""
    return series.resample_spending(ledger(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 30-day input windows and next-day targets for each account."""
    return series.sequence_windows(ledger(spark, data_dir))


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's daily time series and most recent spending."""
    return series.series_statistics(ledger(spark, data_dir))
