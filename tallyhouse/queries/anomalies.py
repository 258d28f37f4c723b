"""Anomaly detection queries for transactions and daily totals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_date_range
from tallyhouse.jobs import evaluation, training
from tallyhouse.operators import anomalies, scores
from tallyhouse.operators.features import CONTEXT_FEATURES, FEATURE_SETS
from tallyhouse.queries.support import ledger, model_result, create_scratch_model_store
from tallyhouse.sources.inputs import read_table

PRODUCTION_DETECTOR = "isolation_forest_production"
LAST_TRAINING_DAY = date(2024, 12, 31)

_DETECTION_SCHEMA = "anomaly_score double, threshold double, is_anomaly boolean"


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is an outlier by global z-score."""
    return anomalies.zscore_anomalies(ledger(spark, data_dir))


def daily_anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily total against all days and rank the anomalies."""
    return anomalies.daily_anomaly_monitor(ledger(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the 95th percentile of the stored anomaly scores per daily run."""
    return scores.score_summary(read_table(spark, data_dir, "stored_predictions"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the stored anomaly scores, overall and for normal and flagged rows."""
    return scores.score_histogram(read_table(spark, data_dir, "stored_predictions"))


def prediction_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category accuracy, accuracy drift and data freshness for each daily prediction run."""
    return scores.prediction_drift(
        read_table(spark, data_dir, "stored_predictions"), ledger(spark, data_dir)
    )


@model_result(
    "model_name string, score_group string, bin_no int, bin_low double, bin_high double, score_count bigint, "
    "threshold double"
)
def detector_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both detectors and build their score histograms, overall and for normal and flagged rows."""
    return evaluation.compute_detector_diagnostics(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result("tx_id string, standardized array<double>, min_max array<double>")
def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly features, standardized for the isolation forest and min-max scaled for the autoencoder."""
    return training.scale_features(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "tx_id string, amount decimal(15,2), amount_log double, hour_of_day int, day_of_week int, "
    "anomaly_score double, is_anomaly boolean"
)
def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the daily pipeline's isolation forest on amount and time features and score every transaction."""
    df = ledger(spark, data_dir)
    store = create_scratch_model_store(spark)
    feature_set = FEATURE_SETS["basic"]
    return training.train_isolation_forest(
        df, store, features=feature_set, keep=["tx_id", *feature_set.columns]
    )


@model_result(
    f"tx_id string, amount decimal(15,2), rolling_avg_7d double, category_frequency bigint, {_DETECTION_SCHEMA}"
)
def account_context_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with an isolation forest that also uses the account's trailing seven-day activity."""
    df = ledger(spark, data_dir)
    store = create_scratch_model_store(spark)
    output_cols = ["tx_id", "amount", *CONTEXT_FEATURES]
    return training.train_isolation_forest(
        df, store, features=FEATURE_SETS["context"], keep=output_cols
    )


@model_result(f"tx_id string, amount decimal(15,2), {_DETECTION_SCHEMA}")
def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with an isolation forest trained on all anomaly features."""
    return training.train_isolation_forest(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(f"tx_id string, {_DETECTION_SCHEMA}")
def reconstruction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's autoencoder reconstruction error and flag the highest 5%."""
    return training.train_autoencoder(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "contamination_pct int, total_records bigint, threshold double, anomalies_detected bigint, "
    "anomaly_rate double, mean_anomaly_score double, is_best boolean"
)
def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the threshold and the number of flagged transactions for each contamination value."""
    return training.sweep_contamination(ledger(spark, data_dir))


@model_result(
    f"tx_id string, amount decimal(15,2), model_name string, {_DETECTION_SCHEMA}"
)
def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on pre-2025 transactions, load it by name and score transactions from 2025 onward."""
    df = ledger(spark, data_dir)
    store = create_scratch_model_store(spark)
    training_df = df.filter(in_date_range(None, LAST_TRAINING_DAY))
    scoring_df = df.filter(in_date_range(LAST_TRAINING_DAY + timedelta(days=1), None))
    training.train_isolation_forest(
        training_df, store, PRODUCTION_DETECTOR, FEATURE_SETS["basic"], keep=()
    )
    return training.score_transactions(scoring_df, store, PRODUCTION_DETECTOR)
