"""Score transactions and write the results to the predictions table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.categories import MODEL_LABELS
from tallyhouse.models.detector import Detector
from tallyhouse.models.memo_classifier import MemoClassifier
from tallyhouse.operators.anomalies import Z_LIMIT, with_z_scores
from tallyhouse.operators.features import basic_features
from tallyhouse.sources.tables import CommitLabel, Table


def predict_with_rules(transactions: DataFrame) -> DataFrame:
    """Predict without a trained model: categorize by MCC and score anomalies by the amount's absolute z-score."""
    return with_z_scores(transactions).select(
        "tx_id",
        MODEL_LABELS.category().alias("predicted_category"),
        F.abs("z_score").alias("anomaly_score"),
        (F.abs("z_score") > Z_LIMIT).alias("is_anomaly"),
    )


def predict_with_models(
    transactions: DataFrame, classifier: MemoClassifier, detector: Detector
) -> DataFrame:
    """Predict with trained models: categorize by memo and detect anomalies from the basic features."""
    classified_df = classifier.predict(
        basic_features(transactions, keep=["description"]), "tx_id"
    )
    scores_df = detector.scores(classified_df, keep=["tx_id", "predicted"])
    return (
        detector.flag(scores_df)
        .withColumnRenamed("predicted", "predicted_category")
        .drop("threshold")
    )


def store_predictions(
    predictions: DataFrame,
    table: Table,
    run_time: datetime,
    label: CommitLabel | None = None,
) -> DataFrame:
    """Idempotently append a run's predictions and return that run's stored rows.

    A run is identified by its commit ``label``, derived from ``run_time`` by default. New IDs start above the
    current maximum. They are generated per task, so they are not consecutive.
    """
    label = f"run-{run_time:%Y%m%dT%H%M%S.%f}" if label is None else label
    table.create(schemas.STORED_PREDICTIONS)
    if not table.has_label(label):
        max_id = table.versions().agg(F.max("id")).first()[0] or 0
        output_df = predictions.select(
            (F.monotonically_increasing_id() + max_id + 1).alias("id"),
            F.col("tx_id").alias("transaction_id"),
            "predicted_category",
            "anomaly_score",
            "is_anomaly",
            F.lit(run_time.isoformat()).cast("timestamp").alias("prediction_timestamp"),
        )
        table.append(output_df, label)
    return table.read_label(label)
