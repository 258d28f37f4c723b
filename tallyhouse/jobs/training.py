"""Train classifiers and anomaly detectors. Each training job saves its model, records its run and returns results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import UnknownModelError
from tallyhouse.models import autoencoder, isolation_forest, memo_classifier
from tallyhouse.models.autoencoder import LinearAutoencoder
from tallyhouse.models.detector import (
    Detector,
    evaluate_contamination_levels,
    detection_metrics,
)
from tallyhouse.models.isolation_forest import IsolationForest
from tallyhouse.models.memo_classifier import MemoClassifier, build_labelled_examples
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.features import FEATURE_SETS, FeatureSet
from tallyhouse.operators.runs import TARGET_ANOMALY_RATE
from tallyhouse.session import run_concurrently, materialize, materialize_with_metrics

SWEPT_CONTAMINATIONS = (0.05, 0.1, 0.15, 0.2)


def train_category_classifier(
    rows: DataFrame,
    store: ModelStore,
    id_column: str = "row_id",
    name: str = "category_classifier",
    forest_rows: int = memo_classifier.FOREST_ROWS,
    max_depth: int = memo_classifier.MAX_DEPTH,
) -> DataFrame:
    """Train and evaluate a memo classifier on an 80/20 train/test split of the deduplicated rows.

    Trees are limited to ``max_depth`` and fit on at most ``forest_rows`` training rows. Returns each row's ``label``,
    ``data_split`` and ``predicted`` label, along with the test ``accuracy``.
    """
    distinct_df = materialize(rows.select(id_column, "description", "mcc").distinct())
    examples_df = build_labelled_examples(distinct_df, id_column)
    classifier = MemoClassifier.fit(
        examples_df.filter("data_split = 'train'"), forest_rows, max_depth
    )
    is_correct = F.when(
        F.col("data_split") == "test", F.col("predicted") == F.col("label")
    )
    (predictions_df, accuracy), version = run_concurrently(
        store.spark,
        lambda: materialize_with_metrics(
            classifier.predict(examples_df, id_column), F.avg(is_correct.cast("int"))
        ),
        lambda: store.save(name, classifier),
    )
    parameters = {
        "version": version,
        "trees": memo_classifier.TREES,
        "max_depth": max_depth,
        "forest_rows": forest_rows,
        "vocabulary_size": len(classifier.vocabulary),
    }
    store.record_run(name, parameters, {"accuracy": accuracy})
    return predictions_df.withColumn("accuracy", F.lit(accuracy).cast("double"))


def prepare_features(
    transactions: DataFrame, features: FeatureSet = FEATURE_SETS["full"]
) -> tuple[DataFrame, FeatureScaling]:
    """Return the features, materialized for reuse across training passes, and their scaling statistics."""
    features_df, *stats = materialize_with_metrics(
        features.compute(transactions), *FeatureScaling.aggregates(features.columns)
    )
    return features_df, FeatureScaling.of(features.columns, *stats)


def scale_features(
    transactions: DataFrame, store: ModelStore, name: str = "feature_scaling"
) -> DataFrame:
    """Save the scaling statistics and return the anomaly features as ``standardized`` and ``min_max`` arrays."""
    features_df, scaling = prepare_features(transactions)
    store.save(name, scaling)
    return features_df.select(
        "tx_id",
        F.array(*scaling.standardized()).alias("standardized"),
        F.array(*scaling.min_max()).alias("min_max"),
    )


def train_isolation_forest(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "isolation_forest",
    features: FeatureSet = FEATURE_SETS["full"],
    contamination: float = isolation_forest.CONTAMINATION,
    keep: Sequence[str] = ("tx_id", "amount"),
) -> DataFrame:
    """Train an isolation forest and return the ``keep`` columns with each row's anomaly score and flag."""
    features_df, scaling = prepare_features(transactions, features)
    forest, flagged_df = IsolationForest.fit(features_df, scaling).calibrate(
        features_df, contamination, keep
    )
    _save_detector(
        forest,
        flagged_df,
        store,
        name,
        {"contamination": contamination, "trees": isolation_forest.TREES},
    )
    return flagged_df


def train_autoencoder(
    transactions: DataFrame,
    store: ModelStore,
    name: str = "autoencoder",
    encoding_dim: int = autoencoder.ENCODING_DIM,
    contamination: float = autoencoder.CONTAMINATION,
) -> DataFrame:
    """Train an autoencoder and score each transaction by reconstruction error. The loss is the mean score."""
    features_df, scaling = prepare_features(transactions)
    fitted_model = LinearAutoencoder.fit(features_df, scaling, encoding_dim)
    model, flagged_df = fitted_model.calibrate(
        features_df, contamination, keep=["tx_id"]
    )
    _save_detector(
        model,
        flagged_df,
        store,
        name,
        {"contamination": contamination, "encoding_dim": encoding_dim},
    )
    return flagged_df


def _save_detector(
    detector: Detector,
    flagged_df: DataFrame,
    store: ModelStore,
    name: str,
    hyperparams: dict,
) -> None:
    version, metrics = run_concurrently(
        store.spark,
        lambda: store.save(name, detector),
        lambda: detection_metrics(flagged_df),
    )
    parameters = {
        "version": version,
        "features": detector.scaling.features,
        **hyperparams,
    }
    loss = (
        {"loss": metrics["mean_score"]}
        if isinstance(detector, LinearAutoencoder)
        else {}
    )
    store.record_run(
        name, parameters, {**metrics, **loss, "threshold": detector.threshold}
    )


def sweep_contamination(
    transactions: DataFrame, contaminations: Sequence[float] = SWEPT_CONTAMINATIONS
) -> DataFrame:
    """Fit one isolation forest and report its threshold and anomaly count at each contamination level."""
    features_df, scaling = prepare_features(transactions)
    rank_window = Window.orderBy(
        F.abs(F.col("anomaly_rate") - TARGET_ANOMALY_RATE), "contamination"
    )
    return evaluate_contamination_levels(
        IsolationForest.fit(features_df, scaling), features_df, contaminations
    ).select(
        F.round(F.col("contamination") * 100).cast("int").alias("contamination_pct"),
        "total_records",
        "threshold",
        "anomalies_detected",
        "anomaly_rate",
        "mean_anomaly_score",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def score_transactions(
    transactions: DataFrame, store: ModelStore, name: str
) -> DataFrame:
    """Score and flag transactions with the saved detector ``name``, using its feature set and threshold."""
    detector = store.load(name)
    if not isinstance(detector, Detector):
        raise UnknownModelError(
            f"The model {name!r} is a {type(detector).__name__}, not a detector"
        )
    (feature_set,) = [
        fs
        for fs in FEATURE_SETS.values()
        if list(fs.columns) == detector.scaling.features
    ]
    features_df = feature_set.compute(transactions).withColumn(
        "model_name", F.lit(name)
    )
    return detector.flag(
        detector.scores(features_df, keep=["tx_id", "amount", "model_name"])
    )
