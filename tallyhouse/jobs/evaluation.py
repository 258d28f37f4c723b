"""Evaluate newly trained models: score distributions, classification metrics and validation loss."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.stats import coalesce_zero
from tallyhouse.jobs.training import prepare_features
from tallyhouse.models import autoencoder, isolation_forest
from tallyhouse.models.autoencoder import LinearAutoencoder
from tallyhouse.models.daily_regression import TRAIN_PERCENT
from tallyhouse.models.detector import detection_metrics
from tallyhouse.models.isolation_forest import IsolationForest
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.models.sequence import SequenceModel
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.features import ANOMALY_FEATURES, FeatureSet, anomaly_features
from tallyhouse.operators.scores import score_histogram
from tallyhouse.operators.series import LOOKBACK_DAYS, daily_series
from tallyhouse.plans.ranking import with_ranks
from tallyhouse.session import run_concurrently, materialize_with_metrics

HISTOGRAMS_TABLE = "score_histograms"
SPLITS = ("train", "validation")

_DETECTORS = {
    "isolation_forest": (IsolationForest, isolation_forest.CONTAMINATION),
    "autoencoder": (LinearAutoencoder, autoencoder.CONTAMINATION),
}


def compute_detector_diagnostics(
    transactions: DataFrame, store: ModelStore
) -> DataFrame:
    """Train both detectors and return their score histograms for all, normal and flagged rows.

    The histograms are also appended to the store's ``score_histograms`` table, labeled by run ID.
    """
    table = store.table(HISTOGRAMS_TABLE)
    histograms = []
    for name, (params, scored) in _train_detectors(transactions, store).items():
        run_id = store.record_run(name, params, detection_metrics(scored))
        metadata = {
            "run_id": F.lit(run_id),
            "model_name": F.lit(name),
            "threshold": F.lit(params["threshold"]),
        }
        table.append(score_histogram(scored).withColumns(metadata), run_id)
        histograms.append(table.read_label(run_id))
    return reduce(DataFrame.unionByName, histograms)


def evaluate_detectors(
    transactions: DataFrame, store: ModelStore, label_column: str
) -> DataFrame:
    """Train both detectors without labels and evaluate them against the boolean ``label_column``.

    Returns each model's prediction for every transaction, with its precision, recall and F1 (0 if undefined).
    """
    true_pos, predicted_pos, actual_pos = (
        F.count_if(flag)
        for flag in (
            F.col("is_anomaly") & F.col(label_column),
            "is_anomaly",
            label_column,
        )
    )
    ratios = {
        "precision_score": (true_pos, predicted_pos),
        "recall_score": (true_pos, actual_pos),
        "f1_score": (2 * true_pos, predicted_pos + actual_pos),
    }
    metric_exprs = [
        coalesce_zero(F.try_divide(*pair)).alias(key) for key, pair in ratios.items()
    ]
    predictions = []
    for name, (params, scored) in _train_detectors(
        transactions, store, label_column
    ).items():
        metrics = scored.agg(*metric_exprs).first().asDict()
        store.record_run(name, params, metrics)
        predictions.append(
            scored.withColumns(
                {
                    key: F.lit(value)
                    for key, value in {"model_name": name, **metrics}.items()
                }
            )
        )
    return reduce(DataFrame.unionByName, predictions)


def validate_models(transactions: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save the autoencoder and sequence model using a chronological 80/20 train/validation split.

    Returns each example's ``data_split`` and ``squared_error``, and the model's ``loss`` on that split. A model
    with too few examples is recorded as a failed run and omitted from the result.
    """

    def validate_model(
        name: str, fit_fn: Callable[[DataFrame], tuple]
    ) -> DataFrame | None:
        try:
            model, params, errors = fit_fn(transactions)
        except NotEnoughDataError as error:
            store.record_run(name, {}, {}, error=str(error))
            return None
        split = (
            F.when(F.col("is_train"), SPLITS[0])
            .otherwise(SPLITS[1])
            .alias("data_split")
        )
        errors = errors.select(
            F.lit(name).alias("model_name"), "example_id", split, "squared_error"
        )
        errors, *losses = materialize_with_metrics(
            errors,
            *[
                F.avg(F.when(F.col("data_split") == s, F.col("squared_error")))
                for s in SPLITS
            ],
        )
        metrics = {f"{split}_loss": loss for split, loss in zip(SPLITS, losses)}
        store.record_run(name, {"version": store.save(name, model), **params}, metrics)
        return errors.withColumn(
            "loss",
            F.when(F.col("data_split") == SPLITS[0], losses[0]).otherwise(losses[1]),
        )

    fit_fns = {
        "autoencoder": _validate_autoencoder,
        "sequence": _validate_sequence_model,
    }
    results = run_concurrently(
        store.spark, *[partial(validate_model, *item) for item in fit_fns.items()]
    )
    if not (results := [df for df in results if df is not None]):
        raise NotEnoughDataError("There are too few examples for either model")
    return reduce(DataFrame.unionByName, results)


def _build_feature_set(*columns: str) -> FeatureSet:
    return FeatureSet(ANOMALY_FEATURES, partial(anomaly_features, keep=columns))


def _train_detectors(
    transactions: DataFrame, store: ModelStore, *keep: str
) -> dict[str, tuple[dict, DataFrame]]:
    """Train both detectors on features computed once, and return each one's parameters and scored rows."""
    features, scaling = prepare_features(transactions, _build_feature_set(*keep))

    def train(name: str) -> tuple[dict, DataFrame]:
        model_cls, contamination = _DETECTORS[name]
        detector, scored = model_cls.fit(features, scaling).calibrate(
            features, contamination, ["tx_id", "amount", *keep]
        )
        version = store.save(name, detector)
        return {
            "version": version,
            "contamination": contamination,
            "threshold": detector.threshold,
        }, scored

    return dict(
        zip(
            _DETECTORS,
            run_concurrently(
                store.spark, *[partial(train, name) for name in _DETECTORS]
            ),
        )
    )


def _training_size(example_count: int) -> int:
    if example_count < 2:
        raise NotEnoughDataError(
            "A model needs one example to learn from and one to be judged on"
        )
    return example_count * TRAIN_PERCENT // 100


def _validate_autoencoder(
    transactions: DataFrame,
) -> tuple[LinearAutoencoder, dict, DataFrame]:
    features, scaling = prepare_features(transactions, _build_feature_set("tx_time"))
    is_train = F.col("place") <= _training_size(scaling.row_count)
    features = with_ranks(features, place=["tx_time", "tx_id"]).withColumn(
        "is_train", is_train
    )
    train_df = features.filter("is_train")
    # Use min/max bounds from all rows, but fit the means on the training split only, as they are model parameters.
    scaling = replace(
        FeatureScaling.fit(train_df, ANOMALY_FEATURES),
        lows=scaling.lows,
        highs=scaling.highs,
    )
    model, _ = LinearAutoencoder.fit(train_df, scaling).calibrate(
        train_df, autoencoder.CONTAMINATION
    )
    errors = model.scores(features, ["tx_id", "is_train"]).toDF(
        "example_id", "is_train", "squared_error"
    )
    return (
        model,
        {"encoding_dim": model.encoding_dim, "noise": autoencoder.NOISE},
        errors,
    )


def _validate_sequence_model(
    transactions: DataFrame,
) -> tuple[SequenceModel, dict, DataFrame]:
    series, day_count = materialize_with_metrics(
        daily_series(transactions), F.count("*")
    )
    train_size = _training_size(day_count - LOOKBACK_DAYS)
    model = SequenceModel.fit(series, examples=train_size)
    errors = model.predict(series).select(
        F.col("ds").cast("string").alias("example_id"),
        (F.row_number().over(Window.orderBy("ds")) <= train_size).alias("is_train"),
        (((F.col("actual") - F.col("yhat")) / model.unit) ** 2).alias("squared_error"),
    )
    return model, {"lookback": LOOKBACK_DAYS}, errors
