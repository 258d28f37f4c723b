"""Base class and helpers for anomaly detectors: threshold calibration, flagging and metrics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.stats import population_std
from tallyhouse.models.base import SavedModel
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.session import materialize_with_metrics


@dataclass(frozen=True)
class Detector(SavedModel, ABC):
    """Base detector that scores rows (higher is more anomalous) and flags those above ``threshold``."""

    scaling: FeatureScaling
    threshold: float | None = field(default=None, kw_only=True)

    @abstractmethod
    def anomaly_score(self) -> Column:
        """Return the anomaly score expression over the feature columns in ``scaling``."""

    def scores(self, features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and the ``anomaly_score`` for each row."""
        return features.select(*keep, self.anomaly_score().alias("anomaly_score"))

    def flag(self, scores: DataFrame) -> DataFrame:
        """Add the calibrated ``threshold`` and the ``is_anomaly`` flag."""
        threshold = F.lit(self.threshold).cast("double")
        return scores.withColumns(
            {"threshold": threshold, "is_anomaly": F.col("anomaly_score") > threshold}
        )

    def calibrate(
        self, features: DataFrame, contamination: float, keep: Sequence[str] = ()
    ) -> tuple[Self, DataFrame]:
        """Set the threshold so that a ``contamination`` fraction of the rows scores above it.

        Returns the calibrated detector and the flagged rows, which are scored only once.
        """
        scores, row_count = materialize_with_metrics(
            self.scores(features, keep), F.count("*")
        )
        (threshold,) = compute_score_thresholds(scores, row_count, [contamination])
        detector = replace(self, threshold=threshold)
        return detector, detector.flag(scores)


def compute_score_thresholds(
    scores: DataFrame, row_count: int, contaminations: Sequence[float]
) -> list[float]:
    """Return the ``1 - contamination`` score quantile for each contamination level.

    Uses exact quantiles because an approximate sketch depends on merge order and would vary between runs.
    """
    quantiles = {
        f"threshold_{index}": 1 - contamination
        for index, contamination in enumerate(contaminations)
    }
    return list(
        exact_quantiles(
            scores, [], "anomaly_score", quantiles, row_count=row_count
        ).first()
    )


def detection_metrics(flagged_df: DataFrame) -> dict[str, float]:
    """Return the record count, anomaly count, anomaly rate and summary statistics of the scores."""
    metrics = flagged_df.agg(
        F.count("*").alias("total_records"),
        F.count_if("is_anomaly").alias("anomalies_found"),
        F.try_divide(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_rate"),
        F.avg("anomaly_score").alias("mean_score"),
        population_std("anomaly_score").alias("std_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
    )
    return metrics.first().asDict()


def evaluate_contamination_levels(
    detector: Detector, features: DataFrame, contaminations: Sequence[float]
) -> DataFrame:
    """Return the threshold and anomaly count for each contamination level, scoring the rows only once."""
    (scores, row_count), score = materialize_with_metrics(
        detector.scores(features), F.count("*")
    ), F.col("anomaly_score")
    outcomes = [
        F.struct(
            F.lit(contamination).alias("contamination"),
            F.lit(threshold).alias("threshold"),
            F.count_if(score > threshold).alias("anomalies_detected"),
        )
        for contamination, threshold in zip(
            contaminations, compute_score_thresholds(scores, row_count, contaminations)
        )
    ]
    return (
        scores.agg(
            F.array(*outcomes).alias("outcomes"),
            F.count("*").alias("total_records"),
            F.avg(score).alias("mean_anomaly_score"),
        )
        .select(F.inline("outcomes"), "total_records", "mean_anomaly_score")
        .withColumn(
            "anomaly_rate", F.col("anomalies_detected") / F.col("total_records")
        )
    )
