"""Versioned model storage and training run logging."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import UnknownModelError
from tallyhouse.models.arima import ArimaModel
from tallyhouse.models.autoencoder import LinearAutoencoder
from tallyhouse.models.base import SavedModel
from tallyhouse.models.daily_regression import DailyRegression
from tallyhouse.models.isolation_forest import IsolationForest
from tallyhouse.models.memo_classifier import MemoClassifier
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.models.seasonal import SeasonalModel
from tallyhouse.models.sequence import SequenceModel
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table

MODEL_TYPES = {
    model_class.__name__: model_class
    for model_class in (
        ArimaModel,
        DailyRegression,
        FeatureScaling,
        IsolationForest,
        LinearAutoencoder,
        MemoClassifier,
        SeasonalModel,
        SequenceModel,
    )
}

RUN_SCHEMA = """
    run_id string, model_name string, recorded_at timestamp, status string, error string,
    parameters map<string, string>, metrics map<string, double>
"""


class ModelStore:
    """File-based store for model versions (``models/NAME/VERSION``) and run records (``runs``).

    A version's ``model.json`` is written last and acts as its commit marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, name: str, model: SavedModel) -> int:
        """Save ``model`` as the next version of ``name`` and return the version number."""
        version = max(self._started_versions(name), default=0) + 1
        version_dir = self._folder(name, version)
        document = {
            "type": type(model).__name__,
            "model": model.to_document(version_dir),
        }
        files.write_text(self.spark, f"{version_dir}/model.json", json.dumps(document))
        return version

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """Load the given version of a model, defaulting to the latest."""
        matching_versions = [v for v in self.versions(name) if version in (None, v)]
        if not matching_versions:
            requested = repr(name) if version is None else f"{name!r} version {version}"
            raise UnknownModelError(
                f"No model {requested} in {self.root}; it has {self.names() or 'none'}"
            )
        version_dir = self._folder(name, matching_versions[-1])
        document = json.loads(files.read_text(self.spark, f"{version_dir}/model.json"))
        return MODEL_TYPES[document["type"]].from_document(
            document["model"], version_dir
        )

    def names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.root}/models")
            if self.versions(name)
        ]

    def versions(self, name: str) -> list[int]:
        candidates = self._started_versions(name)
        return [
            v
            for v in candidates
            if files.exists(self.spark, f"{self._folder(name, v)}/model.json")
        ]

    def table(self, name: str) -> Table:
        """Return a table stored alongside the models, such as the registry or per-account coefficients."""
        return Table(self.spark, f"{self.root}/tables/{name}")

    def record_run(
        self,
        name: str,
        parameters: Mapping[str, Any],
        metrics: Mapping[str, float | None],
        error: str | None = None,
    ) -> str:
        """Log a training run and return its ID. The run is marked as failed if ``error`` is given."""
        run_id = uuid.uuid4().hex
        record = {
            "run_id": run_id,
            "model_name": name,
            "recorded_at": datetime.now(UTC).isoformat(),
            "status": "success" if error is None else "failed",
            "error": error,
            "parameters": parameters,
            "metrics": metrics,
        }
        files.write_text(
            self.spark,
            f"{self.root}/runs/{run_id}.json",
            json.dumps(record, default=str),
        )
        return run_id

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        if not files.exists(self.spark, f"{self.root}/runs"):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).json(f"{self.root}/runs")

    def _started_versions(self, name: str) -> list[int]:
        return sorted(
            map(
                int,
                files.list_names(self.spark, f"{self.root}/models/{name}", "[0-9]*"),
            )
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/{version}"
