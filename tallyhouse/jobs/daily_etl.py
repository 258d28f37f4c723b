"""Daily ETL pipeline, from feed ingestion to stored predictions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs import analytics_store, forecasting, predictions, training
from tallyhouse.jobs.curate import curate_new_rows
from tallyhouse.jobs.warehouse import merge_into_warehouse
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.cleaning import to_processed_schema
from tallyhouse.operators.features import FEATURE_SETS
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table, daily_partitioned_table

log = logging.getLogger(__name__)

CLASSIFIER = "category_classifier"
DETECTOR = "anomaly_detector"
REGRESSION = "daily_regression"

# Columns that identify a delivery: the first two for bank feeds, the last for ingested uploads.
DELIVERY_COLUMNS = ("source_file", "landed_at", "file_name")

Stage = Callable[[], None]


class DailyEtl:
    """A daily ETL run over ``feed`` that writes under ``root``. A new warehouse starts from ``seed``, or empty.

    New deliveries are ingested as the next numbered batch. Each downstream stage checkpoints its last completed
    batch and processes only newer ones, except for model training, which uses all rows. Runs are therefore
    idempotent and resumable with any ``run_time``, which is only used to timestamp the predictions.
    """

    def __init__(
        self,
        feed: DataFrame,
        root: str,
        run_time: datetime,
        seed: DataFrame | None = None,
    ):
        self.spark = feed.sparkSession
        self._feed = feed
        self._seed = seed
        self._run_time = run_time
        self._finished = f"{root}/finished_stages"
        self._deliveries = Table(self.spark, f"{root}/deliveries")
        self.processed = daily_partitioned_table(self.spark, f"{root}/processed")
        self.curated = Table(self.spark, f"{root}/curated")
        self.warehouse = Table(self.spark, f"{root}/warehouse")
        self.predictions = Table(
            self.spark, f"{root}/predictions", keys=["transaction_id"]
        )
        self.models = ModelStore(self.spark, f"{root}/model_store")

    def run(self) -> DataFrame:
        """Run the stages in order, concurrently where independent, and return the output row counts."""
        self._with_one_retry(self.land)
        self._stages(self.curate)
        # Temporary views are session-scoped, so publish them on every run.
        self._with_one_retry(self.publish_views)
        self._stages(
            self.load_warehouse,
            self.train_classifier,
            self.train_detector,
            self.train_regression,
        )
        self._stages(self.predict)
        return self.output_counts()

    def land(self) -> None:
        """Append the rows not yet ingested. The first batch is written even if it is empty."""
        last_batch = self._last_batch()
        new_rows = self._not_landed(last_batch) if last_batch else self._feed
        if not last_batch or not new_rows.isEmpty():
            self.processed.append(
                to_processed_schema(new_rows).withColumn(
                    "batch_no", F.lit(last_batch + 1)
                ),
                last_batch + 1,
            )

    def curate(self) -> None:
        pending_batches = range(
            self._last_finished(self.curate) + 1, self._last_batch() + 1
        )
        new_rows = reduce(
            DataFrame.unionByName, map(self.processed.read_label, pending_batches)
        )
        curate_new_rows(new_rows, self.curated.path, keep=("description", "batch_no"))

    def load_warehouse(self) -> None:
        merge_into_warehouse(
            self._curated_since(self.load_warehouse), self.warehouse, self._seed
        )

    def publish_views(self) -> None:
        analytics_store.publish_views(self.curated.read())

    def train_classifier(self) -> None:
        self._train(training.train_category_classifier, CLASSIFIER, id_column="tx_id")

    def train_detector(self) -> None:
        self._train(
            training.train_isolation_forest,
            DETECTOR,
            features=FEATURE_SETS["basic"],
            keep=(),
        )

    def train_regression(self) -> None:
        self._train(forecasting.train_daily_regression, REGRESSION)

    def predict(self) -> None:
        """Predict with the saved classifier and detector, falling back to rules until both are trained."""
        curated = self._curated_since(self.predict)
        if {CLASSIFIER, DETECTOR} <= set(self.models.names()):
            predicted = predictions.predict_with_models(
                curated, *map(self.models.load, (CLASSIFIER, DETECTOR))
            )
        else:
            predicted = predictions.predict_with_rules(curated)
        predictions.store_predictions(
            predicted, self.predictions, self._run_time, self._last_batch()
        )

    def output_counts(self) -> DataFrame:
        """Read back each output and return its ``output_name`` and ``row_count``."""
        saved_models = [{"name": name} for name in self.models.names()]
        outputs = {
            "processed": self.processed.read(),
            "curated": self.curated.read(),
            "warehouse": self.warehouse.read(),
            **{name: self.spark.table(name) for name in analytics_store.VIEWS},
            "predictions": self.predictions.read(),
            "models": create_literal_df(self.spark, saved_models, "name string"),
        }
        counts = [
            df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
            for name, df in outputs.items()
        ]
        return reduce(DataFrame.unionByName, counts)

    def _not_landed(self, last_batch: int) -> DataFrame:
        """Return feed rows from new deliveries, or outside a known delivery's ingested ``row_id`` range."""
        key_columns = [name for name in DELIVERY_COLUMNS if name in self._feed.columns]
        delivery_key = F.to_json(F.struct(*key_columns)).alias("delivery")
        row_id_bounds = F.min("first_row").alias("first_row"), F.max("last_row").alias(
            "last_row"
        )
        # Record the previous batch's deliveries before ingesting, so an interrupted run cannot leave any untracked.
        previous_batch = self.processed.read_label(last_batch).withColumns(
            dict.fromkeys(["first_row", "last_row"], F.col("row_id"))
        )
        self._deliveries.add_batch(
            previous_batch.groupBy(delivery_key).agg(*row_id_bounds), last_batch
        )
        ingested_ranges = (
            self._deliveries.read().groupBy("delivery").agg(*row_id_bounds)
        )
        joined = join_lookup(
            self._feed.select("*", delivery_key),
            ingested_ranges,
            ["delivery"],
            "row_id",
        )
        return joined.filter(
            "(row_id BETWEEN first_row AND last_row) IS NOT TRUE"
        ).select(*self._feed.columns)

    def _train(
        self, train_fn: Callable[..., DataFrame], name: str, **kwargs: Any
    ) -> None:
        """Train a model. With insufficient data (e.g. on the first day), record a failed run and continue."""
        try:
            train_fn(self.curated.read(), self.models, name=name, **kwargs)
        except NotEnoughDataError as error:
            log.warning("The model %s is not trained: %s", name, error)
            self.models.record_run(name, {}, {}, error=str(error))

    def _stages(self, *stages: Stage) -> None:
        run_concurrently(self.spark, *[partial(self._once, stage) for stage in stages])

    def _once(self, stage: Stage) -> None:
        batch = self._last_batch()
        if self._last_finished(stage) == batch:
            log.info("The stage %s has finished batch %d before", stage.__name__, batch)
            return
        self._with_one_retry(stage)
        files.write_text(self.spark, f"{self._finished}/{stage.__name__}/{batch}", "")

    def _last_batch(self) -> int:
        return len(self.processed.labels())

    def _last_finished(self, stage: Stage) -> int:
        return max(
            map(
                int, files.list_names(self.spark, f"{self._finished}/{stage.__name__}")
            ),
            default=0,
        )

    def _curated_since(self, stage: Stage) -> DataFrame:
        return self.curated.read().filter(
            F.col("batch_no") > self._last_finished(stage)
        )

    def _with_one_retry(self, stage: Stage) -> None:
        try:
            stage()
        except Exception:
            log.exception("The stage %s failed and is tried once more", stage.__name__)
            stage()
