"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. The master comes from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, in which all transaction timestamps are stored."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_default_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_fixed_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for the few shuffles that adaptive query execution cannot size.

    A cluster may scale up, so it uses the configured count. Local mode caps it at the number of cores.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, get_default_parallelism(spark))
        if _is_local(spark)
        else num_partitions
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so they are computed once and survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """:func:`materialize` the rows and return them, followed by ``aggregates`` computed in the same pass."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(f"figure_{index}") for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized_df, *[
        metrics[f"figure_{index}"] for index in range(len(aggregates))
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their small stages share the cluster.

    Results are returned in step order. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
