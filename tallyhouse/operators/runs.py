"""Compare logged experiment runs and promote the best ones in the model registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.stats import coalesce_zero
from tallyhouse.operators.selection import filter_not_null

TARGET_ANOMALY_RATE = 0.1
PROMOTED_FAMILIES = ("isolation_forest", "autoencoder", "seasonal")
PRODUCTION = "Production"
PRODUCTION_SUFFIX = "_production"
DEFAULT_TIEBREAKERS = ("started_at", "run_id")


def criterion() -> Column:
    """Return the model selection metric (lower is better), or null for failed runs and unknown families.

    Isolation forests use the distance from the target anomaly rate, autoencoders use the mean
    reconstruction error, and forecasting models use the forecast's standard deviation.
    """
    family = F.col("model_family")
    metric = (
        F.when(
            family == "isolation_forest",
            F.abs(F.col("anomaly_rate") - TARGET_ANOMALY_RATE),
        )
        .when(family == "autoencoder", F.col("mean_reconstruction_error"))
        .when(family.isin("seasonal", "arima"), F.col("forecast_std"))
    )
    return F.nanvl(metric, F.lit(None))


def select_best_runs(
    runs: DataFrame,
    keys: Sequence[str] = ("sweep_id",),
    ties: Sequence[str] = DEFAULT_TIEBREAKERS,
) -> DataFrame:
    """Return the best usable run per ``keys`` group and model family, with tested and usable run counts."""
    sort_key = F.when(F.col("criterion").isNotNull(), F.struct("criterion", *ties))
    return (
        runs.withColumn("criterion", criterion())
        .groupBy(*keys, "model_family")
        .agg(
            F.min_by(F.struct("run_id", "config", "criterion"), sort_key).alias("best"),
            F.count("*").alias("runs_tested"),
            F.count("criterion").alias("runs_usable"),
        )
        .filter("runs_usable > 0")
        .select(*keys, "model_family", "best.*", "runs_tested", "runs_usable")
    )


def select_runs_to_promote(
    runs: DataFrame, ties: Sequence[str] = DEFAULT_TIEBREAKERS
) -> DataFrame:
    """Return ``account_id``, ``model_name`` and ``run_id`` of the runs to promote from each account's latest sweep."""
    runs = filter_not_null(runs, "account_id")
    best_runs = select_best_runs(
        runs.filter(F.col("model_family").isin(*PROMOTED_FAMILIES)),
        ["account_id", "sweep_id"],
        ties,
    )
    latest_sweeps = runs.groupBy("account_id").agg(F.max("sweep_id").alias("sweep_id"))
    return best_runs.join(latest_sweeps, ["account_id", "sweep_id"], "semi").select(
        "account_id",
        F.concat("model_family", F.lit(PRODUCTION_SUFFIX)).alias("model_name"),
        "run_id",
    )


def promote(versions: DataFrame, best_runs: DataFrame) -> DataFrame:
    """Return the registry with ``best_runs`` upserted into the Production stage and flagged as ``promoted``.

    Registered runs keep their version numbers; unregistered runs get the model's next version number.
    """
    model_keys = ["account_id", "model_name"]
    run_keys = [*model_keys, "run_id"]
    is_promoted = F.col("promoted").eqNullSafe(True)
    existing_versions = versions.join(
        best_runs.withColumn("promoted", F.lit(True)), run_keys, "left"
    )
    new_versions = (
        best_runs.join(versions, run_keys, "anti")
        .join(
            versions.groupBy(*model_keys).agg(F.max("version_no").alias("highest")),
            model_keys,
            "left",
        )
        .select(
            *run_keys,
            (coalesce_zero(F.col("highest")) + 1).alias("version_no"),
            F.lit(True).alias("promoted"),
        )
    )
    return existing_versions.unionByName(new_versions, allowMissingColumns=True).select(
        *model_keys,
        "version_no",
        F.when(is_promoted, PRODUCTION).otherwise(F.col("stage")).alias("stage"),
        "run_id",
        is_promoted.alias("promoted"),
    )
