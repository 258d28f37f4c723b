"""Run a hyperparameter sweep and promote the best runs to production."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from statistics import fmean, stdev
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.registry import register_best_models
from tallyhouse.jobs.training import SWEPT_CONTAMINATIONS, prepare_features
from tallyhouse.models import autoencoder, seasonal
from tallyhouse.models.arima import ArimaModel, Orders
from tallyhouse.models.autoencoder import LinearAutoencoder
from tallyhouse.models.base import SavedModel
from tallyhouse.models.detector import evaluate_contamination_levels
from tallyhouse.models.isolation_forest import IsolationForest
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.models.seasonal import SeasonalModel
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.runs import (
    PRODUCTION_SUFFIX,
    PROMOTED_FAMILIES,
    select_best_runs,
    criterion,
)
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.operators.series import daily_series
from tallyhouse.operators.stores import dataset_profile
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources import files

log = logging.getLogger(__name__)

# Hyperparameter values to sweep, in addition to the contamination levels.
ENCODING_DIMS = (8, 16, 32)
HORIZONS = (7, 14, 30)
ARIMA_ORDERS = ((1, 1, 1), (2, 1, 2), (1, 1, 2))

REGISTRY_TABLE = "model_versions"
ALL_ACCOUNTS = "all"

_RUN_SCHEMA = """
    run_id string, model_family string, config string, anomaly_rate double,
    mean_reconstruction_error double, forecast_std double
"""

Results = list[tuple[SavedModel, dict[str, float]]]


@dataclass
class Experiment:
    model_family: str
    config: str
    model: SavedModel | None = None
    metrics: dict[str, float] = field(default_factory=dict)
    error: str | None = None
    run_id: str = ""

    def summary(self) -> dict[str, Any]:
        metadata = {
            name: getattr(self, name)
            for name in ("run_id", "model_family", "config", "error")
        }
        return {**metadata, **self.metrics}


def run_experiments(transactions: DataFrame, store: ModelStore) -> DataFrame:
    """Run and record all experiments, write a comparison report, and promote the best per family, except ARIMA.

    Returns one row per experiment with its model selection criterion.
    """
    spark = store.spark
    (features, scaling), series, profile = run_concurrently(
        spark,
        lambda: prepare_features(transactions),
        lambda: materialize(daily_series(transactions)),
        lambda: [
            row.asDict()
            for row in dataset_profile(
                filter_complete_transactions(transactions)
            ).collect()
        ],
    )
    experiments = _run_sweep(features, scaling, series)
    for run in experiments:
        params = {"config": run.config, "data_profile": profile}
        run.run_id = store.record_run(run.model_family, params, run.metrics, run.error)

    runs = create_literal_df(spark, [run.summary() for run in experiments], _RUN_SCHEMA)
    best_ids = [
        row.run_id for row in select_best_runs(runs, keys=[], ties=["config"]).collect()
    ]
    best_runs = [run for run in experiments if run.run_id in best_ids]
    _promote(
        [run for run in best_runs if run.model_family in PROMOTED_FAMILIES],
        features,
        store,
    )
    _write_comparison(experiments, best_runs, store)

    is_best = F.col("run_id").isin(best_ids)
    return runs.select(
        "model_family",
        "config",
        criterion().alias("criterion"),
        is_best.alias("is_best"),
        (is_best & F.col("model_family").isin(*PROMOTED_FAMILIES)).alias("promoted"),
    )


def _run_sweep(
    features: DataFrame, scaling: FeatureScaling, series: DataFrame
) -> list[Experiment]:
    """Run the sweep, reusing one fit for configs that differ only in threshold, encoding dimension or horizon."""
    groups = [
        (
            "isolation_forest",
            [
                f"contamination={contamination}"
                for contamination in SWEPT_CONTAMINATIONS
            ],
            partial(_sweep_forests, features, scaling),
        ),
        (
            "autoencoder",
            [f"encoding_dim={dim}" for dim in ENCODING_DIMS],
            partial(_sweep_autoencoders, features, scaling),
        ),
    ]
    for mode in seasonal.MODES:
        configs = [f"{horizon}d {mode}" for horizon in HORIZONS]
        groups.append(
            (
                "seasonal",
                configs,
                partial(_sweep_forecast_horizons, series, SeasonalModel, mode),
            )
        )
    for p, d, q in ARIMA_ORDERS:
        configs = [f"{horizon}d {p},{d},{q}" for horizon in HORIZONS]
        groups.append(
            (
                "arima",
                configs,
                partial(
                    _sweep_forecast_horizons, series, ArimaModel, Orders.fixed(p, d, q)
                ),
            )
        )
    results = run_concurrently(
        features.sparkSession, *[partial(_try_experiments, *group) for group in groups]
    )
    return [experiment for experiments in results for experiment in experiments]


def _try_experiments(
    family: str, configs: Sequence[str], fit: Callable[[], Results]
) -> list[Experiment]:
    try:
        return [
            Experiment(family, config, *result)
            for config, result in zip(configs, fit(), strict=True)
        ]
    except Exception as error:
        log.exception("The %s experiments %s failed", family, configs)
        return [Experiment(family, config, error=str(error)) for config in configs]


def _sweep_forests(features: DataFrame, scaling: FeatureScaling) -> Results:
    forest = IsolationForest.fit(features, scaling)
    metric_rows = evaluate_contamination_levels(
        forest, features, SWEPT_CONTAMINATIONS
    ).collect()
    return [
        (replace(forest, threshold=row.threshold), row.asDict()) for row in metric_rows
    ]


def _sweep_autoencoders(features: DataFrame, scaling: FeatureScaling) -> Results:
    base_model = LinearAutoencoder.fit(features, scaling)
    models = [replace(base_model, encoding_dim=dim) for dim in ENCODING_DIMS]
    errors = features.agg(*[F.avg(model.anomaly_score()) for model in models]).first()
    return [
        (model, {"mean_reconstruction_error": error})
        for model, error in zip(models, errors)
    ]


def _sweep_forecast_horizons(
    series: DataFrame, kind: type[SeasonalModel | ArimaModel], setting: Any
) -> Results:
    model = kind.fit(series, setting)
    forecast = [
        row.yhat
        for row in sorted(model.forecast(series.sparkSession, max(HORIZONS)).collect())
    ]
    return [
        (
            model,
            {
                "forecast_mean": fmean(forecast[:horizon]),
                "forecast_std": stdev(forecast[:horizon]),
            },
        )
        for horizon in HORIZONS
    ]


def _promote(
    best_runs: Sequence[Experiment], features: DataFrame, store: ModelStore
) -> None:
    entries = []
    for run in best_runs:
        name = run.model_family + PRODUCTION_SUFFIX
        model = run.model
        if isinstance(model, LinearAutoencoder):
            model, _ = model.calibrate(features, autoencoder.CONTAMINATION)
        store.save(name, model)
        entries.append(
            {"account_id": ALL_ACCOUNTS, "model_name": name, "run_id": run.run_id}
        )
    entries_df = create_literal_df(
        store.spark, entries, "account_id string, model_name string, run_id string"
    )
    register_best_models(entries_df, store.table(REGISTRY_TABLE))


def _write_comparison(
    runs: Sequence[Experiment], best_runs: Sequence[Experiment], store: ModelStore
) -> None:
    now = datetime.now(UTC)
    report = {
        "timestamp": now.isoformat(),
        "runs": [run.summary() for run in runs],
        "recommendations": sorted(
            f"Use {run.config} for {run.model_family}." for run in best_runs
        ),
    }
    path = f"{store.root}/comparisons/{now:%Y%m%d_%H%M%S_%f}.json"
    files.write_text(store.spark, path, json.dumps(report, indent=2))
