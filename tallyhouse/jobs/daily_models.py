"""Daily model job: train an anomaly detector and two forecasters, then write an evaluation report."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.registry import expire_old_reports
from tallyhouse.jobs.training import train_isolation_forest
from tallyhouse.models.arima import ArimaModel
from tallyhouse.models.detector import detection_metrics
from tallyhouse.models.seasonal import SeasonalModel
from tallyhouse.models.store import ModelStore
from tallyhouse.operators.reports import REPORT_NAME_FORMAT, SUSPICIOUS_ANOMALY_RATE
from tallyhouse.operators.series import daily_series
from tallyhouse.operators.trends import HORIZON_DAYS
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources import files

log = logging.getLogger(__name__)

REPORTS_TABLE = "evaluation_reports"

RESULT_SCHEMA = """
    model_family string, status string, total_records bigint, anomalies_found bigint, anomaly_rate double,
    check_data_quality boolean, forecast_periods int, forecast_mean double
"""

Outcome = dict[str, Any]


def run_daily_models(
    transactions: DataFrame, store: ModelStore, run_time: datetime
) -> DataFrame:
    """Train and save the three models and return one row per model. One failure does not stop the others.

    The report is written as a dated JSON file to the store's ``reports`` directory. It is also appended to the
    store's ``evaluation_reports`` table, from which reports older than a week are then removed.
    """
    spark = store.spark
    series = materialize(daily_series(transactions))

    def train_detector() -> Outcome:
        metrics = detection_metrics(
            train_isolation_forest(transactions, store, keep=())
        )
        return {
            **metrics,
            "check_data_quality": metrics["anomaly_rate"] > SUSPICIOUS_ANOMALY_RATE,
        }

    def train_forecaster(
        name: str, model_cls: type[SeasonalModel | ArimaModel]
    ) -> Outcome:
        model = model_cls.fit(series)
        (forecast_mean,) = (
            model.forecast(spark, HORIZON_DAYS).agg(F.avg("yhat")).first()
        )
        metrics = {
            "total_records": series.count(),
            "forecast_periods": HORIZON_DAYS,
            "forecast_mean": forecast_mean,
        }
        store.record_run(name, {"version": store.save(name, model)}, metrics)
        return metrics

    detection, *forecasts = run_concurrently(
        spark,
        lambda: _try_train("isolation_forest", train_detector, store),
        lambda: _try_train(
            "seasonal", lambda: train_forecaster("seasonal", SeasonalModel), store
        ),
        lambda: _try_train(
            "arima", lambda: train_forecaster("arima", ArimaModel), store
        ),
    )

    report_name = run_time.strftime(REPORT_NAME_FORMAT)
    report = {
        "file_path": report_name,
        "body": json.dumps(_build_report(run_time, detection, forecasts), indent=2),
    }
    if not files.exists(spark, path := f"{store.root}/reports/{report_name}"):
        files.write_text(spark, path, report["body"])
    reports = store.table(REPORTS_TABLE)
    reports.append(
        create_literal_df(spark, [report], schemas.EVALUATION_REPORTS),
        label=report_name,
    )
    expire_old_reports(reports, run_time.date())
    return create_literal_df(spark, [detection, *forecasts], RESULT_SCHEMA)


def _try_train(
    family: str, train_fn: Callable[[], Outcome], store: ModelStore
) -> Outcome:
    try:
        return {"model_family": family, "status": "success", **train_fn()}
    except Exception as error:
        log.exception("The %s model could not be trained", family)
        store.record_run(family, {}, {}, error=str(error))
        return {"model_family": family, "status": "failed", "error": str(error)}


def _build_report(
    run_time: datetime, detection: Outcome, forecasts: list[Outcome]
) -> dict[str, Any]:
    trained_families = [
        outcome["model_family"]
        for outcome in forecasts
        if outcome["status"] == "success"
    ]
    recommendations = []
    if detection.get("check_data_quality"):
        recommendations.append(
            "The detector flags unusually many transactions; check the data's quality."
        )
    if trained_families:
        recommendations.append(
            f"Forecasts are ready from: {', '.join(trained_families)}."
        )
    if len(trained_families) > 1:
        recommendations.append("Run the backtest to see which forecaster to trust.")
    return {
        "timestamp": run_time.isoformat(),
        "anomaly_detection": detection,
        "forecasting": {outcome["model_family"]: outcome for outcome in forecasts},
        "recommendations": recommendations,
    }
