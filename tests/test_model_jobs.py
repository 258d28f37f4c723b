"""Test the daily model job, experiment sweep, model registry and model store."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse import schemas
from tallyhouse.errors import UnknownModelError
from tallyhouse.jobs import forecasting, registry, training
from tallyhouse.jobs.daily_models import REPORTS_TABLE, run_daily_models
from tallyhouse.jobs.experiments import REGISTRY_TABLE, run_experiments
from tallyhouse.models.arima import ArimaModel
from tallyhouse.models.autoencoder import LinearAutoencoder
from tallyhouse.models.daily_regression import DailyRegression
from tallyhouse.operators.features import anomaly_features
from tallyhouse.operators.reports import evaluate_model_reports
from tests.support.comparison import compute_denoising_errors
from tests.support.faults import SimulatedDriverFailure, failing_publication
from tests.support.rows import (
    collect_by_key,
    make_df,
    ledger,
    make_daily_transactions,
    values,
)


@pytest.fixture(scope="module")
def transactions(spark):
    return ledger(
        spark, make_daily_transactions(np.random.default_rng(9).gamma(5, 20, 200))
    )


def test_forecaster_failure_is_isolated_and_reported(spark, transactions, store):
    reports = store.table(REPORTS_TABLE)
    existing_paths = [
        "ml_evaluation_20250312_040000.json",
        "ml_evaluation_20250313_040000.json",
        "notes.txt",
    ]
    reports.replace(
        make_df(
            spark,
            schemas.EVALUATION_REPORTS,
            [{"file_path": path} for path in existing_paths],
        )
    )

    with patch.object(ArimaModel, "fit", side_effect=ArithmeticError("diverged")):
        results = collect_by_key(
            run_daily_models(transactions, store, datetime(2025, 3, 20, 4)),
            "model_family",
        )

    assert results["isolation_forest"][1:6] == ("success", 200, 20, 0.1, False)
    assert 50 < results["seasonal"].forecast_mean < 150
    assert set(results["arima"][1:]) == {"failed", None}
    assert store.names() == ["isolation_forest", "seasonal"]
    saved_report = json.loads(
        Path(store.root, "reports/ml_evaluation_20250320_040000.json").read_text()
    )
    assert saved_report["forecasting"]["arima"]["error"] == "diverged"
    assert values(
        evaluate_model_reports(reports.read()),
        "file_path",
        "anomaly_rate",
        "trained_models",
    ) == [
        ("ml_evaluation_20250313_040000.json", None, None),
        ("ml_evaluation_20250320_040000.json", 0.1, "seasonal"),
        ("notes.txt", None, None),
    ]


def test_sweep_logs_all_runs_and_promotes_usable_models(transactions, store):
    runs = run_experiments(transactions, store).collect()

    assert len(runs) == store.runs().count() == 22
    for family in ("isolation_forest", "autoencoder", "seasonal", "arima"):
        best_run, *other_runs = sorted(
            (run for run in runs if run.model_family == family),
            key=lambda run: run[2:0:-1],
        )
        assert best_run.is_best and best_run.promoted == (family != "arima")
        assert not any(run.is_best or run.promoted for run in other_runs)

    feature_matrix = np.array(
        anomaly_features(transactions).drop("tx_id").collect(), dtype=float
    )
    criteria = {
        run.config: run.criterion for run in runs if run.model_family == "autoencoder"
    }
    assert criteria == pytest.approx(
        {
            f"encoding_dim={n}": compute_denoising_errors(feature_matrix, n).mean()
            for n in (8, 16, 32)
        },
        rel=1e-4,
    )

    assert values(store.table(REGISTRY_TABLE).read(), "model_name") == store.names()
    for name, expected_anomalies in (
        ("isolation_forest_production", 20),
        ("autoencoder_production", 10),
    ):
        assert (
            sum(
                values(
                    training.score_transactions(transactions, store, name), "is_anomaly"
                )
            )
            == expected_anomalies
        )
    assert (
        forecasting.forecast_with_saved_model(store, "seasonal_production", 3).count()
        == 3
    )
    (comparison_path,) = Path(store.root).glob("comparisons/*.json")
    assert len(json.loads(comparison_path.read_text())["recommendations"]) == 4


def test_sweep_logs_failed_experiments_and_continues(transactions, store):
    with patch.object(LinearAutoencoder, "fit", side_effect=MemoryError("too large")):
        runs_df = run_experiments(transactions, store)
    assert values(runs_df.filter("promoted"), "model_family") == [
        "isolation_forest",
        "seasonal",
    ]
    assert (
        values(store.runs().filter("status = 'failed'"), "error") == ["too large"] * 3
    )


def test_model_promotion_is_idempotent(spark, store):
    def make_run(run_id: str, sweep_id: int, anomaly_rate: float) -> dict:
        common_fields = {
            "account_id": "a",
            "model_family": "isolation_forest",
            "started_at": datetime(2025, 3, 1),
        }
        return {
            "run_id": run_id,
            "sweep_id": sweep_id,
            "anomaly_rate": anomaly_rate,
            **common_fields,
        }

    logged_runs = [
        make_run("old", 1, 0.1),
        make_run("far", 2, 0.3),
        make_run("near", 2, 0.12),
        make_run("failed", 2, float("nan")),
    ]
    runs_df = make_df(spark, schemas.MODEL_RUNS, logged_runs)
    versions = store.table("versions")
    old_version = {
        "account_id": "a",
        "model_name": "isolation_forest_production",
        "version_no": 4,
        "run_id": "old",
    }
    versions.replace(make_df(spark, schemas.MODEL_VERSIONS, [old_version]))

    with failing_publication("versions"), pytest.raises(SimulatedDriverFailure):
        registry.promote_best_models(runs_df, versions)
    for _ in range(2):
        registry.promote_best_models(runs_df, versions)
    assert values(versions.read(), "version_no", "run_id", "stage") == [
        (4, "old", None),
        (5, "near", "Production"),
    ]


def test_retention_removes_only_expired_timestamped_reports(spark, store):
    expired_path = "b/ml_evaluation_20250317_235959.json"
    retained_paths = [
        "a/ml_evaluation_20250318_000000.json",
        "a/ml_evaluation_20250101.json",
        f"{expired_path}/notes",
    ]
    paths = [*retained_paths, expired_path]
    reports = store.table("reports")
    reports.replace(
        make_df(
            spark,
            schemas.EVALUATION_REPORTS,
            [{"file_path": p, "body": p} for p in paths],
        )
    )
    for _ in range(2):
        registry.expire_old_reports(reports, date(2025, 3, 20), keep_days=2)
    assert (
        values(reports.read(), "body")
        == values(spark.read.parquet(reports.path), "body")
        == sorted(retained_paths)
    )


def test_report_parsing_handles_malformed_and_edge_case_json(spark):
    # These report bodies are synthetic, and some are designed to mislead the parser.
    success = '{"status": "success"}'
    expected = {
        '{"a":1},{"end":"x","_is_end":true}] junk': (False, None, None),
        '{"anomaly_detection": {"anomalies_found": 3.0}}': (True, 3, None),
        '{"anomaly_detection": {"anomalies_found": 3.5}}': (True, None, None),
        json.dumps(
            {"anomaly_detection": '{"anomalies_found": 3}', "note": '\\"' * 50_000}
        ): (True, None, None),
        f'{{"forecasting": {{"a": {success}, "a": {success}, "b": {success}, "b": null}}}}': (
            True,
            None,
            "a",
        ),
        json.dumps({"forecasting": {"a": success}}): (True, None, ""),
    }
    reports_df = make_df(
        spark,
        schemas.EVALUATION_REPORTS,
        [{"file_path": body, "body": body} for body in expected],
    )
    result = values(
        evaluate_model_reports(reports_df),
        "file_path",
        "readable",
        "anomalies_found",
        "trained_models",
    )
    assert {body: tuple(fields) for body, *fields in result} == expected


def test_model_store_increments_versions_and_ignores_incomplete_saves(store):
    assert [store.save("line", DailyRegression([weight])) for weight in (1.0, 2.0)] == [
        1,
        2,
    ]
    Path(store.root, "models/line/3").mkdir()

    assert (store.load("line").weights, store.load("line", 1).weights) == ([2.0], [1.0])
    assert store.save("line", DailyRegression([4.0])) == 4
    with pytest.raises(UnknownModelError, match="version 3"):
        store.load("line", 3)
    with pytest.raises(UnknownModelError, match="not a forecaster"):
        forecasting.forecast_with_saved_model(store, "line")
