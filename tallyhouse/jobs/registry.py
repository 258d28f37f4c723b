"""Maintain the model registry and the evaluation report store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.operators.reports import RETENTION_DAYS, is_expired
from tallyhouse.operators.runs import select_best_runs, select_runs_to_promote, promote
from tallyhouse.sources.tables import Table


def compare_model_runs(runs: DataFrame, output_path: str) -> DataFrame:
    """Write the best run per sweep and model family to ``output_path`` as JSON and return the stored report."""
    report_table = Table(runs.sparkSession, output_path, file_format="json")
    report_table.replace(select_best_runs(runs))
    return report_table.read()


def promote_best_models(runs: DataFrame, registry: Table) -> None:
    """Promote the best models from each account's latest sweep to Production. This is idempotent."""
    register_best_models(select_runs_to_promote(runs), registry)


def register_best_models(best_runs: DataFrame, registry: Table) -> None:
    registry.create(schemas.MODEL_VERSIONS)
    registry.replace(promote(registry.read().drop("promoted"), best_runs))


def expire_old_reports(
    reports_table: Table, run_date: date, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Remove reports dated more than ``keep_days`` before ``run_date``, keeping all other files.

    Returns the directories of earlier runs that still contain removed reports, for cleanup by storage lifecycle rules.
    """
    reports_df = reports_table.read()
    expired = is_expired(run_date, keep_days)
    if not reports_df.filter(expired).isEmpty():
        reports_table.replace(reports_df.filter(~expired))
    return reports_table.purge()
