"""Training runs, evaluation reports and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import daily_models, evaluation, experiments, registry, training
from tallyhouse.operators import reports
from tallyhouse.queries.support import (
    RUN_TIME,
    feed,
    ledger,
    model_result,
    create_scratch_model_store,
    scratch_table,
    today,
)
from tallyhouse.session import new_scratch_dir
from tallyhouse.sources.inputs import read_table


@model_result(
    "row_id bigint, label string, data_split string, predicted string, accuracy double"
)
def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest to predict each feed row's label from its memo and report holdout accuracy."""
    return training.train_category_classifier(
        feed(spark, data_dir), create_scratch_model_store(spark)
    )


def daily_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily training for the anomaly detector and both forecasting models and report the results."""
    return daily_models.run_daily_models(
        ledger(spark, data_dir), create_scratch_model_store(spark), RUN_TIME
    )


@model_result(
    "model_family string, config string, criterion double, is_best boolean, promoted boolean"
)
def model_experiments_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep detector and forecaster hyperparameters, flagging the best and the promoted runs."""
    return experiments.run_experiments(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


@model_result(
    "model_name string, example_id string, data_split string, squared_error double, loss double"
)
def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and out-of-time validation errors for the autoencoder and the sequence model."""
    return evaluation.validate_models(
        ledger(spark, data_dir), create_scratch_model_store(spark)
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged run per model family in each sweep."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return registry.compare_model_runs(runs_df, new_scratch_dir(spark, "comparison"))


def promote_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the registry with the best models from each account's latest sweep promoted to Production."""
    registry_table = scratch_table(
        spark, "registry", read_table(spark, data_dir, "model_versions")
    )
    registry.promote_best_models(
        read_table(spark, data_dir, "model_runs"), registry_table
    )
    return registry_table.read()


def evaluate_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results and recommendations from the JSON reports of daily model runs."""
    return reports.evaluate_model_reports(
        read_table(spark, data_dir, "evaluation_reports")
    )


def expire_old_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven-day retention policy to a copy of the report store and flag the removed files."""
    reports_df = read_table(spark, data_dir, "evaluation_reports")
    store = scratch_table(spark, "reports", reports_df)
    registry.expire_old_reports(store, today())
    retained_df = store.read().select("file_path", F.lit(True).alias("kept"))
    return reports_df.join(retained_df, "file_path", "left").select(
        "file_path",
        reports.report_day().alias("report_day"),
        F.col("kept").isNull().alias("removed"),
    )
