"""Parsing and retention of the JSON evaluation reports written by daily model runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An anomaly rate above this threshold suggests a data quality problem.
SUSPICIOUS_ANOMALY_RATE = 0.2

RETENTION_DAYS = 7
REPORT_NAME_FORMAT = "ml_evaluation_%Y%m%d_%H%M%S.json"
DATED_REPORT_PATH = r"(?:\A|/)ml_evaluation_([0-9]{8})_[0-9]{6}\.json\z"

# Sections are extracted as raw JSON and parsed separately, so one malformed field cannot affect the others. Spark
# returns string values unquoted, making them indistinguishable from raw JSON, so every string (including keys) is
# first prefixed with an underscore. This prevents a string from being parsed as an object or a number.
REPORT_SCHEMA = "struct<_anomaly_detection: string, _forecasting: string, end: string>"
ANOMALY_SCHEMA = "_anomalies_found string, _total_records string, _anomaly_rate string"
FORECASTING_SCHEMA = "map<string, string>"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def evaluate_model_reports(reports: DataFrame) -> DataFrame:
    """Extract each report's results and flag suspicious anomaly rates.

    Malformed reports are marked as unreadable and do not fail the job. For duplicate JSON keys, the last value is used.
    """
    # Spark ignores content after the first JSON value and partially parses truncated input. An appended sentinel is
    # parsed as the second array element only if the body is exactly one complete value. The sentinel is the body's
    # hash, which the body itself cannot contain.
    sentinel = F.sha2("body", 256)
    values = F.col("values")
    wrapped_json = F.concat(
        F.lit("["),
        F.regexp_replace("body", _JSON_STRING, '"_$1'),
        F.lit(',{"end":"'),
        sentinel,
        F.lit('"}]'),
    )
    is_complete = (F.size(values) == 2) & (F.get(values, 1)["end"] == sentinel)

    def parse_integer_field(name: str) -> Column:
        number = F.col("anomalies")[f"_{name}"].try_cast("decimal(38,18)")
        return F.when(number % 1 == 0, number.try_cast("bigint")).alias(name)

    model_names = F.reverse(F.map_keys("models"))
    model_results = F.reverse(F.map_values("models"))

    def is_successful(name: Column) -> Column:
        result = F.get(
            model_results, F.array_position(model_names, name).cast("int") - 1
        )
        return (
            F.from_json(result, "_status string", _STRICT_JSON_OPTIONS)["_status"]
            == "_success"
        )

    rate = F.col("anomalies._anomaly_rate").try_cast("double")
    trained_models = F.transform(
        F.filter(F.array_distinct(model_names), is_successful),
        lambda name: F.substr(name, F.lit(2)),
    )
    return (
        reports.withColumn(
            "values",
            F.from_json(wrapped_json, f"array<{REPORT_SCHEMA}>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("report", F.when(is_complete, F.get(values, 0)))
        .withColumn(
            "anomalies",
            F.from_json(
                "report._anomaly_detection", ANOMALY_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(
            "models",
            F.from_json(
                "report._forecasting", FORECASTING_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        .select(
            "file_path",
            F.col("report").isNotNull().alias("readable"),
            parse_integer_field("anomalies_found"),
            parse_integer_field("total_records"),
            rate.alias("anomaly_rate"),
            ((rate > SUSPICIOUS_ANOMALY_RATE) & ~F.isnan(rate))
            .eqNullSafe(True)
            .alias("check_data_quality"),
            F.when(
                F.size("models") > 0, F.array_join(F.sort_array(trained_models), ", ")
            ).alias("trained_models"),
        )
    )


def report_day() -> Column:
    """Extract the ``yyyyMMdd`` date string from a dated report's ``file_path``; null for any other file."""
    return F.nullif(F.regexp_extract("file_path", DATED_REPORT_PATH, 1), F.lit(""))


def is_expired(run_date: date, retention_days: int = RETENTION_DAYS) -> Column:
    """Return whether a file is a report dated more than ``retention_days`` before ``run_date``; never null."""
    return (
        report_day() < f"{run_date - timedelta(days=retention_days):%Y%m%d}"
    ).eqNullSafe(True)
