"""Explicit schemas for the stored tables. The library never infers types from data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

LEDGER = """
    tx_id string, tx_time timestamp, amount decimal(15,2), currency string, merchant string, mcc string,
    account_id string, city string, state string, channel string, category string, subcategory string,
    is_recurring boolean, normalized_amount decimal(15,2), created_at timestamp
"""

LEDGER_REPLICA = """
    tx_id string, tx_time timestamp, amount double, currency string, merchant string, mcc string,
    account_id string, city string, state string, channel string, category string, subcategory string,
    is_recurring boolean, normalized_amount double
"""

RAW_TRANSACTIONS = """
    row_id bigint, tx_id string, tx_time string, amount string, currency string, merchant string,
    mcc string, account_id string, description string, source_file string, landed_at timestamp
"""

INCOMING_LINES = (
    "file_name string, line_no bigint, line_text string, landed_at timestamp"
)

PROCESSED_UPLOADS = """
    row_id bigint, file_name string, tx_id string, tx_time timestamp, amount string, currency string,
    merchant string, mcc string, account_id string, description string,
    ingested_at timestamp, tx_year int, tx_month int, tx_day int
"""

MERCHANT_CATEGORIES = "merchant string, category string"

BUDGETS = "account_id string, monthly_budget decimal(15,2), alert_threshold int"

STORED_PREDICTIONS = """
    id bigint, transaction_id string, predicted_category string, anomaly_score double,
    is_anomaly boolean, prediction_timestamp timestamp
"""

MODEL_RUNS = """
    run_id string, sweep_id bigint, account_id string, model_family string, config string,
    contamination double, encoding_dim int, forecast_periods int, anomaly_rate double,
    mean_reconstruction_error double, forecast_mean double, forecast_std double, started_at timestamp
"""

MODEL_VERSIONS = (
    "account_id string, model_name string, version_no int, stage string, run_id string"
)

FORECAST_POINTS = "run_id string, ds date, actual double, predicted double"

EVALUATION_REPORTS = "file_path string, body string"

PUBLIC_HOLIDAYS = "holiday_date date, country string, holiday_name string"

TABLES = {
    "ledger": LEDGER,
    "ledger_replica": LEDGER_REPLICA,
    "raw_transactions": RAW_TRANSACTIONS,
    "incoming_lines": INCOMING_LINES,
    "merchant_categories": MERCHANT_CATEGORIES,
    "budgets": BUDGETS,
    "stored_predictions": STORED_PREDICTIONS,
    "model_runs": MODEL_RUNS,
    "model_versions": MODEL_VERSIONS,
    "forecast_points": FORECAST_POINTS,
    "evaluation_reports": EVALUATION_REPORTS,
    "public_holidays": PUBLIC_HOLIDAYS,
}


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def to_ledger_schema(transactions_df: DataFrame) -> DataFrame:
    """Conform transactions from any source to the ``LEDGER`` schema, keeping extra columns at the end.

    Sources may omit columns, store amounts as doubles and MCCs as integers, or name the time column ``timestamp``.
    """
    df = transactions_df.withColumnRenamed("timestamp", "tx_time")
    ledger_schema = StructType.fromDDL(LEDGER)

    def get_source_column(name: str) -> Column:
        if name not in df.columns:
            return F.lit(None)
        if name == "mcc" and isinstance(df.schema[name].dataType, IntegralType):
            return F.when(F.col(name).isNotNull(), F.format_string("%04d", name))
        return F.col(name)

    extra_columns = [name for name in df.columns if name not in ledger_schema.names]
    return df.select(
        *[
            get_source_column(f.name).try_cast(f.dataType).alias(f.name)
            for f in ledger_schema
        ],
        *extra_columns
    )
