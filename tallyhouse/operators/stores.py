"""Profile and reconcile transaction stores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.dates import full_days_between
from tallyhouse.functions.parsing import parse_code
from tallyhouse.functions.stats import mean, coalesce_zero, sample_std
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.schemas import TOTAL

COMPARED_COLUMNS = (
    "tx_time",
    "amount",
    "currency",
    "merchant",
    "mcc",
    "account_id",
    "category",
)

# A replica may store amounts as doubles, so amounts less than half a cent apart are treated as equal.
AMOUNT_TOLERANCE = 0.005

LATEST_ROWS_LIMIT = 5


def get_latest_transactions(
    transactions: DataFrame, limit: int = LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the ``limit`` most recent transactions across all accounts."""
    return (
        filter_not_null(transactions, "tx_id", "tx_time")
        .orderBy(F.desc("tx_time"), "tx_id")
        .limit(limit)
    )


def reconcile_replica(warehouse: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the IDs of transactions that are extra, missing, duplicated or changed in the replica."""
    replica_records = replica.groupBy("tx_id").agg(
        F.count("*").alias("replica_rows"),
        F.any_value(F.struct(*COMPARED_COLUMNS)).alias("copy"),
    )
    source_records = warehouse.select(
        "tx_id", F.struct(*COMPARED_COLUMNS).alias("original")
    )

    def differs(name: str) -> Column:
        source_val = F.col("original")[name]
        replica_val = F.col("copy")[name]
        if name == "amount":
            return ~F.coalesce(
                F.abs(source_val - replica_val) < AMOUNT_TOLERANCE,
                source_val.eqNullSafe(replica_val),
            )
        return ~source_val.eqNullSafe(replica_val)

    status = (
        F.when(F.col("original").isNull(), "extra")
        .when(F.col("copy").isNull(), "missing")
        .when(F.col("replica_rows") > 1, "repeated")
        .when(F.col("differences") != "", "changed")
    )
    return (
        source_records.join(replica_records, "tx_id", "full")
        .withColumn(
            "differences",
            F.concat_ws(
                ",", *[F.when(differs(name), name) for name in COMPARED_COLUMNS]
            ),
        )
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .select(
            "tx_id",
            "status",
            coalesce_zero(F.col("replica_rows")).alias("replica_rows"),
            F.when(F.col("status") == "changed", F.col("differences")).alias(
                "changed_columns"
            ),
        )
    )


def store_status(
    spark: SparkSession, stores: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Report each store's row count, time range and latest IDs, and whether all row counts match.

    A store passed as None is reported with ``available`` set to false and null metrics.
    """

    def summarize(name: str, df: DataFrame | None) -> DataFrame:
        if df is None:
            template = summarize(
                name, spark.createDataFrame([], "tx_id string, tx_time timestamp")
            )
            null_metrics = {
                f.name: F.lit(None).cast(f.dataType)
                for f in template.schema
                if f.name != "store_name"
            }
            return template.withColumns({**null_metrics, "available": F.lit(False)})
        latest_ids = get_latest_transactions(df).selectExpr(
            "listagg(tx_id, ',') WITHIN GROUP (ORDER BY tx_time DESC, tx_id)"
        )
        return df.agg(
            F.lit(name).alias("store_name"),
            F.lit(True).alias("available"),
            F.count("*").alias("row_count"),
            F.count_distinct("tx_id").alias("distinct_ids"),
            F.min("tx_time").alias("first_time"),
            F.max("tx_time").alias("last_time"),
        ).withColumn("newest_ids", F.coalesce(latest_ids.scalar(), F.lit("")))

    global_window = Window.partitionBy()
    counts_match = F.min("row_count").over(global_window) == F.max("row_count").over(
        global_window
    )
    summaries = reduce(
        DataFrame.unionByName, [summarize(name, df) for name, df in stores.items()]
    )
    return summaries.withColumn(
        "in_sync", F.bool_and("available").over(global_window) & counts_match
    )


def period_statistics(transactions: DataFrame) -> DataFrame:
    """Compute the row count, total amount and time range per month and overall (``all``).

    Rows with a null timestamp are grouped under ``unknown``.
    """
    month = F.trunc(F.col("tx_time").cast("date"), "month").alias("month")
    monthly_stats = transactions.groupBy(month).agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        F.min("tx_time").alias("first_time"),
        F.max("tx_time").alias("last_time"),
    )
    periods = F.array(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown")), F.lit("all")
    )
    grand_total_placeholder = transactions.sparkSession.sql("SELECT 'all' AS period")
    return (
        monthly_stats.withColumn("period", F.explode(periods))
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            coalesce_zero(F.sum("rows")).alias("row_count"),
            F.sum("amount").try_cast(TOTAL).alias("total_amount"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def sync_statistics(
    warehouse: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return :func:`period_statistics` for a store ``after`` a sync.

    Each period also has its pre-sync row count and whether its new row count matches the warehouse.
    """

    def count_by_period(df: DataFrame, count_col: str) -> DataFrame:
        return period_statistics(df).select(
            "period", F.col("row_count").alias(count_col)
        )

    return (
        period_statistics(after)
        .withColumnRenamed("row_count", "rows_after")
        .join(count_by_period(before, "rows_before"), "period", "full")
        .join(count_by_period(warehouse, "rows_expected"), "period", "full")
        .fillna(0, ["rows_before", "rows_after", "rows_expected"])
        .selectExpr(
            "period",
            "rows_before",
            "rows_after",
            "total_amount",
            "first_time",
            "last_time",
            "rows_after = rows_expected AS in_sync",
        )
    )


def dataset_profile(transactions: DataFrame) -> DataFrame:
    """Return one row of statistics per numeric column (including ``mcc``), with the table's shape and time span."""
    df = transactions.withColumn(
        "mcc", parse_code(F.col("mcc").cast("string")).cast("decimal(9,0)")
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            mean(name).alias("mean_value"),
            sample_std(name).alias("std_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in df.columns
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    return df.agg(
        F.array(*column_stats).alias("columns"),
        F.count("*").alias("n_rows"),
        F.min("tx_time").alias("first_time"),
        F.max("tx_time").alias("last_time"),
    ).select(
        F.inline("columns"),
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        "first_time",
        "last_time",
        full_days_between(F.col("first_time"), F.col("last_time")).alias("span_days"),
    )
