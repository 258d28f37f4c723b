"""Z-score anomaly detection for transactions and daily totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.stats import mean, coalesce_zero, safe_divide, sample_std
from tallyhouse.operators.features import daily_features
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.plans.ranking import with_ranks

Z_LIMIT = 2.5


def z_score(value: Column, mean_value: Column, std_dev: Column) -> Column:
    """Return the z-score of ``value``, or 0 if ``std_dev`` is 0 or null."""
    return coalesce_zero(F.try_divide(value.cast("double") - mean_value, std_dev))


def daily_z_score(window: WindowSpec) -> Column:
    """Return the z-score of each day's ``total_amount`` over ``window``.

    Equal deviations from the mean produce exactly equal scores.
    """
    amount = F.col("total_amount")
    count = F.count("*").over(window)
    deviation = safe_divide(amount * count - F.sum(amount).over(window), count)
    return coalesce_zero(F.try_divide(deviation, F.stddev_samp(amount).over(window)))


def with_z_scores(transactions: DataFrame) -> DataFrame:
    """Filter to complete transactions and add each amount's global ``z_score``."""
    valid_transactions = filter_complete_transactions(transactions)
    mean_amount, std_dev = valid_transactions.agg(mean(), sample_std()).first()
    return valid_transactions.withColumn(
        "z_score",
        z_score(F.col("amount"), F.lit(mean_amount or 0.0), F.lit(std_dev or 0.0)),
    )


def zscore_anomalies(transactions: DataFrame, threshold: float = Z_LIMIT) -> DataFrame:
    """Return transactions whose absolute z-score exceeds ``threshold``, ranked newest first."""
    anomalies = (
        with_z_scores(transactions)
        .filter(F.abs("z_score") > threshold)
        .select("tx_id", "tx_time", "merchant", "amount", "category", "z_score")
    )
    return with_ranks(anomalies, recency_rank=[F.desc("tx_time"), "tx_id"])


def daily_anomaly_monitor(
    transactions: DataFrame, threshold: float = Z_LIMIT
) -> DataFrame:
    """Score each daily total against all days, rank the anomalous days and add the overall anomaly rate."""
    global_window = Window.partitionBy()
    abs_z_score = F.abs("z_score")
    is_anomaly = abs_z_score > threshold
    rank = F.row_number().over(Window.orderBy(abs_z_score.desc(), "tx_date"))
    return (
        daily_features(transactions)
        .selectExpr(
            "tx_date",
            "amount_sum AS total_amount",
            "amount_count AS transaction_count",
            "unique_merchants",
        )
        .withColumn("z_score", daily_z_score(global_window))
        .withColumns(
            {
                "is_anomaly": is_anomaly,
                "anomaly_rank": F.when(is_anomaly, rank),
                "anomaly_rate_pct": F.avg(is_anomaly.cast("int") * 100).over(
                    global_window
                ),
                "mean_score": F.avg(abs_z_score).over(global_window),
            }
        )
    )


def account_baselines(transactions: DataFrame) -> DataFrame:
    """Return ``mean_amount`` and ``std_amount`` for each account with a positive standard deviation."""
    return (
        filter_not_null(transactions, "account_id", "amount")
        .groupBy("account_id")
        .agg(mean().alias("mean_amount"), sample_std().alias("std_amount"))
        .filter("std_amount > 0")
    )
