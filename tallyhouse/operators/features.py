"""Feature tables for anomaly detection and monitoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.categories import MODEL_LABELS
from tallyhouse.functions.dates import is_weekend, period_start
from tallyhouse.functions.stats import mean, coalesce_zero, safe_divide, sample_std
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.plans.lookups import join_lookup, materialize_and_measure
from tallyhouse.plans.slices import SlicedGroups
from tallyhouse.plans.time_windows import MICROSECOND, with_range_window_sums

ROLLING_ROWS = 7
ROLLING_DAYS = 7

BASIC_FEATURES = ("amount", "amount_log", "hour_of_day", "day_of_week")
CONTEXT_FEATURES = ("rolling_avg_7d", "category_frequency")

ANOMALY_FEATURES = (
    "amount",
    "amount_abs",
    "hour_of_day",
    "day_of_week",
    "day_of_month",
    "month_no",
    "is_weekend",
    "is_expense",
    "amount_7d_mean",
    "amount_7d_std",
    "amount_7d_max",
    "amount_7d_min",
    "merchant_frequency",
    *(f"category_{label}" for label in MODEL_LABELS.categories),
)


def basic_features(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``BASIC_FEATURES``. These are row-level features, so new transactions can be scored independently."""
    return filter_complete_transactions(transactions).select(
        "tx_id",
        "amount",
        coalesce_zero(F.log1p("amount")).alias("amount_log"),
        F.hour("tx_time").alias("hour_of_day"),
        F.weekday("tx_time").alias("day_of_week"),
        *keep,
    )


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Compute calendar features, the amount change from the previous transaction across accounts, and daily rank.

    ``day_of_week`` starts at Sunday = 0 here, as SQL users of this view expect.
    """
    valid_df = filter_complete_transactions(transactions).select(
        period_start("day").alias("tx_date"), "tx_time", "tx_id", "amount"
    )
    slices = SlicedGroups(valid_df, [], ["tx_date", "tx_time", "tx_id"], lookback=1)
    lagged_df = slices.sliding({"previous": F.lag("amount").over(slices.window())})
    ranked_df = slices.running_sums(
        {"daily_transaction_rank": F.lit(1)}, ["tx_date"], onto=lagged_df
    )
    return ranked_df.select(
        "tx_id",
        "tx_time",
        "amount",
        F.hour("tx_time").alias("hour_of_day"),
        (F.dayofweek("tx_date") - 1).alias("day_of_week"),
        F.month("tx_date").alias("month_no"),
        F.dayofmonth("tx_date").alias("day_of_month"),
        F.log1p("amount").alias("log_amount"),
        safe_divide(F.col("amount"), F.col("previous")).alias("amount_ratio"),
        (F.col("amount") - F.col("previous")).alias("amount_diff"),
        "daily_transaction_rank",
    )


def anomaly_features(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``ANOMALY_FEATURES`` (never null) and pass through the ``keep`` columns.

    The ``amount_7d`` features use a window of the current row and the six preceding rows, ordered globally by time.
    """
    required_cols = dict.fromkeys(["tx_time", "tx_id", "amount", "merchant", *keep])
    valid_df = filter_complete_transactions(transactions).select(
        *required_cols, MODEL_LABELS.category().alias("label")
    )
    merchant_counts_df, is_small, row_count = materialize_and_measure(
        _count_frequencies(valid_df, "merchant"), F.sum("merchant_frequency")
    )
    slices = SlicedGroups(
        valid_df,
        [],
        ["tx_time", "tx_id"],
        lookback=ROLLING_ROWS - 1,
        size=row_count or 0,
    )
    rolling_window = slices.window().rowsBetween(1 - ROLLING_ROWS, 0)
    cents = (F.col("amount") * 100).cast("double")
    rolling_df = slices.sliding(
        {
            "amount_7d_mean": F.avg(cents).over(rolling_window) / 100,
            "amount_7d_std": coalesce_zero(F.stddev_samp(cents).over(rolling_window))
            / 100,
            "amount_7d_max": F.max("amount").over(rolling_window),
            "amount_7d_min": F.min("amount").over(rolling_window),
        }
    )
    one_hot_cols = {
        f"category_{name}": (F.col("label") == name).cast("int")
        for name in MODEL_LABELS.categories
    }
    return (
        join_lookup(
            rolling_df,
            merchant_counts_df,
            ["merchant"],
            "tx_id",
            skewed_like=valid_df,
            is_small=is_small,
        )
        .fillna({"merchant_frequency": 0})
        .withColumns(
            {
                "amount_abs": F.abs("amount"),
                "hour_of_day": F.hour("tx_time"),
                "day_of_week": F.weekday("tx_time"),
                "day_of_month": F.dayofmonth("tx_time"),
                "month_no": F.month("tx_time"),
                "is_weekend": is_weekend().cast("int"),
                "is_expense": (F.col("amount") < 0).cast("int"),
                **one_hot_cols,
            }
        )
        .select("tx_id", *ANOMALY_FEATURES, *keep)
    )


def account_rolling_features(transactions: DataFrame) -> DataFrame:
    """Compute the log amount, the account's seven-day rolling average and the category frequency."""
    return _with_context_features(transactions).select(
        "tx_id",
        "account_id",
        F.log1p("amount").alias("log_amount"),
        "rows_7d",
        *CONTEXT_FEATURES,
    )


def context_features(transactions: DataFrame) -> DataFrame:
    """Compute ``BASIC_FEATURES`` and ``CONTEXT_FEATURES`` for transactions with a non-null ``account_id``."""
    return basic_features(_with_context_features(transactions), keep=CONTEXT_FEATURES)


def _with_context_features(transactions: DataFrame) -> DataFrame:
    valid_df = filter_complete_transactions(transactions, "account_id").select(
        "tx_id", "account_id", "tx_time", "amount", "category"
    )
    rolling_df = with_range_window_sums(
        valid_df,
        ["account_id"],
        {"rows_7d": F.lit(1), "amount_7d": F.col("amount")},
        before=timedelta(days=ROLLING_DAYS) - MICROSECOND,
        after=timedelta(0),
    )
    rolling_avg = safe_divide(F.col("amount_7d"), F.col("rows_7d"))
    joined_df = join_lookup(
        rolling_df,
        _count_frequencies(valid_df, "category"),
        ["category"],
        "tx_id",
        skewed_like=valid_df,
    )
    return joined_df.fillna({"category_frequency": 0}).withColumn(
        "rolling_avg_7d", rolling_avg
    )


def _count_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per value as ``<column>_frequency``. The null group never matches in a join."""
    return df.groupBy(column).agg(F.count("*").alias(f"{column}_frequency"))


def daily_features(transactions: DataFrame) -> DataFrame:
    """Compute amount statistics and the distinct merchant count per date. The output contains no nulls."""
    return (
        filter_complete_transactions(transactions)
        .groupBy(period_start("day").alias("tx_date"))
        .agg(
            F.sum("amount").alias("amount_sum"),
            (-F.sum("amount")).alias("net_outflow"),
            F.sum(F.abs("amount")).alias("amount_abs_sum"),
            F.count("*").alias("amount_count"),
            mean().alias("amount_mean"),
            coalesce_zero(sample_std()).alias("amount_std"),
            F.count_distinct("merchant").alias("unique_merchants"),
        )
    )


class FeatureSet(NamedTuple):
    """A detector's feature columns and the function that computes them from transactions."""

    columns: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]


FEATURE_SETS = {
    "basic": FeatureSet(BASIC_FEATURES, basic_features),
    "context": FeatureSet((*BASIC_FEATURES, *CONTEXT_FEATURES), context_features),
    "full": FeatureSet(ANOMALY_FEATURES, anomaly_features),
}
