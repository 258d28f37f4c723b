"""Recurring charge detection: the same merchant and amount repeated within a month."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_DAY
from tallyhouse.functions.parsing import normalize_merchant
from tallyhouse.operators.selection import filter_complete_transactions
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.plans.slices import SlicedGroups
from tallyhouse.plans.time_windows import with_range_window_sums
from tallyhouse.schemas import TOTAL
from tallyhouse.session import materialize

RECURRENCE_WINDOW_DAYS = 30


def with_recurrence(
    transactions: DataFrame, window_days: int = RECURRENCE_WINDOW_DAYS
) -> DataFrame:
    """Add ``transaction_count``, the rows of equal ``normalized_merchant`` and amount at most
    ``within_days`` away, the row itself included, and ``is_recurring`` if there are others.
    """
    window_duration = timedelta(days=window_days)
    counts_df = with_range_window_sums(
        transactions,
        ["amount", "normalized_merchant"],
        {"transaction_count": F.lit(1)},
        window_duration,
        window_duration,
    )
    return counts_df.withColumn("is_recurring", F.col("transaction_count") >= 2)


def detect_recurring(
    transactions: DataFrame, window_days: int = RECURRENCE_WINDOW_DAYS
) -> DataFrame:
    """Flag transactions whose merchant and amount repeat within ``window_days``, across all accounts."""
    charges_df = filter_complete_transactions(transactions).select(
        "tx_id",
        "tx_time",
        "amount",
        normalize_merchant(F.col("merchant")).alias("normalized_merchant"),
    )
    return with_recurrence(materialize(charges_df), window_days).drop(
        "tx_time", "amount"
    )


def account_recurring_charges(
    transactions: DataFrame, window_days: int = RECURRENCE_WINDOW_DAYS
) -> DataFrame:
    """Summarize each account's recurring charges, including total cost and the median gap between charges."""
    charge_keys = ["account_id", "normalized_merchant", "amount"]
    charges_df = (
        filter_complete_transactions(transactions, "account_id", "merchant")
        .filter("amount > 0")
        .withColumn("normalized_merchant", normalize_merchant(F.col("merchant")))
        .select(*charge_keys, F.unix_micros("tx_time").alias("at"), "tx_id")
    )
    slices = SlicedGroups(charges_df, charge_keys, ["at", "tx_id"], lookback=2)
    lagged_df = slices.sliding(
        {
            "previous": F.lag("at").over(slices.window()),
            "earlier": F.lag("at", 2).over(slices.window()),
        }
    )
    # Most purchases never repeat, so there are far fewer gaps to materialize than transactions.
    gaps_df = materialize(
        lagged_df.filter("previous IS NOT NULL").selectExpr(
            *charge_keys,
            "at",
            "previous",
            "at - previous AS gap",
            "previous - earlier AS gap_before"
        )
    )

    # A gap within the window marks both rows as recurring; skip the earlier row if the previous gap counted it.
    window_micros = window_days * MICROS_PER_DAY
    recurring_increment = (
        F.when(F.col("gap") > window_micros, 0)
        .when(F.col("gap_before") <= window_micros, 1)
        .otherwise(2)
    )
    summary_df = exact_quantiles(
        gaps_df,
        charge_keys,
        "gap",
        {"median_gap": 0.5},
        (F.count("*") + 1).alias("charge_count"),
        F.sum(recurring_increment).alias("recurring_count"),
        (F.col("amount") * (F.count("*") + 1)).cast(TOTAL).alias("total_amount"),
        F.timestamp_micros(F.min("previous")).alias("first_time"),
        F.timestamp_micros(F.max("at")).alias("last_time"),
    )
    return (
        summary_df.filter("recurring_count > 0")
        .withColumn("median_gap_days", F.col("median_gap") / MICROS_PER_DAY)
        .drop("median_gap")
    )
