"""Approximate aggregations using mergeable sketches, with a single scan and fixed memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import GRAINS, explode_periods, period_start
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_amount_percentiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts of each category, per month and overall (``all``)."""
    periods = F.array(F.date_format("tx_time", "yyyy-MM"), F.lit("all"))
    estimates = F.percentile_approx(
        "amount", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        filter_complete_transactions(transactions, "category")
        .select(
            "category",
            F.explode(periods).alias("period"),
            F.col("amount").cast("double"),
        )
        .groupBy("category", "period")
        .agg(
            F.count("*").alias("transaction_count"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def approx_distinct_merchants(
    transactions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct merchant and account counts per day, week and month using HyperLogLog.

    Only daily sketches are built from the rows; they are then merged into weekly and monthly ones. The
    default precision gives a standard error of 0.8%.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision_bits
        )

    return (
        filter_not_null(transactions, "tx_time")
        .groupBy(period_start("day").alias("tx_date"))
        .agg(
            F.count("*").alias("rows"),
            build_sketch("merchant").alias("merchants"),
            build_sketch("account_id").alias("accounts"),
        )
        .select("*", explode_periods(GRAINS, "tx_date"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias(
                "merchant_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
                "account_estimate"
            ),
        )
    )
