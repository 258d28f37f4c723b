"""Regular time series in which periods without transactions are zero-filled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    GRAINS,
    MICROS_PER_DAY,
    explode_periods,
    period_start,
)
from tallyhouse.functions.stats import (
    mean,
    coalesce_zero,
    population_std,
    safe_divide,
    total,
)
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.operators.spending import daily_totals
from tallyhouse.schemas import TOTAL
from tallyhouse.session import get_fixed_shuffle_partitions

LOOKBACK_DAYS = 30
RECENT_DAYS = (14, 30)


def daily_series(transactions: DataFrame) -> DataFrame:
    """Return the total across accounts (``actual``) per date (``ds``), zero-filled from the first date to the last."""
    day, offset = F.col("tx_date"), F.col("skipped")
    days_to_next = F.coalesce(
        F.datediff(F.lead(day).over(Window.orderBy(day)), day), F.lit(1)
    )
    return (
        daily_totals(transactions)
        .withColumn("days_to_next", days_to_next)
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .select(
            F.date_add(day, offset).alias("ds"),
            F.when(offset == 0, F.col("total_amount"))
            .otherwise(0)
            .cast(TOTAL)
            .alias("actual"),
        )
    )


def generate_future_dates(
    spark: SparkSession, last_date: date, num_days: int
) -> DataFrame:
    """Generate the ``num_days`` dates after ``last_date`` as column ``ds``."""
    offsets = spark.range(1, num_days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(last_date), F.col("id").cast("int")).alias("ds")
    )


def holiday_dates(calendar: DataFrame, country: str) -> dict[str, list[str]]:
    """Map each holiday of ``country`` in a manually maintained calendar to its distinct ISO date strings."""
    holidays = filter_not_null(calendar, "holiday_name", "holiday_date").filter(
        F.col("country") == country
    )
    dates = F.sort_array(F.collect_set(F.col("holiday_date").cast("string")))
    return dict(holidays.groupBy("holiday_name").agg(dates).collect())


def account_series(transactions: DataFrame, total_type: str = "double") -> DataFrame:
    """Return one row per account with a zero-filled array of daily ``totals`` from ``first_date`` to its last date."""
    days = F.col("days")

    def fill_preceding_gap(day, index):
        gap_days = F.datediff(day.tx_date, F.get(days, index - 1).tx_date) - 1
        return F.array_append(
            F.array_repeat(F.lit(0).cast(total_type), coalesce_zero(gap_days)),
            day.amount,
        )

    day_struct = F.struct(
        "tx_date", F.col("total_amount").cast(total_type).alias("amount")
    )
    return (
        _account_daily_totals(transactions)
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .select(
            "account_id",
            days[0].tx_date.alias("first_date"),
            F.flatten(F.transform(days, fill_preceding_gap)).alias("totals"),
        )
    )


def _account_daily_totals(transactions: DataFrame) -> DataFrame:
    # Gap filling multiplies these rows, so use a fixed partition count to stop AQE from coalescing by size.
    num_partitions = get_fixed_shuffle_partitions(transactions.sparkSession)
    return daily_totals(transactions, ["account_id"]).repartition(
        num_partitions, "account_id"
    )


def resample_spending(
    transactions: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute each account's sum, count and mean at each grain, zero-filled from its first period to its last."""
    periods = (
        _account_daily_totals(transactions)
        .select("*", explode_periods(tuple(grains), "tx_date"))
        .groupBy("account_id", "grain", "period_start")
        .agg(
            total("total_amount").alias("amount_sum"),
            F.sum("transaction_count").alias("amount_count"),
        )
        .withColumn(
            "amount_mean", safe_divide(F.col("amount_sum"), F.col("amount_count"))
        )
    )

    # Fill gaps by exploding each non-empty period into itself and the empty periods that follow it.
    start = F.col("period_start")
    offset = F.col("skipped")
    is_monthly = F.col("grain") == "month"
    days_per_period = F.when(F.col("grain") == "week", 7).otherwise(1)
    periods_to_next = F.when(
        is_monthly, F.months_between("next_start", start)
    ).otherwise(F.datediff("next_start", start) / days_per_period)
    next_start = F.lead(start).over(
        Window.partitionBy("account_id", "grain").orderBy(start)
    )
    return (
        periods.withColumn("next_start", next_start)
        .withColumn(
            "skipped",
            F.explode(
                F.sequence(F.lit(0), coalesce_zero(periods_to_next.cast("int") - 1))
            ),
        )
        .select(
            "account_id",
            "grain",
            F.when(is_monthly, F.add_months(start, offset))
            .otherwise(F.date_add(start, offset * days_per_period))
            .alias("period_start"),
            *[
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("amount_sum", "amount_count", "amount_mean")
            ],
        )
    )


def sequence_windows(
    transactions: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build sliding-window training examples for a sequence model.

    Each has ``lookback`` daily totals as input and the next day's total as target, min-max scaled per account.
    """
    low, target_index = F.col("low"), F.col("target")
    scaled = F.transform(
        "totals",
        lambda amount: coalesce_zero(F.try_divide(amount - low, F.col("high") - low)),
    )
    num_days = F.size("scaled")
    return (
        account_series(transactions)
        .withColumns({"low": F.array_min("totals"), "high": F.array_max("totals")})
        .select("account_id", "first_date", scaled.alias("scaled"))
        .withColumn(
            "target",
            F.explode(
                F.when(num_days > lookback, F.sequence(F.lit(lookback), num_days - 1))
            ),
        )
        .select(
            "account_id",
            F.date_add("first_date", target_index).alias("target_date"),
            F.slice("scaled", target_index - lookback + 1, lookback).alias("lookback"),
            F.get("scaled", target_index).alias("target_value"),
        )
    )


def series_statistics(transactions: DataFrame) -> DataFrame:
    """Compute the date span, mean, standard deviation, min, max and recent totals of each account's daily series.

    Days without transactions count as zero. They are included arithmetically rather than generated as rows.
    """
    valid_transactions = filter_complete_transactions(transactions, "account_id")
    age_micros = valid_transactions.agg(
        F.max(F.unix_micros("tx_time"))
    ).scalar() - F.unix_micros("tx_time")
    recency_filters = {
        f"total_{days}d": F.col("age") <= days * MICROS_PER_DAY for days in RECENT_DAYS
    }
    account_stats = (
        valid_transactions.withColumn("age", age_micros)
        .groupBy("account_id", period_start("day").alias("tx_date"))
        .agg(
            total().alias("amount"),
            *[total(where=cond).alias(name) for name, cond in recency_filters.items()],
        )
        .groupBy("account_id")
        .agg(
            F.min("tx_date").alias("first_date"),
            F.max("tx_date").alias("last_date"),
            F.count("*").alias("active_days"),
            total().alias("total_amount"),
            mean().alias("active_mean"),
            population_std("amount").alias("active_std"),
            F.min("amount").alias("active_min"),
            F.max("amount").alias("active_max"),
            *[total(name).alias(name) for name in recency_filters],
        )
    )
    span_days = F.datediff("last_date", "first_date")
    n_days = span_days + 1
    n_active = F.col("active_days")
    sum_of_squares = n_active * (
        F.col("active_std") ** 2
        + F.col("active_mean") ** 2 * (n_days - n_active) / n_days
    )
    zero_if_gaps = F.when(n_days > n_active, F.lit(0).cast(TOTAL))
    return account_stats.select(
        "account_id",
        "first_date",
        "last_date",
        span_days.alias("span_days"),
        n_days.alias("data_points"),
        safe_divide(F.col("total_amount"), n_days).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, span_days)).alias("std_value"),
        F.least("active_min", zero_if_gaps).alias("min_value"),
        F.greatest("active_max", zero_if_gaps).alias("max_value"),
        *recency_filters,
    )
