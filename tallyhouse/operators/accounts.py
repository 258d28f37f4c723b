"""Per-account metrics and scores.

Every metric uses partial aggregation before the shuffle, grouped by account alone or by account and day,
month or category. The aggregates are then joined at one row per account, so a pooled account with a large
share of all transactions does not add disproportionate cost through data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_weekend, period_start
from tallyhouse.functions.stats import (
    clamp,
    highest,
    lowest,
    mean,
    coalesce_zero,
    percent,
    safe_divide,
    sample_std,
    total,
)
from tallyhouse.operators.anomalies import Z_LIMIT, daily_z_score, z_score
from tallyhouse.operators.selection import filter_not_null, filter_complete_transactions
from tallyhouse.plans.lookups import join_lookup, materialize_and_measure
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.plans.ranking import top_n_per_group

HEALTH_COMPONENTS = (
    "consistency",
    "diversification",
    "weekend_control",
    "transaction_balance",
)

# A purchase is large if it exceeds this multiple of the account's mean amount.
LARGE_MULTIPLE = 3


def latest_transactions(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recent transactions for each account."""
    output_columns = ["tx_id", "tx_time", "merchant", "amount", "category"]
    valid_transactions = filter_not_null(transactions, "account_id", "tx_time")
    return top_n_per_group(
        valid_transactions,
        ["account_id"],
        [F.desc("tx_time"), "tx_id"],
        limit,
        "recency_rank",
    ).select("account_id", "recency_rank", *output_columns)


def select_account_transactions(transactions: DataFrame) -> DataFrame:
    """Filter to complete transactions with an ``account_id`` and add an ``on_weekend`` flag."""
    return filter_complete_transactions(transactions, "account_id").withColumn(
        "on_weekend", is_weekend()
    )


def amount_aggregates() -> list[Column]:
    """Return aggregate expressions for amount statistics and the weekend premium.

    Apply them to the output of :func:`select_account_transactions`.
    """
    on_weekend = F.col("on_weekend")
    weekend_total = total(where=on_weekend)
    weekend_count = F.count_if(on_weekend)
    weekday_total = total() - weekend_total
    weekday_count = F.count("*") - weekend_count
    weekend_premium = percent(
        weekend_total * weekday_count - weekday_total * weekend_count,
        weekday_total * weekend_count,
    )
    return [
        total().alias("total_amount"),
        F.count("*").alias("transaction_count"),
        mean().alias("avg_transaction"),
        sample_std().alias("std_dev"),
        _volatility("amount").alias("volatility"),
        safe_divide(weekday_total, weekday_count).alias("weekday_mean"),
        coalesce_zero(weekend_premium).alias("weekend_premium"),
    ]


def _volatility(column: str) -> Column:
    """Return the coefficient of variation as an aggregate; 0 for a single value or a non-positive mean."""
    return coalesce_zero(F.when(F.sum(column) > 0, sample_std(column) / mean(column)))


def _top_value_aggregates(column: str) -> list[Column]:
    """Return the ``top_<column>``, ``top_<column>_amount`` and ``<column>_squares`` aggregates over grouped totals."""
    amount = F.when(F.isnotnull(column), F.col("amount"))
    return [
        highest(column, "amount").alias(f"top_{column}"),
        F.max(amount).alias(f"top_{column}_amount"),
        F.sum(amount**2).alias(f"{column}_squares"),
    ]


def _aggregate_breakdowns(
    transactions: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute per-account daily statistics and :func:`_top_value_aggregates` for ``dimensions`` in a single pass."""
    group_columns = ["tx_date", *dimensions]
    daily_amount = F.when(F.isnotnull("tx_date"), F.col("amount"))
    return (
        transactions.withColumn("tx_date", period_start("day"))
        .groupingSets(
            [["account_id", column] for column in group_columns],
            "account_id",
            *group_columns,
        )
        .agg(F.sum("amount").alias("amount"))
        .groupBy("account_id")
        .agg(
            F.count("tx_date").cast("int").alias("active_days"),
            F.min("tx_date").alias("first_date"),
            F.max("tx_date").alias("last_date"),
            highest("tx_date", "amount").alias("max_day"),
            F.max(daily_amount).alias("max_day_amount"),
            lowest("tx_date", "amount").alias("min_day"),
            F.min(daily_amount).alias("min_day_amount"),
            *[
                aggregate
                for column in dimensions
                for aggregate in _top_value_aggregates(column)
            ],
        )
    )


def _concentration() -> Column:
    """Return the sum of squared category shares (Herfindahl index); null with no categories or a zero total."""
    return F.try_divide("category_squares", F.col("total_amount") ** 2)


def account_profile(
    transactions: DataFrame, dimensions: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute each account's spending metrics, health score and top value for each column in ``dimensions``."""
    valid_transactions = select_account_transactions(transactions)
    total_amount = F.col("total_amount")
    active_days = F.col("active_days")
    metrics = (
        exact_quantiles(
            valid_transactions,
            ["account_id"],
            "amount",
            {"median_transaction": 0.5},
            *amount_aggregates(),
        )
        .join(
            _aggregate_breakdowns(valid_transactions, dimensions), "account_id", "left"
        )
        .withColumns(
            {
                "avg_daily": safe_divide(total_amount, active_days),
                "transactions_per_day": F.col("transaction_count") / active_days,
                "top_category_pct": percent(F.col("top_category_amount"), total_amount),
                "concentration": _concentration(),
            }
        )
    )
    median = F.col("median_transaction")
    skew = F.abs(F.col("avg_transaction") / median - 1.5)
    components = {
        "consistency": 100 - 50 * F.col("volatility"),
        "diversification": 100 - 200 * F.coalesce("concentration", F.lit(0.5)),
        "weekend_control": 100 - F.abs("weekend_premium") / 2,
        "transaction_balance": F.when(median > 0, 100 - 50 * skew).otherwise(50),
    }
    return metrics.withColumns(
        {name: clamp(components[name], 0, 100) for name in HEALTH_COMPONENTS}
    ).withColumn(
        "health_score", sum(map(F.col, HEALTH_COMPONENTS)) / len(HEALTH_COMPONENTS)
    )


def spending_insights(transactions: DataFrame) -> DataFrame:
    """Return the full set of spending metrics for each account."""
    return account_profile(transactions).select(
        "account_id",
        "total_amount",
        "transaction_count",
        "avg_transaction",
        "median_transaction",
        "std_dev",
        "active_days",
        "avg_daily",
        "transactions_per_day",
        "volatility",
        "max_day",
        "max_day_amount",
        "min_day",
        "min_day_amount",
        "weekend_premium",
        "top_category",
        "top_category_pct",
        "concentration",
    )


def health_score(transactions: DataFrame) -> DataFrame:
    """Return each account's financial health score, the mean of four components scored from 0 to 100."""
    return account_profile(transactions).select(
        "account_id", *HEALTH_COMPONENTS, "health_score"
    )


def risk_profile(
    transactions: DataFrame, monthly_totals: DataFrame | None = None
) -> DataFrame:
    """Compute per-account risk metrics, using a second pass to compare each row with its account's baseline.

    Provide ``monthly_totals`` from :func:`account_monthly_totals`, if already computed, to avoid a third pass.
    """
    valid_transactions = select_account_transactions(transactions)
    baselines, is_small = materialize_and_measure(
        valid_transactions.groupBy("account_id")
        .agg(*amount_aggregates())
        .drop("volatility")
    )
    amount = F.col("amount")
    count = F.col("transaction_count")
    is_large_purchase = amount * count > F.col("total_amount") * LARGE_MULTIPLE
    is_anomaly = (
        F.abs(z_score(amount, F.col("avg_transaction"), F.col("std_dev"))) > Z_LIMIT
    )
    outlier_stats = (
        join_lookup(
            valid_transactions, baselines, ["account_id"], "tx_id", is_small=is_small
        )
        .groupBy("account_id", period_start("day"))
        .agg(
            F.sum(amount).alias("total_amount"),
            F.count_if(is_large_purchase).alias("large"),
            F.count_if(is_anomaly).alias("unusual"),
        )
        .withColumn("z_score", daily_z_score(Window.partitionBy("account_id")))
        .groupBy("account_id")
        .agg(
            F.sum("large").alias("large_count"),
            F.sum("unusual").alias("anomaly_count"),
            F.count("*").cast("int").alias("active_days"),
            _volatility("total_amount").alias("daily_volatility"),
            F.count_if(F.abs("z_score") > Z_LIMIT).cast("int").alias("anomalous_days"),
        )
    )
    by_category = filter_not_null(
        valid_transactions if monthly_totals is None else monthly_totals, "category"
    ).groupBy("account_id", "category")
    category_stats = (
        by_category.agg(F.sum(amount).alias("amount"))
        .groupBy("account_id")
        .agg(*_top_value_aggregates("category"))
    )
    metrics = (
        baselines.join(outlier_stats, "account_id")
        .join(category_stats, "account_id", "left")
        .withColumns(
            {
                "anomaly_rate_pct": percent(F.col("anomaly_count"), count),
                "large_ratio": F.col("large_count") / count,
                "concentration": coalesce_zero(_concentration()),
                "weekend_excess": F.when(
                    F.col("weekday_mean") > 0, F.greatest("weekend_premium", F.lit(0))
                ),
            }
        )
    )
    weekend_excess = F.col("weekend_excess")
    component_sum = 100 * (
        F.least("daily_volatility", F.lit(1))
        + F.col("large_ratio")
        + F.col("concentration")
    )
    return metrics.withColumn(
        "risk_score",
        F.coalesce((component_sum + weekend_excess) / 4, component_sum / 3),
    )


def risk_score(transactions: DataFrame) -> DataFrame:
    """Score each account's spending risk from volatility, large purchases, concentration and weekend excess."""
    return risk_profile(transactions).select(
        "account_id",
        "daily_volatility",
        "large_ratio",
        "concentration",
        "weekend_excess",
        "risk_score",
    )


def account_anomaly_rates(transactions: DataFrame) -> DataFrame:
    """Count each account's anomalous transactions and days relative to its own baseline."""
    return risk_profile(transactions).select(
        "account_id",
        "transaction_count",
        "anomaly_count",
        "anomaly_rate_pct",
        "active_days",
        "anomalous_days",
    )


def account_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate ``amount`` and ``transaction_count`` by account, category and month start (``tx_time``)."""
    return (
        filter_complete_transactions(transactions, "account_id")
        .groupBy(
            "account_id",
            "category",
            period_start("month").cast("timestamp").alias("tx_time"),
        )
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("transaction_count"))
    )


def account_seasonality(transactions: DataFrame) -> DataFrame:
    """Return each account's months of the year with the highest and lowest mean amount, and their relative spread."""
    return seasonality_from_totals(
        filter_complete_transactions(transactions, "account_id").withColumn(
            "transaction_count", F.lit(1)
        )
    )


def seasonality_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`account_seasonality` from pre-aggregated rows with a ``transaction_count`` column."""
    avg_monthly_mean = F.avg("month_mean")
    return (
        totals.groupBy("account_id", F.month("tx_time").alias("month"))
        .agg(
            safe_divide(F.sum("amount"), F.sum("transaction_count")).alias("month_mean")
        )
        .groupBy("account_id")
        .agg(
            F.count("*").cast("int").alias("months_seen"),
            highest("month", "month_mean").alias("peak_month"),
            lowest("month", "month_mean").alias("low_month"),
            F.when(
                avg_monthly_mean > 0,
                100 * (F.max("month_mean") - F.min("month_mean")) / avg_monthly_mean,
            ).alias("seasonal_variation"),
        )
    )
