"""Select and filter transactions for analysis."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MONTH_PARTITIONS,
    in_month_range,
    in_date_range,
    partition_columns,
)
from tallyhouse.plans.ranking import with_ranks

ALL_CATEGORIES = "All"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, [F.col(name).isNotNull() for name in columns]))


def filter_complete_transactions(
    transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Keep transactions where ``tx_time``, ``amount`` and all ``extra_columns`` are non-null."""
    return filter_not_null(transactions, "tx_time", "amount", *extra_columns)


def as_single_account(transactions: DataFrame, account_id: str = "all") -> DataFrame:
    """Assign all rows with an amount to one account, so per-account operators cover the whole portfolio."""
    return transactions.withColumn(
        "account_id", F.when(F.col("amount").isNotNull(), account_id)
    )


def collect_month_partitions(
    transactions: DataFrame, within_days: int = 0
) -> list[tuple[int | None, int | None]]:
    """Collect the distinct (year, month) partitions of all dates at most ``within_days`` from a transaction.

    The result is safe to collect because it has at most one entry per calendar month.
    """
    days = transactions.select(F.to_date("tx_time").alias("day")).distinct()
    days = days.withColumn(
        "away", F.explode(F.sequence(F.lit(-within_days), F.lit(within_days)))
    )
    days = days.select(F.date_add("day", "away").alias("tx_time"))
    return [
        tuple(month)
        for month in days.select(*partition_columns(MONTH_PARTITIONS).values())
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class TransactionFilter:
    """Dashboard filters. Bounds are inclusive, None means unbounded, and null values never satisfy a bound."""

    first_date: date | None = None
    last_date: date | None = None
    category: str = ALL_CATEGORIES
    min_amount: Decimal | None = None
    max_amount: Decimal | None = None

    def apply(self, transactions: DataFrame) -> DataFrame:
        """Return the matching transactions, using partition pruning if the table is partitioned by month."""
        date_range = (self.first_date, self.last_date)
        condition = in_date_range(*date_range)
        if any(date_range) and set(MONTH_PARTITIONS) <= set(transactions.columns):
            condition &= in_month_range(*date_range)
        if self.category != ALL_CATEGORIES:
            condition &= F.col("category") == self.category
        if self.min_amount is not None:
            condition &= F.col("amount") >= self.min_amount
        if self.max_amount is not None:
            condition &= F.col("amount") <= self.max_amount
        return transactions.filter(condition)


def filter_domains(transactions: DataFrame) -> DataFrame:
    """Return the numbered category filter options, each with the table's overall date and amount bounds."""
    categories = filter_not_null(transactions, "category").select("category").distinct()
    bounds = transactions.agg(
        F.struct(
            F.min("tx_time").cast("date").alias("min_date"),
            F.max("tx_time").cast("date").alias("max_date"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    all_categories_option = transactions.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_CATEGORIES).alias("category"), F.col("id").alias("choice_no")
    )
    return (
        all_categories_option.unionByName(
            with_ranks(categories, choice_no=["category"])
        )
        .withColumn("bounds", bounds.scalar())
        .select(F.col("choice_no").cast("int"), "category", "bounds.*")
    )
