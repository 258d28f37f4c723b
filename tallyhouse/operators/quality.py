"""Data quality rules, validation reports and helpers for splitting valid and invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.parsing import parse_comparable_amount, parse_time

# Accepted ranges, values and formats for transaction fields.
AMOUNT_RANGE = (-1_000_000, 1_000_000)
DOCUMENTED_AMOUNT_RANGE = (0, 100_000)
KNOWN_CURRENCIES = ("USD", "EUR", "GBP")
MCC_FORMAT = r"\A[0-9]{4}\z"
ISO_TIME_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality expectation: ``holds`` must be true for every row that matches ``examines``.

    Advisory rules are reported but do not fail the suite.
    """

    name: str
    examines: Column
    holds: Column
    advisory: bool = False

    @property
    def broken(self) -> Column:
        return self.examines & ~self.holds.eqNullSafe(True)


def expect_not_null(name: str, column: str) -> Rule:
    """Build a rule that requires ``column`` to be non-null in every row."""
    return Rule(name, F.lit(True), F.col(column).isNotNull())


def expect_values(
    name: str, column: str, condition: Column, advisory: bool = False
) -> Rule:
    """Build a rule that requires every non-null value of ``column`` to satisfy ``condition``."""
    return Rule(name, F.col(column).isNotNull(), condition, advisory)


def transaction_suite(df: DataFrame) -> dict[str, Rule]:
    """Return the standard rules keyed by name, for either typed transactions or raw feed rows with string fields."""

    def is_string_column(column: str) -> bool:
        return isinstance(df.schema[column].dataType, StringType)

    amount = (
        parse_comparable_amount(F.col("amount"))
        if is_string_column("amount")
        else F.col("amount")
    )
    rules = [
        expect_not_null("tx_id_present", "tx_id"),
        expect_not_null("time_present", "tx_time"),
        expect_not_null("amount_present", "amount"),
        expect_values("amount_range", "amount", amount.between(*AMOUNT_RANGE)),
        expect_values(
            "amount_documented",
            "amount",
            amount.between(*DOCUMENTED_AMOUNT_RANGE),
            advisory=True,
        ),
        expect_values(
            "currency_known", "currency", F.col("currency").isin(*KNOWN_CURRENCIES)
        ),
        expect_values("mcc_format", "mcc", F.col("mcc").rlike(MCC_FORMAT)),
    ]
    if is_string_column("tx_time"):
        rules.append(
            expect_values(
                "time_iso",
                "tx_time",
                F.col("tx_time").rlike(ISO_TIME_FORMAT),
                advisory=True,
            )
        )
    return {rule.name: rule for rule in rules}


def validate(
    df: DataFrame, source_name: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return one row per rule with its checked and failed counts and the overall suite result, using a single scan."""
    rules = list(transaction_suite(df).values() if rules is None else rules)
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.examines).alias("checked"),
            F.count_if(rule.broken).alias("unexpected"),
            F.lit(rule.advisory).alias("advisory"),
        )
        for rule in rules
    ]
    suite_success = F.forall(
        "results", lambda result: result.advisory | (result.unexpected == 0)
    )
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"), suite_success.alias("suite_success"))
        .select(
            F.lit(source_name).alias("source_name"),
            "rule_name",
            "checked",
            "unexpected",
            (F.col("unexpected") == 0).alias("success"),
            "suite_success",
        )
    )


def with_failure_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a row fails, or an empty string if all pass."""
    return df.withColumn(
        "reasons", F.concat_ws(",", *[F.when(rule.broken, rule.name) for rule in rules])
    )


def split_valid_invalid(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`with_failure_reasons` into valid rows and invalid rows with their reasons."""
    return checked_df.filter("reasons = ''").drop("reasons"), checked_df.filter(
        "reasons != ''"
    )


def ingestion_rules(feed: DataFrame) -> list[Rule]:
    """Return the rules a feed row must pass to avoid being quarantined."""
    suite = transaction_suite(feed)
    is_amount_parseable = parse_comparable_amount(F.col("amount")).isNotNull()
    return [
        suite["tx_id_present"],
        Rule("time_readable", F.lit(True), parse_time(F.col("tx_time")).isNotNull()),
        Rule("amount_readable", F.lit(True), is_amount_parseable),
        Rule("amount_range", is_amount_parseable, suite["amount_range"].holds),
        suite["currency_known"],
        suite["mcc_format"],
    ]


def quality_by_arrival_day(feed: DataFrame) -> DataFrame:
    """Count non-advisory rule failures per landing date. ``feed`` may be a streaming DataFrame."""
    suite = transaction_suite(feed)
    metric_to_rule = {
        "missing_id": "tx_id_present",
        "missing_time": "time_present",
        "missing_amount": "amount_present",
        "bad_amount": "amount_range",
        "bad_currency": "currency_known",
        "bad_mcc": "mcc_format",
    }
    return (
        feed.groupBy(F.col("landed_at").cast("date").alias("landed_date"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(suite[rule_name].broken).alias(metric)
                for metric, rule_name in metric_to_rule.items()
            ],
        )
        .withColumn("success", F.greatest(*metric_to_rule) == 0)
    )
