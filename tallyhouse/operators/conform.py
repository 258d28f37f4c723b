"""Conform transactions to the warehouse schema: defaults, column constraints and upserts by primary key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    parse_amount,
    parse_code,
    parse_flag,
    parse_time,
)
from tallyhouse.operators.categorize import with_merchant_category
from tallyhouse.operators.cleaning import FEED_VALUE_COLUMNS
from tallyhouse.operators.quality import Rule, expect_not_null, expect_values
from tallyhouse.plans.lookups import outer_join

# Default values for warehouse columns that are missing from the source.
COLUMN_DEFAULTS = {
    "city": "Sample City",
    "state": "CA",
    "channel": "online",
    "subcategory": "general",
    "is_recurring": False,
}
DEFAULT_MERCHANT = "Unknown"
DEFAULT_CURRENCY = "USD"

# Field names in uploaded files that map to warehouse columns.
UPLOADED_FIELDS = (
    *"tx_id timestamp amount currency merchant mcc account_id category normalized_amount".split(),
    *COLUMN_DEFAULTS,
)

# Maximum string column lengths, in characters, for the standard and strict warehouse schemas.
STANDARD_WIDTHS = {
    "tx_id": 50,
    "currency": 3,
    "merchant": 255,
    "mcc": 4,
    "account_id": 50,
}
STRICT_WIDTHS = {"tx_id": 255, "currency": 3, "merchant": 255, "account_id": 255}
STRICT_AMOUNT = "decimal(10,2)"


def width_rules(widths: Mapping[str, int]) -> list[Rule]:
    return [
        expect_values(f"{name}_width", name, F.length(name) <= width)
        for name, width in widths.items()
    ]


def strict_rules() -> list[Rule]:
    """Return the rules that validate cleaned transactions against the strict warehouse schema."""
    amount_fits = F.col("amount").try_cast(STRICT_AMOUNT).isNotNull()
    return [
        expect_not_null("merchant_present", "merchant"),
        *width_rules(STRICT_WIDTHS),
        expect_values("amount_width", "amount", amount_fits),
    ]


def to_standard_schema(
    cleaned_df: DataFrame, merchant_categories: DataFrame
) -> DataFrame:
    """Add the merchant category, default columns and ``created_at`` to cleaned transactions."""
    return with_merchant_category(
        cleaned_df, merchant_categories, "category"
    ).withColumns(
        {
            **{name: F.lit(value) for name, value in COLUMN_DEFAULTS.items()},
            "normalized_amount": F.col("amount"),
            "created_at": F.current_timestamp(),
        }
    )


def to_strict_schema(cleaned_df: DataFrame) -> DataFrame:
    """Cast cleaned transactions to the strict schema. The input must already satisfy :func:`strict_rules`."""
    return cleaned_df.select(
        "tx_id",
        "tx_time",
        F.col("amount").cast(STRICT_AMOUNT),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "merchant",
        parse_code(F.col("mcc")).alias("mcc"),
        "account_id",
        F.lit(False).alias("is_recurring"),
    )


def conform_records(records: DataFrame, merchant_categories: DataFrame) -> DataFrame:
    """Convert uploaded records with varying schemas to typed transactions.

    Defaults apply only to columns missing from a file; empty values in existing columns stay null. Records
    from files without an ID column must be numbered in ``record_no``.
    """
    record = F.col("record")

    def get_field(name: str, default: Column, parser=lambda col: col) -> Column:
        return (
            F.when(F.col("has")[name], parser(record[name]))
            .otherwise(default)
            .alias(name)
        )

    def get_or_column_default(name: str, parser=lambda col: col) -> Column:
        return get_field(name, F.lit(COLUMN_DEFAULTS[name]), parser)

    parsed_df = records.select(
        "*",
        get_field("merchant", F.lit(DEFAULT_MERCHANT)),
        parse_amount(record["amount"]).alias("amount"),
    )
    return with_merchant_category(
        parsed_df, merchant_categories, "listed_category", "line_no"
    ).select(
        "file_name",
        "line_no",
        get_field("tx_id", F.col("record_no").cast("string")),
        parse_time(record["timestamp"]).alias("tx_time"),
        "amount",
        record["currency"].alias("currency"),
        "merchant",
        record["mcc"].alias("mcc"),
        record["account_id"].alias("account_id"),
        get_or_column_default("city"),
        get_or_column_default("state"),
        get_or_column_default("channel"),
        get_field("category", F.col("listed_category")),
        get_or_column_default("subcategory"),
        get_or_column_default("is_recurring", parse_flag),
        get_field("normalized_amount", F.col("amount"), parse_amount),
    )


def merge_transactions(warehouse: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per ``tx_id``) into the warehouse, overwriting ``FEED_VALUE_COLUMNS`` on a match.

    Other columns in ``updates``, such as a derived category, only fill nulls in the warehouse.
    ``change_type`` records the effect on the feed value columns: ``inserted``, ``updated`` or ``unchanged``.
    """
    target_df = warehouse.drop("change_type")
    new_cols = {
        name: F.col(f"_new_{name}")
        for name in updates.columns
        if name in target_df.columns and name != "tx_id"
    }
    source_df = updates.select(
        "tx_id",
        F.lit(True).alias("_arrived"),
        *[F.col(c).alias(f"_new_{c}") for c in new_cols],
    )
    in_source = F.col("_arrived").isNotNull()
    is_insert = F.col("_stored").isNull()

    def has_changed(name: str) -> Column:
        return in_source & ~new_cols[name].eqNullSafe(F.col(name))

    update_exprs = {
        "normalized_amount": F.when(has_changed("amount"), new_cols["amount"]),
        "created_at": F.when(is_insert, F.current_timestamp()),
        **{
            name: F.when(
                in_source if name in FEED_VALUE_COLUMNS else F.col(name).isNull(),
                new_cols[name],
            )
            for name in new_cols
        },
    }
    is_update = reduce(or_, map(has_changed, FEED_VALUE_COLUMNS))
    return (
        outer_join(target_df.withColumn("_stored", F.lit(True)), source_df, "tx_id")
        .withColumn(
            "change_type",
            F.when(is_insert, "inserted")
            .when(is_update, "updated")
            .otherwise("unchanged"),
        )
        .withColumns(
            {name: expr.otherwise(F.col(name)) for name, expr in update_exprs.items()}
        )
        .select(*target_df.columns, "change_type")
    )
