"""Initial load, full reload and upsert jobs for the warehouse table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import (
    MONTH_PARTITIONS,
    in_partitions,
    partition_columns,
)
from tallyhouse.functions.literals import create_literal_df
from tallyhouse.jobs.checks import has_row_count, has_unique
from tallyhouse.operators import conform
from tallyhouse.operators.cleaning import clean_transactions, get_latest_versions
from tallyhouse.operators.quality import Rule, split_valid_invalid, with_failure_reasons
from tallyhouse.operators.selection import collect_month_partitions
from tallyhouse.operators.stores import get_latest_transactions
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.tables import Table, monthly_partitioned_table

log = logging.getLogger(__name__)


def init_warehouse(
    feed: DataFrame,
    merchant_categories: DataFrame,
    warehouse: Table,
    rejected_table: Table,
) -> bool:
    """Create the warehouse and load it from the feed if it is empty. Return whether the load ran.

    Rows with values that exceed the column length limits go to ``rejected_table``.
    """
    warehouse.create(schemas.LEDGER)
    if warehouse.has_rows():
        log.info("The warehouse at %s is filled already", warehouse.path)
        return False
    valid_df, valid_count = _reject_invalid_rows(
        feed, conform.width_rules(conform.STANDARD_WIDTHS), rejected_table
    )
    conformed_df = conform.to_standard_schema(valid_df, merchant_categories)
    warehouse.replace(
        conformed_df.select(*schemas.column_names(schemas.LEDGER)),
        check=has_row_count(valid_count),
    )
    latest_ids = [
        row.tx_id
        for row in get_latest_transactions(warehouse.read()).select("tx_id").collect()
    ]
    log.info(
        "Loaded %d rows into %s; the newest are %s",
        valid_count,
        warehouse.path,
        latest_ids,
    )
    return True


def reload_warehouse(feed: DataFrame, warehouse: Table, rejected_table: Table) -> None:
    """Overwrite the warehouse from the feed using the strict schema. Invalid rows go to ``rejected_table``."""
    valid_df, valid_count = _reject_invalid_rows(
        feed, conform.strict_rules(), rejected_table
    )
    warehouse.replace(
        conform.to_strict_schema(valid_df), check=has_row_count(valid_count)
    )


def _reject_invalid_rows(
    feed: DataFrame, rules: list[Rule], rejected_table: Table
) -> tuple[DataFrame, int]:
    """Clean the feed, write invalid rows to ``rejected_table`` and return the valid rows with their count."""
    valid_df, invalid_df = split_valid_invalid(
        materialize(with_failure_reasons(clean_transactions(feed), rules))
    )
    _, valid_count = run_concurrently(
        feed.sparkSession, lambda: rejected_table.replace(invalid_df), valid_df.count
    )
    return valid_df, valid_count


def upsert_warehouse(
    feed: DataFrame, warehouse: Table, seed: DataFrame | None = None
) -> None:
    """Upsert the latest valid version of each transaction in the feed into the warehouse."""
    merge_into_warehouse(get_latest_versions(feed), warehouse, seed)


def merge_into_warehouse(
    updates: DataFrame, warehouse: Table, seed: DataFrame | None = None
) -> None:
    """Upsert typed rows, one per ``tx_id``, and write the result in the standard schema, partitioned by month.

    A missing warehouse is initialized from ``seed``, or starts empty. The first merge writes the full table. Later
    merges overwrite only the old and new partitions of changed rows, so ``change_type`` reflects the last merge
    that rewrote the row's partition.
    """
    monthly_table = monthly_partitioned_table(warehouse.spark, warehouse.path)
    partition_exprs = partition_columns(MONTH_PARTITIONS)
    if not monthly_table.is_laid_out():
        if warehouse.exists():
            seed = schemas.to_ledger_schema(warehouse.read())
        target_df = (
            create_literal_df(warehouse.spark, [], schemas.LEDGER)
            if seed is None
            else seed
        )
        monthly_table.replace(
            conform.merge_transactions(target_df, updates).withColumns(partition_exprs),
            check=has_unique("tx_id"),
        )
        return

    target_df = monthly_table.read()
    updates = materialize(updates)
    matched_df = materialize(
        join_lookup(target_df, updates.select("tx_id"), ["tx_id"], "tx_id", "semi")
    )
    merged_df = conform.merge_transactions(matched_df, updates).withColumns(
        partition_exprs
    )
    old_df = matched_df.drop("change_type")
    old_values_df = old_df.select("tx_id", F.struct(*old_df.columns).alias("values"))
    changed_df = merged_df.withColumn("values", F.struct(*old_df.columns)).join(
        old_values_df, ["tx_id", "values"], "anti"
    )
    changed_df = materialize(changed_df.drop("values"))
    # Existing rows with these IDs are about to be replaced, so only the changed rows can introduce duplicate keys.
    has_unique("tx_id")(changed_df)
    if months := collect_month_partitions(
        changed_df.unionByName(
            matched_df.join(changed_df, "tx_id", "semi"), allowMissingColumns=True
        )
    ):
        unchanged_df = join_lookup(
            target_df.filter(in_partitions(months)),
            changed_df.select("tx_id"),
            ["tx_id"],
            "tx_id",
            "anti",
        )
        monthly_table.replace_partitions(
            unchanged_df.withColumn("change_type", F.lit("unchanged")).unionByName(
                changed_df
            ),
            months,
        )
