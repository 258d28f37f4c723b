"""Full and incremental loads from the raw feed into the curated zone."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import (
    MONTH_PARTITIONS,
    in_partitions,
    partition_columns,
)
from tallyhouse.models.merchant_classifier import with_predicted_category
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.recurring import RECURRENCE_WINDOW_DAYS, with_recurrence
from tallyhouse.operators.selection import collect_month_partitions
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table, monthly_partitioned_table

_MAX_MONTH_DAYS = 31


def curate_transactions(
    feed: DataFrame, output_path: str, keep: tuple[str, ...] = ()
) -> Table:
    """Clean and categorize the feed, flag recurring charges, and overwrite the table at ``output_path``.

    The table is partitioned by year and month. ``keep`` lists additional feed columns to pass through.
    """
    table = monthly_partitioned_table(feed.sparkSession, output_path)
    table.replace(
        _finished(with_predicted_category(materialize(clean_transactions(feed, keep))))
    )
    return table


def curate_new_rows(
    feed: DataFrame, output_path: str, keep: tuple[str, ...] = ()
) -> Table:
    """Upsert feed rows into the curated table at ``output_path``, rewriting only the affected month partitions.

    The table also retains ``row_id``. The result matches a full refresh, except that each row's category is
    predicted only once, from the surrounding months. Reprocessing previously loaded rows is a no-op.
    """
    table = monthly_partitioned_table(feed.sparkSession, output_path)
    keep = ("row_id", *keep)
    if not table.is_laid_out():
        return curate_transactions(feed, output_path, keep)

    existing = table.read()
    incoming = materialize(clean_transactions(feed, keep))
    matched = join_lookup(
        existing, incoming.select("tx_id"), ["tx_id"], "tx_id", "semi"
    )
    candidates = incoming.join(
        matched.selectExpr("tx_id", "(tx_time, row_id) AS rival"), "tx_id", "left"
    )
    upserts = materialize(
        candidates.filter("rival IS NULL OR (tx_time, row_id) < rival")
    )
    # Adding or removing a charge changes nearby recurrence counts; recomputing those months needs a wider read window.
    changed_times = upserts.selectExpr(
        "explode(array_compact(array(tx_time, rival.tx_time))) AS tx_time"
    )
    if affected_months := collect_month_partitions(
        changed_times, RECURRENCE_WINDOW_DAYS
    ):
        context = existing.filter(
            in_partitions(
                collect_month_partitions(
                    changed_times, 2 * RECURRENCE_WINDOW_DAYS + _MAX_MONTH_DAYS
                )
            )
        )
        context = join_lookup(
            context, upserts.select("tx_id"), ["tx_id"], "tx_id", "anti"
        )
        context = context.selectExpr(*incoming.columns, "category AS known")
        predicted = with_predicted_category(
            materialize(
                context.unionByName(upserts.drop("rival"), allowMissingColumns=True)
            )
        )
        categorized = predicted.selectExpr(
            *incoming.columns, "rule_category", "coalesce(known, category) AS category"
        )
        table.replace_partitions(
            _finished(categorized).filter(in_partitions(affected_months)),
            affected_months,
        )
    return table


def _finished(categorized: DataFrame) -> DataFrame:
    return with_recurrence(categorized).withColumns(partition_columns(MONTH_PARTITIONS))
