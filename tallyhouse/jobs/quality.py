"""Validate sources and quarantine feed rows that fail data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.checks import has_row_count
from tallyhouse.operators.quality import (
    ingestion_rules,
    split_valid_invalid,
    validate,
    with_failure_reasons,
)
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.tables import Table


def validate_sources(
    sources: Mapping[str, DataFrame], results_table: Table
) -> DataFrame:
    """Run the quality suite on each source, overwrite ``results_table`` and return the stored results."""
    results_table.replace(
        reduce(
            DataFrame.unionByName, [validate(df, name) for name, df in sources.items()]
        )
    )
    return results_table.read()


def verdict(results: DataFrame) -> tuple[bool, list[str]]:
    """Return whether all validation suites passed, and a message for each failed rule."""
    message = F.format_string(
        "%s: %s failed for %d of %d",
        "source_name",
        "rule_name",
        "unexpected",
        "checked",
    )
    failures = F.sort_array(F.collect_list(F.when(~F.col("success"), message)))
    return tuple(results.agg(F.bool_and("suite_success"), failures).first())


def quarantine_invalid_rows(
    feed: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Deduplicate the feed, write valid rows unchanged and quarantine invalid rows with their failure reasons.

    The accepted rows are published only if the combined row count of both tables reconciles with the feed.
    """
    validated_df, source_count = run_concurrently(
        feed.sparkSession,
        lambda: materialize(
            with_failure_reasons(feed.distinct(), ingestion_rules(feed))
        ),
        feed.select("row_id").distinct().count,
    )
    valid_df, invalid_df = split_valid_invalid(validated_df)
    quarantine_table.replace(invalid_df)
    accepted_table.replace(
        valid_df, check=has_row_count(source_count - quarantine_table.read().count())
    )
