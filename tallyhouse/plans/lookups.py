"""Strategies for joining a large table to a smaller one whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from tallyhouse.plans.balance import MAX_TASKS, find_large_groups, rows_per_task
from tallyhouse.session import materialize, materialize_with_metrics

BROADCAST_BYTES = "spark.tallyhouse.broadcastBytes"

# Estimated size of a row in a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 56
_BYTES_PER_FIELD = 16

# Salt buckets are hash-partitioned, so they must be much smaller than a partition to distribute evenly.
_ROWS_PER_SALT = 50_000

# Above this many values, a filter's planning overhead outweighs the benefit of pushdown.
_MAX_PUSHDOWN_VALUES = 5000
_IN_FILTER_THRESHOLD = 10


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per join key. ``how`` is left, inner, semi or anti.

    The lookup is materialized once to estimate its size. A small lookup is broadcast, which avoids shuffling
    ``df``. A large one uses a salted join, which splits skewed keys across tasks by hashing the ``salt_by``
    column. Streams cannot be sampled, so pass a static table with similar key skew as ``skewed_like``.
    If the lookup came from :func:`materialize_and_measure`, pass its ``is_small`` flag to skip that step.
    """
    if is_small is None:
        lookup, is_small = materialize_and_measure(lookup)
    if is_small:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how, skewed_like)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup that is known to be large, salting skewed keys.

    Unlike :func:`join_lookup`, this does not materialize or measure the lookup.
    """
    skewed_keys = F.broadcast(
        _find_skewed_keys(df if skewed_like is None else skewed_like, keys)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so these rows can go to any partition. Without salt they would land in one task.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, F.xxhash64(salt_by)).otherwise(
        F.pmod(F.xxhash64(salt_by), num_salts)
    )
    df = df.join(skewed_keys, list(keys), "left").withColumn("_salt", salt)
    lookup = lookup.join(skewed_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prune_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the ``column`` values in the materialized ``values_df``, unless there are too many values.

    The filter is pushed down so Parquet can skip files and pages. Long IN lists are only checked by their
    min/max range, so the values are split into short lists.
    """
    values = [
        value
        for (value,) in values_df.select(column)
        .limit(_MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return df
    conditions = [
        F.col(column).isin(values[i : i + _IN_FILTER_THRESHOLD])
        for i in range(0, len(values), _IN_FILTER_THRESHOLD)
    ]
    while len(conditions) > 1:
        conditions.append(conditions.pop(0) | conditions.pop(0))
    return df.filter(conditions[0] if conditions else F.lit(False))


def outer_join(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the full outer join of two tables that each have one row per ``key``.

    Spark always shuffles both sides of a full outer join. If ``changes`` is small, this uses a broadcast left
    join instead and appends the unmatched changes, found with broadcast semi and anti joins.
    """
    changes, is_small = materialize_and_measure(changes)
    if not is_small:
        return df.join(changes, key, "full")
    matched_keys = df.select(key).join(F.broadcast(changes), key, "semi")
    unmatched_changes = changes.join(F.broadcast(matched_keys), key, "anti")
    return df.join(F.broadcast(changes), key, "left").unionByName(
        unmatched_changes, allowMissingColumns=True
    )


def materialize_and_measure(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, bool, *tuple[Any, ...]]:
    """Return the materialized ``df``, whether it is small enough to broadcast, and the values of any ``aggregates``."""
    fixed_width = (NumericType, DateType, TimestampType)
    strings = [
        F.col(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, fixed_width)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *strings)) + (
        _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    )
    df, total_bytes, *metrics = materialize_with_metrics(
        df, F.sum(row_bytes), *aggregates
    )
    return (
        df,
        (total_bytes or 0)
        <= int(df.sparkSession.conf.get(BROADCAST_BYTES, str(64 * 1024**2))),
        *metrics,
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count for each.

    The result is materialized because both sides of the join must see the same values. Keys outside the
    ``MAX_TASKS`` largest each hold a negligible share of the rows and are not salted.
    """
    bucket_size = min(_ROWS_PER_SALT, rows_per_task(df.sparkSession))
    largest_groups = (
        find_large_groups(df, keys, bucket_size)
        .orderBy(F.desc("estimated_rows"))
        .limit(MAX_TASKS)
    )
    return materialize(
        largest_groups.select(
            *keys, F.ceil(F.col("estimated_rows") / bucket_size).alias("_salts")
        )
    )
