"""Sums over a time window around each row.

A sliding range frame would re-aggregate the whole frame for every row. Both algorithms here make a single pass
over the sorted rows instead. Values must have exact numeric types, so that subtraction leaves no rounding error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.stats import coalesce_zero
from tallyhouse.plans.slices import SlicedGroups

MICROSECOND = timedelta(microseconds=1)

# Events with the same timestamp are applied in this order, which makes both window bounds inclusive.
_ENTERS, _IS_READ, _LEAVES = range(3)


def with_range_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Add the sum of each value over the group's transactions in ``[tx_time - before, tx_time + after]``."""
    bounds_us = (before // MICROSECOND, after // MICROSECOND)
    groups = SlicedGroups(df, keys, ["tx_time"])
    if not groups.has_cuts:
        return _sum_by_prefix_differences(df, keys, values, *bounds_us)
    in_large_group = groups.in_cut_group()
    return _sum_by_prefix_differences(
        df.filter(~in_large_group), keys, values, *bounds_us
    ).unionByName(
        _sum_by_sweep_line(df.filter(in_large_group), keys, values, *bounds_us)
    )


def _sum_by_prefix_differences(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    before_us: int,
    after_us: int,
) -> DataFrame:
    """Compute window sums as the difference of two prefix sums, for groups that fit in one task."""
    time_window = Window.partitionBy(*keys).orderBy("_instant")
    to_end = time_window.rangeBetween(Window.unboundedPreceding, after_us)
    to_start = time_window.rangeBetween(Window.unboundedPreceding, -before_us - 1)
    sums = {
        name: F.sum(v).over(to_end) - coalesce_zero(F.sum(v).over(to_start))
        for name, v in values.items()
    }
    return (
        df.withColumn("_instant", F.unix_micros("tx_time"))
        .withColumns(sums)
        .drop("_instant")
    )


def _sum_by_sweep_line(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    before_us: int,
    after_us: int,
) -> DataFrame:
    """Compute window sums with a sweep line, for large groups whose windows cross partition boundaries.

    Each row emits a positive delta at the first timestamp whose window includes it, and a negative delta
    at the last. The running sum of these deltas can be computed in slices like any other, and is read at
    each row's own timestamp.
    """
    tx_us = F.unix_micros("tx_time")
    step = F.col("_step")
    event_us = (
        F.when(step == _ENTERS, tx_us - after_us)
        .when(step == _LEAVES, tx_us + before_us)
        .otherwise(tx_us)
    )
    non_key_cols = [name for name in df.columns if name not in keys]
    events_df = df.withColumn(
        "_step", F.explode(F.lit([_ENTERS, _IS_READ, _LEAVES]))
    ).select(
        *keys,
        event_us.alias("_instant"),
        "_step",
        F.hash("tx_id").alias("_spread"),
        F.when(step == _IS_READ, F.struct(*non_key_cols)).alias("_row"),
        *[(value * (_IS_READ - step)).alias(name) for name, value in values.items()],
    )
    slices = SlicedGroups(events_df, keys, ["_instant", "_step", "_spread"])
    sums_df = slices.running_sums({name: F.col(name) for name in values})
    return sums_df.filter(step == _IS_READ).select(*keys, "_row.*", *values)
