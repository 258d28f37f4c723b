"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. For each large group, an
approximate quantile sketch therefore first finds a narrow bracket around the quantile. Clamping the values to
that bracket preserves the quantile while leaving few distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import literal
from tallyhouse.plans.balance import small_row_limit, find_large_groups
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.session import materialize_with_metrics

# Number of evenly spaced quantile steps per sketch. The rank error is at most half a step.
_STEPS = 1000
_SAFETY_STEPS = 2
_NARROWING_FACTOR = _STEPS / (2 * _SAFETY_STEPS + 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per group with ``extra_aggs`` and the linearly interpolated ``quantiles``.

    Values must be finite or null; nulls are ignored. When ``keys`` is empty, passing ``row_count`` saves a scan.
    """
    df, row_limit = df.withColumn(
        "_number", F.col(value_col).cast("double")
    ), small_row_limit(df.sparkSession)
    if keys or row_count is None:
        large_df, max_size = materialize_with_metrics(
            find_large_groups(df, keys, row_limit), F.max("estimated_rows")
        )
    else:
        # Without keys the input is a single group, represented by a placeholder row.
        large_df = df.sparkSession.sql("VALUES (0)")
        max_size = row_count if row_count > row_limit else None

    def with_brackets(brackets_df: DataFrame, how: str) -> DataFrame:
        if keys:
            return join_lookup(df, brackets_df, keys, value_col, how)
        return df.withColumns(
            {
                name: F.lit(bounds)
                for name, bounds in brackets_df.first().asDict().items()
            }
        )

    if max_size is None:
        clamped_df = df.withColumns(dict.fromkeys(quantiles, F.col("_number")))
    else:
        brackets_df = large_df.select(
            *keys, *[F.lit([-math.inf, math.inf]).alias(name) for name in quantiles]
        )
        bracket_aggs = [
            _narrow_bracket(F.col(name), quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
        for _ in range(_count_passes(max_size, row_limit)):
            brackets_df = (
                with_brackets(brackets_df, "inner").groupBy(*keys).agg(*bracket_aggs)
            )
        clamped_df = with_brackets(brackets_df, "left").withColumns(
            {n: _clamp_to_bracket(F.col(n)) for n in quantiles}
        )
    quantile_aggs = [
        F.percentile(name, quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return clamped_df.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)


def _count_passes(group_size: float, row_limit: int) -> int:
    """Return the number of narrowing passes. Each costs a scan, so allow ``10 * row_limit`` values per bracket."""
    return max(1, math.ceil(math.log(group_size / (10 * row_limit), _NARROWING_FACTOR)))


def _narrow_bracket(bracket: Column, quantile: float) -> Column:
    """Build an aggregate that narrows ``bracket`` while keeping both values adjacent to the quantile within it."""
    value = F.col("_number")
    low = bracket[0]
    high = bracket[1]
    interior_value = F.when((low < value) & (value < high), value)
    sketch = F.percentile_approx(
        interior_value,
        literal([step / _STEPS for step in range(_STEPS + 1)]),
        2 * _STEPS,
    )
    target_rank = (F.count(value) - 1) * quantile - F.count_if(value <= low)
    low_index = (
        F.floor(F.try_divide((target_rank - 1) * _STEPS, F.count(interior_value)))
        - _SAFETY_STEPS
    )
    high_index = (
        F.ceil(F.try_divide((target_rank + 2) * _STEPS, F.count(interior_value)))
        + _SAFETY_STEPS
    )
    return F.array(
        F.coalesce(F.get(sketch, low_index.try_cast("int")), F.first(low)),
        F.coalesce(F.get(sketch, high_index.try_cast("int")), F.first(high)),
    )


def _clamp_to_bracket(bracket: Column) -> Column:
    value = F.col("_number")
    low = bracket[0]
    high = bracket[1]
    return F.when(value < low, low).when(value > high, high).otherwise(value)
