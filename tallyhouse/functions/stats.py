"""Arithmetic and aggregate expressions whose results are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TOTAL


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two exact amounts or counts, returning a double, or null if the denominator is 0.

    Operands are scaled to whole cents so equal fractions produce equal doubles and floating-point error
    does not push a boundary value over a threshold.
    """
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator * 100, denominator)


def coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Return the group's exact sum of amounts matching ``where``, or 0 if there are none."""
    values = F.col(amount_col) if where is None else F.when(where, F.col(amount_col))
    return coalesce_zero(F.sum(values)).cast(TOTAL)


def mean(amount_col: str = "amount") -> Column:
    """Return the group's mean at full precision. Spark's ``avg`` keeps only six places for decimal amounts."""
    return safe_divide(F.sum(amount_col), F.count(amount_col))


def sample_std(value_col: str = "amount") -> Column:
    """Return the group's sample standard deviation; exactly 0 for constant values, null for a single value."""
    return F.stddev_samp(value_col) * _has_variance(value_col)


def population_std(value_col: str | Column) -> Column:
    """Return the group's population standard deviation; exactly 0 for constant values."""
    return F.stddev_pop(value_col) * _has_variance(value_col)


def _has_variance(value_col: str | Column) -> Column:
    # Merging partial moments can produce a tiny nonzero variance for a constant column.
    return (F.min(value_col) < F.max(value_col)).cast("int")


def highest(label_col: str | Column, value_col: str) -> Column:
    """Return the group's non-null label with the highest value, breaking ties by smallest label."""
    return F.min_by(
        label_col,
        F.when(F.isnotnull(label_col), F.struct(-F.col(value_col), label_col)),
    )


def lowest(label_col: str | Column, value_col: str) -> Column:
    """Return the group's non-null label with the lowest value, breaking ties by smallest label."""
    return F.min_by(
        label_col, F.when(F.isnotnull(label_col), F.struct(value_col, label_col))
    )


def is_finite(value_col: str) -> Column:
    """Check whether a value is neither NaN nor infinite; null input returns null."""
    return F.abs(value_col) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
