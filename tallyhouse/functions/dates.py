"""Column expressions for calendar periods, date ranges and date partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
GRAINS = ("day", "week", "month")
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MONTH_PARTITIONS = ("tx_year", "tx_month")
DAY_PARTITIONS = ("tx_year", "tx_month", "tx_day")


def period_start(grain: str, time_col: str = "tx_time") -> Column:
    """Truncate ``time_col`` to the start date of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = F.col(time_col).cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def explode_periods(grains: tuple[str, ...], time_col: str) -> Column:
    """Generate one row of ``grain`` and ``period_start`` for each grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(grain, time_col).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def partition_columns(names: tuple[str, ...]) -> dict[str, Column]:
    """Derive the requested date partition columns from ``tx_time``."""
    extractors = {"tx_year": F.year, "tx_month": F.month, "tx_day": F.dayofmonth}
    return {name: extractors[name]("tx_time") for name in names}


def day_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (Monday = 0)."""
    return F.get(F.lit(list(DAY_NAMES)), weekday)


def is_weekend(time_col: str = "tx_time") -> Column:
    return F.weekday(time_col) >= 5


def in_date_range(start_date: date | None, end_date: date | None) -> Column:
    """Check whether ``tx_time`` is in the inclusive date range; ``None`` means unbounded.

    Compares the timestamp directly, without casting it to a date, to allow predicate pushdown.
    """
    condition = F.lit(True)
    if start_date is not None:
        condition &= F.col("tx_time") >= F.lit(start_date).cast("timestamp")
    if end_date is not None:
        condition &= F.col("tx_time") < F.lit(end_date + timedelta(days=1)).cast(
            "timestamp"
        )
    return condition


def in_month_range(start_date: date | None, end_date: date | None) -> Column:
    """Check whether the month in ``MONTH_PARTITIONS`` overlaps the inclusive date range."""
    month_start = F.make_date(*MONTH_PARTITIONS, F.lit(1))
    return month_start.between(
        (start_date or date.min).replace(day=1), end_date or date.max
    )


def in_partitions(months: Iterable[tuple[int | None, int | None]]) -> Column:
    """Check whether ``MONTH_PARTITIONS`` match any (year, month) pair. Both are null for rows with no timestamp."""
    year, month = map(F.col, MONTH_PARTITIONS)
    return F.coalesce(year * 12 + month, F.lit(0)).isin(
        [(pair[0] or 0) * 12 + (pair[1] or 0) for pair in months]
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods between two timestamps."""
    return F.timestamp_diff("DAY", start, end).cast("int")
