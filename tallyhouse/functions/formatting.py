"""Number and currency formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dollars(amount: Column) -> Column:
    """Format an amount like ``$1,234.50`` or ``$-8.00``, rounding half away from zero."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))


def format_integer(value: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``12,345``."""
    return F.format_number(value, 0)


def coalesce_na(text: Column) -> Column:
    return F.coalesce(text, F.lit("N/A"))
