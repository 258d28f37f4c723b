"""Helpers for embedding small driver-side values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: Any, data_type: str = "array<double>") -> Column:
    """Encode a list or mapping as a single literal. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given ``schema``; missing keys become null.

    Unlike with ``createDataFrame``, evaluating the result does not start Python workers.
    """
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(rows, f"array<struct<{schema}>>"))
    )
