"""Task sizing and skew detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import get_default_parallelism

ROWS_PER_TASK = "spark.tallyhouse.rowsPerTask"

# Inputs with fewer rows than this are not worth parallelizing.
SMALL_ROW_LIMIT = 20_000

# Caps the size of samples and auxiliary tables with a fixed row count per task, regardless of input size.
MAX_TASKS = 2**16

# Sample size for row count estimates, giving a relative error of about 1/8.
SAMPLED_ROWS = 64


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or join."""
    return int(spark.conf.get(ROWS_PER_TASK, "2000000"))


def small_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a single in-memory task is faster than distributing the work."""
    return min(SMALL_ROW_LIMIT, rows_per_task(spark))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for ``num_rows`` rows: all cores if worthwhile, or more to meet :func:`rows_per_task`."""
    base_parallelism = min(get_default_parallelism(spark), num_rows / SMALL_ROW_LIMIT)
    return min(
        math.ceil(max(base_parallelism, num_rows / rows_per_task(spark), 1)), MAX_TASKS
    )


def find_large_groups(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the ``keys`` and ``estimated_rows`` of groups estimated by sampling to exceed ``threshold`` rows."""
    fraction = min(1.0, SAMPLED_ROWS / threshold)
    estimated_rows = (F.count("*") / fraction).alias("estimated_rows")
    return (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(estimated_rows)
        .filter(F.col("estimated_rows") > threshold)
    )
