"""Global ranking and top-N selection without shuffling a large table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.balance import small_row_limit
from tallyhouse.session import materialize, materialize_with_metrics

Order = Sequence[str | Column]

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def with_ranks(df: DataFrame, **orderings: Order) -> DataFrame:
    """Add a global 1-based row number column per ordering. Only small inputs are ranked in a single task."""
    df, row_count = materialize_with_metrics(df, F.count("*"))
    for rank_col, order_by in orderings.items():
        if row_count <= small_row_limit(df.sparkSession):
            df = df.withColumn(
                rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
            )
        else:
            df = _with_range_partitioned_rank(df, order_by, rank_col)
    return df


def _with_range_partitioned_rank(
    df: DataFrame, order_by: Order, rank_col: str
) -> DataFrame:
    """Number the rows within sorted range partitions, then offset them by the preceding partitions' row counts.

    The sorted rows are materialized so that both steps see the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_partition", F.shiftright("_id", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets_df = (
        sorted_df.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_offset"))
    )
    rank = F.col("_offset") + F.col("_id") % 2**_ROW_BITS + 1
    return sorted_df.join(F.broadcast(offsets_df), "_partition").select(
        *df.columns, rank.alias(rank_col)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark pushes a partial window group limit below the shuffle for this pattern (for limits of up to 1000), so
    each group shuffles at most ``limit`` rows per input partition, regardless of its size.
    """
    # Sort by a hash first: Spark's fast path compares the first column's 8-byte prefix, which IDs often share.
    window = Window.partitionBy("_hash", *keys).orderBy(*order_by)
    ranked_df = df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked_df.filter(F.col(rank_col) <= limit).drop("_hash")


def first_row(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
