"""Ordered window functions over groups of any size.

A group that is too large for one task, or a globally ordered table, is range-partitioned into slices.
Regular window functions then run within each slice. The slice boundaries (cuts) are sampled rows; they affect
only the load balance across tasks, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.plans.balance import SAMPLED_ROWS, task_count

_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class SlicedGroups:
    """Range-partitioned slices of ``df``, grouped by ``keys`` and sorted by ``order_by``.

    The constructor samples the input, and also counts it unless ``size`` is given.
    Rows that tie on ``order_by`` stay in the same slice, so it should end with a tiebreaker column.
    The input is scanned more than once: materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int = 0,
        size: int | None = None,
    ):
        self._rows = df
        self._keys = list(keys)
        self._order = list(order_by)
        self._position = F.struct(*keys, *order_by)
        self._position_type = df.select(*keys, *order_by).schema.toNullable()
        size = df.count() if size is None else size
        self._tasks = task_count(df.sparkSession, size)
        self._cuts = (
            self._sample_cuts(size / self._tasks, lookback) if self._tasks > 1 else []
        )

    @property
    def has_cuts(self) -> bool:
        return bool(self._cuts)

    def in_cut_group(self) -> Column:
        """Return a predicate for rows whose group spans multiple slices."""
        return self._group_hash().isin(
            sorted({boundary.group_hash for boundary in self._cuts})
        )

    def window(self, restart_at: Sequence[str] = ()) -> WindowSpec:
        """Return an ordered window partitioned by slice, group and ``restart_at``, a prefix of the sort columns."""
        if list(restart_at) != self._order[: len(restart_at)]:
            raise ValueError(
                f"{list(restart_at)} must be a leading part of the order {self._order}"
            )
        return Window.partitionBy(_SLICE, *self._keys, *restart_at).orderBy(
            *self._order[len(restart_at) :]
        )

    def sliding(self, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns``, which are expressions over :meth:`window` that use at most ``lookback`` preceding rows.

        Slices overlap: each is extended back to the sampled row ``lookback`` sample positions before its
        boundary. The overlap holds at least ``lookback`` rows, so every window frame is complete.
        """
        own_slice = F.col("_own")
        in_overlap = self._reaches(
            [boundary.overlap_from for boundary in self._cuts], F.col("_cuts_passed")
        )
        return (
            self._located(self._rows)
            .withColumnRenamed(_SLICE, "_own")
            .withColumn(
                _SLICE, F.explode(F.sequence(own_slice, own_slice + in_overlap))
            )
            .repartitionById(self._tasks, _SLICE)
            .withColumns(dict(columns))
            .filter(F.col(_SLICE) == own_slice)
            .drop("_own", "_cuts_passed")
        )

    def running_sums(
        self,
        values: Mapping[str, Column],
        restart_at: Sequence[str] = (),
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Add the running sum of each value over :meth:`window`, including the current row.

        A broadcast table with one offset row per slice of a split group carries the sums across boundaries.
        Pass the result of :meth:`sliding` as ``onto`` to compute both with a single shuffle.
        """
        df = (
            self._located(self._rows).repartitionById(self._tasks, _SLICE)
            if onto is None
            else onto
        )
        running_window = self.window(restart_at).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums_df = df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        if not self.has_cuts:
            return sums_df

        group_keys = [*self._keys, *restart_at]
        preceding_window = (
            Window.partitionBy(*group_keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            self._located(self._rows.filter(self.in_cut_group()))
            .groupBy(_SLICE, *group_keys)
            .agg(*[F.sum(value).alias(name) for name, value in values.items()])
            .select(
                F.struct(_SLICE, *group_keys).alias("_into"),
                F.struct(
                    *[F.sum(name).over(preceding_window).alias(name) for name in values]
                ).alias("_carried"),
            )
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col("_into")[name])
            for name in (_SLICE, *group_keys)
        ]
        return sums_df.join(
            F.broadcast(offsets_df), join_condition, "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
                for name in values
            }
        )

    def _sample_cuts(self, rows_per_slice: float, lookback: int) -> list[Row]:
        """Sample evenly spaced slice boundaries per group, as JSON: about one per task, none for small groups."""
        fraction = min(1.0, SAMPLED_ROWS / rows_per_slice)
        stride = max(math.ceil(rows_per_slice * fraction), lookback + 1)
        group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        return (
            self._rows.sample(fraction, seed=0)
            .select(
                self._position.alias("cut"),
                F.lag(self._position, lookback)
                .over(group_window)
                .alias("overlap_from"),
                F.row_number().over(group_window).alias("place"),
                self._group_hash().alias("group_hash"),
            )
            .filter(F.col("place") % stride == 0)
            .coalesce(1)
            .sortWithinPartitions("cut")
            .withColumns(
                {
                    name: F.to_json(name, _MICROSECOND_TIMESTAMP_OPTIONS)
                    for name in ("cut", "overlap_from")
                }
            )
            .collect()
        )

    def _located(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over the boundaries, with one projection per step to stay in codegen."""
        slice_index = F.col("_cuts_passed")
        df = df.withColumn("_cuts_passed", F.lit(0))
        for level in reversed(range(len(self._cuts).bit_length())):
            midpoints = [
                boundary.cut
                for boundary in self._cuts[2**level - 1 :: 2 ** (level + 1)]
            ]
            df = df.withColumn(
                "_cuts_passed", slice_index * 2 + self._reaches(midpoints, slice_index)
            )
        # The hash distributes groups across tasks, and a group's slices go to consecutive tasks.
        return df.withColumn(
            _SLICE, F.shiftright(self._group_hash(), 33).cast("int") + slice_index
        )

    def _reaches(self, json_bounds: list[str], index: Column) -> Column:
        """Return 1 if the row sorts at or after the boundary at ``index``, otherwise 0."""
        bounds = F.from_json(
            F.lit(f"[{','.join(json_bounds)}]"),
            ArrayType(self._position_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        return F.when(self._position >= F.get(bounds, index), 1).otherwise(0)

    def _group_hash(self) -> Column:
        return F.xxhash64(F.struct(*self._keys))
