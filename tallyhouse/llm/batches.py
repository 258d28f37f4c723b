"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Small enough that the per-word arrays for a slice of text fit in the CPU cache.
SLICE_BYTES = 2**19

# Spark's default batch size assumes narrow rows. The JVM and Python hold several off-heap copies of each batch.
BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to the types in ``schema``.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _as_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )
        # Workers are reused across tasks, and both allocators would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema.toNullable())


def _as_array(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def add_derived_columns(
    df: DataFrame,
    input_column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    *,
    keep_input: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the text in ``input_column``, without a shuffle.

    Existing columns with the same names are replaced. Spark cannot prune columns returned from Python, so pass
    ``keep_input=False`` if the input text is no longer needed.
    """
    derived_schema = StructType.fromDDL(schema)
    input_index = [name.lower() for name in df.columns].index(input_column)
    dropped_columns = (
        set(derived_schema.names)
        if keep_input
        else {input_column, *derived_schema.names}
    )
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_columns
    ]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_index, slice_bytes):
            yield [
                *batch.select(passthrough_indices).columns,
                *func(batch.column(input_index)),
            ]

    renamed_df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    return map_batches(
        renamed_df,
        process_batches,
        StructType(
            [*(df.schema[index] for index in passthrough_indices), *derived_schema]
        ),
    )


def slice_batches(
    batches: Batches, column: str | int, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, not counting each slice's last row."""
    for batch in batches:
        row_offsets = offsets(
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(row_offsets // max_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
