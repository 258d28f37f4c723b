"""Distributed least squares using a QR factorization of each DataFrame partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
RANK_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    terms: Column,
    target: Column,
    penalties: Sequence[float] | None = None,
) -> list[float]:
    """Regress ``target`` on the array ``terms`` and return the coefficients, with optional per-term ridge penalties.

    Calendar features are often collinear, and trend and seasonal terms need different penalties;
    MLlib's solver is only approximate in the first case and does not support the second. Each partition
    is reduced to a small triangular R factor, and the coefficients are solved exactly from those factors.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = None
        for batch in batches:
            block = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            r_factor = np.linalg.qr(
                block if r_factor is None else np.vstack([r_factor, block]), mode="r"
            )
        if r_factor is not None:
            yield pa.record_batch([pa.array(list(r_factor))], names=["row"])

    matrix = df.select(
        F.array_append(terms.cast("array<double>"), target.cast("double")).alias("row")
    )
    r_factors = np.array(
        [row for (row,) in matrix.mapInArrow(compute_r_factor, matrix.schema).collect()]
    )
    if not r_factors.size:
        raise NotEnoughDataError("There are no rows to fit")
    lhs, rhs = r_factors[:, :-1], r_factors[:, -1]
    if penalties is not None:
        lhs = np.vstack([lhs, np.diag(np.sqrt(penalties))])
        rhs = np.concatenate([rhs, np.zeros(len(penalties))])
    scale = np.linalg.norm(lhs, axis=0)
    scale[scale == 0] = 1
    return (np.linalg.lstsq(lhs / scale, rhs, rcond=RANK_TOLERANCE)[0] / scale).tolist()
