"""Feature standardization and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.models.base import SavedModel

_STATISTICS = ("avg", "stddev_pop", "min", "max")


@dataclass(frozen=True)
class FeatureScaling(SavedModel):
    """Training set statistics, in the same order as ``features``. Constant features scale to 0."""

    features: list[str]
    row_count: int
    means: list[float]
    deviations: list[float]
    lows: list[float]
    highs: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaling:
        return cls.of(features, *df.agg(*cls.aggregates(features)).first())

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions for :meth:`of`. Observing them during materialization saves a pass."""
        stat_exprs = [
            ", ".join(f"{statistic}(double({name}))" for name in features)
            for statistic in _STATISTICS
        ]
        return [F.count("*"), *(F.expr(f"array({exprs})") for exprs in stat_exprs)]

    @classmethod
    def of(
        cls, features: Sequence[str], row_count: int, *statistics: Sequence[float]
    ) -> FeatureScaling:
        if not row_count:
            raise NotEnoughDataError(
                "There are no transactions with a time and an amount"
            )
        return cls(list(features), row_count, *map(list, statistics))

    def standardized(self) -> list[Column]:
        """Return each feature's z-score, using the population standard deviation."""
        return self._scaled(self.means, self.deviations)

    def min_max(self) -> list[Column]:
        """Scale each feature so its training range maps to [0, 1]."""
        return self._scaled(self.lows, self._ranges())

    def min_max_centered(self) -> list[Column]:
        """Return mean-centered :meth:`min_max` features.

        The means are rounded because their last digits depend on summation order.
        """
        return self._scaled(
            [float(f"{mean:.8g}") for mean in self.means], self._ranges()
        )

    def _ranges(self) -> list[float]:
        return [high - low for low, high in zip(self.lows, self.highs)]

    def _scaled(self, offsets: list[float], scales: list[float]) -> list[Column]:
        return [
            (F.col(name).cast("double") - offset) / scale if value_range else F.lit(0.0)
            for name, offset, scale, value_range in zip(
                self.features, offsets, scales, self._ranges()
            )
        ]
