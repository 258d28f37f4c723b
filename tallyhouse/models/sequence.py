"""Autoregressive model that predicts daily totals from lagged values and forecasts recursively."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.literals import literal
from tallyhouse.functions.vectors import dot, evaluate_recurrence
from tallyhouse.models.base import SavedModel
from tallyhouse.models.least_squares import fit_least_squares
from tallyhouse.operators.series import LOOKBACK_DAYS

# Keeps the weights small on short series so that recursive forecasts do not diverge.
LAG_PENALTY = 0.1


@dataclass(frozen=True)
class SequenceModel(SavedModel):
    """Ridge autoregression on min-max scaled totals. ``weights`` and ``recent`` are ordered newest first."""

    low: float
    unit: float
    last_date: str
    recent: list[float]
    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        lookback: int = LOOKBACK_DAYS,
        examples: int | None = None,
    ) -> SequenceModel:
        """Fit the model to a daily series with ``ds`` and ``actual`` columns and no missing dates.

        If ``examples`` is given, the regression uses only the first ``examples`` lookback windows.
        """
        actual = F.col("actual").cast("double")
        num_days, min_value, max_value = series.agg(
            F.count("*"), F.min(actual), F.max(actual)
        ).first()
        if num_days < 2 * lookback:
            raise NotEnoughDataError(
                f"The series has {num_days} days, but {2 * lookback} are needed"
            )
        scale = (max_value - min_value) or 1.0
        latest_rows = (
            series.orderBy(F.desc("ds"))
            .select("ds", (actual - min_value) / scale)
            .take(lookback)
        )
        model = cls(
            min_value,
            scale,
            latest_rows[0].ds.isoformat(),
            [scaled for _, scaled in latest_rows],
            0.0,
            [],
        )
        intercept, *weights = fit_least_squares(
            model._with_lookback(series).orderBy("ds").limit(examples or num_days),
            F.array_prepend("lookback", 1.0),
            model._scaled(),
            [0.0] + [LAG_PENALTY] * lookback,
        )
        return replace(model, intercept=intercept, weights=weights)

    def predict(self, series: DataFrame) -> DataFrame:
        """Return the rows with a full lookback window, with ``yhat`` predicted one step ahead from actual values."""
        scaled = dot(F.col("lookback"), literal(self.weights)) + self.intercept
        return self._with_lookback(series).select(
            *series.columns, self._unscaled(scaled).alias("yhat")
        )

    def forecast(self, spark: SparkSession, horizon: int) -> DataFrame:
        """Forecast ``yhat`` for the ``horizon`` dates after the training series."""
        inputs = F.array_repeat(F.lit(self.intercept), horizon)
        scaled_forecast = evaluate_recurrence(
            literal(self.weights), literal(self.recent), inputs, horizon
        )
        steps = spark.range(1, numPartitions=1).select(
            F.posexplode(scaled_forecast).alias("step", "scaled")
        )
        return steps.select(
            F.date_add(
                F.lit(date.fromisoformat(self.last_date)), F.col("step") + 1
            ).alias("ds"),
            self._unscaled(F.col("scaled")).alias("yhat"),
        )

    def _with_lookback(self, series: DataFrame) -> DataFrame:
        lookback_window = Window.orderBy("ds").rowsBetween(-len(self.recent), -1)
        lagged = series.withColumn(
            "lookback", F.reverse(F.collect_list(self._scaled()).over(lookback_window))
        )
        return lagged.filter(F.size("lookback") == len(self.recent))

    def _scaled(self) -> Column:
        return (F.col("actual").cast("double") - self.low) / self.unit

    def _unscaled(self, scaled: Column) -> Column:
        return scaled * self.unit + self.low
