"""Daily time series model with a piecewise linear trend, yearly, monthly and weekly seasonality, and holiday effects.

This is the decomposition of Taylor and Letham (2018), fitted as a single penalized regression.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import NotEnoughDataError
from tallyhouse.functions.literals import literal
from tallyhouse.functions.vectors import dot
from tallyhouse.models.base import SavedModel
from tallyhouse.models.least_squares import fit_least_squares
from tallyhouse.operators.series import generate_future_dates

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (period in days, Fourier order) for each seasonality.
SEASONALITIES = {"yearly": (365.25, 10), "monthly": (30.5, 5), "weekly": (7.0, 3)}
MODES = ("additive", "multiplicative")
INTERVAL_WIDTH = 0.8
Z_80_PERCENT = 1.2816

# Changepoints are evenly spaced and exclude the end of the history, where they would overfit noise.
NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PENALTY = 2.0
SEASONALITY_PENALTY = 0.1
HOLIDAY_PENALTY = 0.001
MULTIPLICATIVE_STEPS = 2

# (seasonality name, radians per day) for each harmonic. Each has a sine and a cosine term, in that order.
HARMONICS = [
    (name, 2 * math.pi * harmonic / period)
    for name, (period, fourier_order) in SEASONALITIES.items()
    for harmonic in range(1, fourier_order + 1)
]


def ridge_penalties(num_days: int, penalty_scale: float = 1.0) -> list[float]:
    """Return the ridge penalty for each trend and seasonal term, given ``num_days`` of history.

    A seasonality that has not yet repeated is confounded with the trend, so its penalty grows smoothly as the
    history shortens. In isolation, it is shrunk by 3% with one period of history, by a third with three quarters
    of a period, and by 97% with half a period.
    """
    short_history_penalties = [
        num_days / 64 * (SEASONALITIES[name][0] / num_days) ** 10
        for name, _ in HARMONICS
        for _ in ("sine", "cosine")
    ]
    return [
        0.0,
        0.0,
        *[CHANGEPOINT_PENALTY] * NUM_CHANGEPOINTS,
        *(
            penalty_scale * (SEASONALITY_PENALTY + penalty)
            for penalty in short_history_penalties
        ),
    ]


def sum_squared_slope_changes(trend_weights: Column) -> Column:
    """Return the sum of squared slope changes. The array must start with the trend weights."""
    slope_changes = F.slice(trend_weights, 3, NUM_CHANGEPOINTS)
    return dot(slope_changes, slope_changes)


def with_prediction_interval(
    df: DataFrame,
    margin: Column,
    squared_slope_changes: Column,
    num_days: Column,
    days_ahead: Column,
) -> DataFrame:
    """Add ``yhat_lower`` and ``yhat_upper``: ``yhat`` +/- ``margin`` in sample, widening over the forecast horizon.

    The widening accounts for uncertainty in the fitted slope and for future changepoints, which are assumed to
    match the historical frequency and magnitude summarized by ``squared_slope_changes``.
    """
    relative_horizon = F.greatest(days_ahead, F.lit(0)) / num_days
    slope_uncertainty = (
        margin**2 * 12 * relative_horizon * (1 + relative_horizon) / num_days
    )
    changepoint_uncertainty = (
        Z_80_PERCENT**2 * squared_slope_changes * relative_horizon**3 / 3
    )
    half_width = F.when(
        relative_horizon > 0,
        F.sqrt(margin**2 + slope_uncertainty + changepoint_uncertainty),
    ).otherwise(margin)
    return df.withColumns(
        {
            "yhat_lower": F.col("yhat") - half_width,
            "yhat_upper": F.col("yhat") + half_width,
        }
    )


@dataclass(frozen=True)
class SeasonalModel(SavedModel):
    """Forecasting model with trend, seasonal and holiday components.

    Seasonal and holiday effects are absolute amounts in ``additive`` mode and fractions of the trend in
    ``multiplicative`` mode. ``holidays`` maps each holiday to its past and future dates, and ``holiday_weights``
    holds their effects in the same order.
    """

    first_date: str
    days: int
    mode: str
    trend_weights: list[float]
    wave_weights: list[float]
    margin: float
    holidays: dict[str, list[str]] = field(default_factory=dict)
    holiday_weights: list[float] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        mode: str = "additive",
        holidays: dict[str, list[str]] | None = None,
    ) -> SeasonalModel:
        """Fit the model to a daily series with ``ds`` and ``actual`` columns and no missing dates.

        A holiday that does not occur in the series has no effect.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        actual = F.col("actual").cast("double")
        first_date, num_days, mean_square = series.agg(
            F.min("ds"), F.count("*"), F.avg(actual**2)
        ).first()
        if not num_days:
            raise NotEnoughDataError("The series is empty")
        model = cls(
            first_date.isoformat(),
            num_days,
            "additive",
            [],
            [],
            0.0,
            dict(sorted((holidays or {}).items())),
        )
        model = model._refit(
            series, model._trend_terms(), model._calendar_terms(), actual, 1.0
        )
        if mode == "multiplicative":
            model = replace(model, mode=mode, wave_weights=[], holiday_weights=[])
            for _ in range(MULTIPLICATIVE_STEPS):
                model = model._closer_product(series, mean_square)

        # Spending has spikes, so use a quantile of the errors rather than a multiple of their standard deviation.
        abs_error = F.abs(actual - model._value())
        return replace(
            model, margin=series.agg(F.percentile(abs_error, INTERVAL_WIDTH)).first()[0]
        )

    def predict(self, dates: DataFrame) -> DataFrame:
        """Add ``yhat``, ``yhat_lower`` and ``yhat_upper`` for each date ``ds``."""
        interval_args = (
            F.lit(self.margin),
            sum_squared_slope_changes(literal(self.trend_weights)),
            F.lit(self.days),
        )
        return with_prediction_interval(
            dates.withColumn("yhat", self._value()),
            *interval_args,
            self._day_no() - (self.days - 1),
        )

    def forecast(self, spark: SparkSession, horizon: int) -> DataFrame:
        """Run :meth:`predict` on the ``horizon`` dates after the training series."""
        return self.predict(generate_future_dates(spark, self._last_date(), horizon))

    def components(self, dates: DataFrame) -> DataFrame:
        """Add ``trend`` and one column per entry in ``SEASONALITIES`` for each date ``ds``."""
        term_seasonalities = [name for name, _ in HARMONICS for _ in ("sine", "cosine")]

        def build_seasonal_component(name: str) -> Column:
            weights = [
                weight * (seasonality == name)
                for weight, seasonality in zip(self.wave_weights, term_seasonalities)
            ]
            return dot(self._wave_terms(), literal(weights))

        return dates.withColumns(
            {
                "trend": self._trend(),
                **{name: build_seasonal_component(name) for name in SEASONALITIES},
            }
        )

    def holiday_effects(self, dates: DataFrame) -> DataFrame:
        """Add ``holidays`` (sorted names, null if none) and their total ``holiday_effect`` for each date ``ds``."""
        names = F.filter(
            literal(list(self.holidays), "array<string>"),
            lambda _, i: self._holiday_terms()[i] > 0,
        )
        effect = dot(self._holiday_terms(), literal(self.holiday_weights))
        return dates.withColumns(
            {
                "holidays": F.when(F.size(names) > 0, F.array_join(names, ", ")),
                "holiday_effect": effect,
            }
        )

    def _refit(
        self,
        series: DataFrame,
        trend_terms: Column,
        calendar_terms: Column,
        target: Column,
        penalty_scale: float,
    ) -> SeasonalModel:
        base_penalties = ridge_penalties(self.days, penalty_scale)
        last_date = self._last_date().isoformat()
        all_penalties = base_penalties + [HOLIDAY_PENALTY * penalty_scale] * len(
            self.holidays
        )
        weights = fit_least_squares(
            series, F.concat(trend_terms, calendar_terms), target, all_penalties
        )
        holiday_weights = [
            weight if any(self.first_date <= day <= last_date for day in dates) else 0.0
            for weight, dates in zip(
                weights[len(base_penalties) :], self.holidays.values()
            )
        ]
        trend_weights = weights[: 2 + NUM_CHANGEPOINTS]
        seasonal_weights = weights[2 + NUM_CHANGEPOINTS : len(base_penalties)]
        return replace(
            self,
            trend_weights=trend_weights,
            wave_weights=seasonal_weights,
            holiday_weights=holiday_weights,
        )

    def _closer_product(self, series: DataFrame, penalty_scale: float) -> SeasonalModel:
        """Run one Gauss-Newton step: linearize the multiplicative model around its current estimates and refit."""
        trend = F.col("trend")
        calendar_effect = F.col("waves")
        return self._refit(
            series.withColumns({"trend": self._trend(), "waves": self._calendar()}),
            F.transform(self._trend_terms(), lambda term: term * (1 + calendar_effect)),
            F.transform(self._calendar_terms(), lambda term: term * trend),
            F.col("actual") + trend * calendar_effect,
            penalty_scale,
        )

    def _last_date(self) -> date:
        return date.fromisoformat(self.first_date) + timedelta(days=self.days - 1)

    def _value(self) -> Column:
        trend = self._trend()
        calendar_effect = self._calendar()
        return (
            trend + calendar_effect
            if self.mode == "additive"
            else trend * (1 + calendar_effect)
        )

    def _day_no(self) -> Column:
        return F.datediff("ds", F.lit(self.first_date).cast("date"))

    def _trend(self) -> Column:
        return dot(self._trend_terms(), literal(self.trend_weights))

    def _calendar(self) -> Column:
        return dot(
            self._calendar_terms(), literal(self.wave_weights + self.holiday_weights)
        )

    def _trend_terms(self) -> Column:
        scaled_time = self._day_no() / self.days
        changepoint_terms = F.transform(
            F.sequence(F.lit(1), F.lit(NUM_CHANGEPOINTS)),
            lambda i: F.greatest(
                scaled_time - i * (CHANGEPOINT_RANGE / NUM_CHANGEPOINTS), F.lit(0.0)
            ),
        )
        return F.concat(F.array(F.lit(1.0), scaled_time), changepoint_terms)

    def _calendar_terms(self) -> Column:
        return (
            F.concat(self._wave_terms(), self._holiday_terms())
            if self.holidays
            else self._wave_terms()
        )

    def _holiday_terms(self) -> Column:
        holiday_dates = literal(list(self.holidays.values()), "array<array<date>>")
        return F.transform(
            holiday_dates,
            lambda dates: F.array_contains(dates, F.col("ds")).cast("double"),
        )

    def _wave_terms(self) -> Column:
        frequencies = literal([frequency for _, frequency in HARMONICS])
        angles = F.transform(frequencies, lambda frequency: frequency * self._day_no())
        return F.flatten(
            F.transform(angles, lambda angle: F.array(F.sin(angle), F.cos(angle)))
        )


def decompose(series: DataFrame) -> DataFrame:
    """Decompose each day's ``actual`` into ``trend``, the ``SEASONALITIES`` components and ``residual``."""
    components = SeasonalModel.fit(series).components(series)
    return components.withColumn(
        "residual", F.col("actual") - sum(map(F.col, ("trend", *SEASONALITIES)))
    )
