"""Holt's linear trend method with fixed smoothing parameters.

A series' final level and trend are weighted sums of its revenue, with weights that all series
share. Fitting is therefore an ordinary aggregate: raw rows are reduced to two numbers before the
shuffle, in any order, with no sorting, gap filling or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quotacast.functions.amounts import (
    double,
    alias_amounts,
    non_negative,
    sum_or_zero,
    sum_amounts,
    weighted_sum,
)
from quotacast.functions.batched import apply_series_kernel
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.functions.smoothing import (
    extrapolate,
    build_initial_state_matrices,
    smooth,
)
from quotacast.operators.series import fill_missing, with_month_offset

STATE = ("level", "trend")


class LinearMaps(NamedTuple):
    """Matrices that map a row of monthly revenue to its initial state, one-step errors and final state."""

    start: np.ndarray
    errors: np.ndarray
    final: np.ndarray


@dataclass(frozen=True)
class HoltLinear:
    """Holt's linear trend model, where ``alpha`` smooths the level and ``beta`` the trend.

    ``start`` selects the initial state: ``estimated`` minimises the squared one-step error, and
    ``simple`` uses the first month as the level and the first difference as the trend.
    """

    alpha: float = 0.3
    beta: float = 0.1
    start: str = "estimated"

    name: ClassVar[str] = "Holt-Linear"

    def __post_init__(self) -> None:
        if self.start not in ("estimated", "simple") or not (
            0 <= self.alpha <= 1 and 0 <= self.beta <= 1
        ):
            raise ValueError(
                f"Need weights from 0 to 1 and an 'estimated' or 'simple' start, got {self}."
            )

    def maps(self, length: int) -> LinearMaps:
        if length < 2:
            raise ValueError("A trend needs at least two months.")
        params = np.array([self.alpha, self.beta, 0.0])
        identity = np.eye(length)
        if self.start == "simple":
            initial_matrix = np.column_stack([identity[0], identity[1] - identity[0]])
        else:
            initial_matrix = build_initial_state_matrices(length, 0, params[None])[0]
        return LinearMaps(initial_matrix, *smooth(identity, initial_matrix, params))

    def forecast_map(self, length: int, horizon: int) -> np.ndarray:
        """Return the matrix that maps ``length`` months of revenue to the next ``horizon`` forecasts."""
        return extrapolate(self.maps(length).final, length, horizon)

    def fit_rows(
        self,
        history: DataFrame,
        keys: Sequence[str],
        months: MonthRange,
        *aggregates: str,
    ) -> DataFrame:
        """Compute ``level``, ``trend`` and any extra ``aggregates`` per key from raw wide-format rows."""
        state_exprs = alias_amounts(map(sum_or_zero, self._state_of_row(months)), STATE)
        return aggregate(
            fill_missing(history, months.columns()), keys, *state_exprs, *aggregates
        )

    def fit_facts(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        months: MonthRange,
        *aggregates: str,
    ) -> DataFrame:
        """Compute ``level``, ``trend`` and any extra ``aggregates`` per key from batch or streaming facts.

        Facts dated outside ``months`` have zero weight, but their keys still appear in the result.
        """
        return aggregate(
            with_month_offset(facts, months),
            keys,
            *alias_amounts(self.state_of_facts(months), STATE),
            *aggregates,
        )

    def state_of_facts(self, months: MonthRange, condition: str = "true") -> list[str]:
        """Return the level and trend aggregate expressions for `fit_facts`, over facts matching ``condition``."""
        filter_expr = f"month_offset BETWEEN 0 AND {len(months) - 1} AND {condition}"
        return [
            sum_or_zero(
                f"revenue * get(array({', '.join(map(double, weights))}), month_offset)",
                filter_expr,
            )
            for weights in self.maps(len(months)).final.T
        ]

    def with_state(self, series: DataFrame, months: MonthRange) -> DataFrame:
        """Add each series' final ``level`` and ``trend``."""
        return series.selectExpr("*", *alias_amounts(self._state_of_row(months), STATE))

    def with_fit(self, series: DataFrame, months: MonthRange) -> DataFrame:
        """Add the initial state, the final ``level`` and ``trend``, and error metrics.

        ``sse`` is the sum of the squared one-step errors and ``sigma`` their root mean square.
        """
        initial_matrix, error_matrix, final_matrix = self.maps(len(months))

        def fit(revenue: np.ndarray) -> dict[str, np.ndarray]:
            (start_level, start_trend), (level, trend) = (revenue @ initial_matrix).T, (
                revenue @ final_matrix
            ).T
            sse = np.square(revenue @ error_matrix).sum(axis=1)
            return {
                "start_level": start_level,
                "start_trend": start_trend,
                "sse": sse,
                "level": level,
                "trend": trend,
            }

        schema = "start_level double, start_trend double, sse double, level double, trend double"
        fitted_df = series.withColumn(
            "fit", apply_series_kernel(fit, months.columns(), schema)
        )
        return fitted_df.selectExpr(
            "* EXCEPT (fit)", "fit.*", f"sqrt(fit.sse / {len(months)}) AS sigma"
        )

    def with_forecast(
        self,
        series: DataFrame,
        months: MonthRange,
        ahead: int,
        measure: str = "forecast",
    ) -> DataFrame:
        """Add a ``measure`` column for each of the ``ahead`` months that follow ``months``."""
        forecast_exprs = alias_amounts(
            linear_forecast_exprs(ahead), months.following(ahead).columns(measure)
        )
        return self.with_state(series, months).selectExpr(
            "* EXCEPT (level, trend)", *forecast_exprs
        )

    def compact_forecast(
        self, history: DataFrame, keys: Sequence[str], months: MonthRange, ahead: int
    ) -> tuple[DataFrame, list[str]]:
        """Fit raw wide-format rows and return the minimal per-series state and SQL forecast expressions over it."""
        return self.fit_rows(history, keys, months), linear_forecast_exprs(ahead)

    def next_state(self, revenue: str) -> list[str]:
        """Return SQL expressions that update ``level`` and ``trend`` with one more month of revenue."""
        error = f"({revenue} - level - trend)"
        level = f"level + trend + {double(self.alpha)} * {error}"
        return alias_amounts(
            [level, f"trend + {double(self.alpha * self.beta)} * {error}"], STATE
        )

    def variance_growth(self, ahead: int) -> np.ndarray:
        """Return each month's forecast variance as a multiple of the one-step variance (Hyndman et al. 2002)."""
        error_coeffs = self.alpha * (1 + self.beta * np.arange(1, ahead))
        return 1 + np.concatenate([[0], np.cumsum(np.square(error_coeffs))])

    def _state_of_row(self, months: MonthRange) -> list[str]:
        return [
            weighted_sum(months.columns(), weights)
            for weights in self.maps(len(months)).final.T
        ]


LINEAR = HoltLinear()


def linear_forecast_exprs(
    ahead: int, level: str = "level", trend: str = "trend"
) -> list[str]:
    """Return SQL expressions for the linear forecasts of the next ``ahead`` months."""
    return [f"({level} + {step}D * {trend})" for step in range(1, ahead + 1)]


def clamped_forecast_exprs(
    ahead: int, level: str = "level", trend: str = "trend"
) -> list[str]:
    """Return SQL expressions for the linear forecasts, with negative values clamped to 0."""
    return [
        non_negative(forecast)
        for forecast in linear_forecast_exprs(ahead, level, trend)
    ]


def with_forecast_total(models: DataFrame, ahead: int = 12) -> DataFrame:
    """Add ``forecast_total``, the sum of the next ``ahead`` monthly forecasts with negative values clamped to 0."""
    return models.selectExpr(
        "*", f"{sum_amounts(clamped_forecast_exprs(ahead))} AS forecast_total"
    )
