"""Exponential smoothing with smoothing parameters and initial state fitted per series.

For each candidate parameter set, the optimal initial state has a closed form, and the SSE is a
quadratic form in the series' residuals from a linear trend plus a fixed seasonal pattern.
One matrix product therefore scores all candidates for a whole batch of series. The grid search is
exhaustive and deterministic, so identical histories produce identical models.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame

from quotacast.functions.amounts import EPSILON, alias_amounts
from quotacast.functions.batched import Kernel, apply_series_kernel
from quotacast.functions.months import MonthRange
from quotacast.functions.smoothing import (
    fit_initial_states,
    extrapolate,
    build_initial_state_matrices,
    smooth,
)
from quotacast.operators.series import from_wide

MODEL_FIELDS = {
    "alpha": "double",
    "beta": "double",
    "gamma": "double",
    "start_level": "double",
    "start_trend": "double",
    "start_season": "array<double>",
    "sse": "double",
    "final_level": "double",
    "final_trend": "double",
    "forecasts": "array<double>",
}

# Candidates within these tolerances of the lowest SSE are tied, and the smallest parameters are chosen. The
# second tolerance is relative to the series' sum of squares, for series that every candidate fits exactly.
_TIE_ERROR_RTOL = 1e-9
_TIE_REVENUE_RTOL = 1e-24
# Step sizes for parameter refinement, and the relative SSE reduction required to accept a step.
_SEARCH_STEP_SIZES = (0.04, 0.01, 0.001)
_MIN_IMPROVEMENT = 1e-6


@dataclass(frozen=True)
class HoltWinters:
    """Holt-Winters model with additive trend and additive seasonality of ``period`` months (0 for non-seasonal).

    Each smoothing parameter is selected from ``grid``. With ``refine``, a compass search then adjusts
    one parameter at a time, in steps down to 0.001, until the SSE stops improving.
    """

    period: int = 12
    grid: tuple[float, ...] = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
    refine: bool = False

    name: ClassVar[str] = "Holt-Winters"

    def model(
        self, months: MonthRange, fields: Sequence[str], ahead: int = 12
    ) -> Column:
        """Return each series' fitted model as a struct column of the requested `MODEL_FIELDS`.

        ``start_season`` begins with the first of ``months``. Series without revenue skip the
        grid search and get zeros in every field.
        """
        if len(months) < max(2 * self.period, 3):
            raise ValueError(
                f"{len(months)} months are too few to fit a trend and a season of {self.period}."
            )
        schema = ", ".join(f"{field} {MODEL_FIELDS[field]}" for field in fields)
        return apply_series_kernel(
            _build_fit_kernel(len(months), self.period, self.grid, self.refine, ahead),
            months.columns(),
            schema,
        )

    def with_forecast(
        self,
        series: DataFrame,
        months: MonthRange,
        ahead: int,
        measure: str = "forecast",
    ) -> DataFrame:
        """Add a ``measure`` column for each of the ``ahead`` months that follow ``months``."""
        forecast_exprs = (
            f"coalesce(model.forecasts[{step}], 0D)" for step in range(ahead)
        )
        fitted_df = series.withColumn("model", self.model(months, ["forecasts"], ahead))
        return fitted_df.selectExpr(
            "* EXCEPT (model)",
            *alias_amounts(forecast_exprs, months.following(ahead).columns(measure)),
        )

    def compact_forecast(
        self, history: DataFrame, keys: Sequence[str], months: MonthRange, ahead: int
    ) -> tuple[DataFrame, list[str]]:
        """Fit raw wide-format rows and return the per-series forecasts, without history, and their column names."""
        forecast_df = self.with_forecast(
            from_wide(history, keys, months), months, ahead
        )
        return forecast_df.drop(*months.columns()), months.following(ahead).columns(
            "forecast"
        )


SEASONAL = HoltWinters()
_TENTHS = tuple(step / 10 for step in range(11))
FREE_SEASONAL = HoltWinters(grid=_TENTHS, refine=True)
TUNED_LINEAR = HoltWinters(period=0, grid=_TENTHS)


def _build_param_grid(period: int, grid: Sequence[float]) -> np.ndarray:
    """Return sorted ``(alpha, beta, gamma)`` candidates, deduplicated where a parameter has no effect."""
    min_value = min(grid)
    candidates = {
        (
            alpha,
            beta if alpha > 0 else min_value,
            gamma if alpha < 1 and period else min_value,
        )
        for alpha, beta, gamma in itertools.product(grid, repeat=3)
    }
    return np.array(sorted(candidates), dtype=float)


@cache
def _build_fit_kernel(
    length: int, period: int, grid: tuple[float, ...], refine: bool, ahead: int
) -> Kernel:
    """Build a kernel that fits a batch of series, precomputing the matrices shared by all batches."""
    candidates = _build_param_grid(period, grid)
    initial_matrices = build_initial_state_matrices(length, period, candidates)
    error_matrices, _ = smooth(np.eye(length), initial_matrices, candidates[:, None, :])
    # Every candidate fits a linear trend plus fixed seasonality exactly, so only the residual subspace matters.
    residual_basis = np.linalg.svd(error_matrices[0])[0][
        :, : length - max(period + 1, 2)
    ]
    basis_errors = residual_basis.T @ error_matrices
    # A candidate's SSE is a weighted sum of pairwise products of the residual coordinates.
    row_idx, col_idx = np.triu_indices(residual_basis.shape[1])
    quadratic_forms = basis_errors @ basis_errors.transpose(0, 2, 1)
    sse_weights = (
        quadratic_forms[:, row_idx, col_idx] * np.where(row_idx == col_idx, 1, 2)
    ).T

    def fit(revenue: np.ndarray) -> dict[str, np.ndarray]:
        has_revenue = np.abs(revenue).max(axis=1) > EPSILON
        revenue = np.where(has_revenue[:, None], revenue, 0.0)
        residual_coords = revenue[has_revenue] @ residual_basis
        sse = (residual_coords[:, row_idx] * residual_coords[:, col_idx]) @ sse_weights
        abs_tolerance = _TIE_REVENUE_RTOL * np.square(revenue[has_revenue]).sum(axis=1)
        tie_threshold = sse.min(axis=1) * (1 + _TIE_ERROR_RTOL) + abs_tolerance
        best_idx = np.zeros(len(revenue), dtype=int)
        best_idx[has_revenue] = np.argmax(sse <= tie_threshold[:, None], axis=1)
        params = candidates[best_idx]
        initial_state = (revenue[:, None, :] @ initial_matrices[best_idx])[:, 0]
        if refine:
            params = _compass_search(revenue, params, period)
            initial_state = fit_initial_states(revenue, period, params)
        errors, final_state = smooth(revenue, initial_state, params)
        return {
            **dict(zip(("alpha", "beta", "gamma"), params.T)),
            "start_level": initial_state[:, 0],
            "start_trend": initial_state[:, 1],
            "start_season": initial_state[:, 2:],
            "sse": np.square(errors).sum(axis=1),
            "final_level": final_state[:, 0],
            "final_trend": final_state[:, 1],
            "forecasts": extrapolate(final_state, length, ahead),
        }

    return fit


def _compass_search(revenue: np.ndarray, params: np.ndarray, period: int) -> np.ndarray:
    """Refine each series' smoothing parameters until no step along a single parameter reduces its SSE."""

    def compute_min_sse(rows: np.ndarray, trial_params: np.ndarray) -> np.ndarray:
        return np.square(
            smooth(
                revenue[rows],
                fit_initial_states(revenue[rows], period, trial_params),
                trial_params,
            )[0]
        ).sum(axis=1)

    steps = np.outer((1, -1), _SEARCH_STEP_SIZES).reshape(-1, 1)
    abs_tolerance = _TIE_REVENUE_RTOL * np.square(revenue).sum(axis=1)
    params = params.copy()
    active_rows = np.arange(len(revenue))
    sse = compute_min_sse(active_rows, params)
    while len(active_rows):
        previous_sse = sse[active_rows]
        for axis in np.eye(3):
            trials = (params[active_rows, None] + steps * axis).clip(0, 1).round(9)
            is_changed = (trials != params[active_rows, None]).any(axis=2)
            trial_sse = np.full(is_changed.shape, np.inf)
            trial_sse[is_changed] = compute_min_sse(
                active_rows[np.nonzero(is_changed)[0]], trials[is_changed]
            )
            improved_idx = np.flatnonzero(
                trial_sse.min(axis=1)
                < sse[active_rows] * (1 - _MIN_IMPROVEMENT) - abs_tolerance[active_rows]
            )
            best_idx = improved_idx, trial_sse[improved_idx].argmin(axis=1)
            params[active_rows[improved_idx]], sse[active_rows[improved_idx]] = (
                trials[best_idx],
                trial_sse[best_idx],
            )
        active_rows = active_rows[sse[active_rows] < previous_sse]
    return params
