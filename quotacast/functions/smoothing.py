"""Additive exponential smoothing (Holt 1957; Winters 1960) in matrix form.

The state vector is ``(level, trend, season[0], ..., season[period - 1])``; period 0 disables seasonality.
Given smoothing parameters ``(alpha, beta, gamma)``, each month's one-step-ahead error updates the state::

    error   = revenue - level - trend - season[month]
    level  += trend + alpha * error
    trend  += alpha * beta * error
    season[month] += gamma * (1 - alpha) * error

For fixed parameters, both the updates and the least-squares initial state are linear in revenue.
The matrices depend only on the parameters and the number of months, so they are precomputed when
the plan is built and fitting a series takes a single matrix multiplication.
"""

from __future__ import annotations

import numpy as np


def smooth(
    revenue: np.ndarray, initial_state: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead errors and final states. Months, state and parameters are on the last axis."""
    alpha, beta, gamma = np.moveaxis(params, -1, 0)
    period = initial_state.shape[-1] - 2
    batch_shape = np.broadcast_shapes(
        revenue.shape[:-1], initial_state.shape[:-1], alpha.shape
    )
    state = np.moveaxis(
        np.broadcast_to(initial_state, (*batch_shape, period + 2)), -1, 0
    ).copy()
    errors = np.empty((revenue.shape[-1], *batch_shape))
    for month in range(revenue.shape[-1]):
        error = revenue[..., month] - state[0] - state[1]
        if period:
            error -= state[2 + month % period]
            state[2 + month % period] += gamma * (1 - alpha) * error
        state[0] += state[1] + alpha * error
        state[1] += alpha * beta * error
        errors[month] = error
    return np.moveaxis(errors, 0, -1), np.moveaxis(state, 0, -1)


def build_initial_state_matrices(
    num_months: int, period: int, param_grid: np.ndarray
) -> np.ndarray:
    """Build one matrix per row of ``param_grid`` that maps revenue to its least-squares initial state."""
    params = param_grid[:, None, :]
    errors_by_revenue, _ = smooth(np.eye(num_months), np.zeros(period + 2), params)
    basis = _zero_sum_state_basis(period)
    errors_by_state, _ = smooth(np.zeros(num_months), basis, params)
    return -errors_by_revenue @ np.linalg.pinv(errors_by_state) @ basis


def fit_initial_states(
    revenue: np.ndarray, period: int, params: np.ndarray
) -> np.ndarray:
    """Fit the least-squares initial state of each series using its own row of smoothing parameters."""
    basis = _zero_sum_state_basis(period)
    unique_params, inverse_indices = np.unique(params, axis=0, return_inverse=True)
    errors_by_state = np.ascontiguousarray(
        smooth(np.zeros(revenue.shape[1]), basis, unique_params[:, None, :])[0]
    )
    pseudoinverses = np.linalg.solve(
        errors_by_state @ errors_by_state.transpose(0, 2, 1), errors_by_state
    )
    errors, _ = smooth(revenue, np.zeros(period + 2), params)
    return -(pseudoinverses[inverse_indices] @ errors[:, :, None])[:, :, 0] @ basis


def extrapolate(final_state: np.ndarray, num_months: int, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` values from the states reached after ``num_months`` months."""
    steps = np.arange(horizon)
    trend_line = final_state[..., :1] + (steps + 1) * final_state[..., 1:2]
    period = final_state.shape[-1] - 2
    return (
        trend_line + final_state[..., 2 + (num_months + steps) % period]
        if period
        else trend_line
    )


def _zero_sum_state_basis(period: int) -> np.ndarray:
    """Return a basis for states whose seasonal components sum to zero, which makes the level identifiable."""
    basis = np.eye(period + 2)
    if period:
        basis[2:, -1] = -1
        return basis[:-1]
    return basis
