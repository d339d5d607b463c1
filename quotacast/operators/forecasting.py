"""Forecasting entry points, plus methods for intermittent demand, spike removal and forecast blending."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    HALF_CENT,
    TIE_TOLERANCE,
    differences,
    double,
    max_abs,
    alias_amounts,
    non_negative,
    sum_amounts,
)
from quotacast.functions.batched import apply_series_kernel
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.holt import LINEAR, HoltLinear, linear_forecast_exprs
from quotacast.operators.holt_winters import SEASONAL, HoltWinters
from quotacast.operators.joins import join_on, broadcast_if_small
from quotacast.operators.series import to_long
from quotacast.session import materialize

Method = HoltLinear | HoltWinters

METHODS: dict[str, Method] = {
    "l": LINEAR,
    LINEAR.name: LINEAR,
    "w": SEASONAL,
    SEASONAL.name: SEASONAL,
}

_Z_SCORE_95 = 1.96


def resolve_method(method: str | Method) -> Method:
    """A method from its name, ``Holt-Linear`` or ``Holt-Winters``, or its letter, ``l`` or ``w``."""
    if not isinstance(method, str):
        return method
    if method not in METHODS:
        raise ValueError(
            f"Unknown forecasting method {method!r}; choose from {', '.join(METHODS)}."
        )
    return METHODS[method]


def forecast(
    history: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    ahead: int = 12,
    method: str | Method = LINEAR,
    clamp: bool = True,
    materialized: bool = False,
) -> DataFrame:
    """Forecast every series in raw wide-format rows, returning the keys and ``forecast_YYYY_MM`` columns.

    Series without revenue get zero forecasts. ``clamp`` sets negative forecasts to 0. Set
    ``materialized`` if the result will be read more than once, for example during allocation; the
    linear method then stores only the level and trend of each series.
    """
    fitted_df, forecast_exprs = resolve_method(method).compact_forecast(
        history, keys, months, ahead
    )
    columns = alias_amounts(
        map(non_negative, forecast_exprs) if clamp else forecast_exprs,
        months.following(ahead).columns("forecast"),
    )
    return (materialize(fitted_df) if materialized else fitted_df).selectExpr(
        *keys, *columns
    )


def compute_prediction_intervals(
    series: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    ahead: int = 12,
    method: HoltLinear = LINEAR,
) -> DataFrame:
    """Return the linear forecast, standard error and 95% prediction interval per series and forecast month."""
    degrees_of_freedom = len(months) - 2
    std_error_exprs = [
        f"sqrt(sse * {double(growth / degrees_of_freedom)})"
        for growth in method.variance_growth(ahead)
    ]
    forecast_df = to_long(
        method.with_fit(series, months),
        keys,
        months.following(ahead),
        forecast=linear_forecast_exprs(ahead),
        std_error=std_error_exprs,
    )
    margin = f"{double(_Z_SCORE_95)} * std_error"
    return forecast_df.selectExpr(
        "*", f"forecast - {margin} AS lower_95", f"forecast + {margin} AS upper_95"
    )


def croston(
    series: DataFrame, keys: Sequence[str], months: MonthRange, alpha: float = 0.1
) -> DataFrame:
    """Apply Croston's (1972) method to series with sales in at least one month and at most half of the months.

    Sale size and the interval between sales are smoothed separately; their ratio is the
    ``monthly_forecast``.
    """

    def update_estimate(estimate: Column, observed: Column) -> Column:
        return F.coalesce(estimate + alpha * (observed - estimate), observed)

    def update_state(state: Column, sale: Column) -> Column:
        size = update_estimate(state["size"], sale["revenue"])
        interval = update_estimate(state["gap"], sale["month"] - state["month"])
        return F.struct(
            size.alias("size"), interval.alias("gap"), sale["month"].alias("month")
        )

    month_structs = (
        f"struct({revenue} AS revenue, {month} AS month)"
        for month, revenue in enumerate(months.columns(), 1)
    )
    sales = F.expr(
        f"filter(array({', '.join(month_structs)}), cell -> cell.revenue > {HALF_CENT})"
    )
    initial_state = F.expr(
        "struct(double(NULL) AS size, double(NULL) AS gap, 0 AS month)"
    )
    sale_months = sum_amounts(
        f"int({revenue} > {HALF_CENT})" for revenue in months.columns()
    )
    return (
        series.selectExpr("*", f"{sale_months} AS sale_months")
        .filter(F.col("sale_months").isin(*range(1, len(months) // 2 + 1)))
        .withColumn("last", F.aggregate(sales, initial_state, update_state))
        .selectExpr(
            *keys, "sale_months", "last.size AS sale_size", "last.gap AS sale_gap"
        )
        .selectExpr("*", "sale_size / sale_gap AS monthly_forecast")
    )


def fit_without_spikes(
    series: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    method: HoltLinear = LINEAR,
    sigma_threshold: float = 3.0,
    max_replacements: int = 5,
) -> DataFrame:
    """Fit the linear method after replacing outliers such as one-off deals and credit notes.

    A spike is a month above or below both neighbours. While the largest absolute one-step error at a
    spike exceeds ``sigma_threshold`` times the RMSE, that spike is replaced with its neighbours' mean
    and the series is refitted. Returns ``replacements``, ``revenue_removed``, ``level`` and ``trend``.
    """
    _, error_matrix, final_matrix = method.maps(len(months))

    def fit(original: np.ndarray) -> dict[str, np.ndarray]:
        revenue = original.copy()
        replacements = np.zeros(len(original), dtype=np.int32)
        active_rows = np.arange(len(original))
        for _ in range(max_replacements):
            errors = np.abs(revenue[active_rows] @ error_matrix)
            diffs = np.diff(revenue[active_rows])
            is_rising = diffs > TIE_TOLERANCE
            is_falling = diffs < -TIE_TOLERANCE
            spike_errors = errors[:, 1:-1] * (
                is_rising[:, :-1] & is_falling[:, 1:]
                | is_falling[:, :-1] & is_rising[:, 1:]
            )
            has_outlier = spike_errors.max(
                axis=1
            ) > HALF_CENT + sigma_threshold * np.sqrt(np.square(errors).mean(axis=1))
            active_rows = active_rows[has_outlier]
            month = spike_errors.argmax(axis=1)[has_outlier] + 1
            revenue[active_rows, month] = (
                revenue[active_rows, month - 1] + revenue[active_rows, month + 1]
            ) / 2
            replacements[active_rows] += 1
        level, trend = (revenue @ final_matrix).T
        revenue_removed = (original - revenue).sum(axis=1)
        return {
            "replacements": replacements,
            "revenue_removed": revenue_removed,
            "level": level,
            "trend": trend,
        }

    fit_col = apply_series_kernel(
        fit,
        months.columns(),
        "replacements int, revenue_removed double, level double, trend double",
    )
    return series.select(*keys, fit_col.alias("fit")).select(*keys, "fit.*")


def compute_blend_weights(
    series: DataFrame,
    group_keys: Sequence[str],
    months: MonthRange,
    holdout_months: int = 3,
) -> DataFrame:
    """Compute per-group weights for blending the linear and seasonal naive (same month last year) forecasts.

    ``linear_weight`` is the weight in [0, 1] that minimises squared error on the holdout
    months. It defaults to 1 where the two forecasts are equal.
    """
    months.require(12 + holdout_months)
    train, test = months.hold_out(holdout_months)
    prior_year_cols = test.year_before().columns()
    forecast_deltas = differences(test.columns("forecast"), prior_year_cols)
    actual_deltas = differences(test.columns(), prior_year_cols)
    stats_df = aggregate(
        LINEAR.with_forecast(series, train, holdout_months),
        group_keys,
        f"sum({sum_amounts(f'{predicted} * {actual}' for predicted, actual in zip(forecast_deltas, actual_deltas))}) AS agreement",
        f"sum({sum_amounts(f'{delta} * {delta}' for delta in forecast_deltas)}) AS lead_squares",
        f"max({max_abs(forecast_deltas)}) AS largest_lead",
    )
    weight_expr = f"if(largest_lead > {TIE_TOLERANCE}, least(greatest(agreement / lead_squares, 0D), 1D), 1D)"
    return stats_df.selectExpr(*group_keys, f"{weight_expr} AS linear_weight")


def with_blended_forecast(
    series: DataFrame, weights: DataFrame, group_keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Add ``linear_weight`` and next year's blended ``forecast_YYYY_MM`` columns, floored at 0."""
    horizon = months.following(12)
    blend_exprs = (
        non_negative(
            f"linear_weight * {linear_expr} + (1 - linear_weight) * {prior_year_col}"
        )
        for linear_expr, prior_year_col in zip(
            linear_forecast_exprs(12), horizon.year_before().columns()
        )
    )
    joined_df = join_on(
        LINEAR.with_state(series, months), broadcast_if_small(weights), group_keys
    )
    return joined_df.selectExpr(
        "* EXCEPT (level, trend)",
        *alias_amounts(blend_exprs, horizon.columns("forecast")),
    )
