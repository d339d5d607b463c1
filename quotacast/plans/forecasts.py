"""Model fitting and forecasting jobs that do not depend on goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotacast.functions.amounts import non_negative
from quotacast.keys import FACT_SERIES_KEYS, SERIES_KEYS
from quotacast.operators import forecasting
from quotacast.operators.holt import LINEAR, clamped_forecast_exprs, with_forecast_total
from quotacast.operators.holt_winters import FREE_SEASONAL, TUNED_LINEAR, HoltWinters
from quotacast.operators.series import (
    clamp_negative,
    from_facts,
    from_wide,
    has_revenue,
    series_label,
    to_long,
)
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.session import materialize
from quotacast.sources.store import Store
from quotacast.sources.tables import Inputs
from quotacast.warehouse import fitted_models
from quotacast.warehouse.models import ROLLING_MODELS, advance_models, initialize_models

SEGMENT = ("region", "industry", "account_size")

_FINAL_STATE_EXPRS = ("level AS final_level", "trend AS final_trend")
_SEASONAL_MODEL_FIELDS = [
    "alpha",
    "beta",
    "gamma",
    "start_level",
    "start_trend",
    "start_season",
    "sse",
    "forecasts",
]


def history_series(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Read the history as one row per series, summing rows with the same key and filling missing values with 0."""
    return from_wide(
        Inputs(spark, data_dir, calendar).history(), SERIES_KEYS, calendar.history
    )


def read_fact_series(inputs: Inputs, booked_months: int) -> DataFrame:
    """Read the facts as one row per series, covering the history and the first ``booked_months`` of the plan year."""
    return from_facts(
        inputs.in_small_splits().facts(),
        FACT_SERIES_KEYS,
        inputs.calendar.history.extended(booked_months),
    )


def holt_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Fit and store a linear model per series. The h-month-ahead forecast is ``final_level + h * final_trend``."""
    store = Store(spark, output_dir)
    store.commit(
        fitted_models.linear_models(
            history_series(spark, data_dir, calendar), calendar.history
        )
    )
    return store.read(fitted_models.LINEAR_MODELS).drop("method", "last_month")


def _fit_models(
    series: DataFrame, method: HoltWinters, calendar: PlanCalendar, fields: list[str]
) -> DataFrame:
    active_series = series.filter(has_revenue(calendar.history))
    return active_series.select(
        *SERIES_KEYS, method.model(calendar.history, fields).alias("model")
    ).select(*SERIES_KEYS, "model.*")


def holt_winters_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Fit and store a seasonal model for each series with revenue: weights, initial state, SSE and forecasts.

    The stored values are enough to reproduce the fit. ``start_season`` and ``forecasts`` are 12-element arrays.
    """
    store = Store(spark, output_dir)
    store.commit(
        fitted_models.seasonal_models(
            history_series(spark, data_dir, calendar), calendar.history
        )
    )
    return (
        store.read(fitted_models.SEASONAL_MODELS)
        .filter("has_revenue")
        .select(*SERIES_KEYS, *_SEASONAL_MODEL_FIELDS)
    )


def forecast_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 24,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast ``horizon`` months, floored at 0, from the linear and seasonal models in ``output_dir``.

    The history is read only if a method's models are missing, in which case they are fitted and stored first.
    """
    store = Store(spark, output_dir)
    fit_fn_by_table = {
        fitted_models.LINEAR_MODELS: fitted_models.linear_models,
        fitted_models.SEASONAL_MODELS: fitted_models.seasonal_models,
    }
    if pending_fits := [
        fit_fn for table, fit_fn in fit_fn_by_table.items() if not store.has(table)
    ]:
        series = materialize(history_series(spark, data_dir, calendar))
        store.commit(*(fit_fn(series, calendar.history) for fit_fn in pending_fits))
    methods = {"linear_forecast": "l", "seasonal_forecast": "w"}
    return clamp_negative(
        fitted_models.stored_forecasts(store, horizon, **methods), list(methods)
    )


def holt_winters_free_fit(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fit models like `holt_winters_models`, but optimize the smoothing weights instead of using a coarse grid.

    This is several times more expensive, and shows the accuracy lost by the faster search used in planning.
    """
    return _fit_models(
        history_series(spark, data_dir, calendar),
        FREE_SEASONAL,
        calendar,
        _SEASONAL_MODEL_FIELDS,
    )


def tune_holt_weights(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Tune the linear method's smoothing weights and initial state for each series with revenue.

    Compare ``sse`` with that of `holt_linear_models` to measure the accuracy lost by using fixed weights.
    """
    fields = [
        "alpha",
        "beta",
        "start_level",
        "start_trend",
        "sse",
        "final_level",
        "final_trend",
    ]
    return _fit_models(
        history_series(spark, data_dir, calendar), TUNED_LINEAR, calendar, fields
    )


def monthly_model_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_months: int = 6,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Incrementally update the stored year-end models with the plan year's closed months.

    Resumes after the last applied month, so closing a month needs only that month's facts. Returns each series'
    level, trend and ``next_forecast`` (floored at 0).
    """
    facts = Inputs(spark, data_dir, calendar).facts()
    store = Store(spark, output_dir)
    initialize_models(store, facts, calendar.history)
    advance_models(store, facts, through=calendar.history.extended(closed_months).last)
    return store.read(ROLLING_MODELS).selectExpr(
        *FACT_SERIES_KEYS,
        *_FINAL_STATE_EXPRS,
        f"{non_negative('level + trend')} AS next_forecast",
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the monthly linear forecast for each series with a 95% prediction interval.

    The interval is derived from the series' one-step-ahead errors and widens with the forecast horizon.
    """
    return forecasting.compute_prediction_intervals(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def forecast_overlay(
    spark: SparkSession,
    data_dir: str,
    method: str = "l",
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return labelled chart data combining the history and forecast of each series with revenue.

    There is one row per series and month. ``line_name`` is ``Train`` or the name of ``method`` (``l`` or ``w``).
    """
    months = calendar.history
    forecaster = forecasting.resolve_method(method)
    forecasts = forecaster.with_forecast(
        history_series(spark, data_dir, calendar).filter(has_revenue(months)),
        months,
        12,
    )
    labelled = forecasts.withColumn("series_label", series_label(SERIES_KEYS))
    amount_cols = months.columns() + calendar.horizon.columns("forecast")
    long_df = to_long(
        labelled,
        [*SERIES_KEYS, "series_label"],
        months.extended(12),
        amount=amount_cols,
    )
    line_name = f"if({months.contain('month_start')}, 'Train', '{forecaster.name}')"
    return long_df.selectExpr(
        *SERIES_KEYS,
        "month_start",
        "series_label",
        f"{line_name} AS line_name",
        "amount",
    )


def segment_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast monthly revenue by region, industry and account size, alongside the same month of the prior year.

    Each history row is assigned to a segment by its own attribute values. Forecasts are floored at 0.
    """
    months = calendar.history
    segments = LINEAR.with_state(
        from_wide(Inputs(spark, data_dir, calendar).history(), SEGMENT, months), months
    )
    return to_long(
        segments,
        SEGMENT,
        calendar.horizon,
        forecast=clamped_forecast_exprs(12),
        prior_year=calendar.last_year.columns(),
    )


def intermittent_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute a flat monthly Croston forecast for intermittent series, where a linear trend would be unstable.

    Returns the number of months with a sale, the smoothed ``sale_size`` and ``sale_gap``, and their ratio.
    """
    return forecasting.croston(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def outlier_robust_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast annual revenue per series after replacing outliers such as one-off deals and credit notes.

    Also returns the number of months replaced and the revenue this removed from the history.
    """
    models = forecasting.fit_without_spikes(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )
    return with_forecast_total(models).drop("level", "trend")


def forecast_blend_weights(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Blend the linear and seasonal naive (prior year) forecasts using a weight learned per product.

    Returns ``linear_weight`` and ``forecast`` by series and month. A low weight indicates a seasonal product.
    """
    months = calendar.history
    horizon = calendar.horizon
    series = materialize(history_series(spark, data_dir, calendar))
    weights = forecasting.compute_blend_weights(series, ["product"], months)
    blended = forecasting.with_blended_forecast(series, weights, ["product"], months)
    long_df = to_long(blended, [*SERIES_KEYS, "linear_weight"], horizon, "forecast")
    return long_df.select(*SERIES_KEYS, "month_start", "linear_weight", "forecast")
