"""Intermediate results of loading, planning and backtesting, for inspection or downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.functions.frames import aggregate
from quotacast.functions.months import format_month_label
from quotacast.keys import GROUP_KEYS, SERIES_KEYS
from quotacast.operators import allocation, backtest
from quotacast.operators.dimensions import Dimensions
from quotacast.operators.forecasting import Method, forecast
from quotacast.operators.holt import LINEAR, with_forecast_total
from quotacast.operators.holt_winters import SEASONAL
from quotacast.operators.series import to_long
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.forecasts import history_series
from quotacast.sources.tables import DESCRIPTORS, Inputs


def unpivot_history(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Unpivot the history to one row per input row and month, preserving zeros, nulls and duplicates."""
    months = calendar.history
    long_df = to_long(
        Inputs(spark, data_dir, calendar).history(),
        list(DESCRIPTORS),
        months,
        revenue=months.columns(),
    )
    return long_df.withColumn("month_label", format_month_label(F.col("month_start")))


def resolve_dimension_keys(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Look up the dimension IDs for each history row, dropping rows with unmatched names."""
    inputs = Inputs(spark, data_dir, calendar)
    return (
        Dimensions.read(inputs)
        .with_ids(inputs.history())
        .select(*SERIES_KEYS, "product_id", "bu_region_id")
    )


def forecast_all_series(
    spark: SparkSession,
    data_dir: str,
    method: str | Method = "l",
    clamp: bool = True,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast every series with the given method, returning one column per month of the plan year."""
    return forecast(
        Inputs(spark, data_dir, calendar).history(),
        SERIES_KEYS,
        calendar.history,
        method=method,
        clamp=clamp,
    )


def holt_linear_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the linear-trend forecast by series and month, without clamping negative values."""
    forecasts_df = forecast_all_series(
        spark, data_dir, LINEAR, clamp=False, calendar=calendar
    )
    return to_long(forecasts_df, SERIES_KEYS, calendar.horizon, "forecast")


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the seasonal forecast by series and month, without clamping negative values."""
    forecasts_df = forecast_all_series(
        spark, data_dir, SEASONAL, clamp=False, calendar=calendar
    )
    return to_long(forecasts_df, SERIES_KEYS, calendar.horizon, "forecast")


def annual_total(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum each series' clamped linear forecast over the plan year."""
    models_df = LINEAR.fit_rows(
        Inputs(spark, data_dir, calendar).history(), SERIES_KEYS, calendar.history
    )
    return with_forecast_total(models_df).select(*SERIES_KEYS, "forecast_total")


def attach_goals(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join each series' annual forecast to its group's goal, defaulting missing goals to 0."""
    return allocation.attach_goals(
        annual_total(spark, data_dir, calendar),
        Inputs(spark, data_dir, calendar).goals(),
        GROUP_KEYS,
    )


def group_totals(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each group's goal and the sum of its series' annual forecasts."""
    goals_df = Inputs(spark, data_dir, calendar).goals()
    return allocation.compute_group_totals(
        annual_total(spark, data_dir, calendar),
        goals_df,
        GROUP_KEYS,
        group_total="forecast_total",
    )


def allocate_to_goal(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the main plan's forecast and target by series and month, without publishing any reports."""
    inputs = Inputs(spark, data_dir, calendar)
    horizon = calendar.horizon
    forecasts_df = forecast(
        inputs.history(), SERIES_KEYS, calendar.history, materialized=True
    )
    plan_df = allocation.allocate_months(
        forecasts_df, inputs.goals(), GROUP_KEYS, horizon
    )
    return to_long(plan_df, SERIES_KEYS, horizon, "forecast", "target")


def holdout_split(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each series' monthly revenue, with a ``held_out`` flag marking the backtest holdout months."""
    months = calendar.history
    long_df = to_long(
        history_series(spark, data_dir, calendar),
        SERIES_KEYS,
        months,
        revenue=months.columns(),
    )
    return long_df.selectExpr(
        "*",
        f"{months.tail(backtest.HOLDOUT_MONTHS).contain('month_start')} AS held_out",
    )


def series_rmse(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the backtest RMSE for each series and method."""
    scores_df = backtest.with_both_holdouts(
        history_series(spark, data_dir, calendar), calendar.history
    )
    rmse_columns = [
        F.col("rmse_linear").alias(LINEAR.name),
        F.col("rmse_seasonal").alias(SEASONAL.name),
    ]
    return scores_df.unpivot(list(SERIES_KEYS), rmse_columns, "method", "rmse")


def total_error_by_method(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum each method's backtest RMSE over all series."""
    return aggregate(
        series_rmse(spark, data_dir, calendar),
        ["method"],
        "count(*) AS series_count",
        "sum(rmse) AS total_error",
    )
