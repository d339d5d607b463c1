"""Compute all four planning scenarios in a single run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotacast.functions.amounts import alias_amounts, non_negative, sum_amounts
from quotacast.functions.months import MonthRange
from quotacast.keys import GROUP_KEYS, SERIES_KEYS
from quotacast.operators.allocation import (
    goal_scale,
    compute_group_totals,
    scale_weight,
)
from quotacast.operators.holt import LINEAR
from quotacast.operators.holt_winters import SEASONAL
from quotacast.operators.joins import join_on, broadcast_if_small
from quotacast.operators.series import from_wide, to_long
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.planning import PlanningRun, Scenario, minute_stamp
from quotacast.session import run_concurrently, materialize, new_output_path
from quotacast.warehouse.inputs import StoredInputs

SCENARIOS = tuple(
    Scenario(method, clamp) for method in (LINEAR, SEASONAL) for clamp in (False, True)
)

_MEASURE_BY_METHOD = {LINEAR: "linear", SEASONAL: "seasonal"}


def scenario_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return all four scenarios' forecasts and targets by series and month, and publish both reports for each.

    The history is read once and each method is fitted once. After fitting, scenarios differ
    only in whether negative forecasts are clamped and in a per-series scale factor.
    """
    inputs = StoredInputs(spark, data_dir, output_dir, calendar)
    months = calendar.history
    horizon = calendar.horizon
    series_df = from_wide(inputs.history(), SERIES_KEYS, months)
    for method, measure in _MEASURE_BY_METHOD.items():
        series_df = method.with_forecast(series_df, months, len(horizon), measure)
    plans_df = _with_scale_factors(
        materialize(series_df.drop(*months.columns())), inputs.goals(), horizon
    )

    report_dir = output_dir or new_output_path(spark, "scenarios")
    timestamp = minute_stamp()
    runs = [
        PlanningRun.stamped(spark, report_dir, timestamp, scenario, calendar)
        for scenario in SCENARIOS
    ]
    run_concurrently(spark, *(partial(_publish, run, plans_df) for run in runs))

    scenario_exprs = []
    for scenario in SCENARIOS:
        forecast_expr = _apply_clamp(scenario, _MEASURE_BY_METHOD[scenario.method])
        scenario_exprs.append(f"{forecast_expr} AS forecast_{scenario.number}")
        scenario_exprs.append(
            f"{scale_weight(forecast_expr, _scale(scenario))} AS target_{scenario.number}"
        )
    long_df = to_long(
        plans_df,
        [*SERIES_KEYS, *map(_scale, SCENARIOS)],
        horizon,
        *_MEASURE_BY_METHOD.values(),
    )
    return long_df.selectExpr(*SERIES_KEYS, "month_start", *scenario_exprs)


def _with_scale_factors(
    forecasts: DataFrame, goals: DataFrame, horizon: MonthRange
) -> DataFrame:
    """Add each scenario's forecast-to-target scale factor, computing all group totals in a single aggregation."""
    total_exprs, scale_exprs = {}, []
    for scenario in SCENARIOS:
        weights = _forecast_exprs(scenario, horizon)
        total_column = f"group_total_{scenario.number}"
        total_exprs[total_column] = sum_amounts(weights)
        scale_exprs.append(f"{goal_scale(weights, total_column)} AS {_scale(scenario)}")
    group_totals_df = broadcast_if_small(
        compute_group_totals(forecasts, goals, GROUP_KEYS, **total_exprs)
    )
    return join_on(forecasts, group_totals_df, GROUP_KEYS).selectExpr("*", *scale_exprs)


def _publish(run: PlanningRun, plans: DataFrame) -> None:
    horizon = run.calendar.horizon
    forecast_exprs = _forecast_exprs(run.scenario, horizon)
    target_exprs = (
        scale_weight(forecast_expr, _scale(run.scenario))
        for forecast_expr in forecast_exprs
    )
    run.require_new()
    run.publish_forecast(
        plans.selectExpr(
            *SERIES_KEYS, *alias_amounts(forecast_exprs, horizon.columns("forecast"))
        )
    )
    run.publish_targets(
        plans.selectExpr(
            *SERIES_KEYS, *alias_amounts(target_exprs, horizon.columns("target"))
        )
    )


def _forecast_exprs(scenario: Scenario, horizon: MonthRange) -> list[str]:
    return [
        _apply_clamp(scenario, column)
        for column in horizon.columns(_MEASURE_BY_METHOD[scenario.method])
    ]


def _apply_clamp(scenario: Scenario, forecast: str) -> str:
    return non_negative(forecast) if scenario.clamp else forecast


def _scale(scenario: Scenario) -> str:
    return f"scale_{scenario.number}"
