"""Backtesting jobs that evaluate the accuracy of the forecast methods."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.functions.amounts import HALF_CENT, alias_amounts
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.keys import GROUP_KEYS, SERIES_KEYS
from quotacast.operators import backtest
from quotacast.operators.backtest import BACKTEST_SEASONAL, HOLDOUT_MONTHS
from quotacast.operators.holt import LINEAR
from quotacast.operators.holt_winters import SEASONAL
from quotacast.operators.joins import join_on, broadcast_if_small
from quotacast.operators.ranking import top_per_group
from quotacast.operators.series import from_wide, series_label, to_long
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.forecasts import read_fact_series, history_series
from quotacast.session import materialize, materialize_with_metrics, new_work_path
from quotacast.sources.csv_files import read_history_csv, write_history_csv
from quotacast.sources.tables import Inputs

log = logging.getLogger(__name__)

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def score_methods(
    history: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> tuple[DataFrame, dict[str, float]]:
    """Backtest the linear and seasonal methods on a wide history of any length.

    Returns the errors and seasonal forecasts per series, and a dict of total error by method name.
    """
    months = MonthRange.of_columns(history.columns)
    seasonal_exprs = alias_amounts(
        months.tail(holdout_months).columns("seasonal"),
        (f"seasonal_{step + 1}" for step in range(holdout_months)),
    )
    scores = backtest.with_both_holdouts(
        from_wide(history, SERIES_KEYS, months), months, holdout_months
    )
    return materialize_with_metrics(
        scores.selectExpr(
            *SERIES_KEYS, "rmse_linear", "rmse_seasonal", *seasonal_exprs
        ),
        **{
            LINEAR.name: "coalesce(sum(rmse_linear), 0D)",
            BACKTEST_SEASONAL.name: "coalesce(sum(rmse_seasonal), 0D)",
        },
    )


def backtest_methods(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Export the history as wide CSV files and backtest both methods on the last three months of each series.

    Returns both RMSEs and the seasonal forecasts per series, and logs each method's total error.
    """
    export_path = new_work_path(spark, "history-export")
    write_history_csv(Inputs(spark, data_dir, calendar).history(), export_path)
    scores, total_errors = score_methods(
        read_history_csv(spark, export_path, exported=True)
    )
    for method, error in total_errors.items():
        log.info("Total error of %s: %.6f", method, error)
    return scores


def backtest_total_error(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare the total backtest error of both methods, company-wide and per group.

    Totals are sums of per-series errors. The company-wide row has ``is_total`` set.
    """
    scores = backtest.with_both_holdouts(
        history_series(spark, data_dir, calendar), calendar.history
    )
    return backtest.compute_total_errors(scores, GROUP_KEYS)


def backtest_against_naive(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare the linear method with naive (last month) and seasonal naive (prior year) baselines per series.

    Returns the three errors, the scaled error ``mase``, and ``linear_wins``, true if it clearly beats both.
    """
    return backtest.compare_to_naive_baselines(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Backtest the linear method per group over rolling origins, so results do not depend on a single quarter.

    Returns one row per group, ``train_months`` and ``horizon``. A positive ``bias`` indicates over-forecasting.
    """
    return backtest.evaluate_rolling_origins(
        history_series(spark, data_dir, calendar), GROUP_KEYS, calendar.history
    )


def group_smoothing_search(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Grid search the smoothing weights for each group, scoring them on the holdout months.

    Returns ``total_rmse`` per group and pair of weights (in percent). ``is_best`` flags the best pair.
    """
    return backtest.grid_search_weights(
        history_series(spark, data_dir, calendar), GROUP_KEYS, calendar.history
    )


def worst_backtest_overlay(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return training, holdout and forecast chart data for the ``count`` highest-error series in each group.

    Series are ranked by the linear method's RMSE. Both forecast columns are null in the training months.
    """
    months = calendar.history
    train, test = months.hold_out(HOLDOUT_MONTHS)
    scores = backtest.with_holdout(
        history_series(spark, data_dir, calendar), months, LINEAR, "linear"
    )
    order_by = [
        F.round("rmse_linear", 2).desc(),
        F.asc_nulls_last("master_account_id"),
        F.asc_nulls_last("product"),
    ]
    worst_series = top_per_group(scores, GROUP_KEYS, order_by, count).filter(
        f"rmse_linear > {HALF_CENT}"
    )
    forecast_exprs = {
        f"{label}_forecast": ["double(NULL)"] * len(train) + test.columns(label)
        for label in ("linear", "seasonal")
    }
    forecasts = backtest.with_holdout(
        worst_series, months, BACKTEST_SEASONAL, "seasonal"
    )
    return to_long(
        forecasts,
        [*SERIES_KEYS, "rank_no", "rmse_linear"],
        months,
        revenue=months.columns(),
        **forecast_exprs,
    ).selectExpr(
        *SERIES_KEYS,
        "month_start",
        "rank_no",
        "rmse_linear AS rmse",
        f"if({test.contain('month_start')}, 'Test', 'Train') AS line_name",
        "revenue",
        *forecast_exprs,
    )


def series_chart_lines(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly chart data for each series: revenue, plus the backtest and forecast of both methods.

    ``line_name`` is ``Train`` for the training months, ``Test`` for the holdout months (forecast from the training
    months only) and ``Forecast`` for the plan year. Negative forecasts are not clamped.
    """
    months = calendar.history
    horizon = calendar.horizon
    train, test = months.hold_out(HOLDOUT_MONTHS)
    series = backtest.with_both_holdouts(
        history_series(spark, data_dir, calendar), months
    )
    chart_exprs = {
        "line_name": ["'Train'"] * len(train)
        + ["'Test'"] * len(test)
        + ["'Forecast'"] * len(horizon),
        "revenue": months.columns() + ["double(NULL)"] * len(horizon),
    }
    for label, method in (("linear", LINEAR), ("seasonal", SEASONAL)):
        series = method.with_forecast(series, months, len(horizon), label)
        chart_exprs[f"{label}_forecast"] = ["double(NULL)"] * len(
            train
        ) + test.extended(len(horizon)).columns(label)
    labelled = series.withColumn("series_label", series_label(SERIES_KEYS))
    long_df = to_long(
        labelled,
        [*SERIES_KEYS, "series_label"],
        months.extended(len(horizon)),
        **chart_exprs,
    )
    return long_df.select(*SERIES_KEYS, "month_start", "series_label", *chart_exprs)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the linear method's backtest RMSE per group.

    Unlike a total error, quantiles distinguish many small errors from a few large ones.
    """
    errors = backtest.compute_linear_errors(
        Inputs(spark, data_dir, calendar).history(), SERIES_KEYS, calendar.history
    )
    quantiles = f"percentile_approx(rmse, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
    return aggregate(
        errors, GROUP_KEYS, "count(*) AS series_count", quantiles
    ).selectExpr(
        *GROUP_KEYS,
        "series_count",
        "quantiles[0] AS rmse_p50",
        "quantiles[1] AS rmse_p90",
        "quantiles[2] AS rmse_p99",
    )


def sampled_backtest(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    seed: int = 0,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Backtest a reproducible stratified sample of one in every ``one_in`` series per group.

    Sampling reads only the keys, and only sampled series are fitted. Summing ``sample_weight * rmse`` estimates the
    group's total error. Unsampled series are also returned, with both columns null.
    """
    history = Inputs(spark, data_dir, calendar).history()
    distinct_keys = materialize(history.select(*SERIES_KEYS).distinct())
    sample = materialize(
        backtest.with_stratified_sample(
            distinct_keys, SERIES_KEYS, GROUP_KEYS, one_in, seed
        )
    )
    sampled_history = join_on(
        history,
        broadcast_if_small(sample.filter("sample_weight IS NOT NULL")),
        SERIES_KEYS,
    )
    errors = backtest.compute_linear_errors(
        sampled_history, sample.columns, calendar.history
    )
    return errors.unionByName(
        sample.filter("sample_weight IS NULL"), allowMissingColumns=True
    )


def forecast_accuracy_by_horizon(
    spark: SparkSession,
    data_dir: str,
    booked_months: int = 6,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compare year-end forecasts with the revenue booked since, by group and forecast horizon.

    ``wape`` is the absolute error as a fraction of revenue. ``unforeseen`` is the revenue from series that had no
    history to forecast from.
    """
    series = read_fact_series(Inputs(spark, data_dir, calendar), booked_months)
    return backtest.accuracy_by_horizon(
        series, ["bu_region_id"], calendar.history, booked_months
    )


def backtest_on_booked_revenue(
    spark: SparkSession,
    data_dir: str,
    booked_months: int = 6,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute both methods' total errors on the months booked since year end, per group and company-wide.

    No history needs to be held out, so this evaluates the same models that planning uses, with yearly seasonality.
    """
    series = read_fact_series(Inputs(spark, data_dir, calendar), booked_months)
    scores = backtest.with_both_holdouts(
        series, calendar.history.extended(booked_months), booked_months, SEASONAL
    )
    return backtest.compute_total_errors(scores, ["bu_region_id"])


def forecast_interval_coverage(
    spark: SparkSession,
    data_dir: str,
    booked_months: int = 6,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Measure the coverage of the 95% prediction intervals on revenue booked since year end, by group and month."""
    series = read_fact_series(Inputs(spark, data_dir, calendar), booked_months)
    return backtest.interval_coverage(
        series, ["bu_region_id"], calendar.history, booked_months
    )
