"""Forecast evaluation on holdout months excluded from training. Negative forecasts are kept."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    HALF_CENT,
    TIE_TOLERANCE,
    differences,
    finite_or_zero,
    mean_abs,
    alias_amounts,
    safe_divide,
    root_mean_square,
    sum_or_zero,
)
from quotacast.functions.batched import apply_series_kernel
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.forecasting import compute_prediction_intervals
from quotacast.operators.holt import (
    LINEAR,
    HoltLinear,
    clamped_forecast_exprs,
    linear_forecast_exprs,
)
from quotacast.operators.holt_winters import HoltWinters
from quotacast.operators.ranking import flag_first_n_per_group, uniform_hash
from quotacast.operators.series import has_revenue, to_long

HOLDOUT_MONTHS = 3
# After the holdout split, a two-year history is too short for two yearly seasonal cycles.
BACKTEST_SEASONAL = HoltWinters(period=7)


def rmse(forecasts: Sequence[str], test: MonthRange) -> str:
    """Return SQL for the root mean squared error of the forecasts against actual revenue in the test months."""
    return root_mean_square(differences(forecasts, test.columns()))


def better_method(linear_error: str, seasonal_error: str) -> str:
    """Return SQL for the name of the method with the lower error. Ties go to the cheaper linear method."""
    return f"if({linear_error} - {seasonal_error} > {TIE_TOLERANCE}, '{HoltWinters.name}', '{HoltLinear.name}')"


def compute_linear_errors(
    history: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Compute the linear method's ``rmse`` per series from raw wide rows; only models and test months are shuffled."""
    train, test = months.hold_out(holdout_months)
    actuals = alias_amounts(
        (sum_or_zero(finite_or_zero(month)) for month in test.columns()), test.columns()
    )
    return LINEAR.fit_rows(history, keys, train, *actuals).selectExpr(
        *keys, f"{rmse(linear_forecast_exprs(holdout_months), test)} AS rmse"
    )


def with_holdout(
    series: DataFrame,
    months: MonthRange,
    method: HoltLinear | HoltWinters,
    label: str,
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Add a method's holdout forecasts, ``<label>_YYYY_MM``, and their ``rmse_<label>``."""
    train, test = months.hold_out(holdout_months)
    forecasts = method.with_forecast(series, train, holdout_months, label)
    return forecasts.selectExpr(
        "*", f"{rmse(test.columns(label), test)} AS rmse_{label}"
    )


def with_both_holdouts(
    series: DataFrame,
    months: MonthRange,
    holdout_months: int = HOLDOUT_MONTHS,
    seasonal: HoltWinters = BACKTEST_SEASONAL,
) -> DataFrame:
    """Apply `with_holdout` for both methods, labelled ``linear`` and ``seasonal``."""
    linear_df = with_holdout(series, months, LINEAR, "linear", holdout_months)
    return with_holdout(linear_df, months, seasonal, "seasonal", holdout_months)


def compute_total_errors(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each method's total error by group, plus a grand total row flagged ``is_total``.

    Each total is the sum of the per-series errors, not a pooled error. The grand total row is
    returned even if the input is empty.
    """
    series_errors = scores.selectExpr(
        *group, "rmse_linear", "rmse_seasonal", "1L AS series"
    )
    padded_errors = series_errors.unionByName(
        scores.sparkSession.sql("SELECT 0L AS series"), allowMissingColumns=True
    )
    totals = padded_errors.groupingSets([list(group), []], *group).agg(
        (F.grouping_id() != 0).alias("is_total"),
        F.sum("series").alias("series_count"),
        *(
            F.expr(sum_or_zero(f"rmse_{label}")).alias(f"total_{label}")
            for label in ("linear", "seasonal")
        ),
    )
    totals = totals.filter("is_total OR series_count > 0")
    better_method_expr = better_method("total_linear", "total_seasonal")
    return totals.selectExpr(
        "is_total", "* EXCEPT (is_total)", f"{better_method_expr} AS better_method"
    )


def compare_to_naive_baselines(
    series: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Compare the linear method's error with the naive (last month) and seasonal naive (last year) baselines.

    ``mase`` is its mean absolute scaled error (Hyndman and Koehler 2006), or null for a constant history.
    """
    months.require(12 + holdout_months)
    train, test = months.hold_out(holdout_months)
    train_cols = train.columns()
    scores = with_holdout(series, months, LINEAR, "linear", holdout_months).selectExpr(
        *keys,
        "rmse_linear",
        f"{rmse(train_cols[-1:] * holdout_months, test)} AS rmse_last_month",
        f"{rmse(test.year_before().columns(), test)} AS rmse_last_year",
        f"{mean_abs(differences(test.columns('linear'), test.columns()))} AS mean_error",
        f"{mean_abs(differences(train_cols[1:], train_cols[:-1]))} AS mean_step",
    )
    return scores.selectExpr(
        "* EXCEPT (mean_error, mean_step)",
        f"{safe_divide('mean_error', 'mean_step', otherwise='NULL')} AS mase",
        f"least(rmse_last_month, rmse_last_year) - rmse_linear > {TIE_TOLERANCE} AS linear_wins",
    )


def evaluate_rolling_origins(
    series: DataFrame,
    group: Sequence[str],
    months: MonthRange,
    min_train_length: int = 12,
    horizon_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Compute the linear method's bias, MAE and RMSE by group, training length and forecast horizon."""
    months.require(min_train_length + horizon_months)
    train_lengths = range(min_train_length, len(months) - horizon_months + 1)
    error_matrix = np.hstack(
        [
            _build_error_matrix(LINEAR, len(months), length, horizon_months)
            for length in train_lengths
        ]
    )
    scores = apply_series_kernel(
        lambda revenue: {"errors": revenue @ error_matrix},
        months.columns(),
        "errors array<double>",
    )
    summary = aggregate(
        series.select(*group, F.posexplode(scores["errors"]).alias("slot", "error")),
        [*group, "slot"],
        "count(*) AS series_count",
        "avg(error) AS bias",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
    )
    return summary.selectExpr(
        *group,
        f"int(slot DIV {horizon_months}) + {min_train_length} AS train_months",
        f"slot % {horizon_months} + 1 AS horizon",
        f"* EXCEPT (slot, {', '.join(group)})",
    )


def grid_search_weights(
    series: DataFrame,
    group: Sequence[str],
    months: MonthRange,
    weight_pcts: Sequence[int] = (10, 30, 50, 70, 90),
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Compute the linear method's total error by group for every pair of smoothing weights in ``weight_pcts``.

    ``is_best`` flags the pair with the lowest error in each group. Ties go to the smallest pair.
    """
    param_grid = list(itertools.product(sorted(weight_pcts), repeat=2))
    num_months = len(months)
    error_matrix = np.hstack(
        [
            _build_error_matrix(
                HoltLinear(a / 100, b / 100),
                num_months,
                num_months - holdout_months,
                holdout_months,
            )
            for a, b in param_grid
        ]
    )

    def compute_rmse(revenue: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "rmse": np.sqrt(
                np.square(revenue @ error_matrix)
                .reshape(len(revenue), -1, holdout_months)
                .mean(axis=2)
            )
        }

    scores = apply_series_kernel(compute_rmse, months.columns(), "rmse array<double>")
    pair_scores = series.select(
        *group, F.posexplode(scores["rmse"]).alias("pair", "rmse")
    )
    group_window = Window.partitionBy(*group)
    alphas, betas = map(list, zip(*param_grid))
    return (
        aggregate(pair_scores, [*group, "pair"], "sum(rmse) AS total_rmse")
        .withColumn(
            "tied",
            F.col("total_rmse")
            <= F.min("total_rmse").over(group_window) + TIE_TOLERANCE,
        )
        .select(
            *group,
            F.get(F.lit(alphas), "pair").alias("alpha_pct"),
            F.get(F.lit(betas), "pair").alias("beta_pct"),
            "total_rmse",
            (
                F.col("pair")
                == F.min(F.when(F.col("tied"), F.col("pair"))).over(group_window)
            ).alias("is_best"),
        )
    )


def _build_error_matrix(
    method: HoltLinear, num_months: int, train_length: int, horizon_months: int
) -> np.ndarray:
    """Build the matrix mapping ``num_months`` of revenue to errors (forecast minus actual) after ``train_length`` months."""
    zero_padding = np.zeros(
        (num_months - train_length - horizon_months, horizon_months)
    )
    return np.vstack(
        [
            method.forecast_map(train_length, horizon_months),
            -np.eye(horizon_months),
            zero_padding,
        ]
    )


def with_stratified_sample(
    series: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of each group's n series, using a hash of their keys.

    Adds ``group_series`` (n) and ``sample_weight``, the number of series that each sampled one
    represents (null for unsampled series). Expects a materialized DataFrame.
    """
    hashed_df = series.selectExpr("*", f"{uniform_hash(keys, seed)} AS position")
    flagged_df = flag_first_n_per_group(
        hashed_df,
        group,
        f"(total_rows + {downsample_factor - 1}) DIV {downsample_factor}",
        ties=keys,
    )
    return flagged_df.selectExpr(
        *series.columns,
        "total_rows AS group_series",
        "if(chosen, total_rows / quota, NULL) AS sample_weight",
    )


def accuracy_by_horizon(
    series: DataFrame, group: Sequence[str], train: MonthRange, horizon_months: int
) -> DataFrame:
    """Score clamped linear forecasts against actuals for the ``horizon_months`` after ``train``, by group and horizon.

    ``unforeseen`` is the revenue of series that had none in the training period. ``wape`` (weighted
    absolute percentage error) is the total absolute error divided by the total absolute revenue.
    """
    test = train.following(horizon_months)
    models = LINEAR.with_state(series, train).selectExpr(
        "*", f"{has_revenue(train)} AS foreseen"
    )
    horizons = [str(step) for step in range(1, horizon_months + 1)]
    long_df = to_long(
        models,
        [*group, "foreseen"],
        test,
        horizon=horizons,
        expected=clamped_forecast_exprs(horizon_months),
        revenue=test.columns(),
    )
    totals = aggregate(
        long_df,
        [*group, "horizon"],
        "sum(expected) AS forecast",
        "sum(revenue) AS actual",
        "sum(abs(expected - revenue)) AS abs_error",
        f"{sum_or_zero('revenue', 'NOT foreseen')} AS unforeseen",
        "sum(abs(revenue)) AS volume",
    )
    return totals.selectExpr(
        "* EXCEPT (volume)",
        f"{safe_divide('abs_error', 'volume', 'NULL', least=HALF_CENT)} AS wape",
    )


def interval_coverage(
    series: DataFrame, group: Sequence[str], train: MonthRange, horizon_months: int
) -> DataFrame:
    """Compute 95% prediction interval coverage by group and month, with series counts in total, below and above it."""
    test = train.following(horizon_months)
    active_series = series.filter(has_revenue(train)).selectExpr(
        "*", f"array({', '.join(test.columns())}) AS booked"
    )
    intervals = compute_prediction_intervals(
        active_series, [*group, "booked"], train, horizon_months
    )
    counts = aggregate(
        intervals.selectExpr("*", f"booked[{test.offset_of('month_start')}] AS actual"),
        [*group, "month_start"],
        "count(*) AS series_count",
        f"count_if(actual < lower_95 - {HALF_CENT}) AS below_range",
        f"count_if(actual > upper_95 + {HALF_CENT}) AS above_range",
    )
    return counts.selectExpr(
        "*", "1 - (below_range + above_range) / series_count AS coverage"
    )
