import itertools

import numpy as np
import pytest

from quotacast.keys import SERIES_KEYS
from quotacast.operators.forecasting import forecast
from quotacast.operators.holt_winters import SEASONAL, HoltWinters
from quotacast.plans.forecasts import (
    forecast_from_stored_models,
    forecast_overlay,
    holt_linear_models,
    holt_winters_free_fit,
    holt_winters_models,
    tune_holt_weights,
)
from quotacast.sources.store import Store
from quotacast.warehouse.fitted_models import stored_forecasts
from tests.helpers import (
    assert_close,
    fit_holt,
    in_order,
    run_reference_smoothing,
    revenue_matrix,
    seasonal_forecasts,
    series_frame,
)


def has_revenue(revenue):
    return np.abs(revenue).max(axis=1) > 1e-6


@pytest.mark.parametrize(
    ("period", "length"), [(12, 24), (12, 31), (7, 21), (7, 16), (4, 8)]
)
def test_forecast_extrapolates_trend_and_seasonality(spark, period, length):
    pattern = np.random.default_rng(period).normal(0, 40, period)
    month = np.arange(length + 14)
    revenue = 200 + 5 * month + pattern[month % period]
    series, months = series_frame(spark, [revenue[:length], np.zeros(length)])
    forecasts = forecast(
        series, ["id"], months, ahead=14, method=HoltWinters(period), clamp=False
    )
    assert_close(
        in_order(forecasts, ["id"]).drop(columns="id"), [revenue[length:], np.zeros(14)]
    )


def test_grid_search_finds_optimal_smoothing_params_and_initial_state(spark):
    grid, period, length = (0.1, 0.5, 0.9), 4, 20
    revenue = np.random.default_rng(3).normal(0, 10, (40, length)).cumsum(axis=1)
    min_sse = np.full(len(revenue), np.inf)
    for alpha, beta, gamma in itertools.product(grid, repeat=3):
        responses = [
            run_reference_smoothing(
                np.zeros(length), alpha, beta, *basis[:2], gamma, basis[2:]
            )[0]
            for basis in np.eye(period + 2)
        ]
        errors = run_reference_smoothing(
            revenue.T, alpha, beta, 0, 0, gamma, np.zeros(period)
        )[0]
        initial_state = np.linalg.lstsq(
            np.column_stack(responses), -errors, rcond=1e-10
        )[0]
        min_sse = np.minimum(
            min_sse,
            np.square(errors + np.column_stack(responses) @ initial_state).sum(axis=0),
        )
    series, months = series_frame(spark, revenue)
    model = HoltWinters(period, grid).model(months, ["alpha", "sse"])
    models = in_order(
        series.select("id", model.alias("model")).select("id", "model.*"), ["id"]
    )
    assert_close(models.sse, min_sse)
    assert models.alpha.nunique() > 1


def test_identical_series_get_same_forecasts_across_partitions(spark):
    spikes = [np.eye(24)[month] * 1234.56 for month in range(24)]
    series, months = series_frame(spark, spikes * 200)
    forecasts = in_order(
        SEASONAL.with_forecast(series.repartition(2), months, 12), ["id"]
    )
    copies = (
        forecasts[months.following(12).columns("forecast")]
        .to_numpy()
        .reshape(200, 24, 12)
    )
    assert_close(copies, np.broadcast_to(copies[0], copies.shape))


def test_requires_two_full_seasonal_cycles(spark):
    series, months = series_frame(spark, [range(23)])
    with pytest.raises(ValueError, match="too few"):
        SEASONAL.with_forecast(series, months, 12)


def test_stored_models_match_reference_and_are_no_worse_than_coarse_grid(
    spark, data_dir
):
    models = in_order(holt_winters_models(spark, data_dir), SERIES_KEYS)
    revenue = revenue_matrix(data_dir)
    by_month = revenue[has_revenue(revenue)].T
    alpha, beta, gamma, level, trend = (
        models[["alpha", "beta", "gamma", "start_level", "start_trend"]].to_numpy().T
    )
    errors, _, _, forecasts = run_reference_smoothing(
        by_month, alpha, beta, level, trend, gamma, np.stack(models.start_season).T
    )
    assert_close(models.sse, np.square(errors).sum(axis=0))
    assert_close(np.stack(models.forecasts), forecasts.T)

    design = np.column_stack([np.arange(1, 25), np.tile(np.eye(12), (2, 1))])
    slope, *seasonal_effects = np.linalg.lstsq(design, by_month, rcond=None)[0]
    for alpha, beta, gamma in itertools.product([0.1, 0.3, 0.5, 0.7, 0.9], repeat=3):
        errors = run_reference_smoothing(
            by_month, alpha, beta, 0, slope, gamma, seasonal_effects
        )[0]
        assert (models.sse <= np.square(errors).sum(axis=0) + 1e-6).all()

    monthly_forecasts = seasonal_forecasts(spark, data_dir)
    assert_close(monthly_forecasts[has_revenue(revenue)], np.stack(models.forecasts))
    assert not monthly_forecasts[~has_revenue(revenue)].any()


def test_tuned_linear_models_match_reference_and_have_lowest_sse_on_grid(
    spark, data_dir
):
    models = in_order(tune_holt_weights(spark, data_dir), SERIES_KEYS)
    revenue = revenue_matrix(data_dir)
    by_month = revenue[has_revenue(revenue)].T
    errors, level, trend, _ = run_reference_smoothing(
        by_month, *models[["alpha", "beta", "start_level", "start_trend"]].to_numpy().T
    )
    assert_close(
        models[["sse", "final_level", "final_trend"]].T,
        [np.square(errors).sum(axis=0), level, trend],
    )
    grid = itertools.product(np.linspace(0, 1, 11), repeat=2)
    assert_close(
        models.sse,
        np.min(
            [np.square(fit_holt(by_month, *params)[0]).sum(axis=0) for params in grid],
            axis=0,
        ),
    )


def min_squared_error(revenue, alpha, beta, gamma):
    """Return the minimum SSE over all initial states for each ``revenue`` column, given the smoothing parameters."""
    responses = run_reference_smoothing(
        np.zeros(24), alpha, beta, *np.eye(14)[:2], gamma, np.eye(14)[2:]
    )[0]
    errors = run_reference_smoothing(revenue, alpha, beta, 0, 0, gamma, np.zeros(12))[0]
    return np.square(
        errors - responses @ np.linalg.lstsq(responses, errors, rcond=1e-10)[0]
    ).sum(axis=0)


def test_free_fit_is_locally_optimal_and_no_worse_than_grid_search(spark, data_dir):
    models, revenue = in_order(
        holt_winters_free_fit(spark, data_dir), SERIES_KEYS
    ), revenue_matrix(data_dir)
    revenue = revenue[has_revenue(revenue)]
    grid = itertools.product(np.linspace(0, 1, 11), repeat=3)
    assert (
        models.sse
        <= 0.001
        + 1.0001
        * np.min([min_squared_error(revenue.T, *point) for point in grid], axis=0)
    ).all()
    for params, group in models.groupby(["alpha", "beta", "gamma"]):
        for neighbour in (params + 0.01 * np.vstack([np.eye(3), -np.eye(3)])).clip(
            0, 1
        ):
            assert (
                group.sse
                <= 0.001
                + 1.0001 * min_squared_error(revenue[group.index].T, *neighbour)
            ).all()
    state = (
        models.start_level.values,
        models.start_trend.values,
        models.gamma.values,
        np.stack(models.start_season).T,
    )
    errors, _, _, forecasts = run_reference_smoothing(
        revenue.T, models.alpha.values, models.beta.values, *state
    )
    assert_close(models.sse, np.square(errors).sum(axis=0))
    assert_close(np.stack(models.forecasts), forecasts.T)


def test_stored_models_forecast_any_horizon_without_history(spark, data_dir, tmp_path):
    store_dir = str(tmp_path)
    sort_keys = [*SERIES_KEYS, "month_start"]
    holt_linear_models(spark, data_dir, store_dir)
    with pytest.raises(FileNotFoundError, match="seasonal_models"):
        stored_forecasts(Store(spark, store_dir), 3, forecast="w")
    holt_winters_models(spark, data_dir, store_dir)
    result = in_order(
        forecast_from_stored_models(spark, "no tables", store_dir, horizon=30),
        sort_keys,
    )
    _, level, trend, _ = fit_holt(revenue_matrix(data_dir).T)
    assert_close(
        result.linear_forecast,
        (level[:, None] + np.arange(1, 31) * trend[:, None]).clip(0).ravel(),
    )
    assert_close(
        result.seasonal_forecast.values.reshape(-1, 30)[:, :12],
        seasonal_forecasts(spark, data_dir).clip(0),
    )


def test_overlay_uses_selected_forecast_method(spark, awkward_dir):
    overlay = in_order(
        forecast_overlay(spark, awkward_dir, "w"), [*SERIES_KEYS, "month_start"]
    )
    expected = seasonal_forecasts(spark, awkward_dir)[
        has_revenue(revenue_matrix(awkward_dir))
    ]
    assert_close(overlay.amount[overlay.line_name == "Holt-Winters"], expected.ravel())
