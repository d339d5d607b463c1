import math
from datetime import date, datetime

import numpy as np
import pytest

from quotacast.functions.months import MonthRange
from quotacast.keys import GROUP_KEYS, SERIES_KEYS
from quotacast.operators.backtest import with_stratified_sample
from quotacast.operators.holt import HoltLinear
from quotacast.plans import backtests, stages
from quotacast.plans.forecasts import history_series
from quotacast.sources.tables import Inputs
from tests.awkward_tables import SEASON, write_table
from tests.helpers import (
    assert_close,
    assert_same_rows,
    run_reference_sql,
    fit_holt,
    in_order,
    revenue_matrix,
    rmse,
)

SEASONAL_FORECASTS = ["seasonal_1", "seasonal_2", "seasonal_3"]


def expected_linear_scores(data_dir):
    revenue = revenue_matrix(data_dir)
    forecasts = fit_holt(revenue[:, :21].T)[3][:3].T
    return (
        run_reference_sql(history_series, data_dir).assign(
            rmse=rmse(forecasts, revenue[:, 21:])
        ),
        forecasts,
    )


def test_both_methods_are_scored_on_holdout_months(spark, data_dir):
    scores, (expected, _) = in_order(
        backtests.backtest_methods(spark, data_dir), SERIES_KEYS
    ), expected_linear_scores(data_dir)
    assert scores[list(SERIES_KEYS)].equals(expected[list(SERIES_KEYS)])
    assert_close(scores.rmse_linear, expected.rmse)
    assert_close(
        scores.rmse_seasonal,
        rmse(scores[SEASONAL_FORECASTS].to_numpy(), revenue_matrix(data_dir)[:, 21:]),
    )


def test_holdout_months_do_not_leak_into_forecasts(spark, awkward_dir):
    history = Inputs(spark, awkward_dir).history()
    modified = history.withColumns(
        {
            month: history.rev_2016_02 * 3
            for month in ("rev_2017_10", "rev_2017_11", "rev_2017_12")
        }
    )
    assert_same_rows(
        *(
            backtests.score_methods(df)[0].select(*SERIES_KEYS, *SEASONAL_FORECASTS)
            for df in (history, modified)
        )
    )


def test_totals_equal_sum_of_series_errors(spark, data_dir):
    scores, reported_totals = backtests.score_methods(Inputs(spark, data_dir).history())
    scores = in_order(scores, SERIES_KEYS).assign(one=1)
    by_group = scores.groupby(list(GROUP_KEYS), dropna=False, sort=False)[
        ["one", "rmse_linear", "rmse_seasonal"]
    ].sum()
    totals = in_order(
        backtests.backtest_total_error(spark, data_dir), ["is_total", *GROUP_KEYS]
    )
    assert totals.is_total.tolist() == [False] * len(by_group) + [True]
    assert_close(
        totals[["series_count", "total_linear", "total_seasonal"]],
        [*by_group.to_numpy(), by_group.sum()],
    )
    assert (
        (totals.better_method == "Holt-Winters")
        == (totals.total_linear - totals.total_seasonal > 0.001)
    ).all()

    expected_totals = {
        "Holt-Linear": scores.rmse_linear.sum(),
        "Holt-Winters": scores.rmse_seasonal.sum(),
    }
    by_method = stages.total_error_by_method(spark, data_dir).collect()
    assert (
        reported_totals
        == pytest.approx(expected_totals)
        == {row.method: row.total_error for row in by_method}
    )


def test_holt_winters_outperforms_linear_on_seasonal_booked_revenue(spark, tmp_path):
    revenue = np.array([200.0 + 5 * month + SEASON[month % 12] for month in range(30)])
    facts = [
        (1, 1, 7, amount, month, datetime(2018, 8, 1))
        for amount, month in zip(revenue, MonthRange(date(2016, 1, 1), 30))
    ]
    write_table(tmp_path, "revenue_facts", [*facts, (None, 1, 7, None, *facts[0][4:])])
    totals = in_order(
        backtests.backtest_on_booked_revenue(spark, str(tmp_path)), ["is_total"]
    )
    linear_error = rmse(fit_holt(revenue[:24])[3][:6], revenue[24:])
    assert_close(
        totals[["series_count", "total_linear", "total_seasonal"]],
        [[2, linear_error, 0]] * 2,
    )
    assert set(totals.better_method) == {"Holt-Winters"}


def test_overlay_shows_highest_rmse_series_per_group(spark, data_dir):
    scores, linear = expected_linear_scores(data_dir)
    scores["group_no"] = scores.groupby(
        list(GROUP_KEYS), dropna=False, sort=False
    ).ngroup()
    ranked = (
        scores[scores.rmse > 0.005]
        .assign(cents=-scores.rmse.round(2))
        .sort_values(["group_no", "cents"], kind="stable")
    )
    worst = ranked.groupby("group_no").head(5)
    overlay = in_order(
        backtests.worst_backtest_overlay(spark, data_dir),
        [*GROUP_KEYS, "rank_no", "month_start"],
    )
    assert overlay.line_name.tolist() == (["Train"] * 21 + ["Test"] * 3) * len(worst)
    assert_close(
        overlay[["master_account_id", "rmse"]][::24],
        worst[["master_account_id", "rmse"]],
    )
    assert_close(overlay.rank_no[::24], worst.groupby("group_no").cumcount() + 1)
    assert_close(overlay.revenue, revenue_matrix(data_dir)[worst.index].ravel())

    seasonal = in_order(backtests.backtest_methods(spark, data_dir), SERIES_KEYS)[
        SEASONAL_FORECASTS
    ].to_numpy()
    for line, forecasts in (
        (overlay.linear_forecast, linear),
        (overlay.seasonal_forecast, seasonal),
    ):
        assert_close(
            line,
            np.pad(
                forecasts[worst.index], ((0, 0), (21, 0)), constant_values=np.nan
            ).ravel(),
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    quantiles = in_order(backtests.approx_error_quantiles(spark, data_dir), GROUP_KEYS)
    groups = expected_linear_scores(data_dir)[0].groupby(
        list(GROUP_KEYS), dropna=False, sort=False
    )
    for row, (_, group) in zip(quantiles.itertuples(), groups, strict=True):
        errors, count = np.sort(group.rmse), len(group)
        assert row.series_count == count
        for q, value in (
            (0.5, row.rmse_p50),
            (0.9, row.rmse_p90),
            (0.99, row.rmse_p99),
        ):
            low = max(math.floor((q - 0.005) * count), 1)
            high = min(math.ceil((q + 0.005) * count) + 1, count)
            assert errors[low - 1] - 1e-6 <= value <= errors[high - 1] + 1e-6


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_sampled_backtest_uses_unbiased_ten_percent_sample_per_group(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = in_order(backtests.sampled_backtest(spark, data_dir), SERIES_KEYS).assign(
        true_rmse=expected_linear_scores(data_dir)[0].rmse
    )
    assert_close(result.rmse, result.true_rmse.filter(result.sample_weight.notna()))
    for _, group in result.groupby(list(GROUP_KEYS), dropna=False):
        sampled = group[group.sample_weight.notna()]
        median = group.true_rmse.median()
        assert (
            len(sampled) == math.ceil(len(group) / 10)
            and (group.group_series == len(group)).all()
        )
        assert_close(sampled.sample_weight, len(group) / len(sampled))
        assert (
            len(group) < 2000 or abs((sampled.true_rmse <= median).mean() - 0.5) < 0.1
        )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    series = spark.range(300).selectExpr("id", "id % 2 AS unit")

    def sample_ids(df, seed):
        return {
            row.id
            for row in with_stratified_sample(df, ["id"], ["unit"], 10, seed)
            .filter("sample_weight > 0")
            .collect()
        }

    assert (
        sample_ids(series.repartition(5), 1)
        == sample_ids(series, 1)
        != sample_ids(series, 2)
    )


def test_empty_history_returns_total_row(spark, tmp_path):
    write_table(tmp_path, "account_historical_revenue", [])
    totals = backtests.backtest_total_error(spark, str(tmp_path))
    assert totals.collect() == [(True, None, None, 0, 0.0, 0.0, "Holt-Linear")]


def test_sampled_backtest_fits_only_sampled_series(spark, awkward_dir, monkeypatch):
    fit_rows, fitted_keys = HoltLinear.fit_rows, []

    def spy_fit_rows(method, history, *args):
        fitted_keys.extend(history.select(*SERIES_KEYS).distinct().collect())
        return fit_rows(method, history, *args)

    monkeypatch.setattr(HoltLinear, "fit_rows", spy_fit_rows)
    sampled = backtests.sampled_backtest(spark, awkward_dir).filter("rmse IS NOT NULL")
    assert set(sampled.select(*SERIES_KEYS).collect()) == set(fitted_keys)
