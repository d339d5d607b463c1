import numpy as np
import pytest

from quotacast.keys import SERIES_KEYS
from quotacast.operators.buyers import count_active_accounts
from quotacast.operators.diagnostics import decompose, dickey_fuller
from quotacast.plans.diagnostics import adf_significance, adf_stationarity
from tests.helpers import assert_close, in_order, revenue_matrix, series_frame

NOISY_REVENUE = [
    12,
    15,
    11,
    18,
    14,
    20,
    13,
    19,
    17,
    22,
    16,
    21,
    25,
    18,
    24,
    20,
    27,
    19,
    26,
    23,
    29,
    22,
    28,
    31,
]


@pytest.mark.parametrize(("period", "length"), [(12, 24), (12, 41), (7, 21)])
def test_decomposition_recovers_trend_and_seasonality(spark, period, length):
    pattern = np.random.default_rng(period).normal(0, 40, period)
    month = np.arange(length)
    trend = 200.0 + 5 * month
    seasonal = (pattern - pattern.mean())[month % period]
    series, months = series_frame(spark, [trend + seasonal])
    components = in_order(decompose(series, ["id"], months, period), ["month_start"])
    has_full_window = (month >= period // 2) & (month < length - period // 2)
    assert_close(components.trend, np.where(has_full_window, trend, np.nan))
    assert_close(components.seasonal, seasonal)
    assert_close(components.residual, np.where(has_full_window, 0, np.nan))


@pytest.mark.parametrize(
    ("lags", "statistic"), [(0, -2.7709074140), (1, -0.2869546301)]
)
def test_adf_statistic_matches_known_values(spark, lags, statistic):
    series, months = series_frame(spark, [NOISY_REVENUE])
    result = dickey_fuller(series, ["id"], months, lags).first()
    assert (result.nobs, result.statistic, result.is_stationary) == (
        23 - lags,
        pytest.approx(statistic),
        False,
    )


def test_adf_false_positive_rate_on_random_walks_is_about_five_percent(spark):
    series, months = series_frame(
        spark, np.random.default_rng(2).normal(size=(6000, 24)).cumsum(axis=1)
    )
    stationary = dickey_fuller(series, ["id"], months, lags=0).filter("is_stationary")
    assert stationary.count() / 6000 == pytest.approx(0.05, abs=0.01)


def fit_adf_regression(revenue, lags, nobs):
    """Return the residual sum of squares and the lagged level's t-statistic, or None if the fit is degenerate."""
    diffs = np.diff(revenue)
    indices = range(len(diffs) - nobs, len(diffs))
    design = np.array([[1, revenue[i], *diffs[i - lags : i]] for i in indices])
    target = diffs[indices]
    norms = np.linalg.norm(design, axis=0)
    if not norms.all() or np.linalg.cond(design / norms) > 1e6:
        return None
    pseudoinverse = np.linalg.pinv(design / norms)
    rss = np.square(target - design / norms @ pseudoinverse @ target).sum()
    if rss <= 1e-9 * np.square(target).sum():
        return None
    return rss, pseudoinverse[1] @ target / np.sqrt(
        rss / (nobs - lags - 2) * np.square(pseudoinverse[1]).sum()
    )


def reference_adf_test(revenue):
    aic_by_lag = {
        lags: 15 * np.log(fit[0]) + 2 * lags
        for lags in range(9)
        if (fit := fit_adf_regression(revenue, lags, 15))
    }
    lags = min(aic_by_lag, key=aic_by_lag.get, default=None)
    fit = None if lags is None else fit_adf_regression(revenue, lags, 23 - lags)
    if fit is None:
        return [np.nan] * 5
    nobs = 23 - lags
    critical_value = -2.86154 - 2.8903 / nobs - 4.234 / nobs**2 - 40.04 / nobs**3
    return [lags, nobs, fit[1], critical_value, fit[1] < critical_value]


def test_adf_stationarity_matches_per_series_reference(spark, data_dir):
    result = in_order(adf_stationarity(spark, data_dir), SERIES_KEYS).drop(
        columns=list(SERIES_KEYS)
    )
    assert_close(
        result, [reference_adf_test(revenue) for revenue in revenue_matrix(data_dir)]
    )


def test_high_cardinality_estimates_are_invariant_to_duplicates_and_row_order(spark):
    facts = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS master_account_id",
        "1 AS product_id",
        "1D AS revenue",
        "make_date(2018, 1 + id % 2, 1) AS revenue_date",
    )
    baseline = count_active_accounts(facts, ["product_id"])
    assert_close(
        in_order(baseline, ["month_start"]).accounts_12_months,
        [30_000, 60_000],
        rtol=0.05,
    )
    with_duplicates = count_active_accounts(
        facts.union(facts).repartition(5), ["product_id"]
    )
    assert set(with_duplicates.drop("purchase_rows").collect()) == set(
        baseline.drop("purchase_rows").collect()
    )


def test_random_walk_p_values_are_uniform_and_consistent_with_critical_values(spark):
    series, months = series_frame(
        spark, np.random.default_rng(3).normal(size=(3000, 120)).cumsum(axis=1)
    )
    result = in_order(dickey_fuller(series, ["id"], months, lags=0), ["id"])
    assert_close(
        np.quantile(result.p_value, [0.05, 0.25, 0.5, 0.9]),
        [0.05, 0.25, 0.5, 0.9],
        atol=0.025,
    )
    rejection_rates = [
        (result.statistic < result[f"critical_{level}pct"]).mean()
        for level in (1, 5, 10)
    ]
    assert_close(rejection_rates, [0.01, 0.05, 0.1], atol=0.003, rtol=0.15)


def test_adf_significance_extends_stationarity_results(spark, awkward_dir):
    base, extended = (
        in_order(job(spark, awkward_dir), SERIES_KEYS)
        for job in (adf_stationarity, adf_significance)
    )
    shared_columns = ["lags", "nobs", "statistic", "critical_5pct"]
    assert_close(extended[shared_columns], base[shared_columns])
    assert set(extended.drop(columns=list(SERIES_KEYS)).isna().sum(axis=1)) == {0, 7}
