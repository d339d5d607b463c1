"""Time series diagnostics: decomposition, seasonality and stationarity tests, and anomaly detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame

from quotacast.functions.amounts import HALF_CENT, double
from quotacast.functions.batched import apply_series_kernel
from quotacast.functions.frames import with_column_computed_once
from quotacast.functions.months import MonthRange
from quotacast.operators.holt import LINEAR, HoltLinear

# The 5% critical value of the F distribution with (11, 11) degrees of freedom, for 24 months of data.
_F_CRITICAL_5PCT_TWO_YEARS = 2.818
# Prevents floating-point error in perfectly linear series from being detected as seasonality.
_MIN_SEASONAL_GAIN = 0.01

# MacKinnon's (2010) critical values with a constant, as coefficients of 1, 1/N, 1/N^2 and 1/N^3.
_ADF_CRITICAL_VALUES = {
    "critical_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5pct": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10pct": (-2.56677, -1.5384, -2.809),
}
# MacKinnon's (1994) polynomial coefficients for converting the statistic to a z-score. The small-p
# polynomial applies from the lowest bound to the middle one, and the large-p polynomial up to the highest.
_ADF_LOWEST = -18.83
_ADF_MIDDLE = -1.61
_ADF_HIGHEST = 2.74
_ADF_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
_ADF_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_MAX_CONDITION_NUMBER = 1e6
_PERFECT_FIT_TOLERANCE = 1e-9


def decompose(
    series: DataFrame, keys: Sequence[str], months: MonthRange, period: int = 12
) -> DataFrame:
    """Compute the classical additive decomposition ``revenue = trend + seasonal + residual`` per series and month.

    The trend is the centred moving average over one period, so it and the residual are null for
    half a period at either end. The seasonal component repeats each period and sums to 0 over it.
    """
    length, half_window = len(months), period // 2
    if length < 2 * period:
        raise ValueError(
            f"Decomposition needs two periods of {period} months, but there are only {length} months."
        )
    month = np.arange(length)[:, None]
    centre = np.arange(half_window, length - half_window)
    trend_matrix = np.clip((period + 1) / 2 - np.abs(month - centre), 0, 1) / period
    season_mask = centre[:, None] % period == np.arange(period)
    means_matrix = ((month == centre) - trend_matrix) @ (
        season_mask / season_mask.sum(axis=0)
    )
    seasonal_matrix = (means_matrix - means_matrix.mean(axis=1, keepdims=True))[
        :, np.arange(length) % period
    ]

    def compute_components(revenue: np.ndarray) -> dict[str, np.ndarray]:
        trend = np.pad(
            revenue @ trend_matrix,
            ((0, 0), (half_window, half_window)),
            constant_values=np.nan,
        )
        return {"trend": trend, "seasonal": revenue @ seasonal_matrix}

    components_df = series.withColumn(
        "parts",
        apply_series_kernel(
            compute_components,
            months.columns(),
            "trend array<double>, seasonal array<double>",
        ),
    )
    monthly_df = _explode_months(
        components_df,
        keys,
        months,
        "parts.trend[offset] AS trend",
        "parts.seasonal[offset] AS seasonal",
    )
    return monthly_df.selectExpr("*", "revenue - trend - seasonal AS residual")


def screen_seasonality(
    series: DataFrame, keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Test whether month effects improve on a linear trend over the last two years (F-test at the 5% level)."""
    two_years = months.tail(24)
    month = np.arange(len(two_years))
    linear_design = np.column_stack([month, np.ones(len(month))])
    seasonal_design = np.column_stack([month, month[:, None] % 12 == np.arange(12)])
    linear_resid_matrix, seasonal_resid_matrix = (
        np.eye(len(month)) - design @ np.linalg.pinv(design)
        for design in (linear_design, seasonal_design)
    )
    slope_weights = np.linalg.pinv(seasonal_design)[0]

    def fit(revenue: np.ndarray) -> dict[str, np.ndarray]:
        rss_line, rss_seasonal = (
            np.square(revenue @ matrix).sum(axis=1)
            for matrix in (linear_resid_matrix, seasonal_resid_matrix)
        )
        return {
            "rss_line": rss_line,
            "rss_seasonal": np.minimum(rss_seasonal, rss_line),
            "slope": revenue @ slope_weights,
        }

    fit_col = apply_series_kernel(
        fit, two_years.columns(), "rss_line double, rss_seasonal double, slope double"
    )
    f_test_expr = f"rss_line - rss_seasonal > {double(_F_CRITICAL_5PCT_TWO_YEARS)} * rss_seasonal + {double(_MIN_SEASONAL_GAIN)}"
    return (
        series.select(*keys, fit_col.alias("fit"))
        .select(*keys, "fit.*")
        .selectExpr("*", f"{f_test_expr} AS is_seasonal")
    )


def detect_anomalies(
    series: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    method: HoltLinear = LINEAR,
    sigma_threshold: float = 3.0,
) -> DataFrame:
    """Return the months whose absolute one-step forecast error exceeds ``sigma_threshold`` times the series' RMSE."""
    error_matrix = method.maps(len(months)).errors

    def fit(revenue: np.ndarray) -> dict[str, np.ndarray]:
        errors = revenue @ error_matrix
        return {"errors": errors, "sigma": np.sqrt(np.square(errors).mean(axis=1))}

    fitted_df = with_column_computed_once(
        series,
        "fit",
        apply_series_kernel(
            fit, months.columns(), "errors array<double>, sigma double"
        ),
    )
    monthly_df = _explode_months(
        fitted_df, keys, months, "fit.errors[offset] AS error", "fit.sigma"
    )
    return monthly_df.filter(
        f"abs(error) > {double(sigma_threshold)} * sigma + {HALF_CENT}"
    ).selectExpr(
        *keys,
        "month_start",
        "revenue",
        "revenue - error AS expected",
        "error / sigma AS score",
    )


def _explode_months(
    series: DataFrame, keys: Sequence[str], months: MonthRange, *exprs: str
) -> DataFrame:
    """Explode to monthly rows of the keys, ``month_start``, ``revenue`` and ``exprs``, which may reference ``offset``."""
    exploded_df = series.selectExpr(
        "*", f"posexplode(array({', '.join(months.columns())})) AS (offset, revenue)"
    )
    month_starts = ", ".join(f"DATE'{month}'" for month in months)
    return exploded_df.selectExpr(
        *keys, f"array({month_starts})[offset] AS month_start", "revenue", *exprs
    )


def dickey_fuller(
    series: DataFrame, keys: Sequence[str], months: MonthRange, lags: int | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant (Said and Dickey 1984) on each series.

    Unless ``lags`` is given, the lag order is selected per series by AIC, up to Schwert's (1989)
    limit. The result is null where the regression is ill-conditioned or fits perfectly, as for
    constant and linear series. ``is_stationary`` is true if a unit root is rejected at the 5% level.
    """
    length = len(months)
    max_feasible_lags = length // 2 - 2
    max_lags = (
        min(int(12 * (length / 100) ** 0.25), max_feasible_lags)
        if lags is None
        else lags
    )
    if not 0 <= max_lags <= max_feasible_lags:
        raise ValueError(
            f"{length} months are too few for a test with {max(max_lags, 0)} lags."
        )

    def run_adf_test(revenue: np.ndarray) -> dict[str, np.ndarray]:
        selected_lags = (
            _select_lags_by_aic(revenue, max_lags)
            if lags is None
            else np.full(len(revenue), lags)
        )
        statistic = np.full(len(revenue), np.nan)
        for lag_order in np.unique(selected_lags[selected_lags >= 0]):
            statistic[selected_lags == lag_order] = _unit_root_statistic(
                revenue[selected_lags == lag_order], lag_order
            )
        return {
            "lags": selected_lags.astype(np.int32),
            "statistic": statistic,
            "p_value": _adf_p_value(statistic),
        }

    critical_values = (
        " + ".join(
            f"{double(coeff)} / pow(nobs, {power})"
            for power, coeff in enumerate(coeffs)
        )
        + f" AS {name}"
        for name, coeffs in _ADF_CRITICAL_VALUES.items()
    )
    adf_col = apply_series_kernel(
        run_adf_test, months.columns(), "lags int, statistic double, p_value double"
    ).alias("test")
    return (
        series.select(*keys, adf_col)
        .selectExpr("*", "if(test.statistic IS NULL, NULL, test.lags) AS lags")
        .selectExpr(
            *keys,
            "lags",
            f"{length - 1} - lags AS nobs",
            "test.statistic",
            "test.p_value",
        )
        .selectExpr("*", *critical_values)
        .selectExpr("*", "statistic < critical_5pct AS is_stationary")
    )


def _adf_p_value(statistic: np.ndarray) -> np.ndarray:
    z_score = np.where(
        statistic <= _ADF_MIDDLE,
        polyval(statistic, _ADF_SMALL_P_COEFFS),
        polyval(statistic, _ADF_LARGE_P_COEFFS),
    )
    normal_cdf = np.fromiter(map(math.erfc, -z_score / math.sqrt(2)), float) / 2
    return np.select(
        [statistic < _ADF_LOWEST, statistic > _ADF_HIGHEST], [0.0, 1.0], normal_cdf
    )


def _select_lags_by_aic(revenue: np.ndarray, max_lags: int) -> np.ndarray:
    """Return each series' lag order with the lowest AIC on a common sample, or -1 if no fit is valid."""
    r_factor = _regression_r_factor(revenue, max_lags)
    num_obs = revenue.shape[1] - 1 - max_lags
    aic = np.full((len(revenue), max_lags + 1), np.inf)
    for lags in range(max_lags + 1):
        rss, is_valid = _evaluate_fit(r_factor, lags + 2)
        aic[is_valid, lags] = num_obs * np.log(rss[is_valid]) + 2 * lags
    return np.where(np.isfinite(aic).any(axis=1), aic.argmin(axis=1), -1)


def _unit_root_statistic(revenue: np.ndarray, lags: int) -> np.ndarray:
    """Return the t-statistic of the lagged level coefficient, or NaN where the fit is invalid."""
    r_factor = _regression_r_factor(revenue, lags)
    num_regressors = lags + 2
    rss, is_valid = _evaluate_fit(r_factor, num_regressors)
    inverse_row = np.linalg.inv(r_factor[is_valid, :num_regressors, :num_regressors])[
        :, 1
    ]
    variance = (
        rss[is_valid]
        / (revenue.shape[1] - 1 - lags - num_regressors)
        * np.square(inverse_row).sum(axis=1)
    )
    statistic = np.full(len(revenue), np.nan)
    statistic[is_valid] = (inverse_row * r_factor[is_valid, :num_regressors, -1]).sum(
        axis=1
    ) / np.sqrt(variance)
    return statistic


def _regression_r_factor(revenue: np.ndarray, lags: int) -> np.ndarray:
    """Return the R factor from a QR factorisation of the ADF regressors and response.

    The columns are the constant, lagged level, lagged differences and current difference, each scaled to
    unit norm. Regressions with fewer lags are leading blocks of R, so they can reuse one factorisation.
    """
    diffs = np.diff(revenue)
    lagged_diffs = [diffs[:, lags - lag : -lag] for lag in range(1, lags + 1)]
    columns = np.stack(
        [
            np.ones_like(diffs[:, lags:]),
            revenue[:, lags:-1],
            *lagged_diffs,
            diffs[:, lags:],
        ],
        axis=2,
    )
    norms = np.linalg.norm(columns, axis=1, keepdims=True)
    return np.linalg.qr(columns / np.where(norms > 0, norms, 1), mode="r")


def _evaluate_fit(
    r_factor: np.ndarray, num_regressors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised RSS and a validity mask for the fit on the first ``num_regressors`` columns."""
    rss = np.square(r_factor[:, num_regressors:, -1]).sum(axis=1)
    pivots = np.abs(np.diagonal(r_factor, axis1=1, axis2=2)[:, :num_regressors])
    is_valid = (rss > _PERFECT_FIT_TOLERANCE) & (
        pivots.min(axis=1) * _MAX_CONDITION_NUMBER >= 1
    )
    # With unit-norm columns the condition number is below 2 / determinant, so most series can skip the SVD.
    needs_svd = is_valid & (pivots.prod(axis=1) * _MAX_CONDITION_NUMBER < 2)
    singular_values = np.linalg.svd(
        r_factor[needs_svd, :num_regressors, :num_regressors], compute_uv=False
    )
    is_valid[needs_svd] = (
        singular_values[:, 0] <= _MAX_CONDITION_NUMBER * singular_values[:, -1]
    )
    return rss, is_valid
