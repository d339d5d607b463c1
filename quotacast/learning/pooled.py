"""Pooled regression that forecasts all series (a "global" model; Montero-Manso and Hyndman 2021).

The model adjusts a series' median monthly revenue using recent and year-ago lag features.
Interaction terms with the series' year-over-year similarity let one set of coefficients fit
both seasonal and non-seasonal series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    differences,
    double,
    mean,
    mean_abs,
    median,
    alias_amounts,
    safe_divide,
    weighted_sum,
)
from quotacast.functions.months import MonthRange
from quotacast.operators.series import has_revenue

# One year plus the preceding quarter, for a year-over-year comparison of the latest quarter.
_LOOKBACK_MONTHS = 15
_LOOKBACK_EXPRS = [f"past[{month}]" for month in range(_LOOKBACK_MONTHS)]

_ORIGIN_FEATURES = {
    "latest": _LOOKBACK_EXPRS[-1],
    "quarter": median(_LOOKBACK_EXPRS[-3:]),
    "typical": median(_LOOKBACK_EXPRS[-12:]),
    "average": mean(_LOOKBACK_EXPRS[-12:]),
    "latest_year_ago": _LOOKBACK_EXPRS[-13],
    "quarter_year_ago": median(_LOOKBACK_EXPRS[-15:-12]),
}
_TARGET_MONTH_FEATURES = {
    "month_year_ago": f"past[{_LOOKBACK_MONTHS - 13} + ahead]",
    "around_year_ago": median(
        [f"past[{_LOOKBACK_MONTHS - 13 + shift} + ahead]" for shift in (-1, 0, 1)]
    ),
}
_BASE_FEATURE_NAMES = [*_ORIGIN_FEATURES, *_TARGET_MONTH_FEATURES]
FEATURES = {
    **{name: name for name in _BASE_FEATURE_NAMES},
    **{f"repeating_{name}": f"repeating * {name}" for name in _BASE_FEATURE_NAMES},
}


def train(series: DataFrame, months: MonthRange, horizon: int) -> DataFrame:
    """Train on every valid forecast origin in ``months`` and return the coefficients as a single row.

    Each series is weighted by its inverse volatility so that large series do not dominate the fit.
    """
    months.require(_LOOKBACK_MONTHS + horizon)
    revenue_cols = months.columns()
    volatility = f"{mean_abs(differences(revenue_cols[1:], revenue_cols[:-1]))} + 0.01 * abs({mean(revenue_cols)}) + 1"
    active_df = series.filter(has_revenue(months)).selectExpr(
        "*", f"1 / ({volatility}) AS weight"
    )
    origins = range(_LOOKBACK_MONTHS, len(months) - horizon + 1)
    examples = _build_examples(active_df, ["weight"], months, origins, horizon).select(
        array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})")).alias(
            "features"
        ),
        F.expr("revenue[origin + ahead - 1] - typical AS label"),
        "weight",
    )
    coefficients = [0.0] * len(FEATURES)
    if not active_df.isEmpty():
        regression = GeneralizedLinearRegression(fitIntercept=False, weightCol="weight")
        coefficients = regression.fit(examples).coefficients.tolist()
    return series.sparkSession.range(1, numPartitions=1).selectExpr(
        *alias_amounts(map(double, coefficients), FEATURES)
    )


def predict(
    series: DataFrame,
    model: DataFrame,
    passthrough_cols: Sequence[str],
    months: MonthRange,
    horizon: int,
) -> DataFrame:
    """Forecast each series for the ``horizon`` months after ``months``.

    Returns ``passthrough_cols``, ``ahead`` and ``pooled_forecast`` for each series and month.
    """
    correction = weighted_sum(list(FEATURES.values()), model.select(*FEATURES).first())
    return _build_examples(
        series, passthrough_cols, months, [len(months)], horizon
    ).selectExpr(
        *passthrough_cols, "ahead", f"typical + {correction} AS pooled_forecast"
    )


def _build_examples(
    series: DataFrame,
    passthrough_cols: Sequence[str],
    months: MonthRange,
    origins: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Build one row of feature inputs per series, forecast origin (number of observed months) and horizon step."""
    baseline_mae = mean_abs(differences(_LOOKBACK_EXPRS[-12:], ["typical"] * 12))
    seasonal_naive_mae = mean_abs(
        differences(_LOOKBACK_EXPRS[-3:], _LOOKBACK_EXPRS[-15:-12])
    )
    return (
        series.selectExpr(
            *passthrough_cols, f"array({', '.join(months.columns())}) AS revenue"
        )
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .selectExpr(
            "*",
            f"slice(revenue, origin - {_LOOKBACK_MONTHS - 1}, {_LOOKBACK_MONTHS}) AS past",
        )
        .selectExpr("*", *alias_amounts(_ORIGIN_FEATURES.values(), _ORIGIN_FEATURES))
        .selectExpr(
            "*",
            f"{baseline_mae} AS off_typical",
            f"{seasonal_naive_mae} AS off_year_ago",
        )
        .selectExpr(
            "*",
            f"{safe_divide('off_typical', 'off_typical + off_year_ago')} AS repeating",
        )
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .selectExpr(
            "*", *alias_amounts(_TARGET_MONTH_FEATURES.values(), _TARGET_MONTH_FEATURES)
        )
    )
