"""Persist each series' fitted model so that any horizon can be forecast without reading the history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from quotacast.functions.months import MonthRange
from quotacast.keys import SERIES_KEYS
from quotacast.operators.forecasting import Method, resolve_method
from quotacast.operators.holt import LINEAR
from quotacast.operators.holt_winters import MODEL_FIELDS, SEASONAL
from quotacast.operators.joins import join_on
from quotacast.operators.series import has_revenue
from quotacast.sources.store import Change, Store, Table

LINEAR_MODELS = Table("linear_models")
SEASONAL_MODELS = Table("seasonal_models")

# Maps each method to its table and first-period forecast expression. Later periods repeat it, offset by the trend.
_MODEL_STORAGE_BY_METHOD = {
    LINEAR.name: (LINEAR_MODELS, "array(final_level + final_trend)"),
    SEASONAL.name: (SEASONAL_MODELS, "forecasts"),
}


def linear_models(series: DataFrame, months: MonthRange) -> Change:
    state_exprs = (
        "start_level",
        "start_trend",
        "sse",
        "level AS final_level",
        "trend AS final_trend",
    )
    return LINEAR_MODELS.replace(
        LINEAR.with_fit(series, months).selectExpr(
            *SERIES_KEYS, *state_exprs, *_model_metadata_exprs(LINEAR, months)
        )
    )


def seasonal_models(series: DataFrame, months: MonthRange) -> Change:
    """Fit seasonal models to replace the stored ones. Series without revenue get zeros and ``has_revenue = false``."""
    fitted = series.withColumn(
        "model", SEASONAL.model(months, list(MODEL_FIELDS), SEASONAL.period)
    )
    has_revenue_expr = f"{has_revenue(months)} AS has_revenue"
    return SEASONAL_MODELS.replace(
        fitted.selectExpr(
            *SERIES_KEYS,
            "model.*",
            has_revenue_expr,
            *_model_metadata_exprs(SEASONAL, months),
        )
    )


def stored_forecasts(store: Store, horizon: int, **methods: str) -> DataFrame:
    """Return one row per series and month after the last training month, with one forecast column per method.

    Negative forecasts are not clipped. A forecast is null if its method has no model for that series
    and training month. Raises ``FileNotFoundError`` if a method has no stored models.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}.")
    join_keys = [*SERIES_KEYS, "last_month"]
    models = []
    forecast_exprs = []
    for alias, method in methods.items():
        table, period_expr = _MODEL_STORAGE_BY_METHOD[resolve_method(method).name]
        models.append(
            store.read(table).selectExpr(
                *join_keys, f"struct({period_expr} AS period, final_trend) AS {alias}"
            )
        )
        index_expr = f"step % size({alias}.period)"
        forecast_exprs.append(
            f"{alias}.period[{index_expr}] + (step - {index_expr}) * {alias}.final_trend AS {alias}"
        )
    steps = reduce(partial(join_on, keys=join_keys, how="full"), models).selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS step"
    )
    return steps.selectExpr(
        *SERIES_KEYS, "add_months(last_month, step + 1) AS month_start", *forecast_exprs
    )


def _model_metadata_exprs(method: Method, months: MonthRange) -> tuple[str, str]:
    return f"'{method.name}' AS method", f"DATE'{months.last}' AS last_month"
