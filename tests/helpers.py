"""Assertion helpers and reference implementations of the forecasting models."""

from datetime import date
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from quotacast.functions.months import MonthRange
from quotacast.keys import SERIES_KEYS
from quotacast.plain_sql import load_plain_sql
from quotacast.plan_calendar import DEFAULT_CALENDAR
from quotacast.plans.forecasts import history_series
from quotacast.plans.stages import holt_winters_forecast

REVENUE_COLUMNS = DEFAULT_CALENDAR.history.columns()


@cache
def run_duckdb(data_dir, text):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(text).to_arrow_table()


def in_order(table, keys):
    """Convert an Arrow table or Spark DataFrame to a pandas DataFrame sorted by ``keys``."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return table.sort_by([(key, "ascending") for key in keys]).to_pandas()


def run_reference_sql(job, data_dir, keys=SERIES_KEYS):
    return in_order(run_duckdb(data_dir, load_plain_sql(job)), keys)


def revenue_matrix(data_dir):
    """Return monthly revenue per series, aggregated in DuckDB and sorted by series key."""
    return run_reference_sql(history_series, data_dir)[REVENUE_COLUMNS].to_numpy()


@cache
def seasonal_forecasts(spark, data_dir):
    """Return the 12 monthly Holt-Winters forecasts per series, sorted by series key."""
    return in_order(
        holt_winters_forecast(spark, data_dir), [*SERIES_KEYS, "month_start"]
    ).forecast.values.reshape(-1, 12)


def series_frame(spark, rows):
    """Return a DataFrame with one row per monthly revenue list, keyed by ``id``, and its month range."""
    months = MonthRange(date(2016, 1, 1), len(rows[0]))
    schema = ", ".join(["id int", *(f"{column} double" for column in months.columns())])
    return (
        spark.createDataFrame(
            [(i, *map(float, row)) for i, row in enumerate(rows)], schema
        ),
        months,
    )


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        table.toArrow() if hasattr(table, "toArrow") else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    sort_keys = sorted(
        actual.schema.names, key=lambda name: actual.schema.field(name).type == "double"
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        in_order(actual, sort_keys),
        in_order(expected, sort_keys),
        check_exact=False,
        rtol=1e-9,
        atol=1e-6,
    )


def assert_close(actual, expected, atol=1e-6, rtol=1e-9):
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float),
        np.asarray(expected, dtype=float),
        rtol=rtol,
        atol=atol,
    )


def run_reference_smoothing(
    revenue, alpha, beta, level, trend, gamma=0.0, season=(), horizon=12
):
    """Run exponential smoothing month by month and return one-step errors, final level and trend, and forecasts."""
    season, errors = list(season) or [0.0], []
    for month, amount in enumerate(revenue):
        error = amount - level - trend - season[month % len(season)]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        season[month % len(season)] = (
            season[month % len(season)] + gamma * (1 - alpha) * error
        )
        errors.append(error)
    forecasts = [
        level + h * trend + season[(len(errors) + h - 1) % len(season)]
        for h in range(1, horizon + 1)
    ]
    return np.array(errors), level, trend, np.array(forecasts)


def fit_holt(revenue, alpha=0.3, beta=0.1):
    """Fit Holt's method from the least-squares initial state. ``revenue`` may hold one series per column."""
    zeros = np.zeros(len(revenue))
    responses = np.column_stack(
        [
            run_reference_smoothing(zeros, alpha, beta, *state)[0]
            for state in ((1, 0), (0, 1))
        ]
    )
    initial_state = np.linalg.lstsq(
        responses, -run_reference_smoothing(revenue, alpha, beta, 0, 0)[0], rcond=None
    )[0]
    return run_reference_smoothing(revenue, alpha, beta, *initial_state)


def rmse(forecasts, actuals):
    return np.sqrt(np.square(forecasts - actuals).mean(axis=-1))


def sum_by(pdf, keys, amounts):
    """Sum ``amounts`` grouped by ``keys`` and return the group total for each row of the pandas DataFrame."""
    return (
        pdf.assign(amount=amounts)
        .groupby(list(keys), dropna=False)
        .amount.transform("sum")
        .to_numpy()
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}
