"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotacast.plans import (
    allocations,
    backtests,
    browsing,
    diagnostics,
    forecasts,
    learned,
    loading,
    planning,
    reports,
    scenarios,
    stages,
    yearly_cycle,
)
from quotacast.streaming import backfills

_MODULES = (
    planning,
    scenarios,
    yearly_cycle,
    allocations,
    reports,
    forecasts,
    backtests,
    diagnostics,
    learned,
    loading,
    browsing,
    stages,
    backfills,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
