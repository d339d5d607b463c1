"""Ad hoc SQL over the revenue tables."""

from __future__ import annotations

import re
import threading
from typing import Any

from pyspark.sql import DataFrame

from quotacast.sources.tables import GOAL_TABLE, HISTORY_TABLE, Inputs

REVENUE_TABLES = (
    HISTORY_TABLE,
    GOAL_TABLE,
    "revenue_facts",
    "dim_product",
    "dim_bu",
    "dim_region",
    "dim_bu_region",
)

# Temp views are session-scoped, so another thread must not replace them before a query has resolved them.
_TEMP_VIEW_LOCK = threading.Lock()


def run_query(
    inputs: Inputs,
    sql: str | None,
    parameters: dict[str, Any] | list[Any] | None = None,
) -> DataFrame | None:
    """Run a Spark SQL query against file or database inputs, or return None if ``sql`` is None or blank.

    ``parameters`` are bound to ``:name`` or ``?`` markers as values and are never interpreted as SQL.
    Any `REVENUE_TABLES` referenced in the query are registered as temporary views.
    """
    if not sql or sql.isspace():
        return None
    table_names = [
        name for name in REVENUE_TABLES if re.search(rf"\b{name}\b", sql, re.IGNORECASE)
    ]
    dfs = inputs.tables(*table_names)
    with _TEMP_VIEW_LOCK:
        for name, df in zip(table_names, dfs):
            df.createOrReplaceTempView(name)
        return inputs.spark.sql(sql, args=parameters)
