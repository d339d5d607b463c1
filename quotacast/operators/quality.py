"""Data quality checks to run on the history, facts and goals before planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotacast.functions.amounts import (
    HALF_CENT,
    finite_or_null,
    finite_or_zero,
    max_abs,
    alias_amounts,
    sum_or_zero,
    sum_amounts,
)
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.allocation import aggregate_goals
from quotacast.operators.joins import join_on
from quotacast.operators.series import from_wide, has_revenue, to_long


def profile_months(history: DataFrame, months: MonthRange) -> DataFrame:
    """Profile each month of the raw wide history: value counts by category and total, min and max revenue."""
    cells = to_long(history, [], months, cell=months.columns()).selectExpr(
        "*", f"{finite_or_null('cell')} AS amount"
    )
    return aggregate(
        cells,
        ["month_start"],
        "count_if(cell IS NULL) AS null_cells",
        "count(cell) - count(amount) AS non_finite_cells",
        "count_if(amount = 0) AS zero_cells",
        "count_if(amount < 0) AS negative_cells",
        "count_if(amount > 0) AS positive_cells",
        f"{sum_or_zero('amount')} AS revenue_total",
        "min(amount) AS revenue_min",
        "max(amount) AS revenue_max",
    )


def find_zero_series(
    history: DataFrame, keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return series with no revenue and the reason: all values missing, all zero, or rows that net to zero."""
    with_max_abs = history.selectExpr(
        "*",
        f"{max_abs([finite_or_null(column) for column in months.columns()])} AS largest_cell",
    )
    series = from_wide(
        with_max_abs,
        keys,
        months,
        "count(*) AS history_rows",
        "max(largest_cell) AS largest_cell",
    )
    reason = """CASE WHEN largest_cell IS NULL THEN 'all_missing'
                     WHEN largest_cell = 0 THEN 'all_zero'
                     ELSE 'rows_cancel' END"""
    return series.filter(f"NOT {has_revenue(months)}").selectExpr(
        *keys, "history_rows", f"{reason} AS reason"
    )


def find_duplicate_keys(
    history: DataFrame, keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return keys that appear in multiple rows, with the revenue contributed by exact duplicates."""
    distinct_rows = aggregate(
        history, history.columns, "count(*) AS copies"
    ).selectExpr(
        *keys,
        "copies",
        f"{sum_amounts(map(finite_or_zero, months.columns()))} AS revenue",
    )
    return aggregate(
        distinct_rows,
        keys,
        "sum(copies) AS history_rows",
        "count(*) AS distinct_rows",
        "sum(revenue * copies) AS revenue_total",
        "sum(revenue * (copies - 1)) AS revenue_in_copies",
    ).filter("history_rows > 1")


def reconcile(
    history: DataFrame, facts: DataFrame, keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return the series and months where the inputs differ by more than half a cent. Missing series count as 0."""

    def tag_source(series: DataFrame, source: str) -> DataFrame:
        return series.selectExpr(
            *keys,
            f"true AS in_{source}",
            *alias_amounts(months.columns(), months.columns(source)),
        )

    status = """CASE WHEN in_fact IS NULL THEN 'only_history'
                     WHEN in_history IS NULL THEN 'only_facts'
                     ELSE 'differs' END"""
    joined = join_on(
        tag_source(history, "history"), tag_source(facts, "fact"), keys, "full"
    ).selectExpr("*", f"{status} AS status")
    revenue_cols = {
        f"{source}_revenue": months.columns(source) for source in ("history", "fact")
    }
    long_df = to_long(joined, [*keys, "status"], months, **revenue_cols).fillna(
        0.0, list(revenue_cols)
    )
    return long_df.filter(
        f"abs(history_revenue - fact_revenue) > {HALF_CENT}"
    ).selectExpr("* EXCEPT (status)", "status")


def check_goal_coverage(
    series: DataFrame, goals: DataFrame, group_keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return the first failed coverage check, or ``ok``, for each group that has series or a goal."""
    series_counts = aggregate(
        series,
        group_keys,
        "count(*) AS series_count",
        f"count_if({has_revenue(months)}) AS active_series",
    )
    goal_stats = aggregate_goals(
        goals,
        group_keys,
        "count(*) AS goal_rows",
        f"min({finite_or_null('goal')}) AS least_goal",
    )
    count_cols = ["series_count", "active_series", "goal_rows"]
    status = """CASE WHEN series_count = 0 THEN 'no_series'
                     WHEN goal IS NULL THEN 'no_goal'
                     WHEN least_goal != goal THEN 'conflicting_goals'
                     WHEN active_series = 0 THEN 'no_revenue'
                     WHEN goal_rows > 1 THEN 'repeated_goal'
                     ELSE 'ok' END"""
    groups = join_on(series_counts, goal_stats, group_keys, "full").fillna(
        0, count_cols
    )
    return groups.selectExpr(*group_keys, *count_cols, "goal", f"{status} AS status")
