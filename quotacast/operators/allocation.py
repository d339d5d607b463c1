"""Top-down allocation: distribute each group's goal across its series in proportion to weights.

Groups are few and can be heavily skewed, so this module avoids windows partitioned by group.
Totals are computed with partial aggregation and joined back. The operators scan their input twice,
so pass a DataFrame that is materialized or read from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotacast.functions.amounts import (
    EPSILON,
    finite_or_null,
    alias_amounts,
    positive_or_zero,
    safe_divide,
    sum_or_zero,
    sum_amounts,
)
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.joins import join_on, broadcast_if_small
from quotacast.operators.series import from_wide

# Aggregate expression that picks one goal per group, since the goal table may list a group more than once.
MAX_GOAL_EXPR = f"max({finite_or_null('goal')})"


def aggregate_goals(
    goals: DataFrame, group: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate the goal table to one row per group; ``goal`` is the largest finite value, or null."""
    return aggregate(goals, group, f"{MAX_GOAL_EXPR} AS goal", *agg_exprs)


def attach_goals(df: DataFrame, goals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the group's ``goal`` to each row, defaulting to 0 for groups without one."""
    return join_on(
        df, broadcast_if_small(aggregate_goals(goals, group)), group, "left"
    ).fillna(0.0, "goal")


def compute_group_totals(
    df: DataFrame, goals: DataFrame, group: Sequence[str], **amounts: str
) -> DataFrame:
    """Return one row per group in ``df`` with its ``goal`` (default 0) and the sum of each SQL expression in ``amounts``."""
    amounts_df = df.selectExpr(
        *group, "true AS has_rows", *alias_amounts(amounts.values(), amounts)
    )
    totals = aggregate(
        amounts_df.unionByName(goals.select(*group, "goal"), allowMissingColumns=True),
        group,
        "max(has_rows) AS has_rows",
        f"coalesce({MAX_GOAL_EXPR}, 0D) AS goal",
        *alias_amounts(map(sum_or_zero, amounts), amounts),
    )
    return totals.filter("has_rows").drop("has_rows")


def goal_scale(weights: Sequence[str], group_total: str = "group_total") -> str:
    """Return SQL for ``goal / group_total``, the factor that scales a series' weights to its targets.

    The factor is 0 if the series' weights sum to zero, since it then has no share of the goal, or if
    the group total is zero. A negative group total flips the signs.
    """
    return f"if(abs({sum_amounts(weights)}) >= {EPSILON}, {safe_divide('goal', group_total)}, 0D)"


def scale_weight(weight: str, scale: str) -> str:
    """Return SQL that scales a weight to its target. Adding zero normalizes -0.0 to 0.0."""
    return f"({weight} * {scale} + 0D)"


def distribute_goals(
    df: DataFrame,
    group_totals: DataFrame,
    group: Sequence[str],
    weights: Sequence[str],
    target_cols: Sequence[str],
) -> DataFrame:
    """Join ``group_totals``, which must include ``goal`` and ``group_total``, and add a target for each weight."""
    joined_df = join_on(df, broadcast_if_small(group_totals), group).selectExpr(
        "*", f"{goal_scale(weights)} AS _scale"
    )
    return joined_df.selectExpr(
        "* EXCEPT (_scale)",
        *alias_amounts(
            (scale_weight(weight, "_scale") for weight in weights), target_cols
        ),
    )


def allocate(
    df: DataFrame,
    goals: DataFrame,
    group: Sequence[str],
    weights: Sequence[str],
    target_cols: Sequence[str],
) -> DataFrame:
    """Add ``goal``, ``group_total`` and ``target_cols``, which are the ``weights`` rescaled so each group meets its goal."""
    return distribute_goals(
        df,
        compute_group_totals(df, goals, group, group_total=sum_amounts(weights)),
        group,
        weights,
        target_cols,
    )


def allocate_months(
    forecast: DataFrame, goals: DataFrame, group: Sequence[str], horizon: MonthRange
) -> DataFrame:
    """Run `allocate` with the ``forecast_YYYY_MM`` columns as weights, producing ``target_YYYY_MM`` columns."""
    return allocate(
        forecast, goals, group, horizon.columns("forecast"), horizon.columns("target")
    )


def allocate_year(
    forecast: DataFrame, goals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Run `allocate` with ``forecast_total`` as the weight, producing ``target_total``."""
    return allocate(forecast, goals, group, ["forecast_total"], ["target_total"])


def with_group_shares(
    forecast: DataFrame, goals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add ``group_total``, ``goal`` and ``group_share``, the row's ``forecast_total`` as a fraction of the group total."""
    totals = compute_group_totals(
        forecast, goals, group, group_total="forecast_total"
    ).select(*group, "group_total", "goal")
    joined_df = join_on(forecast, broadcast_if_small(totals), group)
    return joined_df.selectExpr(
        "*", f"{safe_divide('forecast_total', 'group_total')} AS group_share"
    )


def compute_month_shares(
    history: DataFrame, group: Sequence[str], months: MonthRange, horizon: MonthRange
) -> DataFrame:
    """Compute each group's ``month_share_YYYY_MM`` over the horizon, proportional to its revenue by calendar month.

    Calendar months without positive revenue get a share of 0. If no month has any, the shares are uniform.
    """
    weights = horizon.columns("weight")
    calendar_month_totals = (
        sum_amounts(
            revenue_col
            for past_month, revenue_col in zip(months, months.columns())
            if past_month.month == month.month
        )
        for month in horizon
    )
    weights_df = from_wide(history, group, months).selectExpr(
        *group, *alias_amounts(map(positive_or_zero, calendar_month_totals), weights)
    )
    shares = (
        safe_divide(weight, "weight_total", otherwise=f"1D / {len(horizon)}")
        for weight in weights
    )
    return weights_df.selectExpr(
        "*", f"{sum_amounts(weights)} AS weight_total"
    ).selectExpr(*group, *alias_amounts(shares, horizon.columns("month_share")))
