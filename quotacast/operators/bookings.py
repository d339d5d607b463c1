"""Booked revenue analysis: account movements and accrual estimates for late-posted revenue."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotacast.functions.amounts import (
    HALF_CENT,
    double,
    finite_or_null,
    safe_divide,
    sum_or_zero,
)
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.series import from_facts
from quotacast.session import materialize_with_metrics

_MOVEMENT_CONDITIONS = {
    "won": "is_active AND NOT was_active",
    "lost": "was_active AND NOT is_active",
    "grown": "was_active AND is_active AND current > prior",
    "shrunk": "was_active AND is_active AND current < prior",
    "other": "NOT was_active AND NOT is_active",
}


def compute_account_movements(
    facts: DataFrame, group: Sequence[str], months: MonthRange
) -> DataFrame:
    """Break down the year-over-year change in trailing 12-month revenue by account movement, per group and month.

    An account is active in a period if its revenue for that period is positive. Rows without an account are never active.
    """
    history_months = months.preceding(23).extended(len(months))
    accounts = from_facts(facts, [*group, "master_account_id"], history_months)

    def annual_revenue_expr(start: str) -> str:
        return " + ".join(f"revenue[{start} + {offset}]" for offset in range(12))

    def is_active_expr(revenue_col: str) -> str:
        return f"master_account_id IS NOT NULL AND {revenue_col} > {HALF_CENT}"

    periods = (
        accounts.selectExpr(
            *group,
            "master_account_id",
            f"array({', '.join(history_months.columns())}) AS revenue",
        )
        .selectExpr("*", f"explode(sequence(0, {len(months) - 1})) AS step")
        .selectExpr(
            "*",
            f"{annual_revenue_expr('step')} AS prior",
            f"{annual_revenue_expr('step + 12')} AS current",
        )
        .selectExpr(
            "*",
            f"{is_active_expr('prior')} AS was_active",
            f"{is_active_expr('current')} AS is_active",
        )
        .selectExpr("*", f"add_months(DATE'{months.first}', step) AS month_start")
    )
    return aggregate(
        periods,
        [*group, "month_start"],
        "sum(prior) AS prior_revenue",
        *(
            f"{sum_or_zero('current - prior', condition)} AS {name}"
            for name, condition in _MOVEMENT_CONDITIONS.items()
        ),
        "sum(current) AS current_revenue",
        "sum(current) FILTER (WHERE was_active) / sum(prior) FILTER (WHERE was_active) AS net_retention",
    )


def estimate_late_accrual(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate late-posted revenue by key and month, returning ``booked``, the ``uplift`` factor and the ``accrual``.

    Uses the chain-ladder method. The development factor from one month of delay to the next is estimated
    from all rows old enough to observe it, and a month's uplift is the product of the factors remaining at its age.
    """
    dated_facts = facts.selectExpr(
        "*",
        "trunc(revenue_date, 'month') AS month_start",
        f"{_month_index('loaded_at')} AS loaded",
    )
    postings = aggregate(
        dated_facts,
        [*keys, "month_start", "loaded"],
        f"{sum_or_zero(finite_or_null('revenue'))} AS revenue",
    )
    postings = postings.selectExpr(
        "*", f"greatest(loaded - {_month_index('month_start')}, 1) AS delay"
    )
    postings, max_values = materialize_with_metrics(
        postings, load="coalesce(max(loaded), 0)", delay="coalesce(max(delay), 1)"
    )
    postings = postings.selectExpr(
        "*", f"greatest({max_values['load']} - {_month_index('month_start')}, 1) AS age"
    )

    triangle = aggregate(postings, ["age", "delay"], "sum(revenue) AS revenue")
    steps = triangle.selectExpr(
        "*", f"explode(sequence(1, {max_values['delay']})) AS step"
    ).filter("age > step")
    next_cumulative = sum_or_zero("revenue", "delay <= step + 1")
    current_cumulative = sum_or_zero("revenue", "delay <= step")
    # Safe to collect: there is only one row per month of delay.
    factors = dict(
        aggregate(
            steps,
            ["step"],
            safe_divide(
                next_cumulative, f"greatest({current_cumulative}, 0D)", "1D", HALF_CENT
            ),
        ).collect()
    )
    ages = range(1, max_values["delay"] + 1)
    uplifts = (
        double(math.prod(factors.get(step, 1.0) for step in ages[age - 1 :]))
        for age in ages
    )

    monthly_totals = aggregate(
        postings, [*keys, "month_start", "age"], "sum(revenue) AS booked"
    )
    uplift_expr = f"coalesce(get(array({', '.join(uplifts)}), age - 1), 1D) AS uplift"
    return monthly_totals.selectExpr("* EXCEPT (age)", uplift_expr).selectExpr(
        "*", "booked * (uplift - 1) + 0D AS accrual"
    )


def _month_index(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}))"
