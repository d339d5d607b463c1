"""Approximate distinct counts of purchasing accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotacast.functions.frames import aggregate

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def count_active_accounts(
    facts: DataFrame, group: Sequence[str], window_months: int = 12
) -> DataFrame:
    """Count purchase rows and distinct accounts (monthly and trailing window) for each group and month with a purchase.

    The facts are scanned once to build a HyperLogLog sketch per month; window counts come from the union of those sketches.
    """
    purchases = facts.filter(
        "master_account_id IS NOT NULL AND revenue > 0 AND revenue < double('inf')"
    )
    monthly_sketches = aggregate(
        purchases.selectExpr("*", "trunc(revenue_date, 'month') AS bought_in"),
        [*group, "bought_in"],
        "count(*) AS purchase_rows",
        f"hll_sketch_agg(master_account_id, {_SKETCH_BITS}) AS accounts",
    )
    exploded_sketches = monthly_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    )
    counts = aggregate(
        exploded_sketches.selectExpr("*", "add_months(bought_in, age) AS month_start"),
        [*group, "month_start"],
        "max(purchase_rows) FILTER (WHERE age = 0) AS purchase_rows",
        f"max({_estimate_cardinality('accounts')}) FILTER (WHERE age = 0) AS accounts_month",
        f"{_estimate_cardinality('hll_union_agg(accounts)')} AS accounts_{window_months}_months",
    )
    return counts.filter("purchase_rows IS NOT NULL")


def _estimate_cardinality(sketch: str) -> str:
    """Return SQL for a sketch's distinct count, merging it with itself first because unmerged estimates depend on row order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
