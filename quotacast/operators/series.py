"""Conversions between raw rows and monthly revenue series.

A series DataFrame has one row per key and a non-null ``rev_YYYY_MM`` column per month.
Rows with the same key are summed, and missing or non-finite revenue is treated as 0. Hot keys
are aggregated across multiple tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    EPSILON,
    finite_or_zero,
    max_abs,
    alias_amounts,
    non_negative,
    sum_or_zero,
)
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.operators.grouping import by_key_hash, preaggregate_hot_keys
from quotacast.operators.joins import join_on, broadcast_if_small


def fill_missing(df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite amounts with 0."""
    return df.withColumns(
        {column: F.expr(finite_or_zero(column)) for column in amounts}
    )


def clamp_negative(df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Replace negative amounts with 0. Other columns, including numeric keys, are unchanged."""
    return df.withColumns({column: F.expr(non_negative(column)) for column in amounts})


def from_wide(
    history: DataFrame, keys: Sequence[str], months: MonthRange, *extra_aggs: str
) -> DataFrame:
    """Build series from rows with one revenue column per month, also computing any ``extra_aggs`` per key."""
    revenue_cols = months.columns()
    return aggregate(
        fill_missing(history, revenue_cols),
        keys,
        *alias_amounts(map(sum_or_zero, revenue_cols), revenue_cols),
        *extra_aggs,
    )


def with_month_offset(facts: DataFrame, months: MonthRange) -> DataFrame:
    """Fill missing or non-finite ``revenue`` with 0 and add ``month_offset``, the month's index in ``months``."""
    return facts.withColumns(
        {
            "revenue": F.expr(finite_or_zero("revenue")),
            "month_offset": F.expr(months.offset_of("revenue_date")),
        }
    )


def from_facts(facts: DataFrame, keys: Sequence[str], months: MonthRange) -> DataFrame:
    """Pivot ``revenue, revenue_date`` rows into series. Keys with rows only outside ``months`` get all zeros.

    Facts are shuffled before the pivot, so each task holds monthly totals only for its own series.
    The task count scales with the input size, regardless of the session's shuffle partition setting.
    Facts in large splits are rewritten to small files first; using `Inputs.in_small_splits` usually avoids this.
    """
    long_df = with_month_offset(facts, months).select(*keys, "month_offset", "revenue")
    long_df = preaggregate_hot_keys(
        long_df,
        keys,
        lambda hot_df: aggregate(
            hot_df, [*keys, "month_offset"], "sum(revenue) AS revenue"
        ),
    )
    monthly_sums = (
        sum_or_zero("revenue", f"month_offset = {offset}")
        for offset in range(len(months))
    )
    return aggregate(
        by_key_hash(long_df, keys), keys, *alias_amounts(monthly_sums, months.columns())
    )


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    months: MonthRange,
    *measures: str,
    **values: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and month, with ``id_cols``, ``month_start`` and each measure and value.

    Each measure is read from its ``<measure>_YYYY_MM`` columns. Each value supplies one SQL expression per month.
    """
    fields = {
        "month_start": [f"DATE'{month}'" for month in months],
        **{measure: months.columns(measure) for measure in measures},
        **values,
    }
    month_structs = (
        f"struct({', '.join(alias_amounts(exprs, fields))})"
        for exprs in zip(*fields.values(), strict=True)
    )
    return df.selectExpr(*id_cols, f"inline(array({', '.join(month_structs)}))")


def has_revenue(months: MonthRange) -> str:
    """Return a SQL predicate that is true if any month is non-zero, even if the months net to zero."""
    return f"({max_abs(months.columns())} > {EPSILON})"


def series_label(keys: Sequence[str]) -> Column:
    """Concatenate the key values with ``_``. For display only: different series can share a label."""
    return F.concat_ws("_", *(F.expr(f"coalesce(string({key}), '')") for key in keys))


def limit_series(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return all rows for the first ``limit`` distinct keys, taking keys in ascending order with nulls last."""
    first_keys = (
        rows.select(*keys).distinct().orderBy(*map(F.asc_nulls_last, keys)).limit(limit)
    )
    return join_on(rows, broadcast_if_small(first_keys), keys, "left_semi")
