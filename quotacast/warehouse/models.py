"""Linear-trend models that are updated incrementally, one closed month at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotacast.functions.amounts import finite_or_null, alias_amounts, sum_or_zero
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange, add_months, month_ordinal
from quotacast.keys import FACT_SERIES_KEYS
from quotacast.operators.holt import LINEAR, STATE
from quotacast.sources.store import Store, Table

ROLLING_MODELS = Table("rolling_models")


def initialize_models(store: Store, facts: DataFrame, months: MonthRange) -> None:
    """Fit and store the models as of the last month in ``months``, unless the store already has models."""
    if not store.has(ROLLING_MODELS):
        models = LINEAR.fit_facts(
            facts.filter(months.contain("revenue_date")), FACT_SERIES_KEYS, months
        )
        _commit_as_of(store, models, months.last)


def advance_models(store: Store, facts: DataFrame, through: date) -> None:
    """Update the models for each month after the last committed one, up to and including ``through``.

    Each update reads only that month's facts. Series with no facts are updated with zero revenue, and new
    series start from a level and trend of 0. Every model changes, so the table is fully overwritten.
    """
    for months_back in reversed(
        range(month_ordinal(through) - store.progress(ROLLING_MODELS.name))
    ):
        month = add_months(through, -months_back)
        month_facts = facts.filter(
            MonthRange(month, 1).contain("revenue_date")
        ).selectExpr(*FACT_SERIES_KEYS, f"{finite_or_null('revenue')} AS revenue")
        amount_columns = [*STATE, "revenue"]
        rows = store.read(ROLLING_MODELS).unionByName(
            month_facts, allowMissingColumns=True
        )
        merged = aggregate(
            rows,
            FACT_SERIES_KEYS,
            *alias_amounts(map(sum_or_zero, amount_columns), amount_columns),
        )
        _commit_as_of(
            store,
            merged.selectExpr(*FACT_SERIES_KEYS, *LINEAR.next_state("revenue")),
            month,
        )


def _commit_as_of(store: Store, models: DataFrame, month: date) -> None:
    store.commit(
        ROLLING_MODELS.replace(models),
        progress={ROLLING_MODELS.name: month_ordinal(month)},
    )
