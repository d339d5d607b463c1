"""End-to-end yearly planning pipeline, from uploaded files to published targets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotacast.operators.dimensions import Dimensions
from quotacast.operators.forecasting import resolve_method
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.planning import PlanningRun, Scenario, as_revenue
from quotacast.sources.store import Change, Store
from quotacast.sources.tables import Inputs
from quotacast.warehouse.goals import GOALS, goal_updates, opening_goals
from quotacast.warehouse.inputs import WIDE_HISTORY
from quotacast.warehouse.monthly_revenue import (
    MONTHLY_REVENUE,
    opening_balance,
    restatement,
)

_STAGE_PROGRESS_KEY = "yearly_cycle"


def sheets_to_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "l",
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Upsert uploaded revenue and goals, rebuild the history, then compute and publish the plan.

    Each stage is one commit in ``output_dir``. Rerunning with the same directory skips completed
    stages, so a new cycle needs a new directory. Returns the published monthly targets.
    """
    scenario = Scenario(resolve_method(method))
    inputs = Inputs(spark, data_dir, calendar)
    store = Store(spark, output_dir)
    dimensions = Dimensions.read(inputs)

    def seed_tables() -> list[Change]:
        return [opening_balance(inputs.facts()), opening_goals(inputs.goals())]

    def merge_uploads() -> list[Change]:
        revenue_changes = restatement(inputs.table("revenue_sheets"), dimensions)
        return revenue_changes + goal_updates(
            inputs.table("goal_sheets"), calendar.plan_year
        )

    def rebuild_history() -> list[Change]:
        revenue_df = store.read(MONTHLY_REVENUE, small_splits=True)
        return [
            WIDE_HISTORY.replace(dimensions.named_series(revenue_df, calendar.history))
        ]

    _run_pending_stages(store, [seed_tables, merge_uploads, rebuild_history])
    run = PlanningRun.stamped(
        spark, f"{store.folder}/reports", str(calendar.plan_year), scenario, calendar
    )
    if not run.is_finished():
        run.finish(store.read(WIDE_HISTORY), store.read(GOALS))
    return as_revenue(run.published_targets(), "target", calendar.horizon)


def _run_pending_stages(
    store: Store, stages: Sequence[Callable[[], list[Change]]]
) -> None:
    completed_count = store.progress(_STAGE_PROGRESS_KEY) or 0
    for stage_number, stage in enumerate(stages[completed_count:], completed_count + 1):
        store.commit(*stage(), progress={_STAGE_PROGRESS_KEY: stage_number})
