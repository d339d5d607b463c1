"""Jobs that ingest uploaded sheets and maintain the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotacast.functions.amounts import finite_or_null, sum_or_zero
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.keys import GROUP_KEYS
from quotacast.operators.dimensions import Dimensions
from quotacast.operators.joins import join_on
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.session import new_work_path
from quotacast.sources.sheets import parse_revenue_lines
from quotacast.sources.store import Store, Table
from quotacast.sources.tables import Inputs, goal_column
from quotacast.warehouse import accounts, facts, goals, monthly_revenue, products
from quotacast.warehouse.batches import build_batch_predicates
from quotacast.warehouse.inputs import WIDE_HISTORY, StoredInputs

DISTINCT_FACTS = Table("distinct_facts", partition_by="month_start")
REJECT_REPORT = Table("quarantine")


def ingest_revenue_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one fact per uploaded line and month to the fact table, and return the appended rows.

    Names are resolved to dimension IDs. Lines that are invalid or have unknown names are quarantined in the
    same commit. This job is not idempotent; use `ingest_resume_after_stop` to load each sheet exactly once.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    start_version = store.version
    store.commit(
        *facts.load_changes(inputs.table("revenue_sheets"), Dimensions.read(inputs))
    )
    return store.read(facts.FACTS, since_version=start_version)


def ingest_revenue_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Unpivot the wide history into one fact per row and month, append them, and return the appended rows."""
    inputs = Inputs(spark, data_dir, calendar)
    store = Store(spark, output_dir)
    start_version = store.version
    store.commit(facts.append_history_facts(inputs.history(), Dimensions.read(inputs)))
    return store.read(facts.FACTS, since_version=start_version).drop("sheet_id")


def sheet_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each rejected line with its reason; the quarantine table also stores its source file and raw text.

    ``reason`` is the first of ``bad_header``, ``bad_fields``, ``bad_account``, ``bad_amount``,
    ``unknown_product`` and ``unknown_group`` that applies.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    lines_df = Dimensions.read(inputs).resolve_lines(
        parse_revenue_lines(inputs.table("revenue_sheets"))
    )
    store.commit(REJECT_REPORT.replace(facts.rejects_of_lines(lines_df)))
    return store.read(REJECT_REPORT).select("sheet_id", "line_no", "reason")


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load each sheet exactly once: stop after the first batch, then resume until no sheets are pending.

    Each restart relies only on the persisted load ledger. Returns a summary of each sheet's status and stored facts.
    """
    inputs = Inputs(spark, data_dir)
    store_dir = output_dir or new_work_path(spark, "store")
    sheets_df = inputs.table("revenue_sheets")
    dimensions = Dimensions.read(inputs)
    commits = facts.load_new_sheets(
        Store(spark, store_dir), sheets_df, dimensions, batches, stop_after=1
    )
    while commits:
        commits = facts.load_new_sheets(
            Store(spark, store_dir), sheets_df, dimensions, max(batches - 1, 1)
        )
    return facts.load_summary(Store(spark, store_dir))


def restate_revenue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert uploads into the monthly revenue table, updating restated months and inserting new ones.

    The table is initialised from the facts. The latest upload takes precedence regardless of batch order, so
    replaying a batch is idempotent. ``sheet_id`` is null where the booked amount has not been restated.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    table = monthly_revenue.MONTHLY_REVENUE
    if not store.has(table):
        store.commit(monthly_revenue.opening_balance(inputs.facts()))
    sheets_df = inputs.table("revenue_sheets")
    dimensions = Dimensions.read(inputs)
    for predicate in build_batch_predicates(sheets_df, batches):
        store.commit(
            *monthly_revenue.restatement(sheets_df.filter(predicate), dimensions)
        )
    return store.read(table).select(*table.keys, "revenue", "sheet_id")


def load_goal_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Upsert finance's goal files into the goal table, and return each group's goal and merge action.

    The last valid line per group is used, and invalid lines are quarantined. ``action`` is ``kept``,
    ``updated`` or ``inserted``.
    """
    inputs = Inputs(spark, data_dir, calendar)
    store = Store(spark, output_dir)
    initial_goals_df = inputs.goals()
    if not store.has(goals.GOALS):
        store.commit(goals.opening_goals(initial_goals_df))
    store.commit(*goals.goal_updates(inputs.table("goal_sheets"), calendar.plan_year))
    initial_groups_df = initial_goals_df.selectExpr(
        *GROUP_KEYS, "true AS was_listed"
    ).distinct()
    return join_on(
        store.read(goals.GOALS), initial_groups_df, GROUP_KEYS, "left"
    ).selectExpr(
        *GROUP_KEYS,
        f"goal AS {goal_column(calendar.plan_year)}",
        "sheet_id",
        "CASE WHEN sheet_id IS NULL THEN 'kept' WHEN was_listed THEN 'updated' ELSE 'inserted' END AS action",
    )


def account_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert each account's latest name, industry and size from the uploaded sheets into the account dimension.

    Empty cells never overwrite existing values. ``sheet_count`` is the number of sheets that list the account.
    """
    sheets_df = Inputs(spark, data_dir).table("revenue_sheets")
    store = Store(spark, output_dir)
    for predicate in build_batch_predicates(sheets_df, batches) or ["true"]:
        accounts.merge_accounts(store, sheets_df.filter(predicate))
    return accounts.read_accounts(store)


def product_dimension_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Map misspelt product names to known products and assign IDs to new ones, so that no revenue is dropped.

    Returns each unknown spelling with its row count, its ``product_id``, and whether it is an ``alias`` or
    ``new``. Reruns are idempotent.
    """
    inputs = Inputs(spark, data_dir, calendar)
    store = Store(spark, output_dir)
    if not store.has(products.PRODUCTS):
        store.commit(products.PRODUCTS.replace(inputs.table("dim_product")))
    products.extend_products(store, inputs.history())
    return store.read(products.SPELLINGS)


def rebuild_wide_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild and overwrite the wide history table used for planning from the fact and dimension tables.

    Includes data that earlier jobs loaded or restated in ``output_dir``. Facts with unmatched dimension IDs are
    dropped. A series whose facts all fall outside the history range is zero-filled.
    """
    inputs = StoredInputs(spark, data_dir, output_dir, calendar)
    facts_df = inputs.in_small_splits().facts()
    inputs.store.commit(
        WIDE_HISTORY.replace(
            Dimensions.read(inputs).named_series(facts_df, calendar.history)
        )
    )
    return inputs.store.read(WIDE_HISTORY)


def fact_repeat_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: MonthRange | None = None,
) -> DataFrame:
    """Drop exact duplicate facts and store the result partitioned by month.

    Returns row counts and revenue per group and month, before and after deduplication.
    If ``only`` is set, just those months are reprocessed and the other partitions are unchanged.
    """
    store = Store(spark, output_dir)
    keys = ["bu_region_id", "month_start"]
    facts_df = (
        Inputs(spark, data_dir)
        .facts()
        .selectExpr("*", "trunc(revenue_date, 'month') AS month_start")
    )
    if only:
        facts_df = facts_df.filter(only.contain("revenue_date"))
        store.commit(DISTINCT_FACTS.replace_partitions(facts_df.distinct()))
    else:
        store.commit(DISTINCT_FACTS.replace(facts_df.distinct()))
    before_df, after_df = (
        aggregate(
            df,
            keys,
            f"count(*) AS rows_{suffix}",
            f"{sum_or_zero(finite_or_null('revenue'))} AS revenue_{suffix}",
        )
        for suffix, df in (("before", facts_df), ("after", store.read(DISTINCT_FACTS)))
    )
    return join_on(before_df, after_df, keys).select(
        *keys, "rows_before", "rows_after", "revenue_before", "revenue_after"
    )
