"""Forecast revenue and allocate annual goals across the forecasts using Spark."""

from __future__ import annotations

import inspect
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotacast.catalog import get_jobs
from quotacast.keys import SERIES_KEYS
from quotacast.operators.dimensions import Dimensions
from quotacast.operators.forecasting import METHODS
from quotacast.operators.joins import broadcast_if_small
from quotacast.operators.series import limit_series
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.backtests import score_methods
from quotacast.plans.planning import publish_plan
from quotacast.session import build_session
from quotacast.sources.csv_files import read_goal_csv, read_history_csv
from quotacast.sources.database import SETTING_PREFIX, Database, DatabaseInputs
from quotacast.sources.questions import run_query
from quotacast.sources.sheets import read_sheet_files
from quotacast.sources.store import Store
from quotacast.sources.tables import Inputs
from quotacast.warehouse.facts import (
    append_history_facts,
    facts_of_history,
    load_new_sheets,
    load_summary,
)
from quotacast.warehouse.inputs import StoredInputs
from quotacast.warehouse.products import SPELLINGS, product_names

_WIDE_CSV_HELP = "a wide revenue file, or a folder of them with one header"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    start_time = time.monotonic()
    options.command(options)
    print(f"Finished in {time.monotonic() - start_time:.1f} s.", file=sys.stderr)


def _build_parser() -> ArgumentParser:
    table_args, calendar_args, result_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    table_args.add_argument(
        "--data",
        help=f"folder of input tables; without it, the database at {SETTING_PREFIX}url",
    )
    table_args.add_argument(
        "--store",
        help="folder of stored tables that update those of --data (default: the output)",
    )
    table_args.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=OTHER",
        help="its name in the database",
    )
    calendar_args.add_argument(
        "--year", type=int, help=f"the plan year (default {DEFAULT_CALENDAR.plan_year})"
    )
    calendar_args.add_argument(
        "--months",
        type=int,
        help=f"months of history (default {DEFAULT_CALENDAR.history_length})",
    )
    result_args.add_argument(
        "--result",
        help="write the result here as Parquet instead of showing its first rows",
    )

    parser = ArgumentParser(prog="quotacast", description=__doc__)
    parser.set_defaults(year=None, months=None, output=None)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    plan = add_command("plan", _cmd_plan, table_args, calendar_args)
    plan.add_argument("-d", "--output", default=".", help="folder for the two reports")
    plan.add_argument("-m", "--method", default="l", choices=list(METHODS))
    plan.add_argument(
        "--keep-negatives",
        action="store_true",
        help="do not set negative forecasts to 0",
    )
    plan.add_argument("--stamp", help="finish the stopped run with this time stamp")
    plan.add_argument("--history-csv", help=f"read the history from {_WIDE_CSV_HELP}")
    plan.add_argument("--goal-csv", help="read the goals from a CSV file")

    backtest = add_command("backtest", _cmd_backtest)
    backtest.add_argument("csv", help=_WIDE_CSV_HELP)
    backtest.add_argument(
        "--first", type=int, metavar="N", help="a trial run on the first N series"
    )

    ingest = add_command("ingest", _cmd_ingest, table_args)
    ingest.add_argument("csv", help=_WIDE_CSV_HELP)
    ingest.add_argument(
        "-d",
        "--output",
        help="folder of stored tables to append to; without it, the database",
    )
    ingest.add_argument(
        "--date-column",
        default="revenue_date",
        help="what the database calls a fact's month",
    )

    load = add_command("load", _cmd_load, table_args, result_args)
    load.add_argument(
        "uploads", help="folder of revenue sheets, each with a header of its own"
    )
    load.add_argument("-d", "--output", required=True, help="folder of stored tables")

    query = add_command("query", _cmd_query, table_args, calendar_args, result_args)
    query.add_argument("text", help="Spark SQL, with a ? for each value")
    query.add_argument("values", nargs="*")

    run = add_command("run", _cmd_run, calendar_args, result_args)
    run.add_argument(
        "job", choices=list(get_jobs()), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "-d", "--output", help="folder for the job's reports or stored tables"
    )

    add_command("jobs", _cmd_jobs)
    return parser


def _cmd_plan(options: Namespace) -> None:
    """Publish the baseline and goal-adjusted forecasts."""
    spark = build_session()
    calendar = _build_calendar(options)
    if options.history_csv:
        history = read_history_csv(spark, options.history_csv)
    else:
        history = _build_inputs(spark, options).history()
    if options.goal_csv:
        goals = read_goal_csv(spark, options.goal_csv, calendar.plan_year)
    else:
        goals = _build_inputs(spark, options).goals()
    clamp = not options.keep_negatives
    run = publish_plan(
        history, goals, options.output, options.method, clamp, options.stamp, calendar
    )
    print(f"forecast: {run.forecast_path}\nadjusted forecast: {run.target_path}")


def _cmd_backtest(options: Namespace) -> None:
    """Print each method's total error on the last three months of a wide revenue file."""
    history = read_history_csv(build_session(), options.csv)
    _, total_errors = score_methods(
        limit_series(history, SERIES_KEYS, options.first) if options.first else history
    )
    for method, error in total_errors.items():
        print(f"{method}: {error:.6f}")


def _cmd_ingest(options: Namespace) -> None:
    """Append a wide revenue file to the fact table, one fact per input row and month."""
    spark = build_session()
    history = read_history_csv(spark, options.csv)
    dimensions = Dimensions.read(_build_inputs(spark, options))
    if options.output:
        Store(spark, options.output).commit(append_history_facts(history, dimensions))
    else:
        facts = facts_of_history(history, dimensions)
        table = _parse_table_names(options).get("revenue_facts", "revenue_facts")
        _database(spark).append(
            table, facts.withColumnRenamed("revenue_date", options.date_column)
        )
    print(f"lines left out for unknown names: {dimensions.unmatched(history).count()}")


def _cmd_load(options: Namespace) -> None:
    """Load each uploaded sheet exactly once, quarantine invalid rows, and report a summary per sheet."""
    spark = build_session()
    store = Store(spark, options.output)
    dimensions = Dimensions.read(_build_inputs(spark, options))
    if store.has(SPELLINGS):
        dimensions = replace(
            dimensions, products=broadcast_if_small(product_names(store))
        )
    load_new_sheets(store, read_sheet_files(spark, options.uploads), dimensions)
    _write_or_show(load_summary(store), options)


def _cmd_query(options: Namespace) -> None:
    """Run a SQL query against the revenue tables."""
    result_df = run_query(
        _build_inputs(build_session(), options), options.text, options.values
    )
    if result_df is not None:
        _write_or_show(result_df, options)


def _cmd_run(options: Namespace) -> None:
    """Run any job by name."""
    job = get_jobs()[options.job]
    job_kwargs = {"output_dir": options.output} if options.output else {}
    if options.year or options.months:
        job_kwargs["calendar"] = _build_calendar(options)
    unsupported_args = job_kwargs.keys() - inspect.signature(job).parameters.keys()
    if unsupported_args:
        raise SystemExit(
            f"{options.job} takes no {' or '.join(sorted(unsupported_args))}."
        )
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _cmd_jobs(_: Namespace) -> None:
    """List the jobs."""
    for name, job in get_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _build_calendar(options: Namespace) -> PlanCalendar:
    return PlanCalendar(
        options.year or DEFAULT_CALENDAR.plan_year,
        options.months or DEFAULT_CALENDAR.history_length,
    )


def _build_inputs(spark: SparkSession, options: Namespace) -> Inputs:
    if options.data:
        return StoredInputs(
            spark,
            options.data,
            options.store or options.output,
            _build_calendar(options),
        )
    return DatabaseInputs(
        _database(spark), _build_calendar(options), _parse_table_names(options)
    )


def _parse_table_names(options: Namespace) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in options.table)


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(
            f"Name a folder, or set {SETTING_PREFIX}url to use a database."
        )
    return database
