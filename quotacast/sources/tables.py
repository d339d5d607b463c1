"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quotacast.functions.months import MonthRange
from quotacast.operators.grouping import read_in_small_splits
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.session import run_concurrently

HISTORY_TABLE = "account_historical_revenue"
GOAL_TABLE = "total_number"

DESCRIPTORS = {
    "region": "string",
    "master_account_id": "bigint",
    "account_name": "string",
    "industry": "string",
    "account_size": "string",
    "product": "string",
    "bu": "string",
}
FACT_SCHEMA = {
    "master_account_id": "bigint",
    "product_id": "bigint",
    "bu_region_id": "bigint",
    "revenue": "double",
    "revenue_date": "date",
    "loaded_at": "timestamp_ntz",
}
_UPLOAD_SCHEMA = {
    "sheet_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "csv_text": "string",
}
_FIXED_SCHEMAS = {
    "revenue_facts": FACT_SCHEMA,
    "revenue_sheets": _UPLOAD_SCHEMA,
    "goal_sheets": _UPLOAD_SCHEMA,
    "dim_product": {"product_id": "bigint", "product_name": "string"},
    "dim_bu": {"bu_id": "bigint", "bu_name": "string"},
    "dim_region": {"region_id": "bigint", "region_name": "string"},
    "dim_bu_region": {
        "bu_region_id": "bigint",
        "bu_id": "bigint",
        "region_id": "bigint",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_extendedprice": "double",
        "l_discount": "double",
    },
    "orders": {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "date"},
    "customer": {
        "c_custkey": "bigint",
        "c_nationkey": "bigint",
        "c_mktsegment": "string",
    },
    "nation": {"n_nationkey": "bigint", "n_regionkey": "bigint"},
    "region": {"r_regionkey": "bigint", "r_name": "string"},
    "part": {"p_partkey": "bigint", "p_type": "string"},
}


def history_schema(months: MonthRange) -> dict[str, str]:
    return {**DESCRIPTORS, **dict.fromkeys(months.columns(), "double")}


def goal_column(plan_year: int) -> str:
    return f"rev_{plan_year}_to_be_allocated"


def goal_schema(plan_year: int) -> dict[str, str]:
    return {"region": "string", "bu": "string", goal_column(plan_year): "double"}


def rename_goal_column(df: DataFrame, plan_year: int) -> DataFrame:
    """Rename the plan year's amount column to ``goal``, as the operators expect."""
    return df.withColumnRenamed(goal_column(plan_year), "goal")


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select only the schema's columns and cast them to its types. Raise ``ValueError`` if any are missing."""
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [column for column in schema if column not in actual_columns]
    if missing_columns:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}.")
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in schema.items()
        )
    )


class Inputs:
    """Reader for a data directory that holds each table as a Parquet file or folder named ``<table>.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        calendar: PlanCalendar = DEFAULT_CALENDAR,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar
        self._small_splits = False

    def in_small_splits(self) -> Self:
        """Return a copy that reads a bounded number of rows per task, for jobs that shuffle every input row."""
        inputs = copy(self)
        inputs._small_splits = True
        return inputs

    def schema(self, table: str) -> dict[str, str]:
        goal_fields = goal_schema(self.calendar.plan_year)
        calendar_schemas = {
            HISTORY_TABLE: history_schema(self.calendar.history),
            GOAL_TABLE: goal_fields,
            "goal_revisions": {
                "revision_id": "bigint",
                **goal_fields,
                "revised_at": "timestamp_ntz",
            },
        }
        return {**_FIXED_SCHEMAS, **calendar_schemas}[table]

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def scan(self, table: str) -> DataFrame:
        """Read a table as stored, without schema validation."""
        if self._small_splits:
            return read_in_small_splits(
                self.spark, lambda reader: reader.parquet(self.path(table))
            )
        return self.spark.read.parquet(self.path(table))

    def table(self, table: str) -> DataFrame:
        """Read a table and conform it to its schema."""
        return conform_to_schema(self.scan(table), self.schema(table), table)

    def tables(self, *tables: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(self.table, table) for table in tables)
        )

    def history(self) -> DataFrame:
        """Read the wide-format history: the descriptors plus one revenue column per month of the calendar's history."""
        return self.table(HISTORY_TABLE)

    def facts(self) -> DataFrame:
        return self.table("revenue_facts")

    def goals(self) -> DataFrame:
        """Read all rows of the goal table as ``region, bu, goal``."""
        return rename_goal_column(self.table(GOAL_TABLE), self.calendar.plan_year)

    def revisions(self) -> DataFrame:
        """Read all goal revisions as ``revision_id, region, bu, goal, revised_at``."""
        return rename_goal_column(self.table("goal_revisions"), self.calendar.plan_year)
