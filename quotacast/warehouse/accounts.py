"""Maintain each account's latest name, industry and size, which appear in sheets but not in facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotacast.functions.frames import aggregate
from quotacast.sources.sheets import parse_revenue_lines
from quotacast.sources.store import Store, Table

ACCOUNTS = Table("accounts", keys=("master_account_id",))
MERGED_SHEETS = Table("account_sheets")

_ATTRIBUTE_COLUMNS = ("account_name", "industry", "account_size")


def merge_accounts(store: Store, sheets: DataFrame) -> None:
    """Upsert accounts from the sheets' valid lines, skipping sheets that were already merged.

    Each attribute is stored with its upload time, sheet ID and line number, so batch order does not matter.
    """
    if store.has(MERGED_SHEETS):
        sheets = sheets.join(store.read(MERGED_SHEETS), "sheet_id", "left_anti")
    versioned_exprs = (
        f"if({column} = '', NULL, struct(uploaded_at, sheet_id, line_no, {column} AS value)) AS {column}"
        for column in _ATTRIBUTE_COLUMNS
    )
    lines = (
        parse_revenue_lines(sheets)
        .filter("reason IS NULL")
        .selectExpr(*ACCOUNTS.keys, "sheet_id", *versioned_exprs)
    )
    latest_exprs = [f"max({column}) AS {column}" for column in _ATTRIBUTE_COLUMNS]
    accounts = aggregate(
        lines, ACCOUNTS.keys, *latest_exprs, "count(DISTINCT sheet_id) AS sheet_count"
    )
    merge_exprs = [*latest_exprs, "sum(sheet_count) AS sheet_count"]
    accounts_change = ACCOUNTS.merge(
        accounts, lambda rows: aggregate(rows, ACCOUNTS.keys, *merge_exprs)
    )
    store.commit(accounts_change, MERGED_SHEETS.append(sheets.select("sheet_id")))


def read_accounts(store: Store) -> DataFrame:
    attribute_exprs = (f"{column}.value AS {column}" for column in _ATTRIBUTE_COLUMNS)
    return store.read(ACCOUNTS).selectExpr(
        *ACCOUNTS.keys, *attribute_exprs, "sheet_count"
    )
