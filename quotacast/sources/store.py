"""Parquet tables with atomic multi-table commits.

Each write goes to a new folder. A commit then creates a small JSON manifest that lists every
table's folders and each job's progress. Readers use the latest manifest, so a job that fails
midway exposes no partial writes and can safely be rerun. Files are never overwritten or
deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotacast.operators.grouping import repartition_by_key_range, read_in_small_splits
from quotacast.operators.joins import split_by_bloom_filter, max_bloom_filter_keys
from quotacast.session import (
    run_concurrently,
    default_settings,
    materialize,
    new_work_path,
)
from quotacast.sources.files import Location

# Tiered compaction: `Store.tidy` compacts this many commits into one, then this many of those, and so on.
_COMMITS_PER_MERGE = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A merge sorts unchanged rows by partition in the task that reads them. Default-sized splits would spill.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    A table with ``keys`` keeps one row per key: the one with the highest ``newest_by`` values, with ties
    broken by the latest write. ``partition_by`` names a date or numeric column determined by the keys.
    An upsert rewrites only the affected partitions (copy-on-write), so a read is a plain scan.

    Set ``defer_merging`` (merge-on-read) if updates are spread across the table and far outnumber reads:
    an upsert then writes only its own rows, and reads deduplicate by key until `Store.compact` runs.

    Rows passed with ``in_order`` are already range-partitioned by the partition column, so the write skips the shuffle.
    """

    name: str
    keys: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    partition_by: str | None = None
    defer_merging: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        """The sort order of merged rows: the partition column followed by the keys."""
        return tuple(dict.fromkeys(filter(None, (self.partition_by, *self.keys))))

    def append(self, rows: DataFrame, in_order: bool = False) -> Change:
        return Change(self, rows, in_order=in_order)

    def upsert(self, rows: DataFrame, in_order: bool = False) -> Change:
        """Update existing keys and insert new ones. ``rows`` must be unique by key."""
        if not self.keys:
            raise ValueError(f"Table {self.name} has no keys to upsert by.")
        return Change(
            self, rows, "nothing" if self.defer_merging else "keys", in_order=in_order
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        stored: bool = False,
    ) -> Change:
        """Like `upsert`, but resolve each key with ``combine``, which may aggregate or drop rows.

        ``combine`` receives ``rows`` and at least the existing rows with matching keys, distinguished by ``is_new``.
        It must leave keys with no new row unchanged. All rows for a key go to one task, so pre-aggregate
        hot keys first. Set ``stored`` if ``rows`` is read from stored files, to avoid materializing it again.
        """
        return Change(self, rows, "keys", combine, stored=stored)

    def replace(self, rows: DataFrame) -> Change:
        return Change(self, rows, "folders")

    def replace_partitions(self, rows: DataFrame) -> Change:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"Table {self.name} has no partitions.")
        return Change(self, rows, "partitions")

    def newest(self, rows: DataFrame, written: str = "is_new") -> DataFrame:
        """Return the latest row per key. Each key has one row per write, so window partitions stay small."""
        newest_first = Window.partitionBy(*self.order).orderBy(
            *map(F.desc, (*self.newest_by, written))
        )
        ranked = rows.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter("_age = 1").drop("_age", written)


@dataclass(frozen=True)
class Change:
    """A pending write that replaces ``nothing``, matching ``keys`` or ``partitions``, or ``folders`` after a version."""

    table: Table
    rows: DataFrame
    replaces: str = "nothing"
    combine: Callable[[DataFrame], DataFrame] | None = None
    since_version: int = 0
    in_order: bool = False
    stored: bool = False
    staged_folders: list[str] | None = None


class Store:
    """A snapshot of the tables under one folder, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_work_path(spark, "store"))
        self._log = Location(spark, f"{self.folder}/commits")
        self._state = {"version": 0, "tables": {}, "progress": {}}
        if latest_manifest := self._log.last_name():
            self._state = json.loads((self._log / latest_manifest).read_text())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def progress(self, job: str) -> int | None:
        """Return the last step committed by ``job``, if any."""
        return self._state["progress"].get(job)

    def read(
        self,
        table: Table,
        since_version: int = 0,
        partitions: Collection | None = None,
        small_splits: bool = False,
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions`` or to rows written after ``since_version``.

        Set ``small_splits`` if every row will be shuffled.
        """
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table.name} has been committed in {self.folder}."
            )
        folders = [
            folder
            for folder in self._folders(table)
            if _parse_version(folder) > since_version
        ]
        if partitions is not None:
            folders = _filter_folders_by_partition(partitions, folders)
        return self._scan(table, self._schema(table), folders, small_splits)

    def read_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys`` on all its columns. ``keys`` must be stored or materialized."""
        return self._divide(table, keys)[0]

    def stage(self, change: Change) -> Change:
        """Write an append that stays invisible until the returned change is committed. Its ``rows`` scan the new files."""
        if change.replaces != "nothing":
            raise ValueError(
                f"Only an append can be staged, but this change replaces {change.replaces}."
            )
        rows = _rebalance_partitions(change, self._conformed(change.table, change.rows))
        folders = self._write_folders(change.table, rows)
        return replace(
            change,
            rows=self._scan(change.table, rows.schema, folders),
            staged_folders=folders,
        )

    def commit(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write one change per table, then publish them atomically with the jobs' ``progress``."""
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"A commit takes one change per table, got {table_names}.")
        has_merge = any(
            change.replaces == "keys" and self.has(change.table) for change in changes
        )
        with default_settings(self.spark, _SMALL_SPLIT_SETTINGS if has_merge else {}):
            entries = run_concurrently(
                self.spark, *(partial(self._write, change) for change in changes)
            )
        state = {
            "version": self.version + 1,
            "tables": {**self._state["tables"], **dict(zip(table_names, entries))},
            "progress": {**self._state["progress"], **(progress or {})},
        }
        (self._log / f"{state['version']:012d}.json").create_text(json.dumps(state))
        self._state = state

    def compact(self, *tables: Table, since_version: int = 0) -> None:
        """Compact each table's data from multiple commits after ``since_version`` into a single commit."""
        changes = [
            Change(
                table,
                self.read(table, since_version),
                "folders",
                since_version=since_version,
            )
            for table in tables
            if len(
                {
                    version
                    for version in map(_parse_version, self._folders(table))
                    if version > since_version
                }
            )
            > 1
        ]
        if changes:
            self.commit(*changes)

    def tidy(self, *tables: Table) -> None:
        """Run tiered compaction to keep continuously appended tables at O(log n) folders. Call after each commit."""
        commit_span = 1
        while (self.version + 1) % (commit_span * _COMMITS_PER_MERGE) == 0:
            commit_span *= _COMMITS_PER_MERGE
        self.compact(*tables, since_version=self.version + 1 - commit_span)

    def _scan(
        self,
        table: Table,
        schema: StructType,
        folders: Sequence[str],
        small_splits: bool = False,
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        root = f"{self.folder}/{table.name}"

        def read_folders(reader: DataFrameReader) -> DataFrame:
            return (
                reader.schema(schema)
                .option("basePath", root)
                .parquet(*(f"{root}/{name}" for name in folders))
            )

        rows = (
            read_in_small_splits(self.spark, read_folders)
            if small_splits
            else read_folders(self.spark.read)
        )
        if table.defer_merging and len(folders) > 1:
            rows = table.newest(rows.repartition(*table.keys), written="commit")
        return rows.select(*schema.fieldNames())

    def _write(self, change: Change) -> dict:
        """Write a change's rows and return the table's manifest entry for the next commit."""
        table, retained_folders = change.table, self._folders(change.table)
        if change.staged_folders is not None:
            return {
                "schema": change.rows.schema.jsonValue(),
                "folders": retained_folders + change.staged_folders,
            }
        if change.replaces == "keys":
            rows, affected_partitions = self._merged(change)
            retained_folders = sorted(
                {*retained_folders}
                - {*_filter_folders_by_partition(affected_partitions, retained_folders)}
            )
        elif change.replaces == "folders":
            rows = _rebalance_partitions(change, change.rows)
            retained_folders = [
                folder
                for folder in retained_folders
                if _parse_version(folder) <= change.since_version
            ]
        else:
            rows = _rebalance_partitions(change, self._conformed(table, change.rows))
        new_folders = self._write_folders(table, rows)
        if change.replaces == "partitions":
            retained_folders = sorted(
                {*retained_folders}
                - {
                    *_filter_folders_by_partition(
                        [*map(_parse_partition_value, new_folders)], retained_folders
                    )
                }
            )
        return {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }

    def _write_folders(self, table: Table, rows: DataFrame) -> list[str]:
        folder = f"commit={self.version + 1}/attempt=a{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{table.name}/{folder}"
        rows.write.parquet(path, partitionBy=table.partition_by, compression="zstd")
        return (
            [f"{folder}/{name}" for name in Location(self.spark, path).names()]
            if table.partition_by
            else [folder]
        )

    def _merged(self, change: Change) -> tuple[DataFrame, list]:
        """Return the merged rows of the partitions affected by a change, and those partitions' values."""
        table, rows = change.table, change.rows
        if not self.has(table) and not change.combine:
            return _rebalance_partitions(change, rows), []
        if not change.stored:
            rows = materialize(rows if change.combine else self._conformed(table, rows))
        new_rows = rows.selectExpr("*", "true AS is_new")
        if not self.has(table):
            return _merge_by_key(change, new_rows), []
        candidates, unmatched, partitions = self._divide(
            table, rows.select(*table.order)
        )
        merged = _merge_by_key(
            change, new_rows.unionByName(candidates.selectExpr("*", "false AS is_new"))
        )
        return self._conformed(table, merged).unionByName(unmatched), partitions

    def _divide(
        self, table: Table, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame, list]:
        """Return the candidate matches, unmatched rows and partition values for the partitions present in ``keys``.

        A Bloom filter on the keys splits the rows, so most unmatched rows avoid a shuffle. If the keys exceed its
        capacity, the partitions with the most incoming keys bypass the filter and all their rows are candidates.
        """
        partition_col = F.col(table.partition_by) if table.partition_by else F.lit(None)
        key_counts = dict(keys.groupBy(partition_col).count().collect())
        stored_values = set(map(_parse_partition_value, self._folders(table)))
        existing_partitions = sorted(
            (
                partition
                for partition in key_counts
                if _format_partition_value(partition) in stored_values
            ),
            key=key_counts.get,
        )
        max_keys = max_bloom_filter_keys(self.spark)
        bloom_partitions = existing_partitions[
            : sum(
                total <= max_keys
                for total in itertools.accumulate(
                    map(key_counts.get, existing_partitions)
                )
            )
        ]
        keys = keys.filter(
            partition_col.isin(bloom_partitions)
            | partition_col.isNull() & F.lit(None in bloom_partitions)
        )
        candidates, unmatched = split_by_bloom_filter(
            self.read(table, partitions=bloom_partitions),
            keys,
            sum(map(key_counts.get, bloom_partitions)),
        )
        return (
            candidates.unionByName(
                self.read(
                    table, partitions=existing_partitions[len(bloom_partitions) :]
                )
            ),
            unmatched,
            list(key_counts),
        )

    def _conformed(self, table: Table, rows: DataFrame) -> DataFrame:
        table_schema = self._schema(table) if self.has(table) else rows.schema
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"Table {table.name} is {table_schema.simpleString()}, not {rows.schema.simpleString()}."
            )
        return rows.select(*table_schema.fieldNames())

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._state["tables"][table.name]["schema"])

    def _folders(self, table: Table) -> list[str]:
        return self._state["tables"][table.name]["folders"] if self.has(table) else []


def _rebalance_partitions(change: Change, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column to avoid small files and split large partitions, unless already in order."""
    partition_by = change.table.partition_by
    return (
        rows.hint("rebalance", partition_by)
        if partition_by and not change.in_order
        else rows
    )


def _merge_by_key(change: Change, rows: DataFrame) -> DataFrame:
    """Merge the new and existing rows for each key. The same shuffle also clusters rows by partition."""
    table = change.table
    combine = change.combine or change.table.newest
    if not table.partition_by:
        return combine(rows.repartition(*table.keys))
    return combine(repartition_by_key_range(rows, table.order)).sortWithinPartitions(
        *table.order
    )


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix("commit="))


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value from a folder name. An unpartitioned table is treated as a single null partition."""
    _, _, *partition = folder.split("/")
    return unquote(partition[0].partition("=")[2]) if partition else _NULL_PARTITION


def _format_partition_value(partition: object) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _filter_folders_by_partition(
    partitions: Collection, folders: Sequence[str]
) -> list[str]:
    partition_values = set(map(_format_partition_value, partitions))
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
