"""JDBC access to relational databases. The caller owns the connection, and any error fails the job."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import NumericType

from quotacast.functions.amounts import finite_or_null
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.session import is_local_mode, new_work_path
from quotacast.sources.tables import Inputs

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.quotacast.jdbc."

_BATCH_ROWS = 5000
# Splits that deviate from 50/50 by at most this fraction of the rows are treated as equally balanced.
_SKEW_TOLERANCE = 0.05
# The SQLSTATE that Derby reports on a successful database shutdown.
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL and additional Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.quotacast.jdbc.url`` and its sibling settings, if any."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections) if url else None

    def query(self, sql: str) -> DataFrame:
        """Return the result of a query written in the database's SQL dialect."""
        return self._reader().option("query", sql).load()

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table with predicate pushdown and column pruning.

        With ``split_by``, the read is range-partitioned on that column across multiple connections. If the
        column is skewed or not numeric, the table's other numeric columns are used to split the partitions.
        """
        df = self._reader().option("dbtable", table).load()
        if split_by is None:
            return df
        numeric_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        ]
        predicates = self._even_parts(
            table,
            sorted(numeric_columns, key=lambda name: name.lower() != split_by.lower()),
        )
        if len(predicates) < self.connections:
            log.warning(
                "The numbers in %s tell apart only %d parts to read side by side.",
                table,
                len(predicates),
            )
        options = {"fetchsize": str(_BATCH_ROWS), **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows, creating the table if needed. NaN and infinite values are stored as null.

        Each task inserts its rows in a single transaction, so task retries do not create duplicates
        unless the executor is lost just after the commit.
        """
        select_exprs = [
            (
                f"{finite_or_null(f'`{name}`')} AS `{name}`"
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
        options = {
            "batchsize": _BATCH_ROWS,
            "numPartitions": self.connections,
            **self.options,
        }
        writer = df.selectExpr(*select_exprs).write.format("jdbc").options(**options)
        writer.options(url=self.url, dbtable=table).mode("append").save()

    def _even_parts(self, table: str, numeric_columns: Sequence[str]) -> list[str]:
        """Build partition predicates by repeatedly bisecting the largest partition. Each row matches exactly one."""
        columns, partitions, unsplittable = (
            list(map(self._quoted, numeric_columns)),
            [(0, "1 = 1")],
            [],
        )
        while partitions and len(partitions) + len(unsplittable) < self.connections:
            _, largest_predicate = partitions.pop()
            subpartitions = self._halves(table, largest_predicate, columns)
            partitions = sorted(partitions + subpartitions)
            if not subpartitions:
                unsplittable.append(largest_predicate)
        return unsplittable + [predicate for _, predicate in partitions]

    def _halves(
        self, table: str, predicate: str, columns: Sequence[str]
    ) -> list[tuple[int, str]]:
        """Split a partition at a column's mean and return the row count and predicate for each side.

        Uses the first column whose split is within the skew tolerance, or else the least skewed one.
        Returns an empty list if no column can split the partition.
        """

        def query_stats(aggregates: Iterable[str]) -> Row:
            select_list = ", ".join(
                f"{sql} AS measure_{i}"
                for i, sql in enumerate(["count(*)", *aggregates])
            )
            return self.query(
                f"SELECT {select_list} FROM {table} WHERE {predicate}"
            ).collect()[0]

        _, *means = query_stats(f"avg({column} * 1.0)" for column in columns)
        splits = [
            (column, mean)
            for column, mean in zip(columns, means)
            if mean is not None and math.isfinite(mean)
        ]
        total, *upper_counts = query_stats(
            f"count(CASE WHEN {column} > {mean} THEN 1 END)" for column, mean in splits
        )
        candidates = [
            (count, split)
            for count, split in zip(upper_counts, splits)
            if 0 < count < total
        ]
        if not candidates:
            return []
        count, (column, mean) = min(
            candidates,
            key=lambda candidate: max(abs(candidate[0] / total - 0.5), _SKEW_TOLERANCE),
        )
        lower_predicate = f"({column} <= {mean} OR {column} IS NULL)"
        return [
            (total - count, f"{predicate} AND {lower_predicate}"),
            (count, f"{predicate} AND {column} > {mean}"),
        ]

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": _BATCH_ROWS, **self.options}
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)


class DatabaseInputs(Inputs):
    """Input tables read from a database. ``names`` maps input names to database table names where they differ."""

    def __init__(
        self,
        database: Database,
        calendar: PlanCalendar = DEFAULT_CALENDAR,
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(database.spark, data_dir="", calendar=calendar)
        self._database = database
        self._names = names or {}

    def scan(self, table: str) -> DataFrame:
        partition_column = (
            "master_account_id" if "master_account_id" in self.schema(table) else None
        )
        return self._database.read(self._names.get(table, table), partition_column)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new, empty embedded Derby database for local testing without a database server."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTING_PREFIX}url."
        )
    db_path = urlparse(new_work_path(spark, "database")).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"jdbc:derby:{db_path};create=true").close()
    try:
        yield Database(spark, f"jdbc:derby:{db_path}")
    finally:
        try:
            driver_manager.getConnection(f"jdbc:derby:{db_path};shutdown=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise
