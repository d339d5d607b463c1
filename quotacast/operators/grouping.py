"""Partitioning and aggregation for high-cardinality keys that rarely repeat within an input split.

Facts are stored in arrival order, so each split contains a row or two of nearly every series. Map-side
aggregation would fill a task's memory with those keys while barely reducing the shuffle. Rows are
therefore shuffled first, and only hot keys are pre-aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quotacast.functions.frames import aggregate
from quotacast.session import clone_session, new_work_path

TASK_ROWS_SETTING = "spark.quotacast.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000
# Expected count in the hot-key detection sample for a key with a full task's worth of rows.
_SAMPLES_PER_TASK = 200
# Splits contain whole row groups, so their sizes vary. Tolerate up to this multiple of the target row count.
_MAX_SKEW_FACTOR = 3
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn``, limiting splits to about ``spark.quotacast.taskRows`` rows if row groups allow.

    A task that shuffles to hundreds of partitions buffers its entire input, and a typical split holds
    over ten million narrow rows.
    """
    df = read_fn(spark.read)
    num_partitions = _get_partition_count(spark, df.count())
    if num_partitions <= int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    return _reread_with_settings(
        df, read_fn, {_MIN_PARTITIONS_SETTING: str(num_partitions)}
    )


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate keys with at least half a task's worth of rows. ``aggregate_fn`` must preserve the columns.

    Hot keys are detected by sampling, which only affects where rows are aggregated; no data is dropped.
    """
    sample_df = df.sample(
        min(_SAMPLES_PER_TASK / _get_rows_per_task(df.sparkSession), 1.0), seed=0
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts_df = aggregate(
        sample_df.selectExpr(f"{key_hash} AS key_hash"),
        ["key_hash"],
        "count(*) AS sightings",
    )
    hot_keys = key_counts_df.filter(f"2 * sightings >= {_SAMPLES_PER_TASK}").collect()
    if not hot_keys:
        return df
    is_hot = f"{key_hash} IN ({', '.join(str(row.key_hash) for row in hot_keys)})"
    return df.filter(f"NOT {is_hot}").unionByName(aggregate_fn(df.filter(is_hot)))


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, targeting at most about ``spark.quotacast.taskRows`` rows per partition.

    Grouping by the keys then needs no further shuffle. The input is scanned three times, so it should be
    stored or materialized.
    """
    return df.repartitionByRange(
        _get_partition_count(df.sparkSession, df.count()), *keys
    )


def by_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``. Like `repartition_by_key_range`, but unordered and with only two input scans.

    Spark chooses the partition count if the input fits in one task. A shuffle map task may buffer its
    entire input, so if a partition is oversized, as with a large Parquet row group that Spark cannot
    split, the data is first rewritten as small files in the shared work directory.
    """
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    spark = df.sparkSession
    row_count = sum(partition_sizes)
    if max(partition_sizes, default=0) > _MAX_SKEW_FACTOR * _get_rows_per_task(spark):
        df = _rewrite_as_small_files(df)
    return (
        df.repartition(_get_partition_count(spark, row_count), *keys)
        if row_count > _get_rows_per_task(spark)
        else df.repartition(*keys)
    )


def aggregate_sorted(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Aggregate and sort by ``keys`` in one shuffle. Each aggregate must accept its own partial results, like a sum."""

    def aggregate_by_keys(input_df: DataFrame) -> DataFrame:
        return aggregate(input_df, keys, *aggregates)

    # Spark groups by a normalised copy of a floating-point key, so partitioning on the original would add a shuffle.
    dtypes = dict(df.dtypes)
    non_float_keys = [key for key in keys if dtypes[key] not in ("float", "double")]
    return aggregate_by_keys(
        repartition_by_key_range(
            preaggregate_hot_keys(df, keys, aggregate_by_keys), non_float_keys
        )
    ).sortWithinPartitions(*keys)


def _rewrite_as_small_files(df: DataFrame) -> DataFrame:
    """Rewrite and reload ``df`` with at most ``spark.quotacast.taskRows`` rows per task, buffering one file at a time."""
    spark = df.sparkSession
    path = new_work_path(spark, "splits")
    df.write.option("maxRecordsPerFile", _get_rows_per_task(spark)).parquet(path)
    # An open cost of a full split stops Spark from packing multiple files into one partition.
    read_settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    return _reread_with_settings(df, lambda reader: reader.parquet(path), read_settings)


def _reread_with_settings(
    df: DataFrame,
    read_fn: Callable[[DataFrameReader], DataFrame],
    settings: Mapping[str, str],
) -> DataFrame:
    """Reload ``df`` with ``read_fn``, using ``settings`` to plan the input splits."""
    # Splits are planned at execution time, using the config of the session that opened the files.
    reloaded_df = read_fn(
        clone_session(df.sparkSession, settings).read.schema(df.schema)
    )
    # A union inherits the session of its left side, so downstream operations run in the caller's session.
    return df.limit(0).union(reloaded_df)


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
