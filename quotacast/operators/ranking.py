"""Ranking and selection within groups, without sorting an entire group in a single task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.functions.frames import aggregate
from quotacast.operators.joins import join_on, broadcast_if_small_with_metrics
from quotacast.session import materialize

# Number of histogram buckets, which also bounds the rows per group in a window partition.
_BUCKETS = 1024


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their row number in ``rank_no``.

    Spark pushes a small limit down to each task before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked.filter(F.col("rank_no") <= limit)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``order_by`` and ``value_cols`` columns of the latest row per key, as ordered by ``order_by``."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def uniform_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return a SQL expression that hashes the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}, {', '.join(columns)}), 32) / {1 << 32}D)"
    )


def find_cumulative_cutoff(
    df: DataFrame,
    group_keys: Sequence[str],
    cutoff_condition: str,
    sum_cols: Sequence[str] = (),
    constant_cols: Sequence[str] = (),
    stop_condition: str = "false",
    num_buckets: int = _BUCKETS,
) -> DataFrame:
    """Find the smallest ``position`` in each group at which cumulative sums satisfy a condition.

    For a range of positions from ``low`` to ``high``, the SQL predicate ``cutoff_condition`` can
    reference ``before_X``, ``at_X``, ``after_X`` and ``total_X``: the sum of column X over the rows
    before, within and after the range, and over the whole group. X is ``rows`` (a count) or one of
    ``sum_cols``. It can also reference ``constant_cols``, which have one value per group. The
    predicate must be monotonic: once true, it stays true for all later positions.

    Each pass aggregates a group's candidate range into a histogram and keeps the first bucket that
    satisfies the predicate, or the last if none does, until one position remains or ``stop_condition``
    holds. A billion rows take three passes if most positions are between 0 and 1. The result has the
    columns above for each group and is ready to be joined.
    """
    measures = ["rows", *sum_cols]
    offset_cols = [
        f"{side}_{name}" for side in ("before", "after") for name in measures
    ]
    bucket_aggs = [
        "min(position) AS low",
        "max(position) AS high",
        *(f"sum({name}) AS at_{name}" for name in measures),
    ]
    initial_bucket = f"floor(least(greatest(position, 0), 1) * {num_buckets})"
    refined_bucket = f"if(at_rows <= {num_buckets}, position, floor(try_divide(position - low, high - low) * {num_buckets}))"

    base_df = df.selectExpr(
        *group_keys, "position", "1L AS rows", *sum_cols, *constant_cols
    )
    candidates = base_df.selectExpr(
        "*", f"{initial_bucket} AS bucket", *(f"0 AS {name}" for name in offset_cols)
    )
    while True:
        histogram = aggregate(
            candidates,
            [*group_keys, *constant_cols, *offset_cols, "bucket"],
            *bucket_aggs,
        ).drop("bucket")
        cutoff_ranges, metrics = broadcast_if_small_with_metrics(
            _find_cutoff_bucket(histogram, group_keys, measures, cutoff_condition),
            open_groups=f"count_if(low < high AND NOT ({stop_condition}))",
            unbounded="count_if(NOT high - low < double('inf'))",
        )
        if metrics["unbounded"]:
            raise ValueError("Positions must be finite.")
        if not metrics["open_groups"]:
            return cutoff_ranges
        candidates = join_on(
            base_df.drop(*constant_cols), cutoff_ranges, group_keys
        ).filter("position BETWEEN low AND high")
        candidates = candidates.selectExpr("*", f"{refined_bucket} AS bucket")


def _find_cutoff_bucket(
    histogram: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    cutoff_condition: str,
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY low"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_sums = {
        f"{side}_{name}": F.expr(
            f"{side}_{name} + coalesce(sum(at_{name}) OVER ({window_spec} {direction} {window_frame}), 0)"
        )
        for side, direction in (("after", "DESC"), ("before", "ASC"))
        for name in measures
    }
    return (
        histogram.withColumns(cumulative_sums)
        .selectExpr(
            "*",
            *(
                f"before_{name} + at_{name} + after_{name} AS total_{name}"
                for name in measures
            ),
        )
        .filter(f"({cutoff_condition}) OR after_rows = 0")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def flag_first_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    quota: str,
    ties: Sequence[str],
    sum_cols: Sequence[str] = (),
    constant_cols: Sequence[str] = (),
    num_buckets: int = _BUCKETS,
) -> DataFrame:
    """Add a ``chosen`` flag that is true for exactly the first ``quota`` rows per group by ``position``.

    ``quota`` is a SQL expression over the ``total_X`` and ``constant_cols`` of `find_cumulative_cutoff`
    and can be arbitrarily large. Only the few rows near the cutoff are sorted, along with all rows
    tied with them, so salt heavily repeated positions with a hash. ``ties`` lists the tiebreaker
    columns for equal positions. Also adds the group's ``total_rows`` and ``quota``.
    """
    cutoff_condition = f"before_rows + at_rows >= {quota}"
    quota_splits_range = f"(before_rows < {quota} AND {quota} < before_rows + at_rows)"
    stop_condition = f"at_rows <= {num_buckets} OR NOT {quota_splits_range}"
    cutoffs = find_cumulative_cutoff(
        df,
        group_keys,
        cutoff_condition,
        sum_cols,
        constant_cols,
        stop_condition,
        num_buckets,
    ).selectExpr(
        *group_keys,
        "total_rows",
        f"{quota} AS quota",
        "low",
        "high",
        "before_rows",
        f"{quota_splits_range} AS is_split",
    )
    joined = join_on(df, cutoffs, group_keys)
    needs_ranking = "(is_split AND position BETWEEN low AND high)"
    flagged_by_cutoff = joined.filter(f"NOT {needs_ranking}").selectExpr(
        "*", "if(quota > before_rows, position <= high, position < low) AS chosen"
    )
    rank = F.col("before_rows") + F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("position", *ties)
    )
    flagged_by_rank = joined.filter(needs_ranking).withColumn(
        "chosen", rank <= F.col("quota")
    )
    return flagged_by_cutoff.unionByName(flagged_by_rank).drop(
        "low", "high", "before_rows", "is_split"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ``order_by``. Range partitions are sorted in parallel and then offset."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The generated ID has the partition ID in its upper bits and the row index within it in the lower 33.
    indexed = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {(1 << 33) - 1} AS _place",
        )
    )
    # Collects only one count per partition to the driver.
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = itertools.accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return indexed.selectExpr(
        "* EXCEPT (_range, _place)", f"{partition_offset} + _place AS {output_col}"
    )
