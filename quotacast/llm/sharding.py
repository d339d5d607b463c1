"""Shards of near-equal size that are ranges of a key, from sampled splitters. Built-in SQL only.

Keys are sampled in proportion to their records' sizes, and quantiles of the sample cut the key space
into many more ranges than there are shards. Every range is then measured exactly, and overfull ones
are sampled and cut again. A shard is a run of consecutive ranges. Records are numbered within their
range, so no task ever sorts a whole shard.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.llm.frames import salt_hot_keys
from quotacast.session import materialize, materialize_with_metrics

_SAMPLES_PER_RANGE = 16
# Bounds what is collected: about sixteen times this many keys. Beyond it ranges grow instead.
_MAX_RANGES = 1 << 15
_OVERSIZE_FACTOR = 2.0
# A shard may be off its share by this much at either end if that keeps a key's records together.
_BALANCE_TOLERANCE = 0.02
# A position is the key, this mark and the tie-breaker. Keys are in hex, and the mark sorts before any digit.
_POSITION_SEPARATOR = "."


class _RangeStats(NamedTuple):
    size: int = 0
    rows: int = 0
    divisible: bool = False
    largest: int = 0


def assign_shards(
    records: DataFrame,
    shards: int,
    key: str = "key",
    tie_breaker: str = "doc_id",
    size: str = "size",
    ranges_per_shard: int = 64,
    range_size: int = 256 << 20,
) -> DataFrame:
    """``records`` with a ``shard`` from 0 and a gapless ``slot`` within it, in place of any such columns.

    Shards and slots follow the order of ``key`` and then ``tie_breaker``, which are whole numbers,
    strings or binary; null sorts first. Records with one key share a shard, unless they are so many
    that this would unbalance it; then the tie-breaker divides them. Rows that are equal in both each
    get a slot, and are divided likewise if they are too many. A size that is null or below 1 counts
    as 1. With fewer records than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}.")
    position = F.concat(
        _encode_sort_key(records, key),
        F.lit(_POSITION_SEPARATOR),
        _encode_sort_key(records, tie_breaker),
    ).alias("position")
    weight = F.greatest(F.col(size).cast("long"), F.lit(1)).alias("size")
    rows = records.select(
        F.struct("*").dropFields("shard", "slot").alias("row"), position, weight
    )
    weighed, total = materialize_with_metrics(
        rows.drop("row"), size="coalesce(sum(size), 1)"
    )
    wanted = min(
        max(shards * ranges_per_shard, math.ceil(total["size"] / range_size)),
        max(_MAX_RANGES, shards),
    )
    target = total["size"] / wanted
    splitters, ranges = _split_until_balanced(weighed, target)
    if crowded := [
        i
        for i, found in enumerate(ranges)
        if found.size - found.largest > _OVERSIZE_FACTOR * target
    ]:
        rows = salt_hot_keys(
            rows,
            _find_range_index(F.col("position"), splitters).isin(crowded),
            "position",
            _add_position_suffix,
        )
        splitters, ranges = _split_until_balanced(materialize(rows.drop("row")), target)
    shard_of, first_slot_of = _assign_ranges_to_shards(splitters, ranges, shards)

    rows = rows.withColumn("range", _find_range_index(F.col("position"), splitters))
    within_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    shard = _string_array_literal(shard_of).cast("array<int>")[F.col("range")]
    first_slot = _string_array_literal(first_slot_of).cast("array<long>")[
        F.col("range")
    ]
    return rows.select(
        "row.*", shard.alias("shard"), (first_slot + within_range).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one Parquet folder per shard. Read in name order, its files are in slot order."""
    spread = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    spread.write.partitionBy("shard").parquet(folder)


def _split_until_balanced(
    weighed: DataFrame, target: float
) -> tuple[list[str], list[_RangeStats]]:
    splitters, overfull = [], [0]
    for attempt in itertools.count():
        new = _sample_splitters(weighed, splitters, overfull, target, attempt) - set(
            splitters
        )
        splitters = sorted([*splitters, *new])
        ranges = _compute_range_stats(weighed, splitters)
        overfull = [
            i
            for i, found in enumerate(ranges)
            if found.divisible and found.size > _OVERSIZE_FACTOR * target
        ]
        if not new or not overfull:
            return splitters, ranges


def _sample_splitters(
    weighed: DataFrame,
    splitters: list[str],
    ranges: list[int],
    target: float,
    seed: int,
) -> set:
    """Quantiles, ``target`` apart, of a size-weighted sample of these ranges."""
    chance = F.pmod(F.xxhash64("position", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    draws = F.floor(F.col("size") * (_SAMPLES_PER_RANGE / target) + chance).alias(
        "draws"
    )
    drawn = (
        weighed.select("position", draws)
        .filter("draws > 0")
        .groupBy("position")
        .agg(F.sum("draws"))
    )
    wanted = set(ranges)
    sample = sorted(
        tuple(row)
        for row in drawn.collect()
        if bisect_right(splitters, row.position) in wanted
    )
    draws_of_key = Counter()
    for position, count in sample:
        draws_of_key[_extract_key(position)] += count
    chosen, since_last = set(), 0
    for position, count in sample:
        if since_last + count > _SAMPLES_PER_RANGE:
            key, since_last = _extract_key(position), 0
            is_first = key not in chosen and not _sorted_contains(splitters, key)
            chosen.add(
                key
                if is_first
                or draws_of_key[key] <= _OVERSIZE_FACTOR * _SAMPLES_PER_RANGE
                else position
            )
        since_last += count
    return chosen


def _compute_range_stats(weighed: DataFrame, splitters: list[str]) -> list[_RangeStats]:
    by_range = weighed.groupBy(_find_range_index(F.col("position"), splitters))
    marks = F.xxhash64("position")
    measured = by_range.agg(
        F.sum("size"), F.count("*"), F.min(marks) != F.max(marks), F.max("size")
    ).collect()
    found = {number: _RangeStats(*measures) for number, *measures in measured}
    return [found.get(number, _RangeStats()) for number in range(len(splitters) + 1)]


def _assign_ranges_to_shards(
    splitters: list[str], ranges: list[_RangeStats], shards: int
) -> tuple[list[int], list[int]]:
    """Each range's shard and first slot."""
    size_before = [0, *itertools.accumulate(found.size for found in ranges)]
    rows_before = [0, *itertools.accumulate(found.rows for found in ranges)]
    between_keys = [
        0,
        *(
            i + 1
            for i, splitter in enumerate(splitters)
            if _POSITION_SEPARATOR not in splitter
        ),
        len(ranges),
    ]
    share = size_before[-1] / shards

    def nearest(cuts: Sequence[int], ideal: float) -> int:
        above = bisect_left(cuts, ideal, key=size_before.__getitem__)
        return min(
            cuts[max(above - 1, 0) : above + 1],
            key=lambda cut: abs(size_before[cut] - ideal),
        )

    def first_range(shard: int) -> int:
        cut = nearest(between_keys, shard * share)
        is_close = abs(size_before[cut] - shard * share) <= _BALANCE_TOLERANCE * share
        return cut if is_close else nearest(range(len(size_before)), shard * share)

    firsts = sorted(map(first_range, range(shards)))
    shard_of = [bisect_right(firsts, number) - 1 for number in range(len(ranges))]
    return shard_of, [
        rows_before[number] - rows_before[firsts[shard]]
        for number, shard in enumerate(shard_of)
    ]


def _find_range_index(position: Column, splitters: list[str]) -> Column:
    """The number of splitters at or below the position, by binary search."""
    if not splitters:
        return F.lit(0).alias("range")
    table = _string_array_literal(splitters)
    steps = F.lit(
        [1 << power for power in reversed(range(len(splitters).bit_length()))]
    )

    def advance(passed: Column, step: Column) -> Column:
        return F.when(
            F.get(table, passed + step - 1) <= position, passed + step
        ).otherwise(passed)

    return F.aggregate(steps, F.lit(0), advance).alias("range")


def _encode_sort_key(records: DataFrame, column: str) -> Column:
    """Hex digits that sort as the column does."""
    kind = records.select(column).dtypes[0][1]
    if kind in ("tinyint", "smallint", "int", "bigint"):
        digits = F.lpad(
            F.hex(F.col(column).cast("long").bitwiseXOR(-(1 << 63))), 16, "0"
        )
    elif kind in ("string", "binary"):
        digits = F.hex(column)
    else:
        raise TypeError(
            f"Column {column} must hold whole numbers, strings or binary, not {kind}."
        )
    return F.coalesce(digits, F.lit(""))


def _add_position_suffix(number: Column) -> Column:
    return F.concat_ws(_POSITION_SEPARATOR, "position", F.lpad(F.hex(number), 16, "0"))


def _string_array_literal(values: Sequence) -> Column:
    """An array of strings as one literal, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _extract_key(position: str) -> str:
    return position.partition(_POSITION_SEPARATOR)[0]


def _sorted_contains(ordered: list[str], value: str) -> bool:
    return bisect_left(ordered, value) != bisect_right(ordered, value)
