"""Null-safe joins, broadcast hints based on measured size, and Bloom filtering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.functions.frames import aggregate
from quotacast.session import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.quotacast.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 10 << 20

# Approximate memory overhead of a broadcast hash table. Bitmaps avoid it, so their size limit is this many times higher.
_HASH_TABLE_OVERHEAD_FACTOR = 4
# The false positive rate of `split_by_bloom_filter` is about 12% at the default bits per key and 40% at the minimum.
_BITS_PER_KEY = 8
_MIN_BITS_PER_KEY = 2
# Number of bits in one Spark bitmap.
_BLOCK_BITS = 32_768


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``, keeping one copy of each join key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the broadcast limit.

    Aggregates such as group totals are usually small, but Spark cannot know that until it has
    started to shuffle the other side. Above the limit the join falls back to a shuffle, where
    adaptive query execution handles skewed keys.
    """
    return broadcast_if_small_with_metrics(df)[0]


def broadcast_if_small_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `broadcast_if_small`, but also evaluate SQL aggregates over all rows in the same pass."""
    is_small = f"{total_bytes_expr(df)} <= {broadcast_limit(df.sparkSession)}"
    materialized_df, metrics = materialize_with_metrics(
        df, is_small=is_small, **aggregates
    )
    return (
        F.broadcast(materialized_df) if metrics["is_small"] else materialized_df
    ), metrics


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on all key columns and rows that definitely do not.

    Uses a single-hash Bloom filter sized for about ``key_count`` keys, broadcast to avoid shuffling ``df``.
    Matching is null-safe. The first result may contain false positives, so an exact match must follow.
    """
    if not key_count:
        return df.limit(0), df
    num_bits = max(
        min(key_count * _BITS_PER_KEY, _max_bitmap_bits(df.sparkSession)), _BLOCK_BITS
    )
    dtypes = dict(df.dtypes)
    bit_index = f"pmod(xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys.columns)}), {num_bits})"
    block_index = f"({bit_index} DIV {_BLOCK_BITS})"
    bit_offset = f"int({bit_index} % {_BLOCK_BITS})"
    positions_df = keys.selectExpr(f"{block_index} AS _block", f"{bit_offset} AS place")
    blocks_df = aggregate(
        positions_df, ["_block"], "hex(bitmap_construct_agg(place)) AS digits"
    )
    # Use an array because a binary value would be copied for every row that probes it.
    words_expr = "transform(regexp_extract_all(digits, '.{16}', 0), word -> bigint(conv(word, 16, -10))) AS _words"
    bitmap_df = F.broadcast(materialize(blocks_df.selectExpr("_block", words_expr)))
    # Each 8-byte word is parsed as big-endian, so XOR the bit position with 56 to reverse the byte order.
    is_bit_set = F.expr(
        f"{block_index} = _block AND getbit(_words[{bit_offset} >> 6], ({bit_offset} % 64) ^ 56) = 1"
    )
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def max_bloom_filter_keys(spark: SparkSession) -> int:
    """Return the maximum key count at which `split_by_bloom_filter` still rejects most non-matching rows."""
    return _max_bitmap_bits(spark) // _MIN_BITS_PER_KEY


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def total_bytes_expr(df: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the size of ``df`` in bytes, across all columns."""
    row_bytes = " + ".join(
        _value_bytes_expr(f"`{name}`", dtype) for name, dtype in df.dtypes
    )
    return f"coalesce(sum({row_bytes}), 0)"


def _max_bitmap_bits(spark: SparkSession) -> int:
    return 8 * _HASH_TABLE_OVERHEAD_FACTOR * broadcast_limit(spark)


def _value_bytes_expr(column: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"8 + coalesce(octet_length({column}), 0)"
    if dtype.startswith(("array", "map", "struct")):
        raise TypeError(
            f"A lookup table takes flat columns only, but {column} is {dtype}."
        )
    return "8"
