"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both sides are hash-partitioned into blocks of bounded size, and each block's tree is built once. Each
task searches a few data trees with one query tree; the top matches from all tasks are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotacast.llm.cover_tree import CoverTree, DualTreeSearch
from quotacast.llm.frames import group_round_robin, get_shuffle_partitions
from quotacast.session import materialize_with_metrics

_TREE_SCHEMA = "ids array<long>, points array<long>, centres array<long>, radii array<double>, children array<long>"
_TREES_PER_TASK = 8


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 2048,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id, rank, id, score``.

    Both DataFrames need an ``id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id. With ``skip_own_id``, a query does not match the data row with the same id. Rows with a
    null id, vector or component are dropped, and rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors are zero-padded. Scores are exact, but saturate at the limits of a long.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    (queries, query_count, query_dim), (data, data_count, data_dim) = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(data),
    )
    dim = max(query_dim, data_dim, 1)
    num_candidates = k + skip_own_id
    num_query_blocks, num_data_blocks = (
        max(1, math.ceil(count / block_rows)) for count in (query_count, data_count)
    )
    num_partitions = get_shuffle_partitions(data.sparkSession)
    num_shards = max(
        math.ceil(num_data_blocks / _TREES_PER_TASK),
        min(num_data_blocks, math.ceil(num_partitions / num_query_blocks)),
    )

    def search_tile(query_trees: pa.Table, data_trees: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 3
        if len(query_trees):
            search = DualTreeSearch(_load_tree(query_trees, 0), num_candidates)
            for row_index in range(len(data_trees)):
                search.add(_load_tree(data_trees, row_index))
            columns = search.matches()
        return pa.table(list(columns), ["query_id", "id", "score"])

    def group_by_tile(
        trees: DataFrame, query_block: Column, data_shard: Column
    ) -> GroupedData:
        keyed_trees = trees.select(
            "*", query_block.alias("query_block"), data_shard.alias("lane")
        )
        return group_round_robin(
            keyed_trees.selectExpr(
                "*", f"int(query_block * {num_shards} + lane) AS tile"
            ),
            "tile",
        )

    query_tiles = group_by_tile(
        _build_trees(queries, num_query_blocks, dim),
        F.col("block"),
        _explode_range(num_shards),
    )
    data_tiles = group_by_tile(
        _build_trees(data, num_data_blocks, dim),
        _explode_range(num_query_blocks),
        F.col("block") % num_shards,
    )
    matches = query_tiles.cogroup(data_tiles).applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    if skip_own_id:
        matches = matches.filter("query_id <> id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by id, their count and the maximum vector length."""
    valid_df = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = valid_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    valid_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    valid_df, metrics = materialize_with_metrics(
        valid_df, rows="count(*)", width="coalesce(max(size(vector)), 0)"
    )
    return valid_df, metrics["rows"], metrics["width"]


def _build_trees(vectors: DataFrame, num_blocks: int, dim: int) -> DataFrame:
    """Hash-partition the vectors into blocks and return one row per block with its cover tree."""

    def build_tree(key: tuple, block: pa.Table) -> pa.Table:
        points = block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        tree = CoverTree.of(block["id"].to_numpy(), points)
        fields = {
            name: pa.ListArray.from_arrays([0, values.size], values.ravel())
            for name, values in tree._asdict().items()
        }
        return pa.table({"block": [key[0].as_py()], **fields})

    padded = F.concat(
        "vector", F.array_repeat(F.lit(0).cast("long"), dim - F.size("vector"))
    ).alias("vector")
    bucketed_df = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias("block"),
        "id",
        padded,
    )
    return group_round_robin(bucketed_df, "block").applyInArrow(
        build_tree, f"block long, {_TREE_SCHEMA}"
    )


def _load_tree(trees: pa.Table, row_index: int) -> CoverTree:
    tree = CoverTree(
        *(trees[name][row_index].values.to_numpy() for name in CoverTree._fields)
    )
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
