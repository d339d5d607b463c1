"""Find the connected components of a similarity graph within each group, without enumerating all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.frames import group_round_robin, get_shuffle_partitions
from quotacast.llm.text_blocks import concat_ranges
from quotacast.operators.joins import broadcast_if_small_with_metrics
from quotacast.session import materialize, materialize_with_metrics

# Given a table of members, returns a predicate that takes two arrays of row indices and flags the similar pairs.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# A member's role in a tile. Probes and peers are compared with the peers and targets that sort after them.
_PROBE, _PEER, _TARGET = 0, 1, 2

# Small tiles are batched together, at roughly this many payload bytes per UDF call.
_BATCH_BYTES = 8 << 20
# Approximate cap on members per chunk, which bounds the number of comparisons even when payloads are tiny.
_CHUNK_MEMBERS = 1024


def find_spanning_links(
    members: DataFrame, test: PairPredicateFactory, chunk_bytes: int
) -> DataFrame:
    """Return links ``a, b`` with the same connected components as the graph of all similar pairs within groups.

    ``members`` has ``group, id, centrality`` and a binary ``payload`` used by ``test``. Pairs that are
    already connected are skipped, so near duplicates cost about one comparison each, and there are
    fewer links than members.

    Large groups are split into chunks of ``chunk_bytes``, and the most central member (the pivot) is
    replicated to every chunk. Members connected to the pivot in their own chunk are transitively connected
    across chunks. Only the remaining members are compared with other chunks, one pair of chunks at a time.
    """
    members, member_metrics = materialize_with_metrics(
        members, bytes="coalesce(sum(length(payload)), 0)"
    )
    group_stats = members.groupBy("group").agg(
        _chunk_count(chunk_bytes).alias("chunks"),
        F.max_by("id", F.struct("centrality", "id")).alias("pivot"),
    )
    large_groups, group_metrics = broadcast_if_small_with_metrics(
        group_stats.filter("chunks > 1"), groups="count(*)"
    )
    chunked = members.join(large_groups, "group", "left").withColumn(
        "chunk", F.coalesce(_assign_chunk("chunks"), F.lit(0))
    )
    with_pivots = chunked.withColumn(
        "tile", F.expr("explode(if(id = pivot, sequence(0, chunks - 1), array(chunk)))")
    )
    links = _link_tiles(
        with_pivots.withColumn("role", F.lit(_PEER)), test, member_metrics["bytes"]
    )
    if group_metrics["groups"]:
        links = materialize(links)
        links = links.unionByName(
            _link_across_chunks(chunked.filter("chunks > 1"), links, test, chunk_bytes)
        )
    return links.selectExpr("id AS a", "root AS b")


def _link_across_chunks(
    chunked: DataFrame, links: DataFrame, test: PairPredicateFactory, chunk_bytes: int
) -> DataFrame:
    """Compare members that ``links`` does not connect to their pivot against every chunk of their group."""
    pivot_links = links.selectExpr("group", "id", "root AS pivot")
    unlinked = materialize(
        chunked.filter("id <> pivot").join(
            pivot_links, ["group", "id", "pivot"], "left_anti"
        )
    )
    chunk_counts = unlinked.groupBy("group", "chunks").agg(
        _chunk_count(chunk_bytes).alias("loose_chunks")
    )
    chunk_counts, metrics = broadcast_if_small_with_metrics(
        chunk_counts, tiles="coalesce(sum(chunks * loose_chunks), 0)"
    )

    def replicate_to_tiles(df: DataFrame, role: int, tiles: Column) -> DataFrame:
        return df.join(chunk_counts, ["group", "chunks"]).withColumns(
            {"role": F.lit(role), "tile": F.explode(tiles)}
        )

    num_chunks = F.col("chunks")
    probe_chunk = _assign_chunk("loose_chunks")
    probes = replicate_to_tiles(
        unlinked,
        _PROBE,
        F.sequence(probe_chunk * num_chunks, (probe_chunk + 1) * num_chunks - 1),
    )
    targets = replicate_to_tiles(
        chunked,
        _TARGET,
        F.sequence("chunk", F.col("loose_chunks") * num_chunks - 1, num_chunks),
    )
    return _link_tiles(
        probes.unionByName(targets), test, 2 * chunk_bytes * metrics["tiles"]
    )


def _chunk_count(chunk_bytes: int) -> Column:
    return F.ceil(
        F.greatest(
            F.sum(F.length("payload")) / chunk_bytes, F.count("*") / _CHUNK_MEMBERS
        )
    )


def _assign_chunk(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "group"), F.col(num_chunks_col))


def _link_tiles(
    rows: DataFrame, test: PairPredicateFactory, total_bytes: int
) -> DataFrame:
    """Return ``group, id, root`` for each member connected to an earlier member of the same tile."""

    def link_batch(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("group", "ascending"),
            ("tile", "ascending"),
            ("role", "ascending"),
        ]
        table = table.sort_by(
            [*sort_keys, ("centrality", "descending"), ("id", "descending")]
        )
        groups, tiles, roles, ids = (
            table[name].to_numpy() for name in ("group", "tile", "role", "id")
        )
        tile_starts = np.flatnonzero(
            np.append(True, (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1]))
        )
        roots = ids[_label_tile_components(tile_starts, roles, test(table))]
        return pa.table({"group": groups, "id": ids, "root": roots}).filter(
            ids != roots
        )

    num_batches = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total_bytes / _BATCH_BYTES)
    )
    batch_id = F.pmod(F.xxhash64("group", "tile"), F.lit(num_batches)).cast("int")
    batches = rows.select(
        batch_id.alias("batch"), "group", "tile", "role", "id", "centrality", "payload"
    )
    return group_round_robin(batches, "batch").applyInArrow(
        link_batch, "group long, id long, root long"
    )


def _label_tile_components(
    tile_starts: np.ndarray, roles: np.ndarray, is_similar: Callable
) -> np.ndarray:
    """Label each row with the first row index of its component within its tile. Vectorised across tiles."""
    tile_ends = np.append(tile_starts[1:], len(roles))
    target_starts = tile_starts + np.add.reduceat(
        roles == _PROBE, tile_starts, dtype=np.int64
    )
    probe_counts = np.add.reduceat(roles != _TARGET, tile_starts, dtype=np.int64)
    parents = np.arange(len(roles))
    for probe_offset in range(probe_counts.max()):
        active = np.flatnonzero(probe_counts > probe_offset)
        probes = tile_starts[active] + probe_offset
        starts = np.maximum(probes + 1, target_starts[active])
        left = np.repeat(probes, tile_ends[active] - starts)
        right = concat_ranges(starts, tile_ends[active] - starts)
        disconnected = _find_roots(parents, left) != _find_roots(parents, right)
        if disconnected.any():
            left = left[disconnected]
            right = right[disconnected]
            is_match = is_similar(left, right)
            _union_components(parents, left[is_match], right[is_match])
    return _find_roots(parents, np.arange(len(roles)))


def _find_roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    roots = parents[rows]
    while ((ancestors := parents[roots]) != roots).any():
        roots = ancestors
    parents[rows] = roots
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
