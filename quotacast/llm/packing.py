"""Pack documents into training sequences with first-fit decreasing bin packing (Johnson 1974).

A document is split only if it exceeds the sequence length. The chunks are hash-partitioned into
groups of bounded size, which are packed independently. Every group has the same length distribution,
so this is nearly as efficient as packing the whole corpus at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotacast.llm.frames import group_round_robin, stored, text_or_empty, salt_hot_keys
from quotacast.llm.text_blocks import (
    TextBlock,
    split_bytes,
    counts_to_offsets,
    concat_ranges,
)
from quotacast.llm.tokens import Encoder, Vocabulary
from quotacast.operators.joins import broadcast_if_small_with_metrics

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Returns a stored table of ``doc_id, start, length, doc_tokens, ids, ids_crc32``, with ``ids`` encoded
    as little-endian uint32. A null or empty text yields only the EOS token, and invalid UTF-8 bytes are
    replaced with U+FFFD. Rows are chunked independently, so duplicate rows produce duplicate chunks.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in TextBlock.of(batch["text"]).blocks():
                token_ids, offsets = encoder.encode(texts)
                yield _build_chunk_batch(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
                doc_ids = doc_ids[texts.size :]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    chunks = texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return stored(chunks.withColumn("ids_crc32", F.crc32("ids")), "pieces")


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Requires ``doc_id, start, length, ids_crc32`` and passes all other columns through, so drop ``ids``
    if only the layout is needed. Offsets start at 0 with no gaps. Sequence ids are unique but not
    consecutive. The layout depends on the rows and the seed, not on row order or partitioning, unless
    duplicate chunks push a group past twice ``group_pieces``; that group is redistributed by row number.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_groups = max(1, math.ceil(chunks.count() / group_pieces))
    chunk_hash = F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed))
    hashed = chunks.select(
        F.struct("*").alias("piece"), "length", chunk_hash.alias("draw")
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        longest_first = np.lexsort((group["draw"].to_numpy(), -lengths))
        bins, offsets = np.empty((2, len(lengths)), np.int64)
        bins[longest_first], offsets[longest_first] = first_fit(
            lengths[longest_first].tolist(), capacity
        )
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": bins * num_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    grouped = group_round_robin(
        _assign_groups(hashed, num_groups, 2 * group_pieces), "group"
    )
    schema = (
        StructType([hashed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return grouped.applyInArrow(pack_group, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def build_padded_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad packed chunks into ``sequence_id, ids, boundaries`` (each chunk's end offset)."""
    sorted_chunks = F.sort_array(
        F.collect_list(
            F.struct((F.col("offset") + F.col("length")).alias("end"), "ids")
        )
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.end").alias("boundaries")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the first bin with enough space, and return the bins and offsets.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding a bin and updating the tree are both O(log n).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"An item of {max(lengths)} does not fit into bins of {capacity}."
        )
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _assign_groups(
    chunks: DataFrame, num_groups: int, max_group_size: int
) -> DataFrame:
    """Assign each chunk a ``group`` by hash, salting groups larger than ``max_group_size`` across all groups."""

    def hash_to_group(hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(num_groups)).cast("int")

    chunks = chunks.withColumn("group", hash_to_group(F.col("draw")))
    oversized_groups, metrics = broadcast_if_small_with_metrics(
        chunks.groupBy("group").count().filter(F.col("count") > max_group_size),
        groups="count(*)",
    )
    if not metrics["groups"]:
        return chunks
    with_counts = chunks.join(oversized_groups, "group", "left")
    is_oversized = F.col("count").isNotNull()
    return salt_hot_keys(
        with_counts,
        is_oversized,
        "group",
        lambda row_number: hash_to_group(F.xxhash64(row_number)),
    ).drop("count")


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    token_bytes = split_bytes(
        token_ids.astype("<u4", copy=False), 4 * counts_to_offsets(lengths)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
