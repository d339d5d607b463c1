"""Detect benchmark contamination in a corpus using multi-pattern matching (Wu and Manber 1994).

Matching operates on words. The last two words of the search window index a shift table, which gives the
distance the window can advance without missing a match. On a zero shift, the same two words select a
bucket of benchmark windows, which are filtered by prefix hash and then verified by exact comparison.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotacast.llm.frames import (
    content_hash,
    group_round_robin,
    prepare_for_skew_join,
    text_or_empty,
)
from quotacast.llm.text_blocks import (
    TextBlock,
    group_values_by_row,
    offsets_to_row_indices,
    apply_text_kernel,
    concat_ranges,
)
from quotacast.llm.words import NON_ALPHANUMERIC, Words, mix64

_CONTAMINATION_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_HITS_SCHEMA = pa.schema(
    {
        "address": pa.binary(),
        "hits": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)
# Maximum number of benchmark parts per tile. A tile also holds about that many parts' worth of corpus bytes.
_PARTS_PER_TILE = 16
_BLOCK_WORDS = 2
# A text block is split into spans of this many words, each with its own cursor. All cursors advance together.
_SPAN_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a ``contamination`` struct column to ``docs``, replacing any existing column of that name.

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. Text is split into words on non-alphanumeric ASCII characters,
    and A-Z is lowercased. The struct contains:

    - ``n_words``, the word count (0 for null text), and ``n_hit``, the number of words in any matching window;
    - ``hits``, the spans of matched words, as word offsets with an exclusive end;
    - ``items``, the distinct ids of the matching items, sorted as strings.

    Each row is searched in full and independently, so duplicate rows are preserved. Items with no words
    never match, and items with a null id produce hits but are not listed. A benchmark of up to ``part_bytes``
    is collected to the driver and matched during the scan. A larger one is never collected: each task
    indexes one part of that size at a time and uses it to search a block of the corpus.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    items = items.where(F.col("text").isNotNull())
    num_parts = math.ceil(_count_text_bytes(items) / part_bytes)
    # With an empty index, the scan only counts words.
    scan_index = BenchmarkIndex.of(
        (items.limit(0) if num_parts > 1 else items).toArrow(), window_words
    )
    annotated = docs.withColumn(
        "contamination",
        apply_text_kernel(scan_index.search, "text", _CONTAMINATION_SCHEMA),
    )
    if num_parts > 1:
        annotated = _with_hits(
            annotated,
            _find_hits_tiled(docs, items, window_words, num_parts, part_bytes),
        )
    contamination = F.col("contamination")
    summary = contamination.withField(
        "items", F.sort_array(F.array_distinct(contamination["items"]))
    )
    return annotated.withColumn(
        "contamination",
        summary.withField("n_hit", _count_covered_words(contamination.hits)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, leaving the other rows unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(rows, benchmark, window_words)
        .where("contamination.n_hit = 0")
        .select("row.*")
    )


def _count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _find_hits_tiled(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    num_parts: int,
    part_bytes: int,
) -> DataFrame:
    """Search each text block against each part group, returning ``address, hits, items`` per matching text and part."""

    def search_tile(tile_texts: pa.Table, tile_items: pa.Table) -> pa.Table:
        batches = list(TextBlock.of(tile_texts["text"].combine_chunks()).blocks())
        hits = [_HITS_SCHEMA.empty_table()]
        for part in pc.unique(tile_items["part"]) if batches else ():
            index = BenchmarkIndex.of(
                tile_items.filter(pc.equal(tile_items["part"], part)), window_words
            )
            results = pa.concat_tables(
                pa.table(index.search(batch)) for batch in batches
            )
            results = (
                results.append_column("address", tile_texts["address"])
                .select(_HITS_SCHEMA.names)
                .cast(_HITS_SCHEMA)
            )
            hits.append(
                results.filter(pc.greater(pc.list_value_length(results["hits"]), 0))
            )
        return pa.concat_tables(hits)

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("text"), F.lit(num_buckets))

    texts = docs.select(content_hash().alias("address"), text_or_empty().alias("text"))
    num_groups = math.ceil(num_parts / _PARTS_PER_TILE)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(
            _count_text_bytes(texts) / (_PARTS_PER_TILE * part_bytes),
            parallelism / num_groups,
        )
    )
    texts = (
        texts.distinct()
        .withColumn("block", hash_to_bucket(num_blocks))
        .withColumn("group", explode_buckets(num_groups))
    )
    items = items.withColumn("part", hash_to_bucket(num_parts)).withColumn(
        "group", F.col("part") % num_groups
    )
    items = items.withColumn("block", explode_buckets(num_blocks))
    tile_id = (F.col("group") * num_blocks + F.col("block")).cast("int")
    left, right = (
        group_round_robin(side.withColumn("tile", tile_id), "tile")
        for side in (texts, items)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, from_arrow_schema(_HITS_SCHEMA)
    )


def _with_hits(annotated: DataFrame, hits: DataFrame) -> DataFrame:
    by_text = hits.groupBy("address")
    merged_hits = by_text.agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "items"))
    )
    rows = annotated.select(F.struct("*").alias("row"), content_hash().alias("address"))
    row = F.col("row")
    for name in ("hits", "items"):
        combined = F.concat(
            F.col(f"row.contamination.{name}"), F.coalesce(name, F.array())
        )
        row = row.withField(f"contamination.{name}", F.sort_array(combined))
    return (
        rows.join(prepare_for_skew_join(merged_hits), "address", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words in the union of the spans, which must be sorted by start."""

    def add_span(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc.end, hit.end)
        return F.struct(
            (acc.words + end - F.greatest(acc.end, hit.start)).alias("words"),
            end.alias("end"),
        )

    return F.aggregate(
        hits,
        F.expr("named_struct('words', 0L, 'end', 0L)"),
        add_span,
        lambda acc: acc.words,
    )


class WindowIndex(NamedTuple):
    """Lookup tables for all windows of one length, kept separate so short items do not slow down longer ones.

    Windows are deduplicated. ``keys`` is sorted and stores the suffix hash in the high 32 bits, so each
    bucket is a contiguous range. Window ``w`` starts at word ``starts[w]`` of the benchmark and belongs to
    ``items[item_offsets[w]:item_offsets[w + 1]]``.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(
        cls, words: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> WindowIndex:
        block_size = min(_BLOCK_WORDS, length)
        shifts = np.full(
            1 << (16 * len(starts)).bit_length(),
            min(length - block_size + 1, 255),
            np.uint8,
        )
        for offset in range(length - block_size + 1):
            shifts[_hash_ngrams(hashes, starts + offset, block_size) % len(shifts)] = (
                min(length - block_size - offset, 255)
            )
        keys = _compute_window_keys(hashes, starts, length)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        duplicates = duplicates[
            _match_exactly(
                words, starts[duplicates], words, starts[duplicates - 1], length
            )
        ]
        unique_indices = np.delete(np.arange(len(keys)), duplicates)
        items = np.searchsorted(words.offsets, starts, "right") - 1
        return cls(
            length,
            shifts,
            keys[unique_indices],
            starts[unique_indices],
            items,
            np.append(unique_indices, len(keys)),
        )

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window positions that the shift table cannot skip."""
        block_size = min(_BLOCK_WORDS, self.length)
        num_positions = len(hashes) - self.length + 1
        cursors = np.arange(0, num_positions, _SPAN_WORDS)
        limits = np.minimum(cursors + _SPAN_WORDS, num_positions)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_ngrams(hashes, cursors + self.length - block_size, block_size)
                % len(self.shifts)
            ]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(positions)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text position, window) pairs whose suffix and prefix hashes both match."""
        positions = self.stops(hashes)
        keys = _compute_window_keys(hashes, positions, self.length)
        first_indices = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first_indices
        return np.repeat(positions, counts), concat_ranges(first_indices, counts)


class BenchmarkIndex(NamedTuple):
    """A search index over benchmark items."""

    item_ids: pa.Array
    words: Words
    tables: list[WindowIndex]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkIndex:
        words = Words.of(TextBlock.of(items["text"].combine_chunks()), NON_ALPHANUMERIC)
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        tables = []
        lengths = np.minimum(word_counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1][lengths == length],
                word_counts[lengths == length] - length + 1,
            )
            tables.append(WindowIndex.of(words, hashes, starts, length))
        return cls(items["item_id"].combine_chunks(), words, tables)

    def search(self, texts: TextBlock) -> dict:
        words = Words.of(texts, NON_ALPHANUMERIC)
        hashes = words.hashes()
        word_to_row = offsets_to_row_indices(words.offsets)
        is_hit = np.zeros(len(hashes), bool)
        pair_keys = [word_to_row[:0]]
        stride = len(self.item_ids) + 1
        for table in self.tables:
            positions, windows = table.candidates(hashes)
            is_match = _match_exactly(
                words, positions, self.words, table.starts[windows], table.length
            )
            is_match &= (
                word_to_row[positions] == word_to_row[positions + table.length - 1]
            )
            for offset in range(table.length):
                is_hit[positions[is_match] + offset] = True
            rows, windows = np.divmod(
                np.unique(
                    word_to_row[positions[is_match]] * len(table.keys)
                    + windows[is_match]
                ),
                len(table.keys),
            )
            counts = table.item_offsets[windows + 1] - table.item_offsets[windows]
            pair_keys.append(
                np.repeat(rows, counts) * stride
                + table.items[concat_ranges(table.item_offsets[windows], counts)]
            )
        rows, items = np.divmod(np.unique(np.concatenate(pair_keys)), stride)
        ids = self.item_ids.take(items)
        ids_by_row = group_values_by_row(
            rows[ids.is_valid().to_numpy(zero_copy_only=False)],
            ids.drop_null(),
            texts.size,
        )
        return {
            "n_words": np.diff(words.offsets),
            "hits": _build_hit_spans(is_hit, words.offsets, word_to_row),
            "items": ids_by_row,
        }


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = mix64(combined + hashes[starts + offset])
    return combined


def _compute_window_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    prefix_len = length - min(_BLOCK_WORDS, length)
    return (
        _hash_ngrams(hashes, starts + prefix_len, length - prefix_len) << 32
        | _hash_ngrams(hashes, starts, prefix_len) >> 32
    )


def _match_exactly(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_match = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_match &= pc.equal(
            left.spelled(left_starts + offset), right.spelled(right_starts + offset)
        ).to_numpy(zero_copy_only=False)
    return is_match


def _build_hit_spans(
    is_hit: np.ndarray, offsets: np.ndarray, word_to_row: np.ndarray
) -> pa.Array:
    """Return the maximal spans of consecutive matched words for each text."""
    is_boundary = np.diff(is_hit, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_hit & is_boundary[:-1])
    ends = np.flatnonzero(is_hit & is_boundary[1:]) + 1
    rows = word_to_row[starts]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return group_values_by_row(rows, spans, len(offsets) - 1)
