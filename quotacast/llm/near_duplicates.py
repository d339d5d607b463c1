"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative, however many there are.
2. Each set is indexed by the (coordinate, value) pairs of its signature. If two signatures of K
   coordinates collide T times, one collision is among the K - T + 1 shortest posting lists of both
   (the prefix filter of Chaudhuri, Ganti and Kaushik 2006). Only those lists are merged. Long lists
   are skipped, and a candidate's collisions in them are counted directly from its signature
   (as in DivideSkip; Li, Lu and Lu 2008).
3. Pairs with at least T collisions are connected into candidate groups. Within a group, these pairs
   are verified on their full shingle sets, so only the candidates' texts are read a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.llm.components import connected_components
from quotacast.llm.frames import prepare_for_skew_join, stored
from quotacast.llm.linking import find_spanning_links
from quotacast.llm.shingles import (
    compute_match_threshold,
    build_shingle_sets,
    compute_minhash_signatures,
)
from quotacast.llm.text_blocks import TextBlock, counts_to_offsets, apply_text_kernel
from quotacast.operators.joins import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)
from quotacast.session import materialize

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, keys array<long>, sketch binary"


@dataclass(frozen=True)
class SignatureJoinConfig:
    """Similarity criteria and tuning options for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``similarity``. There are no false positives. A pair exactly at the threshold is missed
    with probability at most ``miss_rate``, and more similar pairs far less often.
    Each call compares about ``list_chunk_bytes`` of signatures or ``family_chunk_bytes`` of shingles
    from one group; these two settings only affect how the work is partitioned.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    list_chunk_bytes: int = 64 << 10
    family_chunk_bytes: int = 4 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must lie in (0, 1]."
            )

    @property
    def min_collisions(self) -> int:
        return compute_match_threshold(
            self.coordinates, self.similarity, self.miss_rate
        )


def find_near_duplicate_components(
    docs: DataFrame, config: SignatureJoinConfig = SignatureJoinConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that document.
    Words are split on ASCII whitespace, and A-Z are lowercased. Texts that are null or contain no words
    have no shingles and are never linked. Rows sharing a ``doc_id`` are treated as one document, but all
    are returned. A row with a null id takes the component of an identical shingle set if one exists;
    otherwise it is kept with a null component. Other columns are ignored.
    """

    def compute_signatures(texts: TextBlock) -> dict:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        keys = compute_minhash_signatures(shingle_sets, config.coordinates)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "keys": pa.FixedSizeListArray.from_arrays(keys.ravel(), config.coordinates),
            "sketch": _build_sketches(keys),
        }

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = docs.select(
        "doc_id",
        apply_text_kernel(compute_signatures, "text", _SIGNATURE_SCHEMA).alias(
            "signed"
        ),
    ).select("doc_id", "signed.*")
    signatures = stored(signatures, "signatures")
    by_digest = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest"
    )
    min_doc_id = F.min("doc_id").alias("id")
    distinct_sets = materialize(
        by_digest.agg(
            min_doc_id, F.first("keys").alias("keys"), F.first("sketch").alias("sketch")
        )
    )
    components = connected_components(
        _find_verified_links(
            _join_member_texts(
                docs, signatures, _find_candidate_groups(distinct_sets, config)
            ),
            config,
        )
    )
    with_set_ids = signatures.select("doc_id", "n_shingles", "digest").join(
        prepare_for_skew_join(by_digest.agg(min_doc_id)), "digest", "left"
    )
    return (
        with_set_ids.join(components, "id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SignatureJoinConfig = SignatureJoinConfig()
) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each component, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated. Rows with a null id are always kept.
    """
    doc_status = (
        find_near_duplicate_components(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = broadcast_if_small(
        doc_status.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    deduplicated = docs.join(
        duplicate_ids.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(docs.columns)
    )


def _compute_prefixes(
    distinct_sets: DataFrame, config: SignatureJoinConfig
) -> DataFrame:
    """Compute each set's ``prefix`` (shared posting lists only) and ``centrality`` (collisions with all sets)."""
    postings = distinct_sets.select("id", F.explode("keys").alias("key"))
    shared_lists = (
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    by_set = postings.join(prepare_for_skew_join(shared_lists), "key").groupBy("id")
    sorted_lists = by_set.agg(
        F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"),
        F.sum("length").alias("centrality"),
    )
    # Singleton posting lists are the shortest, so each takes up a prefix slot even though it was filtered out.
    prefix_length = F.size("lists") - config.min_collisions + 1
    return sorted_lists.filter(prefix_length > 0).select(
        "id", "centrality", F.slice("lists.key", 1, prefix_length).alias("prefix")
    )


def _find_candidate_groups(
    distinct_sets: DataFrame, config: SignatureJoinConfig
) -> DataFrame:
    """Return ``group, id, centrality`` for sets connected by pairs with at least ``min_collisions`` collisions."""
    prefixes = materialize(
        _compute_prefixes(distinct_sets, config).join(
            distinct_sets.select("id", "sketch").hint("merge"), "id"
        )
    )
    members = prefixes.selectExpr(
        "explode(prefix) AS group", "id", "centrality", "sketch AS payload"
    )
    links = find_spanning_links(
        members,
        lambda table: _make_collision_predicate(_get_payloads(table), config),
        config.list_chunk_bytes,
    )
    return (
        connected_components(links)
        .join(prefixes, "id")
        .selectExpr("component AS group", "id", "centrality")
    )


def _join_member_texts(
    docs: DataFrame, signatures: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join ``text`` onto ``candidates``. Duplicate rows are dropped, as they would all hash to the same chunk."""
    duplicate_flags = signatures.groupBy(F.col("doc_id").alias("id")).agg(
        (F.count("*") > 1).alias("repeated")
    )
    candidates, metrics = broadcast_if_small_with_metrics(
        candidates.join(duplicate_flags, "id"), repeated="count_if(repeated)"
    )
    texts = docs.withColumnRenamed("doc_id", "id").join(candidates, "id")
    if metrics["repeated"]:
        texts = texts.filter("NOT repeated").unionByName(
            texts.filter("repeated").distinct()
        )
    return texts.drop("repeated")


def _find_verified_links(
    candidates: DataFrame, config: SignatureJoinConfig
) -> DataFrame:
    def build_payloads(texts: TextBlock) -> dict:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        sketches = _build_sketches(
            compute_minhash_signatures(shingle_sets, config.coordinates)
        )
        return {
            "payload": [
                sketch + shingles.tobytes()
                for sketch, shingles in zip(sketches, shingle_sets)
            ]
        }

    members = candidates.withColumn(
        "payload", apply_text_kernel(build_payloads, "text", "payload binary").payload
    ).drop("text")
    return find_spanning_links(
        members,
        lambda table: _make_jaccard_predicate(_get_payloads(table), config),
        config.family_chunk_bytes,
    )


def _build_sketches(keys: np.ndarray) -> list[bytes]:
    """Truncate each signature coordinate to one byte. Equal values stay equal, so no collision is missed."""
    return [row.tobytes() for row in keys.astype(np.uint8)]


def _get_payloads(table: pa.Table) -> np.ndarray:
    return table["payload"].to_numpy()


def _make_collision_predicate(
    payloads: np.ndarray, config: SignatureJoinConfig
) -> Callable:
    sketch_size = config.coordinates
    min_collisions = config.min_collisions
    sketches = np.frombuffer(
        b"".join(payload[:sketch_size] for payload in payloads), np.uint8
    ).reshape(-1, sketch_size)
    return (
        lambda left, right: (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.int16
        )
        >= min_collisions
    )


def _make_jaccard_predicate(
    payloads: np.ndarray, config: SignatureJoinConfig
) -> Callable:
    has_enough_collisions = _make_collision_predicate(payloads, config)
    numerator, denominator = (
        Fraction(config.similarity).limit_denominator().as_integer_ratio()
    )
    shingle_sets = [
        np.frombuffer(payload[config.coordinates :], np.uint64) for payload in payloads
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), counts_to_offsets(sizes)[1:-1])
    in_probe = np.zeros(len(encoded.dictionary), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_size = np.minimum(sizes[left], sizes[right])
        max_size = np.maximum(sizes[left], sizes[right])
        candidates = np.flatnonzero(
            (min_size > 0)
            & (denominator * min_size >= numerator * max_size)
            & has_enough_collisions(left, right)
        )
        overlap = np.zeros(len(left), np.int64)
        probes, probe_starts = np.unique(left[candidates], return_index=True)
        for probe, pairs in zip(probes, np.split(candidates, probe_starts[1:])):
            in_probe[codes[probe]] = True
            is_shared = in_probe.take(
                np.concatenate([codes[target] for target in right[pairs]])
            )
            overlap[pairs] = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[right[pairs]])[:-1], dtype=np.int32
            )
            in_probe[codes[probe]] = False
        return (overlap > 0) & (
            denominator * overlap >= numerator * (min_size + max_size - overlap)
        )

    return is_similar
