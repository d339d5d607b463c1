"""Jobs that each run a corpus operator on a directory of tables and return a compact report.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.functions.frames import with_column_computed_once
from quotacast.llm.decontamination import find_contamination
from quotacast.llm.frames import text_or_empty
from quotacast.llm.languages import train_language_model
from quotacast.llm.near_duplicates import (
    SignatureJoinConfig,
    find_near_duplicate_components,
)
from quotacast.llm.packing import tokenize_and_chunk, pack
from quotacast.llm.personal_data import IDENTIFIERS, TERM_KIND, find_personal_data
from quotacast.llm.quality import co_train
from quotacast.llm.secret_scans import BASE_RULES, DEFAULT_RULES, find_secrets
from quotacast.llm.sharding import assign_shards
from quotacast.llm.spans import kind_sort_key, format_spans, filter_by_kind, sort_spans
from quotacast.llm.tokens import Vocabulary
from quotacast.llm.vector_search import quantise, top_k
from quotacast.sources.store import Store

QUALITY_TARGETS = ("quality", "toxic")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Vocabulary.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def is_acceptable(scores: Column) -> Column:
    """Return whether a document's quality score is at least 0.5 and its toxicity score is at most 0.5."""
    return (scores.quality.combined >= 0.5) & (scores.toxic.combined <= 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    _, scored = co_train(docs, labels, QUALITY_TARGETS)
    return scored.select(
        "doc_id",
        F.col("scores.quality.text").alias("text_score"),
        F.col("scores.quality.metadata").alias("metadata_score"),
        F.col("scores.quality.combined").alias("quality_score"),
        F.col("scores.toxic.combined").alias("toxic_score"),
        is_acceptable(F.col("scores")).alias("kept"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = train_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.8, and whether to keep it."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), SignatureJoinConfig(shingle_words)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the matching benchmark items."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal identifiers and of terms that could reveal them."""
    kinds = [identifier.kind for identifier in IDENTIFIERS]
    annotated = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _build_span_report(
        annotated,
        sort_spans(
            F.col("spans"), kind_sort_key([*kinds, TERM_KIND]), lambda span: span.start
        ),
        kinds,
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans. Given the ``ledger_dir`` of a previous run, only new texts are scanned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = find_secrets(docs, Store(spark, ledger_dir))
    spans = sort_spans(
        F.col("secrets"),
        lambda span: span.start,
        kind_sort_key([rule.kind for rule in DEFAULT_RULES]),
    )
    return _build_span_report(annotated, spans, [rule.kind for rule in BASE_RULES])


def packed_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return the position of each chunk."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_file)
    )
    return pack(chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"))


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keyed by text hash so duplicates are co-located."""
    text = text_or_empty()
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    sharded = assign_shards(records, num_shards).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.expr("int(NULL)")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are first quantised to integer multiples of 1/1024, which makes scores and ties exact.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantise(F.col("embedding"), 1024).alias("vector")
    )
    matches = top_k(
        vectors.filter(F.col("id") % query_every == 0), vectors, k, skip_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def _build_span_report(
    docs: DataFrame, sorted_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, a span count per base kind, a digest of those spans, and all spans formatted as text."""
    spans = F.col("ordered")
    return with_column_computed_once(docs, "ordered", sorted_spans).select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
