"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return rows of ``documents`` and preserve the input columns, including any extra
ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.llm.decontamination import drop_contaminated
from quotacast.llm.jobs import (
    QUALITY_TARGETS,
    is_acceptable,
    read_table,
    read_vocabulary,
)
from quotacast.llm.near_duplicates import drop_near_duplicates
from quotacast.llm.packing import tokenize_and_chunk, pack
from quotacast.llm.quality import co_train
from quotacast.llm.secret_scans import find_secrets, redacted
from quotacast.session import new_work_path
from quotacast.sources.files import write_once
from quotacast.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality or toxic documents using classifiers co-trained on ``labels``.

    All rows are kept if there are no labels. Rows are scored independently, so duplicates get the
    same result. Null text is treated as empty.
    """
    model, _ = co_train(docs, read_table(spark, sf_dir, "labels"), QUALITY_TARGETS)
    input_df = docs.select(F.struct("*").alias("row"), "text", *model.metadata_columns)
    return model.score(input_df).filter(is_acceptable(F.col("scores"))).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Matching uses a similarity threshold of 0.8 on five-word shingles. Texts without words never
    match other documents, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with ``benchmark`` or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scanned_df = find_secrets(
        docs.select(F.struct("*").dropFields("text").alias("row"), "text"), Store(spark)
    )
    scanned_df = scanned_df.withColumn(
        "text", redacted(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    redacted_df = scanned_df.withColumn(
        "row", F.col("row").withField("n_chars", n_chars)
    )
    return redacted_df.select("row.*", "text").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and packed sequence position. Null text is treated as empty."""
    return pack(tokenize_and_chunk(docs, read_vocabulary()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    Pass the ``output_dir`` of an interrupted run over the same tables to resume after its last completed stage.
    """
    base_dir = output_dir or new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_once(
            spark,
            f"{base_dir}/{name}",
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
