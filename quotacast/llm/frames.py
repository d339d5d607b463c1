"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quotacast.session import materialize, new_work_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory. Unlike a checkpoint, this allows column pruning."""
    spark = df.sparkSession
    path = new_work_path(spark, purpose)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def content_hash(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes. Null is hashed as the empty string."""
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by an int column that numbers similarly sized groups, assigning them to partitions round-robin.

    Hash partitioning so few groups would give some tasks several and others none, and Spark would
    coalesce partitions that are small in bytes but expensive to process.
    """
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_id_col
    ).groupBy(group_id_col)


def salt_hot_keys(
    df: DataFrame,
    is_hot: Column,
    key_col: str,
    make_salted_key: Callable[[Column], Column],
) -> DataFrame:
    """Salt ``key_col`` with a unique row id where ``is_hot`` is true, since hashing cannot separate identical rows.

    Only the salted rows are checkpointed, which keeps their ids stable across task retries.
    """
    salted_df = materialize(
        df.filter(is_hot).withColumn(
            key_col, make_salted_key(F.monotonically_increasing_id())
        )
    )
    return df.filter(~is_hot).unionByName(salted_df)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back on its grouping key to rows that may be skewed on that key.

    Spark only splits skewed partitions if it shuffled both sides for the join. A no-op ``coalesce``
    hides the fact that this side is already partitioned by the key, which forces that shuffle.
    """
    return aggregated_df.coalesce(2**31 - 1).hint("merge")
