import re
import zlib

import pyarrow.parquet as pq
import pytest

from quotacast.llm.jobs import document_shards
from quotacast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents, read_rows


def collect_in_slot_order(sharded_df):
    pdf = sharded_df.toArrow().to_pandas().sort_values(["shard", "slot"])
    assert list(pdf.slot) == list(pdf.groupby("shard").cumcount())
    return pdf


def max_shard_imbalance(pdf):
    shard_sizes = pdf.groupby("shard")["size"].sum()
    return (shard_sizes / shard_sizes.mean() - 1).abs().max()


def test_shards_are_balanced_and_duplicates_are_colocated(spark, sample_dir, capsys):
    sharded_df = document_shards(spark, sample_dir)
    pdf = collect_in_slot_order(sharded_df)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(zip(pdf.doc_id, pdf["size"], pdf.text_crc32)) == expected
    assert set(pdf.shard) == set(range(8)) and max_shard_imbalance(pdf) < 0.05
    assert pdf.groupby("text_crc32").shard.nunique().max() == 1
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_splits_skewed_key_across_shards_and_preserves_key_order(spark, tmp_path):
    key_expr = "if(id % 3 = 0, 17, id - 15000) AS key"
    records = spark.range(30_000).selectExpr(
        "id AS doc_id", key_expr, "if(id > 27000, 100, 1 + id % 7) AS size"
    )
    sharded_df = assign_shards(records, 8)
    pdf = collect_in_slot_order(sharded_df)
    assert list(zip(pdf.key, pdf.doc_id)) == sorted(zip(pdf.key, pdf.doc_id))
    assert (
        len(pdf) == 30_000
        and max_shard_imbalance(pdf) < 0.04
        and pdf[pdf.key == 17].shard.nunique() >= 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(pdf.doc_id)


def test_assigns_slots_to_edge_case_records(spark):
    docs = make_documents(
        spark,
        [
            (0, "b"),
            (0, "b"),
            (1, None),
            (None, "ab"),
            (2, ""),
            (3, "a"),
            (4, "é" * 50_000),
        ],
    )
    pdf = collect_in_slot_order(assign_shards(docs, 8, key="text", size="n_chars"))
    assert list(pdf.doc_id.fillna(-1)) == [1, 2, 3, -1, 0, 0, 4]
    assert (
        set(pdf.position) == set(pdf.range) == {"extra"}
        and pdf.shard.between(0, 7).all()
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    docs = make_documents(spark, []).selectExpr("*", "0.5D AS fraction")
    assert assign_shards(docs, 8, key="text", size="n_chars").collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)
    with pytest.raises(TypeError, match="whole numbers"):
        assign_shards(docs, 8, key="fraction")


def test_splits_heavily_duplicated_row_across_shards(spark):
    records = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 17, id) AS doc_id", "xxhash64(doc_id) AS key", "5 AS size"
    )
    pdf = collect_in_slot_order(assign_shards(records, 8))
    assert list(zip(pdf.key, pdf.doc_id)) == sorted(
        (row.key, row.doc_id) for row in records.collect()
    )
    assert set(pdf.shard) == set(range(8)) and max_shard_imbalance(pdf) < 0.04
