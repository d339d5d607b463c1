"""Tests for the quality classifier. The low-quality texts here are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotacast.llm.jobs import QUALITY_TARGETS, is_acceptable, read_table
from quotacast.llm.logistic import fit_calibrated
from quotacast.llm.quality import CoTrainingConfig, co_train
from tests.llm.corpus import make_documents, random_text


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_table(spark, large_dir, "labels")
    _, scored_df = co_train(docs, labels.filter("doc_id % 3 > 0"), QUALITY_TARGETS)
    classified_df = scored_df.withColumn("kept", is_acceptable(F.col("scores")))
    rows = classified_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert scored_df.count() == docs.count()
    for target in QUALITY_TARGETS:
        y_true, scores = np.array(
            [(row[target], row.scores[target].combined) for row in rows]
        ).T
        assert (
            np.mean(y_true == (scores > 0.5)) > 0.98
            and np.mean((y_true - scores) ** 2) < 0.02
        )
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) > 0.99


def test_text_view_learns_unlabelled_spam_pattern_from_metadata_pseudo_labels(spark):
    def make_row(doc_id):
        text = random_text(doc_id, 80)
        variants = [
            (text, "library"),
            (text, "library"),
            (text.upper(), "farm"),
            (text.replace(" ", "#$%"), "farm"),
        ]
        return doc_id, *variants[doc_id % 4]

    docs = spark.createDataFrame(
        [make_row(doc_id) for doc_id in range(800)],
        "doc_id long, text string, source string",
    )
    labels = docs.filter("doc_id < 400 AND doc_id % 4 < 3").selectExpr(
        "doc_id", "source = 'library' AS quality"
    )

    def train_and_score_spam(exchanges):
        model, scored_df = co_train(
            docs, labels, training=CoTrainingConfig(("source",), exchanges=exchanges)
        )
        return (
            model,
            scored_df.filter("doc_id % 4 = 3")
            .agg(F.avg("scores.quality.text"))
            .first()[0],
        )

    (_, baseline_score), (model, co_trained_score) = train_and_score_spam(
        0
    ), train_and_score_spam(2)
    assert (
        baseline_score > 0.5 > 0.1 > co_trained_score
        and min(model.pseudo_labels.values()) > 0
    )


def test_scoring_handles_edge_case_documents_and_labels(spark):
    texts = [
        *(random_text(seed, 60) for seed in range(20)),
        *(f"SPAM{seed}!! " * 60 for seed in range(20)),
    ]
    docs = make_documents(
        spark,
        [*texts, None, "", random_text(99, 200_000), (0, texts[0]), (None, "word")],
    )
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "web"))
    valid_labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    labels = spark.createDataFrame(
        [*valid_labels, (0, 1), (1, 0), (2, None), (999, 1), (None, 0)],
        "doc_id long, quality int",
    )
    model, scored_df = co_train(docs, labels, training=CoTrainingConfig(exchanges=1))
    rescored_rows = model.score(docs).collect()
    assert set(scored_df.collect()) == {
        (row.doc_id, row.scores) for row in rescored_rows
    }
    scores = [row.scores.quality.combined for row in rescored_rows]
    assert (
        len(scores) == 45
        and min(scores[:20]) > 0.5 > max(scores[20:40])
        and all(0 <= s <= 1 for s in scores)
    )


@pytest.mark.parametrize("seed", range(5))
def test_uninformative_features_score_near_base_rate(seed):
    rng = np.random.default_rng(seed)
    features = rng.random((300, 100)) < 0.3
    labels = (rng.random(300) < 0.7).astype(int)
    model = fit_calibrated(features, labels, trusted=300, penalty=0.3)
    assert (
        np.abs(1 / (1 + np.exp(-(features @ model.weights + model.bias))) - 0.7).mean()
        < 0.1
    )


def test_pseudo_labels_are_independent_of_partitioning(spark):
    rows = [(doc_id, random_text(doc_id, 40), "library") for doc_id in range(0, 600, 2)]
    rows += [
        (doc_id, random_text(doc_id, 40).upper(), "farm") for doc_id in range(1, 600, 2)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "source = 'library' AS quality"
    )
    config = CoTrainingConfig(("source",), exchanges=1, examples_per_class=20)
    (model, single_partition_df), (_, multi_partition_df) = (
        co_train(docs.repartition(n), labels, training=config) for n in (1, 11)
    )
    assert set(model.pseudo_labels.values()) == {40} and sorted(
        single_partition_df.collect()
    ) == sorted(multi_partition_df.collect())
