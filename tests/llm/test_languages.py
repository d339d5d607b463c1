import zlib

import numpy as np
import pytest

from quotacast.llm.byte_network import ByteNetwork
from quotacast.llm.jobs import document_languages
from quotacast.llm.languages import TrainingConfig, train_language_model
from tests.llm.corpus import make_documents, random_text, read_rows

FAST_TRAINING = TrainingConfig(steps=60, max_documents=30)


def random_greek_text(seed, n_words):
    return random_text(seed, n_words).translate(
        str.maketrans("aeioudklmnrst", "αειουδκλμνρστ")
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(random_text(seed, 50), "la") for seed in range(200)] + [
        (random_greek_text(seed, 50), "el") for seed in range(5)
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("123", "xx"), ("word", None)], "text string, lang string"
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs_by_id = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(docs_by_id)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_identify_uses_full_text_and_returns_undetermined_without_letters(
    spark, labelled
):
    mostly_greek = f"{random_text(1000, 5000)} {random_greek_text(1001, 100_000)}"
    texts = [
        None,
        "",
        "12 + 3 \N{GRINNING FACE}",
        random_text(1002, 3),
        random_greek_text(1003, 3),
        mostly_greek,
        (5, mostly_greek),
    ]
    rows = (
        train_language_model(labelled, FAST_TRAINING)
        .identify(make_documents(spark, texts))
        .collect()
    )
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "la",
        "el",
        "el",
        "el",
    ]
    assert [row.score > 0.5 for row in rows] == [False] * 3 + [True] * 4 and rows[
        0
    ].score == 0


def test_model_is_independent_of_row_order_and_duplicates(labelled):
    model_a, model_b = (
        train_language_model(df, FAST_TRAINING)
        for df in (labelled, labelled.union(labelled).repartition(7))
    )
    assert model_a.languages == model_b.languages == ("el", "la")
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_model_trained_without_labels_predicts_undetermined(spark, labelled):
    model = train_language_model(labelled.limit(0))
    assert model.identify(make_documents(spark, ["word"])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert model.identify(make_documents(spark, [])).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.random(3, (1, 3), 2, 2, rng))
    )
    windows = rng.integers(6, size=(4, 9), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])

    def loss(field, delta):
        perturbed_network = network._replace(**{field: getattr(network, field) + delta})
        return -np.log(
            perturbed_network.probabilities(windows)[range(4), labels]
        ).mean()

    for field, gradient in zip(network._fields, network.gradients(windows, labels)):
        delta = (
            1e-6
            * rng.normal(size=gradient.shape)
            * (network.mask if field == "filters" else 1)
        )
        assert (loss(field, delta) - loss(field, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
