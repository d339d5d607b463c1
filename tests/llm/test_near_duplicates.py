import random

import numpy as np
import pytest

from quotacast.llm import linking
from quotacast.llm.components import connected_components
from quotacast.llm.linking import find_spanning_links
from quotacast.llm.near_duplicates import (
    SignatureJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from quotacast.llm.shingles import compute_match_threshold, compute_minhash_signatures
from tests.llm.corpus import (
    reference_connected_components,
    make_documents,
    brute_force_near_duplicates,
    random_text,
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Shuffled corpus for near-duplicate detection.

    Includes many variants of one text above and below the similarity threshold, a chain of
    successive edits, exact duplicates, texts sharing a passage, and edge cases.
    """
    base = random_text(1, 200)
    chain = [random_text(2, 200)]
    passage = random_text(3, 60)
    long_text = random_text(4, 60_000)
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], 3, step))
    variants = [apply_random_edits(base, 1 + i % 16, 100 + i) for i in range(150)]
    overlapping = [f"{passage} {random_text(300 + i, 2 + i)}" for i in range(40)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d e g h i",
    ]
    corpus = [
        *variants,
        *chain,
        *overlapping,
        *edge_cases,
        *[base] * 40,
        long_text,
        f"{long_text} end",
        long_text[:200_000],
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "join",
    [
        SignatureJoinConfig(2),
        SignatureJoinConfig(5, list_chunk_bytes=2000, family_chunk_bytes=30_000),
    ],
    ids=["whole", "cut"],
)
def test_components_match_brute_force(spark, texts, join):
    rows = find_near_duplicate_components(make_documents(spark, texts), join).collect()
    expected = brute_force_near_duplicates(dict(enumerate(texts)), join.shingle_words)
    assert sorted(rows) == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (5, None),
        (6, None),
        (None, other_text),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        3,
        5,
        6,
    ]


def test_identical_rows_are_deduplicated_before_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(df, *args):
        tiled_row_counts.append(df.count())
        return original_link_tiles(df, *args)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    text = random_text(1, 100)
    docs = make_documents(spark, [(1, text), (2, f"{text} more")] * 300)
    rows = find_near_duplicate_components(
        docs, SignatureJoinConfig(family_chunk_bytes=30_000)
    ).collect()
    assert [row.component_id for row in rows] == [1] * 600 and tiled_row_counts[-1] == 2


def test_comparisons_and_edges_are_linear_for_large_duplicate_group(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(left, right):
        comparisons.add(len(left))
        return np.ones(len(left), bool)

    members = spark.range(5000).selectExpr(
        "7L AS group", "id", "0L AS centrality", "binary('ten bytes.') AS payload"
    )
    edges = find_spanning_links(
        members, lambda table: match_all, chunk_bytes=1000
    ).collect()
    assert set(reference_connected_components(range(5000), edges).values()) == {0}
    assert len(edges) == comparisons.value == 4999


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (901, 902),
        (902, 901),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (950, 950), (951, None)], "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_minhash_collisions_at_threshold_match_expected_distribution():
    hashes = np.random.default_rng(0).integers(2**63, size=(2000, 100), dtype=np.uint64)
    collisions = (
        compute_minhash_signatures(list(hashes[:, :90]), 64)
        == compute_minhash_signatures(list(hashes[:, 10:]), 64)
    ).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == (
        pytest.approx(51.2, abs=0.3),
        pytest.approx(3.2, abs=0.2),
    )
    assert collisions.min() >= compute_match_threshold(64, 0.8, 1e-6) == 34


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="similarity"):
        SignatureJoinConfig(similarity=0)
    with pytest.raises(ValueError, match="too few"):
        compute_match_threshold(4, 0.5, 1e-6)
