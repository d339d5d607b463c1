import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotacast.llm.cover_tree import CoverTree, DualTreeSearch
from quotacast.llm.vector_search import quantise, top_k

POINTS = st.lists(
    st.tuples(*[st.integers(-3, 3) | st.integers(-(2**30), 2**30)] * 3),
    min_size=1,
    max_size=40,
)


def brute_force_knn(queries, data, k, skip_own_id=False):
    matches = []
    for query_id, query in queries:
        candidates = (row for row in data if not (skip_own_id and row[0] == query_id))
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), data_id)
            for data_id, vector in candidates
        )
        matches += [
            (query_id, rank, data_id, -score)
            for rank, (score, data_id) in enumerate(scores[:k], 1)
        ]
    return matches


def build_cover_tree(points, first_id=0):
    return CoverTree.of(np.arange(len(points)) + first_id, np.array(points))


@settings(deadline=None)
@given(POINTS, POINTS, POINTS, st.integers(1, 5))
def test_dual_tree_search_matches_brute_force(queries, first_block, second_block, k):
    search = DualTreeSearch(build_cover_tree(queries), k)
    search.add(build_cover_tree(second_block, len(first_block)))
    search.add(build_cover_tree(first_block))
    expected = brute_force_knn(
        enumerate(queries), list(enumerate(first_block + second_block)), k
    )
    assert list(zip(*search.matches())) == [
        (query_id, data_id, score) for query_id, _, data_id, score in expected
    ]


def test_search_prunes_most_nodes_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    points = (
        (rng.normal(0, 1000, (40, 1, 16)) + rng.normal(0, 10, (40, 50, 16)))
        .reshape(-1, 16)
        .astype(np.int64)
    )
    data_tree = build_cover_tree(points)
    children_of = CoverTree.children_of
    visited = []

    def spy_children_of(tree, nodes):
        visited.extend(children_of(tree, nodes) if tree is data_tree else [])
        return children_of(tree, nodes)

    monkeypatch.setattr(CoverTree, "children_of", spy_children_of)
    search = DualTreeSearch(build_cover_tree(points[:50]), 3)
    search.add(data_tree)
    assert list(search.matches()[2]) == list(
        np.sort(points[:50] @ points.T)[:, :-4:-1].ravel()
    )
    assert len(set(visited)) < len(points) / 5


def test_top_k_merges_blocks_exactly_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).integers(-4, 5, (600, 6))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame(rows, "id long, vector array<long>").selectExpr(
        "*", "0 AS block", "0 AS score"
    )
    matches = top_k(df.filter("id % 10 = 0"), df, 10, skip_own_id=True, block_rows=25)
    assert sorted(matches.collect()) == brute_force_knn(
        rows[::10], rows, 10, skip_own_id=True
    )


def test_top_k_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [(0, [1.0, -0.3]), (1, [0.5]), (1, [0.5]), (2, []), *invalid_rows]
    embeddings = spark.createDataFrame(rows, "id long, embedding array<float>")
    vectors = embeddings.withColumn("vector", quantise(F.col("embedding"), 4))
    valid_rows = [(0, [4, -2]), (1, [2]), (2, [])]
    assert sorted(top_k(vectors, vectors, 10).collect()) == brute_force_knn(
        valid_rows, valid_rows, 10
    )
    assert (
        top_k(vectors, vectors.limit(0), 10).collect()
        == top_k(vectors.limit(0), vectors, 10).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_k(vectors, vectors, 0)
