"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.llm.frames import prepare_for_skew_join
from quotacast.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id, component`` for both endpoints of every edge ``a, b``, labelling components by minimum id.

    Edges are deduplicated. Self-loops and edges with a null endpoint are ignored. Neighbours are
    aggregated to their minimum and never collected into a list, so node degree is unlimited. A
    chain of n nodes takes about log n iterations, each of which is checkpointed.
    """
    directed_edges = pairs.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges = materialize(directed_edges.filter("child > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("parent AS id", "parent AS component").distinct()
    return edges.selectExpr("child AS id", "parent AS component").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return edges.join(min_parents, "parent", "left").selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_parents(edges), "child")
    return joined.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (id, is_child)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )
