"""Cover trees (Beygelzimer, Kakade and Langford 2006) and dual-tree maximum inner product search.

Every point in a node's subtree lies within the node's radius of its centre. For a query node (q, r)
and a data node (x, s), the inner product between their points is therefore at most

    <q, x> + r |x| + s |q| + r s

(Curtin and Ram 2014). The pair is pruned if this bound is below the query node's lowest kth-best score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from quotacast.llm.text_blocks import counts_to_offsets, concat_ranges

# Radii shrink by this factor at each level. The standard base of 2 gives flat trees in high dimensions.
_SCALE_BASE = 1.3
# Number of query nodes scored per matrix multiplication.
_QUERY_NODE_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


class CoverTree(NamedTuple):
    """A cover tree with nodes stored in breadth-first order. Each point is the centre of exactly one leaf.

    ``centres`` holds row indices into ``points``. The children of node ``i`` range from ``children[i]`` to
    ``children[i + 1]`` (exclusive), and the first child shares its parent's centre.
    """

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        nodes = [np.arange(len(ids))]
        radii = []
        counts = []
        for members in nodes:
            radius, clusters = (
                _build_greedy_cover(points[members].astype(float))
                if len(members) > 1
                else (0.0, [])
            )
            nodes.extend(members[cluster] for cluster in clusters)
            radii.append(radius)
            counts.append(len(clusters))
        return cls(
            ids,
            points,
            np.array([members[0] for members in nodes]),
            np.array(radii),
            counts_to_offsets(counts) + 1,
        )

    def child_counts(self, nodes: np.ndarray) -> np.ndarray:
        return self.children[nodes + 1] - self.children[nodes]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.children[nodes], self.child_counts(nodes))


def _build_greedy_cover(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point and a greedy cover at the next scale, each ball's centre first."""
    points = points - points[0]
    squared_norms = np.einsum("ij,ij->i", points, points)
    radius = math.sqrt(squared_norms.max())
    if radius == 0:
        return radius, list(np.arange(len(points))[:, None])
    scale = _SCALE_BASE ** (math.ceil(math.log(radius, _SCALE_BASE) - 1e-9) - 1)
    uncovered = np.ones(len(points), bool)
    clusters = []
    for centre in range(len(points)):
        if uncovered[centre]:
            in_ball = uncovered & (
                squared_norms - 2 * (points @ points[centre])
                <= scale**2 - squared_norms[centre]
            )
            in_ball[centre] = True
            clusters.append(np.flatnonzero(in_ball))
            uncovered &= ~in_ball
    return radius, clusters


class DualTreeSearch:
    """Track the top ``k`` matches per query as data trees are added, using earlier results to prune later trees."""

    def __init__(self, query_tree: CoverTree, k: int):
        self._queries, self._k = query_tree, k
        self._matches = np.empty((0, 3), np.int64)
        self._kth_scores = np.full(len(query_tree.ids), -np.inf)

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of the current matches."""
        rows, ids, scores = self._matches.T
        return self._queries.ids[rows], ids.copy(), scores.copy()

    def add(self, data_tree: CoverTree) -> None:
        query_tree = self._queries
        root = np.zeros(1, np.int64)
        results = [self._matches]
        lower_bounds = self._worst_kth_scores()
        stack = [(root, root)]
        while stack:
            nodes, candidates = stack.pop()
            candidates, is_active, lower_bounds[nodes] = self._narrow(
                nodes, lower_bounds[nodes], data_tree, candidates
            )
            if not query_tree.child_counts(nodes).any():
                results.append(
                    self._best(
                        self._score(
                            query_tree.centres[nodes],
                            data_tree,
                            data_tree.centres[candidates],
                            is_active,
                        )
                    )
                )
                continue
            children = query_tree.children_of(nodes)
            parents = np.repeat(range(len(nodes)), query_tree.child_counts(nodes))
            lower_bounds[children] = np.maximum(
                lower_bounds[children], lower_bounds[nodes][parents]
            )
            is_leaf = query_tree.child_counts(children) == 0
            for child_indices in (np.flatnonzero(is_leaf), np.flatnonzero(~is_leaf)):
                for start in range(0, len(child_indices), _QUERY_NODE_BATCH_SIZE):
                    batch = child_indices[start : start + _QUERY_NODE_BATCH_SIZE]
                    stack.append(
                        (
                            children[batch],
                            candidates[
                                is_active[np.unique(parents[batch])].any(axis=0)
                            ],
                        )
                    )
        self._matches = self._best(np.concatenate(results))
        rows, _, scores = self._matches[
            _rank_within_runs(self._matches[:, 0]) == self._k - 1
        ].T
        self._kth_scores[rows] = scores

    def _narrow(
        self,
        nodes: np.ndarray,
        lower_bounds: np.ndarray,
        data_tree: CoverTree,
        candidates: np.ndarray,
    ) -> tuple:
        """Descend the data tree to the scale of the given query nodes, pruning candidates.

        Returns the remaining data nodes, a mask of unpruned (query node, data node) pairs, and each
        query node's tightened lower bound on the kth-best score of its queries.
        """
        centres = self._queries.points[self._queries.centres[nodes]].astype(float)
        radii = self._queries.radii[nodes, None]
        norms = np.linalg.norm(centres, axis=1, keepdims=True)
        while True:
            points = data_tree.points[data_tree.centres[candidates]].astype(float)
            data_radii = data_tree.radii[candidates]
            data_norms = np.linalg.norm(points, axis=1)
            scores = centres @ points.T
            tolerance = 1e-9 * (norms + radii)
            margin = (radii + tolerance) * data_norms
            # Candidate centres are distinct data points, so k of them give a lower bound for every query in the node.
            if len(candidates) >= self._k:
                lower_bounds = np.maximum(
                    lower_bounds,
                    np.partition(scores - margin, -self._k, axis=1)[:, -self._k],
                )
            is_active = (
                scores + margin + (norms + radii + tolerance) * data_radii
                >= lower_bounds[:, None]
            )
            should_keep = is_active.any(axis=0)
            should_expand = (
                should_keep
                & (data_radii >= radii.max())
                & (data_tree.child_counts(candidates) > 0)
            )
            if not should_expand.any():
                return candidates[should_keep], is_active[:, should_keep], lower_bounds
            candidates = np.concatenate(
                [
                    candidates[should_keep & ~should_expand],
                    data_tree.children_of(candidates[should_expand]),
                ]
            )

    def _score(
        self,
        query_rows: np.ndarray,
        data_tree: CoverTree,
        data_rows: np.ndarray,
        is_active: np.ndarray,
    ) -> np.ndarray:
        """Return the query row, data id and exact score for each unpruned pair of leaves."""
        left = self._queries.points[query_rows]
        right = data_tree.points[data_rows]
        left_indices, right_indices = np.nonzero(is_active)
        max_norms = [
            np.linalg.norm(side.astype(float), axis=1).max(initial=0)
            for side in (left, right)
        ]
        if math.prod(max_norms) < 2**52:
            scores = (left.astype(float) @ right.astype(float).T)[is_active]
        else:
            scores = np.clip(
                (left.astype(object) @ right.astype(object).T)[is_active],
                _INT64_INFO.min,
                _INT64_INFO.max,
            )
        return np.column_stack(
            [
                query_rows[left_indices],
                data_tree.ids[data_rows[right_indices]],
                scores.astype(np.int64),
            ]
        )

    def _best(self, matches: np.ndarray) -> np.ndarray:
        rows, ids, scores = matches.T
        sorted_matches = matches[np.lexsort((ids, ~scores, rows))]
        return sorted_matches[_rank_within_runs(sorted_matches[:, 0]) < self._k]

    def _worst_kth_scores(self) -> np.ndarray:
        tree = self._queries
        lower_bounds = self._kth_scores[tree.centres]
        for node in np.flatnonzero(np.diff(tree.children))[::-1]:
            lower_bounds[node] = lower_bounds[
                tree.children[node] : tree.children[node + 1]
            ].min()
        return lower_bounds


def _rank_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(values)) - np.searchsorted(values, values)
