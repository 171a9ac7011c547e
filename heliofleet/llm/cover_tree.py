"""A cover tree over norm-augmented vectors, for exact inner product search (Beygelzimer et al., 2006).

Every point is one node. A node whose descendants lie within ``SCALE_BASE ** level`` has children that are more than
``SCALE_BASE ** (level - 1)`` apart and cover the others within that distance. A node's score and covering radius
bound the scores of its whole subtree. A node with few descendants is a leaf and stores them all as direct children.
"""

import math
from collections import deque
from typing import NamedTuple

import numpy as np

from heliofleet.llm.arrays import ranges
from heliofleet.llm.scores import (
    TOLERANCE,
    TopKAccumulator,
    SphereTransform,
    VectorBatch,
    overlaps_any_window,
)

SCALE_BASE = 1.3
LEAF_SIZE = 32
CENTRES_PER_STEP = 128


class CoverTree(NamedTuple):
    """Parallel arrays in breadth-first order, holding each node's ``point``, child range and covering ``radius``."""

    point: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    is_leaf: np.ndarray
    radius: np.ndarray

    COLUMNS = (
        "point long, first_child long, n_children long, is_leaf boolean, radius double"
    )

    @classmethod
    def build(cls, matrix: np.ndarray, sphere: SphereTransform) -> "CoverTree":
        """Build the tree top-down, with the first row as the root."""
        points = sphere.lift(matrix)
        n_points = len(matrix)
        tree = cls(
            *np.zeros((3, n_points), np.int64),
            np.ones(n_points, bool),
            np.zeros(n_points)
        )
        queue = deque([(0, np.arange(1, n_points))] if n_points > 1 else [])
        n_nodes = 1
        while queue:
            node, descendants = queue.popleft()
            radius = np.linalg.norm(
                points[descendants] - points[tree.point[node]], axis=1
            ).max()
            tree.radius[node], tree.is_leaf[node] = (
                radius,
                len(descendants) <= LEAF_SIZE or radius <= TOLERANCE,
            )
            children = descendants
            if not tree.is_leaf[node]:
                parents = descendants[
                    _build_epsilon_net(
                        points[descendants],
                        SCALE_BASE ** (math.ceil(math.log(radius, SCALE_BASE)) - 1),
                    )
                ]
                children = descendants[parents == descendants]
                remaining = np.flatnonzero(parents != descendants)
                remaining = remaining[np.argsort(parents[remaining], kind="stable")]
                subtree_roots, starts = np.unique(parents[remaining], return_index=True)
                queue.extend(
                    zip(
                        n_nodes + np.searchsorted(children, subtree_roots),
                        np.split(descendants[remaining], starts[1:]),
                    )
                )
            tree.first_child[node], tree.n_children[node] = n_nodes, len(children)
            tree.point[n_nodes : n_nodes + len(children)] = children
            n_nodes += len(children)
        return tree

    def search(
        self, candidates: VectorBatch, sphere: SphereTransform, top_k: TopKAccumulator
    ) -> None:
        """Run a best-first search per query, pruning nodes whose score bounds fall outside its current windows.

        Queries advance in lockstep, so all queries that expand the same node share one matrix product. The number of
        nodes expanded per query doubles at each step.
        """
        query_indices = np.arange(len(top_k.floors))
        top_k.verify(query_indices, candidates, self.point[:1])
        frontier, n_to_expand = (
            self._reach(
                query_indices, np.zeros(1, np.int64), candidates, sphere, top_k
            ),
            1,
        )
        while len(frontier[0]):
            top_k.settle()
            query_indices, _, lower, upper = frontier
            overlaps = overlaps_any_window(
                lower[:, None],
                upper[:, None],
                top_k.floors[query_indices],
                top_k.highs[query_indices],
            ).ravel()
            order = np.flatnonzero(overlaps)[
                np.lexsort((-upper[overlaps], query_indices[overlaps]))
            ]
            should_expand = (
                np.arange(len(order))
                - np.searchsorted(query_indices[order], query_indices[order])
                < n_to_expand
            )
            query_indices = frontier[0][order[should_expand]]
            nodes = frontier[1][order[should_expand]]
            frontier_parts, node_order = [
                [column[order[~should_expand]] for column in frontier]
            ], np.argsort(nodes, kind="stable")
            distinct_nodes, starts = np.unique(nodes[node_order], return_index=True)
            for node, node_queries in zip(
                distinct_nodes, np.split(query_indices[node_order], starts[1:])
            ):
                children = self.first_child[node] + np.arange(self.n_children[node])
                top_k.verify(node_queries, candidates, self.point[children])
                frontier_parts.append(
                    self._reach(
                        node_queries,
                        children[self.n_children[children] > 0],
                        candidates,
                        sphere,
                        top_k,
                    )
                )
            frontier, n_to_expand = [
                np.concatenate(column) for column in zip(*frontier_parts)
            ], min(2 * n_to_expand, len(self.point))

    def _reach(
        self,
        query_indices: np.ndarray,
        nodes: np.ndarray,
        candidates: VectorBatch,
        sphere: SphereTransform,
        top_k: TopKAccumulator,
    ) -> list[np.ndarray]:
        """Score the leaves that overlap a window, and return query, node and bounds for the internal nodes that do."""
        centres = candidates.matrix[self.point[nodes]]
        lower, upper = sphere.bounds(
            top_k.queries.matrix[query_indices], centres, self.radius[nodes]
        )
        overlaps = overlaps_any_window(
            lower, upper, top_k.floors[query_indices], top_k.highs[query_indices]
        )
        leaf_overlaps = overlaps & self.is_leaf[nodes]
        leaves = nodes[leaf_overlaps.any(axis=0)]
        leaf_points = self.point[
            ranges(self.first_child[leaves], self.n_children[leaves])
        ]
        top_k.verify(query_indices[leaf_overlaps.any(axis=1)], candidates, leaf_points)
        row, column = np.nonzero(overlaps & ~leaf_overlaps)
        return [
            query_indices[row],
            nodes[column],
            lower[row, column],
            upper[row, column],
        ]


def _build_epsilon_net(points: np.ndarray, epsilon: float) -> np.ndarray:
    """Greedily pick centres over ``epsilon`` apart, and return the index of the centre covering each unit vector."""
    centres = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    min_cosine = 1 - epsilon**2 / 2
    while len(uncovered):
        candidates = uncovered[:CENTRES_PER_STEP]
        separated = points[candidates] @ points[candidates].T < min_cosine
        is_centre = np.ones(len(candidates), bool)
        for i in range(len(candidates)):
            if is_centre[i]:
                is_centre[i + 1 :] &= separated[i, i + 1 :]
        cosines = points[uncovered] @ points[candidates[is_centre]].T
        covered = cosines.max(axis=1) >= min_cosine
        covered[: len(candidates)] = True
        centres[uncovered[covered]] = candidates[is_centre][
            cosines[covered].argmax(axis=1)
        ]
        centres[candidates[is_centre]], uncovered = (
            candidates[is_centre],
            uncovered[~covered],
        )
    return centres
