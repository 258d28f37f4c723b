"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256

# Floating-point tolerances for similarities and distances on the unit sphere, so ties are never pruned.
_EPSILON = 1e-13
_DISTANCE_EPSILON = 1e-6


class _InternalNode(NamedTuple):
    vantage: np.ndarray
    radius: float
    inside: _InternalNode | np.ndarray
    outside: _InternalNode | np.ndarray


class VantageTree:
    """Internal nodes split vectors at the median distance from a vantage point. Leaves are arrays of row indices.

    The inner product does not satisfy the triangle inequality, so vectors are scaled into the unit ball and mapped
    onto a sphere with an extra coordinate. There, a normalized query's nearest neighbor has the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        vectors = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._points = np.column_stack(
            [vectors, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(vectors)))
        self.comparisons = 0

    def _grow(self, rows: np.ndarray) -> _InternalNode | np.ndarray:
        if len(rows) <= self._leaf_size:
            return rows
        # The last row is the farthest from the parent's vantage point; extreme points give a wider distance spread.
        vantage = self._points[rows[-1]]
        distances = _distance(self._points[rows] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(rows) // 2
        return _InternalNode(
            vantage,
            distances[order[mid]],
            self._grow(rows[order[:mid]]),
            self._grow(rows[order[mid:]]),
        )

    def search(
        self, queries: np.ndarray, k: int, relaxation: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and row indices for each query's ``k`` nearest neighbors, including ties.

        By the triangle inequality, a query's distance to a split boundary is a lower bound for rows on the other side.
        The bound is multiplied by ``relaxation`` before comparison with the k-th best distance, so 1 is exact.
        """
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        top_k = np.full((len(queries), k), -np.inf)
        candidates = []

        def visit(node: _InternalNode | np.ndarray, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                similarities = queries[active] @ self._points[node].T
                self.comparisons += similarities.size
                top_k[active] = np.partition(
                    np.hstack([top_k[active], similarities]), -k, axis=1
                )[:, -k:]
                query_indices, rows = np.nonzero(
                    similarities >= top_k[active, :1] - _EPSILON
                )
                candidates.append(
                    (
                        active[query_indices],
                        node[rows],
                        similarities[query_indices, rows],
                    )
                )
                return
            signed_distance = _distance(queries[active] @ node.vantage) - node.radius
            lower_bound = (np.abs(signed_distance) - _DISTANCE_EPSILON) * relaxation
            # All queries start with the child that contains most of them, so each node is visited only once.
            sides = [
                (node.inside, signed_distance < 0),
                (node.outside, signed_distance >= 0),
            ]
            for child, in_child in sorted(sides, key=lambda side: -side[1].sum()):
                visit(
                    child,
                    active[
                        in_child
                        | (
                            lower_bound
                            <= np.minimum(radii[active], _distance(top_k[active, 0]))
                        )
                    ],
                )

        radii = self._first_reach(self._root, queries, k)
        visit(self._root, np.arange(len(queries)))
        query_indices, rows, similarities = map(np.concatenate, zip(*candidates))
        is_top_k = similarities >= top_k[query_indices, 0] - _EPSILON
        return query_indices[is_top_k], rows[is_top_k]

    def _first_reach(
        self, node: _InternalNode | np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return initial search radii from the k-th neighbor in each query's leaf, so pruning can start at the root."""
        radii = np.full(len(queries), np.inf)
        if isinstance(node, _InternalNode) and len(queries):
            inside = _distance(queries @ node.vantage) < node.radius
            radii[inside] = self._first_reach(node.inside, queries[inside], k)
            radii[~inside] = self._first_reach(node.outside, queries[~inside], k)
        elif len(queries) and len(node) >= k:
            radii = _distance(
                np.partition(queries @ self._points[node].T, -k, axis=1)[:, -k]
            )
        return radii


def _distance(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))
