"""Task-local exact inner products of integer vectors, score bounds, and per-query top-k selection."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SMALLEST, LARGEST = -(2**63), 2**63 - 1
COLUMNS_PER_STEP = 512
MAX_PENDING_MATCHES = 1 << 15
# Angular margin added to the bounds; far larger than any floating-point rounding error.
TOLERANCE = 1e-6


class VectorBatch(NamedTuple):
    """Vectors with their ids and labels. ``matrix`` holds doubles if all products are exact, otherwise integers."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray


class SphereTransform(NamedTuple):
    """Adds a dimension to the candidates so that they all have norm ``radius`` (Bachrach et al., 2014).

    Queries are zero in that dimension, so their inner products are unchanged and depend only on the angle.
    """

    radius: float

    def lift(self, matrix: np.ndarray) -> np.ndarray:
        """Return the candidates as unit vectors with the extra dimension appended."""
        scaled = matrix.astype(float) / (self.radius or 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
        )

    def bounds(
        self, queries: np.ndarray, centroids: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score for lifted points within each centroid's radius."""
        queries = queries.astype(float)
        max_scores = np.linalg.norm(queries, axis=1, keepdims=True) * self.radius
        angles = np.arccos(
            np.clip(
                queries
                @ centroids.astype(float).T
                / np.where(max_scores > 0, max_scores, 1),
                -1,
                1,
            )
        )
        angular_radii = 2 * np.arcsin(np.minimum(radii / 2 + TOLERANCE, 1)) + TOLERANCE
        angle_bounds = np.minimum(angles + angular_radii, np.pi), np.maximum(
            angles - angular_radii, 0
        )
        lower, upper = (
            max_scores * (np.cos(angle) + slack)
            for angle, slack in zip(angle_bounds, (-TOLERANCE, TOLERANCE))
        )
        return np.clip(lower, SMALLEST, LARGEST), np.clip(upper, SMALLEST, LARGEST)


def overlaps_any_window(
    lower: np.ndarray, upper: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return whether each score range overlaps any of its query's windows. All inputs have one row per query."""
    overlaps = np.zeros(lower.shape, bool)
    for low, high in zip(lows.T[:, :, None], highs.T[:, :, None]):
        overlaps |= (low <= high) & (low <= upper) & (lower <= high)
    return overlaps


class TopKAccumulator:
    """Tracks the top ``k`` scores for each query and score window, breaking ties by smaller id.

    ``floors`` holds the pruning thresholds, which start at each window's lower bound and rise to its k-th best score.
    """

    def __init__(
        self,
        queries: VectorBatch,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        match_filter: Callable,
    ):
        self.queries = queries
        self.floors = lows.copy()
        self.highs = highs
        self.k = k
        self.n_scored = 0
        self._admits = match_filter
        self._last_ids = np.full(lows.size, LARGEST)
        self._held = [np.empty((3, 0), np.int64)]
        self._n_unsettled = 0

    def verify(
        self,
        query_rows: np.ndarray,
        candidates: VectorBatch,
        candidate_rows: np.ndarray,
    ) -> None:
        """Compute exact scores between the selected queries and candidates, and buffer the matches."""
        queries = VectorBatch(*(field[query_rows] for field in self.queries))
        for start in range(0, len(candidate_rows), COLUMNS_PER_STEP):
            batch = VectorBatch(
                *(
                    field[candidate_rows[start : start + COLUMNS_PER_STEP]]
                    for field in candidates
                )
            )
            scores = clip_to_int64(queries.matrix @ batch.matrix.T)
            floors = self.floors[query_rows]
            highs = self.highs[query_rows]
            in_range = (scores >= floors.min(axis=1, keepdims=True)) & (
                scores <= highs.max(axis=1, keepdims=True)
            )
            row, column = np.nonzero(in_range & self._admits(queries, batch))
            score = scores[row, column, None]
            hit, window = np.nonzero((floors[row] <= score) & (score <= highs[row]))
            slot = query_rows[row[hit]] * highs.shape[1] + window
            score = score[hit, 0]
            ids = batch.ids[column[hit]]
            beats_threshold = (score > self.floors.ravel()[slot]) | (
                ids <= self._last_ids[slot]
            )
            self._held.append(np.stack([slot, score, ids])[:, beats_threshold])
            self.n_scored += scores.size
            self._n_unsettled += beats_threshold.sum()
            if self._n_unsettled > MAX_PENDING_MATCHES:
                self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Prune to the top k, update ``floors``, and return each match's query row, window, candidate id and score."""
        matches = np.concatenate(self._held, axis=1)
        slot, score, ids = matches = matches[
            :, np.lexsort((matches[2], ~matches[1], matches[0]))
        ]
        ranks = np.arange(len(slot)) - np.searchsorted(slot, slot)
        is_kth = ranks == self.k - 1
        self.floors.ravel()[slot[is_kth]], self._last_ids[slot[is_kth]] = (
            score[is_kth],
            ids[is_kth],
        )
        slot, score, ids = matches = matches[:, ranks < self.k]
        self._held, self._n_unsettled = [matches], 0
        return *np.divmod(slot, self.highs.shape[1]), ids, score


def clip_to_int64(products: np.ndarray) -> np.ndarray:
    """Cast inner products to int64, clipping values that would overflow."""
    return (
        np.clip(products, SMALLEST, LARGEST) if products.dtype == object else products
    ).astype(np.int64)


def any_row(queries: VectorBatch, candidates: VectorBatch) -> bool:
    """Accept all candidates."""
    return True


def other_rows(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    """Accept candidates whose id differs from the query's, which excludes self-matches."""
    return queries.ids[:, None] != candidates.ids


def same_label(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    """Accept candidates with the same label as the query, excluding self-matches."""
    return (queries.labels[:, None] == candidates.labels) & other_rows(
        queries, candidates
    )


def other_label(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    """Accept candidates whose label differs from the query's."""
    return queries.labels[:, None] != candidates.labels
