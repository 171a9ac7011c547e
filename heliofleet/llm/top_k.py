"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Each candidate block is sorted once per dimension. A query scans each sorted list from the end given by the sign of its
component and scores every row it encounters. The query's inner product with the values at the current scan depth is an
upper bound for all unread rows, so the search stops once the k-th best score exceeds it. The k-th best score from a
query's first block is reused as a threshold to prune the other blocks. Pruning is most effective when a few dimensions,
directions or high-norm vectors dominate. On dense, uniformly distributed vectors nearly every row is scanned, but the
result is still exact.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, lit, transform

from heliofleet.llm.scores import (
    TopKAccumulator,
    SphereTransform,
    VectorBatch,
    any_row,
    clip_to_int64,
    other_rows,
)
from heliofleet.llm.vector_store import (
    VectorStore,
    clean_vectors,
    with_unbounded_window,
)
from heliofleet.workspace import materialize_and_clean_up, materialize


class SortedLists(NamedTuple):
    """Block index in which each column of ``rows`` holds the row indices sorted by one dimension."""

    rows: np.ndarray

    COLUMNS = "rows binary"

    @classmethod
    def build(cls, matrix: np.ndarray, sphere: SphereTransform) -> "SortedLists":
        """Build the index by sorting each dimension."""
        return cls(np.argsort(matrix, axis=0, kind="stable").astype(np.int32))

    def search(
        self,
        candidates: VectorBatch,
        sphere: SphereTransform,
        accumulator: TopKAccumulator,
    ) -> None:
        """Scan the lists for all queries at doubling depths, dropping each query once its top k cannot improve."""
        active = np.arange(len(accumulator.floors))
        seen = np.zeros(len(self.rows), bool)
        depth = 0
        while len(active) and not seen.all():
            lowest, highest = np.take_along_axis(
                candidates.matrix, self.rows[[depth, -1 - depth]], axis=0
            )
            weights = accumulator.queries.matrix[active]
            # The bound is inclusive because an unread row that equals the k-th best score could win the tie-break.
            upper_bound = clip_to_int64(
                np.maximum(weights, 0) @ highest + np.minimum(weights, 0) @ lowest
            )
            can_improve = accumulator.floors[active].min(axis=1) <= upper_bound
            active = active[can_improve]
            weights = weights[can_improve]

            prev_depth = depth
            depth = max(2 * depth, accumulator.k)
            scanned = np.zeros_like(seen)
            scanned[self.rows[::-1][prev_depth:depth, (weights >= 0).any(axis=0)]] = (
                True
            )
            scanned[self.rows[prev_depth:depth, (weights < 0).any(axis=0)]] = True
            accumulator.verify(active, candidates, np.flatnonzero(scanned & ~seen))
            accumulator.settle()
            seen |= scanned


def quantize(
    embeddings: DataFrame, scale: int = 1024, kept: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, the ``kept`` columns and a ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", *kept, vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` candidates per query with the highest inner product.

    Both inputs have ``vec_id`` and an integer ``vector``, and each is read once. Candidates are stored in blocks of up
    to roughly ``block_rows`` rows, and each task emits ``k`` rows per query routed to its block.

    Ties are broken by the smaller ``vec_id``. Rows with a null ID, vector or component are dropped. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range. Duplicate rows count once, and if an ID has several
    vectors, the smallest is used. Other columns are ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search() -> DataFrame:
        query_vectors, candidate_vectors = (
            clean_vectors(df.withColumn("label", lit(0)))
            for df in (queries, candidates)
        )
        store = VectorStore.build(
            materialize(candidate_vectors, "vectors"), SortedLists, block_rows
        )
        return store.search(
            with_unbounded_window(query_vectors),
            k,
            other_rows if skip_own_id else any_row,
        ).drop("window")

    return materialize_and_clean_up(queries.sparkSession, search, "top-k")
