"""Test the cover tree invariants and compare hard negative mining against brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from heliofleet.llm.cover_tree import SCALE_BASE, CoverTree
from heliofleet.llm.hard_negatives import mine_hard_negatives
from heliofleet.llm.scores import (
    TopKAccumulator,
    SphereTransform,
    VectorBatch,
    other_label,
)
from tests.llm.corpus import collect_dicts, with_conflicting_columns
from tests.support import table

VECTORS_SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def make_labelled_vectors(matrix: np.ndarray) -> tuple[VectorBatch, SphereTransform]:
    ids = np.arange(len(matrix))
    return VectorBatch(ids, ids % 3, matrix.astype(float)), SphereTransform(
        np.linalg.norm(matrix, axis=1).max()
    )


def make_clustered_matrix(n_rows: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (40, n_dims))
    return np.round(
        centres[rng.integers(0, 40, n_rows)] + rng.normal(0, 3, (n_rows, n_dims))
    )


def search_and_verify(
    matrix: np.ndarray,
    n_queries: int,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    k: int,
) -> TopKAccumulator:
    """Query the cover tree with the first ``n_queries`` rows and assert that the results match brute force."""
    batch, transform = make_labelled_vectors(matrix)
    top_k = TopKAccumulator(
        VectorBatch(*(field[:n_queries] for field in batch)),
        min_scores,
        max_scores,
        k,
        other_label,
    )
    CoverTree.build(matrix, transform).search(batch, transform, top_k)
    expected = []
    for query, window in np.ndindex(min_scores.shape):
        scores = matrix @ matrix[query]
        is_candidate = (
            (batch.labels != query % 3)
            & (min_scores[query, window] <= scores)
            & (scores <= max_scores[query, window])
        )
        ranked = np.flatnonzero(is_candidate)[
            np.argsort(-scores[is_candidate], kind="stable")
        ]
        expected += [(query, window, row, scores[row]) for row in ranked[:k]]
    assert list(zip(*top_k.settle())) == expected
    return top_k


def test_tree_satisfies_separation_and_covering_invariants():
    matrix = make_clustered_matrix(3000, 5)
    transform = make_labelled_vectors(matrix)[1]
    tree = CoverTree.build(matrix, transform)
    points = transform.lift(matrix)[tree.point]
    subtree_nodes = {}
    assert sorted(tree.point) == list(range(3000))
    for node in reversed(range(3000)):
        children = list(
            range(
                tree.first_child[node], tree.first_child[node] + tree.n_children[node]
            )
        )
        subtree_nodes[node] = [
            node,
            *(descendant for child in children for descendant in subtree_nodes[child]),
        ]
        assert np.linalg.norm(
            points[subtree_nodes[node]] - points[node], axis=1
        ).max() == pytest.approx(tree.radius[node])
        if not tree.is_leaf[node]:
            scale = SCALE_BASE ** (
                np.ceil(np.log(tree.radius[node]) / np.log(SCALE_BASE)) - 1
            )
            pairwise_distances = np.linalg.norm(
                points[children, None] - points[children], axis=2
            )
            assert (
                tree.radius[children].max()
                <= scale
                < (pairwise_distances + 9 * np.eye(len(children))).min()
            )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 4),
    st.integers(0, 9),
    st.integers(1, 5),
)
def test_search_matches_brute_force_with_many_ties(
    seed, n_rows, n_dims, max_abs_value, k
):
    rng = np.random.default_rng(seed)
    n_queries = min(n_rows, 6)
    min_scores = rng.integers(-40, 40, (n_queries, 3))
    max_scores = min_scores + rng.integers(-2, 30, min_scores.shape)
    search_and_verify(
        rng.integers(-max_abs_value, max_abs_value + 1, (n_rows, n_dims)),
        n_queries,
        min_scores,
        max_scores,
        k,
    )


def test_search_prunes_most_candidates_on_clustered_data():
    matrix = make_clustered_matrix(20_000, 8)
    self_scores = np.einsum("ij,ij->i", matrix[:100], matrix[:100]).astype(np.int64)[
        :, None
    ]
    assert (
        search_and_verify(
            matrix, 100, self_scores * 3 // 10, self_scores * 9 // 10, 10
        ).n_scored
        < 0.1 * 100 * 20_000
    )


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_negatives_match_brute_force_across_block_sizes_with_edge_case_rows(
    spark, block_rows
):
    random_vectors = np.random.default_rng(1).integers(-4, 5, (150, 3)).tolist()
    vectors = {
        vec_id: (vec_id % 4, vector)
        for vec_id, vector in enumerate([*random_vectors, *[[2, 1, 0]] * 70], -10)
    }
    vectors |= {
        300: (1, []),
        301: (2, [3]),
        302: (1, [1, 1, 1, 2**29]),
        305: (9, [1, 1, 1]),
        310: (8, [-1, 0]),
    }
    vectors |= {
        311: (8, [5, 0]),
        315: (1, [0, 0, 1, 2**29]),
        316: (0, [0, 0, 0, 2**28 + 1]),
    }
    rows = [(vec_id, *row) for vec_id, row in vectors.items()]
    rows += [
        rows[0],
        (5, 7, [9, 9, 9]),
        (None, 1, [9]),
        (400, None, [9]),
        (405, 1, None),
        (410, 1, [9, None]),
    ]
    expected = []
    for anchor, (label, vector) in vectors.items():
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, row[1]))
            for vec_id, row in vectors.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id
            for vec_id in ranked
            if vectors[vec_id][0] == label and anchor % 5 == 0
        ][:3]:
            candidates = [
                vec_id
                for vec_id in ranked
                if 30 * scores[positive]
                <= 100 * scores[vec_id]
                <= 90 * scores[positive]
            ]
            negatives = enumerate(
                [vec_id for vec_id in candidates if vectors[vec_id][0] != label][:4], 1
            )
            expected += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in negatives
            ]
    input_df = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    actual = collect_dicts(
        mine_hard_negatives(
            input_df, expr("vec_id % 5 = 0"), 3, 4, block_rows=block_rows
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(mine_hard_negatives(table(spark, VECTORS_SCHEMA, []), lit(True)))
        == []
    )
