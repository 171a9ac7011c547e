"""Tests that top-k search with the threshold algorithm matches brute-force scoring."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliofleet.llm.scores import (
    LARGEST,
    SMALLEST,
    TopKAccumulator,
    SphereTransform,
    VectorBatch,
    any_row,
)
from heliofleet.llm.top_k import SortedLists, quantize, top_k
from heliofleet.llm.vector_store import VectorStore
from tests.llm.corpus import collect_dicts, with_conflicting_columns
from tests.support import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def run_threshold_search(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> SimpleNamespace:
    query_batch, candidate_batch = (
        VectorBatch(np.arange(len(rows)), np.zeros(len(rows)), rows)
        for rows in (queries, candidates)
    )
    accumulator = TopKAccumulator(
        query_batch,
        *(np.full((len(queries), 1), bound) for bound in (SMALLEST, LARGEST)),
        k,
        any_row,
    )
    SortedLists.build(candidates, SphereTransform(0)).search(
        candidate_batch, SphereTransform(0), accumulator
    )
    *_, ids, scores = accumulator.settle()
    return SimpleNamespace(candidate=ids, score=scores, n_scored=accumulator.n_scored)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(1, 80), st.integers(1, 4), st.integers(1, 6))
def test_search_matches_brute_force_with_many_ties(seed, n_candidates, n_dims, k):
    rng = np.random.default_rng(seed)
    queries = rng.integers(-2, 3, (seed % 3 + 1, n_dims))
    candidates = rng.integers(-3, 4, (n_candidates, n_dims))
    actual = run_threshold_search(queries.astype(float), candidates.astype(float), k)
    assert (
        actual.candidate.tolist()
        == np.argsort(-queries @ candidates.T, kind="stable")[:, :k].ravel().tolist()
    )


def test_search_terminates_early_on_heavy_tailed_data():
    rng = np.random.default_rng(0)
    queries = np.round(10 * rng.normal(size=(300, 4)))
    candidates = np.round(rng.standard_cauchy((20_000, 4)))
    actual = run_threshold_search(queries, candidates, 5)
    assert (
        actual.score.tolist()
        == (-np.sort(-queries @ candidates.T)[:, :5]).ravel().tolist()
    )
    assert actual.n_scored < 0.02 * len(queries) * len(candidates)


@pytest.mark.parametrize("block_rows", [9, 1000])
def test_ranking_matches_brute_force_across_block_sizes_and_edge_cases(
    spark, block_rows
):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.integers(-2, 3, (60, 3)).tolist(), -10)) | {
        70: [],
        71: [1],
        72: [1, 1, 1, 2**40],
    }
    vectors[75] = [0, 0, 1, 2**40]
    rows = [
        *vectors.items(),
        (4, vectors[4]),
        (5, [9, 9, 9]),
        (None, [9, 9, 9]),
        (81, None),
        (84, [9, None, 9]),
    ]
    input_df = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 3 == 0):
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:4]
        expected += [
            (query_id, rank, vec_id, min(scores[vec_id], 2**63 - 1))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    actual = collect_dicts(
        top_k(input_df.filter("vec_id % 3 = 0"), input_df, k=4, block_rows=block_rows)
    )
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_visit = VectorStore._visit
    visit_counts = []
    block_counts = []

    def count_visits(store, routed_df, *search_args):
        block_counts.append(store.cells.n_blocks.sum())
        visit_counts.extend(
            store.cells.n_blocks[row["cells"]].sum() for row in collect_dicts(routed_df)
        )
        return original_visit(store, routed_df, *search_args)

    monkeypatch.setattr(VectorStore, "_visit", count_visits)
    matrix = np.round(
        rng.normal(0, 100, (20, 16))[np.arange(3000) % 20]
        + rng.normal(0, 4, (3000, 16))
    )
    input_df = table(spark, VECTORS_SCHEMA, enumerate(matrix.astype(int).tolist()))
    actual = collect_dicts(
        top_k(
            input_df.filter("vec_id < 60"),
            input_df,
            k=3,
            skip_own_id=False,
            block_rows=100,
        )
    )
    expected = np.argsort(-matrix[:60] @ matrix.T, kind="stable")[:, :3]
    assert len(actual) == expected.size
    assert all(
        expected[row["query_id"], row["rank"] - 1] == row["vec_id"] for row in actual
    )
    assert sum(visit_counts) < 0.15 * 60 * block_counts[0]


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001], None, [1.0, None], [float("nan")], [float("-inf")]]
    )
    quantized_df = quantize(table(spark, "vec_id bigint, embedding array<float>", rows))
    assert collect_dicts(quantized_df) == [{"vec_id": 0, "vector": [512, -1]}]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    two_row_df = table(spark, VECTORS_SCHEMA, [(1, [1]), (2, [-3])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert sorted(
        row["score"]
        for row in collect_dicts(top_k(two_row_df, two_row_df, skip_own_id=False))
    ) == [-3, -3, 1, 9]
    assert (
        collect_dicts(top_k(two_row_df, empty_df))
        == collect_dicts(top_k(empty_df, two_row_df))
        == []
    )
