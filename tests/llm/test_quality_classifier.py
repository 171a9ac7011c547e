"""Tests for the quality classifier: kernel ridge regression approximation, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from heliofleet.llm.document_statistics import STATISTICS, measure
from heliofleet.llm.quality_classifier import (
    FourierFeatures,
    fit_isotonic_regression,
    filter_by_quality_score,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int"


def sample(doc_id: int) -> str:
    return (prose if doc_id % 4 else junk)(doc_id, 20 + 7 * doc_id % 300)


def test_statistics_match_hand_computed_values():
    empty_stats, text_stats = measure(
        pa.array(["", "The the the the X1.\n \n## a b\n## a b"])
    )
    sizes = [11, 23 / 11, 11 / 3]
    ratios = [2 / 23, 1 / 23, 1 / 23, 4 / 23, 6 / 11, 1, 2 / 11, 2 / 11, 1 / 11, 1 / 3]
    assert (
        text_stats == approx([*np.log1p(sizes), *np.sqrt(ratios)])
        and not empty_stats.any()
        and len(text_stats) == len(STATISTICS)
    )


def test_random_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(scales, 20_000, 2.0, 0)(pa.array(points.tolist()))
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == approx(np.exp(-squared_distances / 8), abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    means = {
        (i, j): positives[i : j + 1].sum() / counts[i : j + 1].sum()
        for j in range(25)
        for i in range(j + 1)
    }
    expected = {
        max(min(means[i, j] for j in range(k, 25)) for i in range(k + 1))
        for k in range(25)
    }
    knots, probabilities = fit_isotonic_regression(
        counts, counts * np.arange(25.0), positives
    )
    assert (
        set(probabilities) == expected
        and (np.diff(knots) > 0).all()
        and (np.diff(probabilities) >= 0).all()
    )


def test_distributed_fit_matches_direct_fit_and_classifies_unseen_documents(spark):
    rows = [(doc_id, sample(doc_id)) for doc_id in range(400)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (601, prose(1, 50_000)),
        (None, sample(1)),
        rows[399],
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    input_df = documents(spark, rows + edge_case_rows).repartition(3)
    labels_df = with_conflicting_columns(
        table(
            spark, LABELS_SCHEMA, [*labels, labels[0], (None, 1), (500, None), (999, 0)]
        )
    )
    classifier = train_quality_classifier(input_df, labels_df, ridge=0.05)

    features = classifier.features(
        pa.array(measure(pa.array([text for _, text in rows[:300]])).tolist())
    )
    augmented_features = np.vstack(
        [features, np.sqrt(0.05) * np.eye(features.shape[1])]
    )
    targets = np.append(
        [label - 0.75 for _, label in labels], np.zeros(features.shape[1])
    )
    assert classifier.weights == approx(
        np.linalg.lstsq(augmented_features, targets)[0], abs=1e-6
    )

    scored_rows = collect_dicts(
        input_df.select("doc_id", classifier.score().alias("p"))
    )
    scores = {row["doc_id"]: row["p"] for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] >= 0.5) == (doc_id % 4 > 0)
        for doc_id in [*range(300, 400), 601]
    )
    assert scores[500] == scores[501] and scores[None] == approx(scores[1])
    filtered_df = filter_by_quality_score(input_df, classifier)
    assert filtered_df.columns == input_df.columns and filtered_df.count() == sum(
        row["p"] >= 0.5 for row in scored_rows
    )


def test_scores_match_brute_force_leave_one_out_calibration(spark):
    texts = [sample(doc_id) for doc_id in range(40)]
    labels = np.arange(40) % 4 * (np.arange(40) % 7) > 0
    input_df = documents(spark, enumerate(texts))
    classifier = train_quality_classifier(
        input_df,
        table(spark, LABELS_SCHEMA, enumerate(labels.astype(int))),
        32,
        ridge=1,
    )
    features = classifier.features(pa.array(measure(pa.array(texts)).tolist()))

    def fit_ridge(train_rows: np.ndarray) -> np.ndarray:
        targets = np.append(labels[train_rows] - labels.mean(), np.zeros(32))
        return np.linalg.lstsq(np.vstack([features[train_rows], np.eye(32)]), targets)[
            0
        ]

    loo_scores = np.array(
        [features[row] @ fit_ridge(np.arange(40) != row) for row in range(40)]
    )
    bins = np.floor((loo_scores + 1) * 200)
    pools = [bins == bin_id for bin_id in np.unique(bins)]
    while violators := [
        i
        for i in range(len(pools) - 1)
        if labels[pools[i]].mean() > labels[pools[i + 1]].mean()
    ]:
        pools[violators[0]] |= pools.pop(violators[0] + 1)
    calibration_curve = np.transpose(
        [(loo_scores[pool].mean(), labels[pool].mean()) for pool in pools]
    )
    actual = [
        row["p"]
        for row in collect_dicts(input_df.select(classifier.score().alias("p")))
    ]
    assert actual == approx(
        np.interp(features @ fit_ridge(np.arange(40)), *calibration_curve), abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, expected):
    input_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = train_quality_classifier(input_df, table(spark, LABELS_SCHEMA, labels))
    assert {
        row["p"]
        for row in collect_dicts(input_df.select(classifier.score().alias("p")))
    } == {expected}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_dicts(
            filter_by_quality_score(
                empty_df,
                train_quality_classifier(
                    empty_df, table(spark, LABELS_SCHEMA, [(1, 1)])
                ),
            )
        )
        == []
    )
