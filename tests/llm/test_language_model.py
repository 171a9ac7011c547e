"""Tests that the attention model is causal, normalised and trainable, and that the unigram model matches word counts."""

import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx
from sentencepiece import SentencePieceProcessor

from heliofleet.llm import arrays, blocks, unigram
from heliofleet.llm.arrays import lengths_to_offsets
from heliofleet.llm.attention import Architecture, AttentionModel
from heliofleet.llm.language_model import TrainingSchedule, score_documents
from heliofleet.llm.subwords import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    split_lowercase_words,
    prose,
)

VOCAB_SIZE = 300


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture
def model() -> AttentionModel:
    """Return a model with a deep hierarchical softmax tree and random weights."""
    rng = np.random.default_rng(0)
    model = AttentionModel(
        rng.zipf(1.5, VOCAB_SIZE).astype(float),
        Architecture(width=8, stride=4, overlap=3),
    )
    model.weights += rng.normal(0, 0.4, model.weights.shape)
    return model


def compute_log_probabilities(
    model: AttentionModel, *texts: list[int]
) -> list[np.ndarray]:
    ids = np.concatenate(texts).astype(int)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    windows, window_offsets = model.windows(ids, offsets)
    return [
        log_probs.ravel()
        for log_probs in np.split(
            model.log_probabilities(windows), window_offsets[1:-1]
        )
    ]


def test_scores_each_token_and_eos_once_regardless_of_batching(model):
    texts = [list(range(length)) for length in (0, 1, 3, 4, 5, 8, 23)]
    for text, log_probs in zip(texts, compute_log_probabilities(model, *texts)):
        assert (log_probs[: len(text) + 1] < 0).all() and not log_probs[
            len(text) + 1 :
        ].any()
        assert log_probs == approx(compute_log_probabilities(model, text)[0], rel=1e-4)


@pytest.mark.parametrize("n_before", [0, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(model, n_before):
    log_probs = compute_log_probabilities(
        model,
        *[
            [*range(n_before), next_token, next_token]
            for next_token in range(VOCAB_SIZE)
        ],
    )
    assert sum(
        math.exp(text_log_probs[n_before]) for text_log_probs in log_probs
    ) == approx(1, abs=1e-4)


def test_attention_is_causal_and_limited_to_context_window(model):
    text = list(range(20))
    (before,), (after,) = compute_log_probabilities(
        model, text
    ), compute_log_probabilities(model, [*text[:6], 99, *text[7:]])
    assert np.flatnonzero(np.abs(before - after) > 1e-4).tolist() == list(range(6, 12))


def test_gradients_match_finite_differences(model):
    rng, model.weights = np.random.default_rng(1), model.weights.astype(float)
    windows, _ = model.windows(
        rng.integers(0, VOCAB_SIZE - 1, 50), np.array([0, 21, 21, 50])
    )
    rows, gradient = model.gradient(windows)
    assert len(set(rows)) == len(rows)
    for row, row_gradient in zip(rows, gradient):
        direction = rng.normal(size=len(row_gradient))
        losses = []
        for step in (1e-6, -1e-6):
            model.weights[row] += step * direction
            losses.append(-model.log_probabilities(windows).sum())
            model.weights[row] -= step * direction
        assert (losses[0] - losses[1]) / 2e-6 == approx(
            row_gradient @ direction, rel=1e-4, abs=1e-5
        )


def test_scores_match_per_token_reference_attention(model):
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    embeddings, node_weights, query, output, position_bias = (
        param.astype(float) for param in model._parts()
    )
    text = np.random.default_rng(2).integers(0, VOCAB_SIZE - 1, 30).tolist()
    ranks = model.ranks[[VOCAB_SIZE - 1] * 4 + text + [VOCAB_SIZE - 1]]
    expected = []
    for position, target in enumerate(ranks[4:]):
        context = embeddings[ranks[position - position % 4 : position + 4]]
        attention = softmax(
            context[:, :4] @ query @ context[-1] + position_bias[: len(context)][::-1]
        )
        hidden = np.append((context[-1] + attention @ context[:, 4:] @ output)[:-1], 1)
        tree_path = [
            (level.node[target], level.branch[target])
            for level in model.levels
            if target >= level.first
        ]
        expected.append(
            sum(
                math.log(softmax(node_weights[node] @ hidden)[branch])
                for node, branch in tree_path
            )
        )
    assert compute_log_probabilities(model, text)[0][:31] == approx(expected, rel=1e-4)


def test_schedule_covers_each_block_once_in_few_rounds():
    assert [
        len(block_range) for block_range in TrainingSchedule(copies=4).rounds(15)
    ] == [1, 1, 2, 4, 4, 3]
    rounds = list(TrainingSchedule().rounds(10**7))
    assert [block_range.start for block_range in rounds] == [
        0,
        *(block_range.stop for block_range in rounds[:-1]),
    ]
    assert rounds[-1].stop == 10**7 and len(rounds) < 250


def test_scores_are_independent_of_row_order_and_partitioning(spark, path, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    rows = [(seed, prose(seed, 200)) for seed in range(100)]
    expected = collect_dicts(score_documents(documents(spark, rows).coalesce(1), path))
    monkeypatch.setattr(arrays, "TWO_LEVEL_BYTES", 0)
    monkeypatch.setattr(arrays, "PARTITIONS_PER_RUN", 2)
    actual = collect_dicts(
        score_documents(documents(spark, rows[::-1]).repartition(32), path)
    )
    assert {row["doc_id"]: row["score"] for row in actual} == approx(
        {row["doc_id"]: row["score"] for row in expected}
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 8, 30_000)
    ids = np.column_stack(
        [keys, rng.integers(8, 16, (len(keys), 2)) + [0, 8], keys + 24]
    ).ravel()
    model = AttentionModel(np.append(np.bincount(ids), 1.0))
    windows, _ = model.windows(ids, np.array([0, len(ids)]))
    for batch in np.array_split(windows[100:-1], 500):
        model.learn(batch, 1.0)
    assert model.log_probabilities(windows[:100])[:, 3::4].mean() > math.log(0.8)


def test_scores_edge_case_rows_across_multiple_blocks(spark, path, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(unigram, "ENTRIES_PER_TASK", 5000)
    fluent_text = prose(1, 200)
    rows = [
        (-1, fluent_text),
        (-2, fluent_text[::-1]),
        *enumerate([*EDGE_CASE_TEXTS, prose(2, 40_000)]),
        (3, "ONE"),
        (None, "no id"),
    ]
    rows += [(seed, prose(seed, 300)) for seed in range(100, 200)]
    actual = collect_dicts(
        score_documents(
            documents(spark, rows).coalesce(2), path, training=col("doc_id") >= 0
        )
    )

    def tokenize(text: str | None) -> list[str | None]:
        return [*split_lowercase_words(text), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is not None and doc_id >= 0
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    tokenizer = SentencePieceProcessor(model_file=path)
    rows_by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        row, tokens = rows_by_id[doc_id], tokenize(text)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["base_score"] == approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert (
            row["n_subwords"] == sum(map(len, tokenizer.encode(tokens[:-1]))) + 1
            and -math.inf < row["score"] < 0
        )
    assert rows_by_id[-1]["perplexity"] < 20 and rows_by_id[-2]["perplexity"] > 1000


def test_held_out_likelihood_beats_subword_unigram_baseline(spark, path):
    texts = {seed: prose(seed, 300) for seed in range(-20, 200)}
    tokenizer = SentencePieceProcessor(model_file=path)
    ids = {
        seed: [*chain(*tokenizer.encode(split_lowercase_words(text))), None]
        for seed, text in texts.items()
    }
    counts = Counter(token_id for seed in range(200) for token_id in ids[seed])
    held_out_ids = [token_id for seed in range(-20, 0) for token_id in ids[seed]]
    unigram_score = sum(
        math.log10(max(counts[token_id], 1) / counts.total())
        for token_id in held_out_ids
    )
    actual = collect_dicts(
        score_documents(
            documents(spark, texts.items()), path, training=col("doc_id") >= 0
        )
    )
    assert (
        sum(row["score"] for row in actual if row["doc_id"] < 0) > 0.95 * unigram_score
    )


def test_handles_empty_training_set_and_empty_input(spark, path):
    actual = collect_dicts(
        score_documents(
            documents(spark, [(1, "a b"), (2, None)]), path, training=lit(False)
        )
    )
    assert sorted(
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in actual
    ) == [(1, 0, 0), (3, 0, 0)]
    assert [row["perplexity"] for row in actual] == approx([32_000] * 2, rel=0.3)
    assert collect_dicts(score_documents(documents(spark, []), path)) == []
