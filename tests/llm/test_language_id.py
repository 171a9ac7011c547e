"""Tests for language identification and span detection on held-out text in three synthetic languages."""

import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from heliofleet.llm import language_id, viterbi
from heliofleet.llm.arrays import lengths_to_offsets
from heliofleet.llm.language_id import (
    LanguageIdentifier,
    filter_languages,
    train_language_identifier,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_dicts, prose

LANGUAGES = {
    "north": ("ka ri mo ten sul ve sk", "og til en"),
    "south": ("ka ña llo ci ten que é", "el que en"),
    "east": ("ка ри мо тен сул", "и на"),
}


def generate_text(language: str, seed: int, n_words: int) -> str:
    return prose(seed, n_words, *LANGUAGES[language])


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (seed, generate_text(language, seed, 200), language)
        for language in LANGUAGES
        for seed in range(10)
    ]
    edge_case_rows = [
        rows[0],
        (None, None, "north"),
        (1, "unlabelled", None),
        (2, "123", "letterless"),
    ]
    return train_language_identifier(documents(spark, rows + edge_case_rows))


def identify(
    spark, identifier: LanguageIdentifier, texts: list[str | None]
) -> list[dict]:
    return collect_dicts(
        documents(spark, enumerate(texts))
        .select(identifier.identify().alias("it"))
        .select("it.*")
    )


def spans(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    segment_words: int,
    lane_words: int,
) -> tuple:
    segments = [
        scores[start : start + segment_words]
        for start in range(0, len(scores), segment_words)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(viterbi, "LANE_WORDS", lane_words)
        return viterbi.viterbi(segments, offsets, penalty)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), max_size=4),
    st.integers(0, 40),
    st.integers(1, 70),
    st.integers(1, 9),
)
def test_spans_are_independent_of_segment_and_lane_size(
    lengths, penalty, segment_words, lane_words
):
    offsets = lengths_to_offsets(np.array(lengths, int))
    scores = (
        np.random.default_rng(penalty).normal(0, 3, (offsets[-1], 3)).astype(np.float32)
    )
    actual = spans(scores, offsets, penalty, segment_words, lane_words)
    expected = spans(scores, offsets, penalty, 999, 999)
    assert np.array_equal(actual, expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=4), st.integers(0, 2**32), st.integers(0, 6)
)
def test_viterbi_finds_highest_scoring_path(lengths, seed, penalty):
    offsets = lengths_to_offsets(np.array(lengths, int))
    scores = (
        np.random.default_rng(seed).integers(-5, 5, (offsets[-1], 3)).astype(np.float32)
    )
    span_starts, labels = spans(
        scores, offsets, penalty, segment_words=100, lane_words=100
    )
    word_labels = np.repeat(labels, np.diff([*span_starts, offsets[-1]]))
    for start, stop in pairwise(offsets):
        paths = [word_labels[start:stop], *product(range(3), repeat=stop - start)]
        path_scores = [
            sum(row[label] for row, label in zip(scores[start:], path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert path_scores[0] == max(path_scores)


def test_scores_match_ngram_naive_bayes_with_brute_force_decoding(spark):
    def char_ngrams(word: str) -> list[str]:
        ngrams = [
            f" {word} "[i : i + order]
            for order in range(1, 6)
            for i in range(len(word) + 3 - order)
        ]
        return [ngram for ngram in ngrams if ngram != " "]

    training_texts = {"x": "kari kamo rimo ten", "y": "kalo lori tenlo"}
    counts = [
        Counter(ngram for word in text.split() for ngram in char_ngrams(word))
        for text in training_texts.values()
    ]

    def log_odds(word: str) -> np.ndarray:
        freqs = np.array(
            [
                [lang_counts[ngram] / lang_counts.total() for lang_counts in counts]
                for ngram in char_ngrams(word)
            ]
        )
        freqs = freqs[freqs.any(axis=1)]
        return (
            np.log(0.01 + 0.99 * freqs / freqs.mean(axis=1, keepdims=True)).sum(axis=0)
            / 5
        )

    texts = ["ka", "ten ri", "kamo rimo lori kalo ka", "lo kari te"]
    model = train_language_identifier(
        documents(spark, [(0, text, lang) for lang, text in training_texts.items()]),
        2.0,
    )
    for text, actual in zip(texts, identify(spark, model, texts)):
        scores, letter_counts = np.array(
            [log_odds(word) for word in text.split()]
        ), np.zeros(2)
        paths = np.array(list(product(range(2), repeat=len(scores))))
        best_path = max(
            paths,
            key=lambda path: scores[range(len(path)), path].sum()
            - 2 * np.count_nonzero(np.diff(path)),
        )
        for span in np.split(
            np.arange(len(best_path)), np.flatnonzero(np.diff(best_path)) + 1
        ):
            odds = np.exp(scores[span].sum(axis=0))
            letter_counts += odds / odds.sum() * sum(len(text.split()[i]) for i in span)
        assert (actual["lang"], actual["score"]) == (
            "xy"[letter_counts.argmax()],
            approx(letter_counts.max() / letter_counts.sum(), 1e-5),
        )


def test_identifies_language_of_held_out_texts(spark, identifier):
    cases = [
        (language, generate_text(language, seed, 6 + seed % 50))
        for language in LANGUAGES
        for seed in range(100, 150)
    ]
    actual = identify(
        spark,
        identifier,
        [text.upper() if len(text) % 2 else text for _, text in cases],
    )
    assert identifier.languages == ("east", "north", "south")
    assert [row["lang"] for row in actual] == [language for language, _ in cases]
    assert all(len(row["spans"]) == 1 and 0.99 < row["score"] <= 1 for row in actual)


def test_spans_cover_entire_mixed_language_text(spark, identifier):
    span_specs = [
        ("south", 20),
        ("north", 20),
        ("east", 1),
        ("north", 20_000),
        ("south", 60_000),
    ]
    boundary_words = {"north": "sulvesk", "south": "ñalloqué", "east": "сул"}
    span_texts = [
        f"{boundary_words[lang]} {generate_text(lang, 200, n_words)} {boundary_words[lang]} 42 — "
        for lang, n_words in span_specs
    ]
    text_with_foreign_word = (
        f"{generate_text('north', 201, 10)} ñallo {generate_text('north', 202, 10)}"
    )
    _, mixed, monolingual = identify(
        spark, identifier, ["é", "".join(span_texts), text_with_foreign_word]
    )
    span_bounds = pairwise(
        lengths_to_offsets(np.array([len(text) for text in span_texts]))
    )
    assert [tuple(span.values()) for span in mixed["spans"]] == [
        (*bounds, lang) for bounds, (lang, _) in zip(span_bounds, span_specs)
    ]
    letter_counts = [sum(map(str.isalpha, text)) for text in span_texts]
    assert (mixed["lang"], mixed["score"]) == (
        "south",
        approx((letter_counts[0] + letter_counts[4]) / sum(letter_counts)),
    )
    assert [span["lang"] for span in monolingual["spans"]] == ["north"]


def test_results_are_unchanged_when_segments_split_texts_and_words(
    identifier, monkeypatch
):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[1:],
            f"{generate_text('south', 1, 30)} {'sulvesk' * 40} {generate_text('east', 1, 30)}",
        ]
    )
    expected = identifier._identify(texts).to_pylist()
    monkeypatch.setattr(language_id, "SEGMENT_SCORES", 21)
    assert identifier._identify(texts).to_pylist() == [
        row | {"score": approx(row["score"], 1e-5)} for row in expected
    ]


def test_long_text_with_many_languages_does_not_allocate_full_score_matrix(identifier):
    languages = tuple(f"{name} {i}" for i in range(80) for name in identifier.languages)
    n_words = 400_000
    tiled_fields = {
        "weights": np.tile(identifier.weights, 80),
        "candidates": np.tile(identifier.candidates, 80),
    }
    text = pa.array([f"{generate_text('north', 1, 2000)} " * (n_words // 2000)])
    tracemalloc.start()
    (actual,) = (
        replace(identifier, languages=languages, **tiled_fields)
        ._identify(text)
        .to_pylist()
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [span["lang"] for span in actual["spans"]] == [
        "north 0"
    ] and peak_bytes < 2 * n_words * len(languages)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "汉字", "щщщ"]
    actual = identify(spark, identifier, texts)
    undetermined = {"lang": "und", "score": 0, "spans": []}
    assert [row == undetermined for row in actual] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert [(row["lang"], row["score"]) for row in actual[-2:]] == [
        ("east", approx(1 / 3)),
        ("east", 1),
    ]


def test_filter_keeps_requested_languages_and_preserves_columns(spark, identifier):
    texts = [generate_text("north", 300, 20), generate_text("east", 300, 20), None]
    input_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    filtered_df = filter_languages(input_df, identifier, ["north"])
    assert filtered_df.columns == input_df.columns and [
        row["doc_id"] for row in collect_dicts(filtered_df)
    ] == [0, 0, None]
    assert collect_dicts(filter_languages(documents(spark, []), identifier)) == []


def test_returns_undetermined_without_training_data(spark):
    untrained = train_language_identifier(documents(spark, []))
    assert identify(spark, untrained, ["words"]) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
