"""Word-level language identification.

Each word's script determines its candidate languages, which are scored by naive Bayes over the word's character
n-grams. Viterbi decoding with a penalty for each language switch then assigns a language to every word, which splits
mixed-language text into spans.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from heliofleet.llm.arrays import (
    BatchIterator,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    sum_over_partitions,
    sums,
    unpack_binary,
)
from heliofleet.llm.viterbi import viterbi
from heliofleet.llm.words import (
    Words,
    limit_arrow_batch_size,
    iter_chunks,
    to_code_points,
    text_or_empty,
)

UNDETERMINED = "und"
IDENTIFIED = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"

# The main Unicode ranges of each script. All other letters map to one additional catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPTS) + 1
# Minimum fraction of a language's words that must use a script for the language to be a candidate for that script.
SCRIPT_SHARE = 0.02
NGRAM_ORDERS = 5
FEATURE_BITS = 18
# Interpolation weight of the all-language n-gram distribution. Bounds the evidence from any single n-gram.
SMOOTHING = 0.01
MAX_LANGUAGES = 256
# Maximum scores per segment of words or characters, regardless of text length or the number of languages.
SEGMENT_SCORES = 1 << 22


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained model with one column per language in ``weights`` (n-gram log odds) and ``candidates`` (script mask)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    switch_penalty: float

    def identify(self, text: str = "text") -> Column:
        """Return a ``lang, score, spans`` struct for the full text in the given column.

        ``spans`` cover the whole text and use zero-based code point offsets. ``score`` is the expected fraction of
        letters in ``lang``, so it is low for mixed-language or very short text. Ties are broken alphabetically by
        language. Null text and text without letters return ``und`` with a score of 0 and no spans, as does all text
        if the model has no languages.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._identify(chunk["text"]) for chunk in chunks])

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(IDENTIFIED)
        return arrow_udf(identify_batch, IDENTIFIED)(text_or_empty(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        features = Spelling.of(words.vocabulary)
        alpha_word_indices = np.flatnonzero(features.n_letters[words.codes])
        codes = words.codes[alpha_word_indices]
        offsets = np.searchsorted(alpha_word_indices, words.offsets)
        segments = self._segments(codes)

        @lru_cache(1)
        def score_segment(segment_index: int) -> np.ndarray:
            return self._word_scores(features, segments[segment_index])

        span_starts, labels = viterbi(
            map(score_segment, range(len(segments))), offsets, self.switch_penalty
        )
        span_word_offsets = np.append(span_starts, len(codes))
        span_offsets = np.searchsorted(span_starts, offsets)

        span_log_odds = self._sums(
            map(score_segment, range(len(segments))), span_word_offsets, np.float64
        )
        odds = np.exp(span_log_odds - span_log_odds.max(axis=1, keepdims=True))
        letter_counts = (
            odds
            / odds.sum(axis=1, keepdims=True)
            * sums(features.n_letters[codes], span_word_offsets)[:, None]
        )
        letter_counts = sums(letter_counts, span_offsets)
        language_names = pa.array([*self.languages, UNDETERMINED])
        starts, ends = _compute_span_bounds(
            texts, words.starts[alpha_word_indices[span_starts]], span_offsets
        )
        spans = pa.StructArray.from_arrays(
            [starts, ends, language_names.take(labels)], ["start", "end", "lang"]
        )
        fields = {
            "lang": language_names.take(
                np.where(
                    np.diff(offsets) > 0,
                    letter_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            "score": letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1e-9),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _word_scores(self, features: "Spelling", codes: np.ndarray) -> np.ndarray:
        """Return one row of log odds per word, scoring each distinct word only once."""
        is_present = np.bincount(codes) > 0
        unique_codes = np.flatnonzero(is_present)
        lengths = features.offsets[unique_codes + 1] - features.offsets[unique_codes]
        char_scores = (
            sum(
                self.weights.take(ngrams.take(positions), axis=0)
                for ngrams in features.grams
            )
            for positions in self._segments(
                ranges(features.offsets[unique_codes], lengths)
            )
        )
        scores = self._sums(char_scores, lengths_to_offsets(lengths), np.float32)
        scores[~self.candidates[features.scripts[unique_codes]]] = -1e6
        return scores.take(np.cumsum(is_present).take(codes) - 1, axis=0)

    def _segments(self, indices: np.ndarray) -> list[np.ndarray]:
        segment_size = max(SEGMENT_SCORES // len(self.languages), 1)
        return [
            indices[start : start + segment_size]
            for start in range(0, len(indices), segment_size)
        ]

    def _sums(
        self, segments: Iterable[np.ndarray], offsets: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Sum the score rows of each group delimited by ``offsets``. A group may cross segment boundaries."""
        totals = np.zeros((len(offsets) - 1, len(self.languages)), dtype)
        start = 0
        for scores in segments:
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, start + len(scores))
            totals[first:last] += sums(
                scores,
                np.clip(offsets[first : last + 1] - start, 0, len(scores)),
                dtype,
            )
            start += len(scores)
        return totals


def train_language_identifier(
    documents: DataFrame, switch_penalty: float = 15.0
) -> LanguageIdentifier:
    """Train a language identifier from the character n-gram and script counts of ``text``, grouped by ``lang``.

    A language switch must improve the log likelihood by ``switch_penalty``; the default corresponds to a few typical
    words. Rows with a null ``lang`` or ``text`` are ignored, as are other columns. Duplicate rows are counted each
    time. Model size depends only on the number of languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labeled_df = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty()
    )
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    shape = len(languages), N_SCRIPTS + (1 << FEATURE_BITS)

    def count_features(batches: BatchIterator) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                script_counts, ngram_counts = np.split(
                    counts[languages.index(language.as_py())], [N_SCRIPTS]
                )
                for chunk in iter_chunks(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    words = Words.split(chunk["text"])
                    features, word_counts = Spelling.of(words.vocabulary), np.bincount(
                        words.codes
                    ).astype(float)
                    script_counts += np.bincount(
                        features.scripts,
                        word_counts * (features.n_letters > 0),
                        len(script_counts),
                    )
                    word_counts = np.repeat(word_counts, np.diff(features.offsets))
                    ngram_counts += sum(
                        np.bincount(ngram_ids, word_counts, len(ngram_counts))
                        for ngram_ids in features.grams
                    )
        return counts

    script_freqs, ngram_freqs = np.split(
        sum_over_partitions(labeled_df, count_features, *shape).T, [N_SCRIPTS]
    )
    ngram_freqs[0] = 0
    trained_indices = np.flatnonzero(ngram_freqs.any(axis=0))
    script_freqs, ngram_freqs = (
        counts[:, trained_indices] / counts[:, trained_indices].sum(axis=0)
        for counts in (script_freqs, ngram_freqs)
    )
    background_freqs = ngram_freqs.sum(axis=1, keepdims=True) / max(
        len(trained_indices), 1
    )
    ratios = np.divide(
        ngram_freqs,
        background_freqs,
        out=np.ones_like(ngram_freqs),
        where=background_freqs > 0,
    )
    weights = np.ascontiguousarray(
        np.log(SMOOTHING + (1 - SMOOTHING) * ratios) / NGRAM_ORDERS, np.float32
    )
    candidates = script_freqs >= SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageIdentifier(
        tuple(languages[index] for index in trained_indices),
        weights,
        candidates,
        switch_penalty,
    )


def filter_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows whose ``text`` is in one of ``languages`` (default: all trained languages)."""
    prediction = identifier.identify()
    allowed_languages = identifier.languages if languages is None else languages
    return documents.filter(
        prediction["lang"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )


@dataclass(frozen=True)
class Spelling:
    """Features of each distinct word: letter count, script of the first letter, and n-gram ids by order and position.

    N-grams are taken from runs of letters, padded with a blank at each end. Feature id 0 means no n-gram.
    """

    n_letters: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spelling":
        """Extract character features from the lowercased vocabulary."""
        code_points, word_offsets = to_code_points(pc.utf8_lower(vocabulary))
        letters = np.insert(
            code_points * np.strings.isalpha(code_points.view("U1")),
            word_offsets[:-1],
            0,
        )
        offsets = word_offsets + np.arange(len(word_offsets))
        n_positions = len(letters)
        letters = np.append(letters, np.zeros(NGRAM_ORDERS, np.uint32))
        letter_positions = np.append(np.flatnonzero(letters), n_positions)
        letter_offsets = np.searchsorted(letter_positions, offsets)

        ngrams = []
        hashes = np.zeros(n_positions, np.uint32)
        is_contiguous = np.ones(n_positions, bool)
        has_letter = np.zeros(n_positions, bool)
        for order in range(NGRAM_ORDERS):
            last_chars = letters[order : order + n_positions]
            hashes = ((hashes ^ (hashes >> 15)) + last_chars + 1) * np.uint32(
                0x9E3779B1
            )
            has_letter |= last_chars > 0
            ngrams.append(
                (hashes >> (32 - FEATURE_BITS)) * (is_contiguous & has_letter)
            )
            is_contiguous &= (last_chars > 0) | (order == 0)
        return cls(
            np.diff(letter_offsets),
            _detect_scripts(letters[letter_positions[letter_offsets[:-1]]]),
            ngrams,
            offsets,
        )


def _detect_scripts(letters: np.ndarray) -> np.ndarray:
    script_ids = np.full(len(letters), len(SCRIPTS))
    for script_id, unicode_ranges in enumerate(SCRIPTS.values()):
        for first, last in unicode_ranges:
            script_ids[(first <= letters) & (letters <= last)] = script_id
    return script_ids


def _compute_span_bounds(
    texts: pa.Array, start_bytes: np.ndarray, span_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return span starts and ends in code points. Spans are contiguous and extend to both ends of their text."""
    data, text_offsets = unpack_binary(texts, np.uint8)
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    starts, text_offsets = (
        positions - np.searchsorted(continuation_positions, positions)
        for positions in (start_bytes, text_offsets)
    )
    text_indices = offsets_to_parent_indices(span_offsets)
    span_indices = np.arange(len(starts))
    ends = np.where(
        span_indices + 1 == span_offsets[text_indices + 1],
        text_offsets[text_indices + 1],
        np.roll(starts, -1),
    )
    return (
        np.where(
            span_indices == span_offsets[text_indices],
            0,
            starts - text_offsets[text_indices],
        ),
        ends - text_offsets[text_indices],
    )
