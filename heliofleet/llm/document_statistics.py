"""Topic-independent numeric features of a document's text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from heliofleet.llm.arrays import splitmix64, offsets_to_parent_indices, sums
from heliofleet.llm.quality_rules import STOP_WORDS
from heliofleet.llm.words import Words, iter_chunks, to_code_points, text_or_empty

SIZE_FEATURES = ("words", "word_length", "line_words")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "stop_words",
    "short_words",
    "letterless_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)
STATISTICS = (*SIZE_FEATURES, *RATIO_FEATURES)
PUNCTUATION = ".,;:'\"()-?’“”«»"


def document_statistics(text: str = "text") -> Column:
    """Return an array column of each text's ``STATISTICS``, all 0 for null or empty text.

    Sizes are log-transformed. Ratios are square-root-transformed, which spreads out the small values at which prose
    and low-quality text begin to differ.
    """

    def measure_all(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [
                measure(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(STATISTICS)), matrix.ravel()
        )

    return arrow_udf(measure_all, "array<double>")(text_or_empty(text))


def measure(texts: pa.Array) -> np.ndarray:
    """Compute a feature matrix with one row of ``STATISTICS`` per text."""
    words = Words.split(texts)
    totals = {
        name: sums(values.take(words.codes), words.offsets)
        for name, values in _compute_word_features(words).items()
    }
    totals |= _find_repetitions(words)
    n_lines, n_distinct_lines = _count_lines(texts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(totals["chars"], 1)
    sizes = [
        words.counts,
        totals["chars"] / n_words,
        words.counts / np.maximum(n_lines, 1),
    ]
    ratios = [
        *[totals[name] / n_chars for name in RATIO_FEATURES[:4]],
        *[totals[name] / n_words for name in RATIO_FEATURES[4:-1]],
        (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _compute_word_features(words: Words) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(words.vocabulary)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isdigit(characters)
    is_punctuation = np.isin(code_points, [ord(char) for char in PUNCTUATION])
    char_masks = {
        "capitals": np.strings.isupper(characters),
        "digits": is_digit,
        "punctuation": is_punctuation,
        "symbols": ~(is_letter | is_digit | is_punctuation),
    }
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    return {
        name: sums(mask, offsets, np.int32) for name, mask in char_masks.items()
    } | {
        "chars": np.diff(offsets),
        "stop_words": pc.is_in(normalized, pa.array(STOP_WORDS)).to_numpy(
            zero_copy_only=False
        ),
        "short_words": np.diff(offsets) <= 3,
        "letterless_words": sums(is_letter, offsets) == 0,
    }


def _find_repetitions(words: Words) -> dict[str, np.ndarray]:
    """Count consecutive duplicate words and repeated word trigrams in each text."""
    text_ids = offsets_to_parent_indices(words.offsets)
    codes = words.codes.astype(np.uint64)
    n_texts = len(words.counts)
    doubled_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    trigram_hashes = splitmix64(splitmix64(codes[:-2] << 32 | codes[1:-1]) + codes[2:])
    text_bits = n_texts.bit_length()
    keys = np.sort(
        (
            text_ids[2:].astype(np.uint64) << (64 - text_bits)
            | trigram_hashes >> text_bits
        )[text_ids[2:] == text_ids[:-2]]
    )
    repeated_text_ids = (keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)).astype(
        np.int64
    )
    return {
        "doubled_words": np.bincount(doubled_text_ids, minlength=n_texts),
        "repeated_triples": np.bincount(repeated_text_ids, minlength=n_texts),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {
            "text": pc.list_parent_indices(line_lists),
            "line": pc.ascii_trim_whitespace(line_lists.flatten()),
        }
    )
    lines = lines.filter(pc.not_equal(lines["line"], ""))
    text_ids = lines["text"].to_numpy()
    codes = lines["line"].combine_chunks().dictionary_encode().indices.to_numpy()
    distinct_line_text_ids = np.unique(text_ids << 32 | codes) >> 32
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )
