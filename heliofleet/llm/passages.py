"""Prefilter a corpus to the passages that may contain a duplicated word window, cheaply ruling out most text.

A window's fingerprint (the ``mark`` column) is the minimum hash of its n-grams, where n is half the window size, as
in winnowing (Schleimer et al., 2003). Identical windows have the same fingerprint, and adjacent windows usually share
one, so a fingerprint that occurs only once in the corpus rules out a whole run of windows. The filter produces many
false positives but no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from heliofleet.llm.arrays import (
    BatchIterator,
    ranges_to_mask,
    lengths_to_offsets,
    splitmix64,
    pack_binary,
    ranges,
    find_true_runs,
)
from heliofleet.llm.words import Words, iter_chunks, hash_strings, find_word_bounds
from heliofleet.toolkit.joins import sort_merge_join

DOCUMENT_KEYS = ["doc_key", "text_key"]
# Columns that identify where a window starts. Their sort order defines which occurrence is earlier.
LOCATION_KEYS = [*DOCUMENT_KEYS, "start"]
LOCATION_SCHEMA = ", ".join(f"{name} long" for name in LOCATION_KEYS)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UINT32_RANGE = 1 << 32
# A chunk's intermediate arrays use about 30 times as much memory as its text.
CHUNK_BYTES = 1 << 20


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``LOCATION_KEYS``, ``n_windows`` and ``text`` for each maximal run of possibly duplicated windows.

    ``texts`` must have the ``DOCUMENT_KEYS`` columns and ``text``. In the returned passages, every word is followed
    by a single space.
    """
    fingerprints = texts.mapInArrow(
        partial(_compute_run_fingerprints, window=window),
        "mark long, doc_key long, text_key long, run long",
    )
    # Only unique fingerprints need a location, so frequent ones are never joined back.
    location_aggs = [F.max(name).alias(name) for name in (*DOCUMENT_KEYS, "run")]
    unique_runs = (
        fingerprints.groupBy("mark")
        .agg(count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    with_unique_runs = sort_merge_join(
        texts,
        unique_runs.groupBy(DOCUMENT_KEYS).agg(collect_list("run").alias("cleared")),
        DOCUMENT_KEYS,
        "left",
    )
    return with_unique_runs.mapInArrow(
        partial(_extract_passages, window=window),
        f"{LOCATION_SCHEMA}, n_windows long, text string",
    )


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the starting word index of every window that fits entirely within one text."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def _compute_run_fingerprints(batches: BatchIterator, window: int) -> BatchIterator:
    """Yield one row per run of windows sharing a minimizer position. ``run`` packs its start and stop into a long."""
    ngram_size = (window + 1) // 2
    for chunk in iter_chunks(batches, max_bytes=CHUNK_BYTES):
        words = Words.split(chunk["text"])
        if not len(starts := window_starts(words.offsets, window)):
            continue
        word_hashes = hash_strings(words.vocabulary).take(words.codes)
        ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
        for i in range(ngram_size):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += word_hashes[i : i + len(ngram_hashes)]
        ngram_hashes = splitmix64(ngram_hashes)
        rolling_min = ngram_hashes // UINT32_RANGE * UINT32_RANGE + np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        n_compared = 1
        while step := min(n_compared, window - ngram_size + 1 - n_compared):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_compared = n_compared + step
        minimizer_positions = (rolling_min.take(starts) % UINT32_RANGE).astype(np.int64)
        first_windows = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
        doc_indices = np.searchsorted(words.offsets, starts[first_windows], "right") - 1
        run_starts = starts[first_windows] - words.offsets[doc_indices]
        packed_runs = (
            run_starts * UINT32_RANGE
            + run_starts
            + np.diff(first_windows, append=len(starts))
        )
        keys = {name: chunk[name].take(doc_indices) for name in DOCUMENT_KEYS}
        yield pa.record_batch(
            {
                "mark": ngram_hashes[minimizer_positions[first_windows]].view(np.int64),
                **keys,
                "run": packed_runs,
            }
        )


def _extract_passages(batches: BatchIterator, window: int) -> BatchIterator:
    for chunk in iter_chunks(batches, max_bytes=CHUNK_BYTES):
        text_bytes, starts, ends, offsets = find_word_bounds(chunk["text"])
        doc_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(chunk["cleared"]).fill_null(0).to_numpy()
        )
        run_starts, run_stops = np.divmod(
            chunk["cleared"].flatten().to_numpy(), UINT32_RANGE
        )
        is_window_start = np.zeros(len(starts), bool)
        is_window_start[window_starts(offsets, window)] = True
        doc_indices, candidate_starts, candidate_stops = find_true_runs(
            is_window_start
            & ~ranges_to_mask(
                doc_offsets + run_starts, doc_offsets + run_stops, len(starts)
            ),
            offsets,
        )
        if not len(doc_indices):
            continue
        n_words = candidate_stops - candidate_starts + window - 1
        word_indices = ranges(candidate_starts, n_words)
        lengths = ends[word_indices] - starts[word_indices] + 1
        passage_bytes = text_bytes.take(
            ranges(starts[word_indices], lengths), mode="clip"
        )
        byte_offsets = lengths_to_offsets(lengths)
        passage_bytes[byte_offsets[1:] - 1] = ord(" ")
        passages = pack_binary(
            passage_bytes, byte_offsets[lengths_to_offsets(n_words)]
        ).view(pa.string())
        keys = {name: chunk[name].take(doc_indices) for name in DOCUMENT_KEYS}
        yield pa.record_batch(
            {
                **keys,
                "start": candidate_starts - offsets[doc_indices],
                "n_windows": candidate_stops - candidate_starts,
                "text": passages,
            }
        )
