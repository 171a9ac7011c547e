"""HyperMinHash (Yu and Weber, 2017) over word shingles.

A set's hashes are assigned to buckets by their leading bits. Each bucket's minimum hash is compressed into a 16-bit
register that stores only the leading-zero count and the ten bits after the first 1. As in MinHash, the fraction of
matching registers estimates the Jaccard similarity, after subtracting the collisions expected from the compression.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliofleet.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    offsets_to_parent_indices,
    ranges,
)
from heliofleet.llm.words import Words, hash_strings

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits used after the bucket prefix. A float64 represents 53 bits exactly.
VALUE_BITS = 53


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as a flat array plus offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    padded_offsets = words.offsets + np.arange(len(words.offsets)) * (shingle_words - 1)
    padded_word_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_word_hashes[ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = (hashes ^ (hashes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + padded_word_hashes[shift : shift + len(hashes)]
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = splitmix64(hashes[ranges(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    unique_indices = _firsts(hashes, offsets)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per sorted shingle set, with 0 for empty buckets."""
    buckets = shingles >> (64 - BUCKET_BITS)
    min_indices = _firsts(buckets, offsets)
    fractions, bit_lengths = np.frexp(
        (shingles[min_indices] << BUCKET_BITS >> (64 - VALUE_BITS) | 1).astype(float)
    )
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers[offsets_to_parent_indices(offsets)[min_indices], buckets[min_indices]] = (
        VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def choose_rows_per_band(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at the similarity threshold is within the limit."""
    return max(
        rows
        for rows in range(1, 33)
        if rows == 1
        or (1 - threshold**rows) ** (BUCKETS // rows) <= max_false_negative_rate
    )


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one row of LSH keys per sketch, with one key per band of ``rows_per_band`` registers."""
    n_bands = BUCKETS // rows_per_band
    bands = _densify(registers)[:, : n_bands * rows_per_band].reshape(
        len(registers), n_bands, rows_per_band
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to each other set, and the occupied bucket count per estimate."""
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    n_matches = n_occupied - np.count_nonzero(other_registers != registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / np.maximum(
        n_occupied, 1
    ), n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. Each leading-zero count covers a power-of-two interval, which
    the mantissa divides into equal-width bins.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    interval_widths = 0.5 ** np.arange(1, 33)
    combined_rates = rate + other_rates
    density = (
        rate
        * other_rates
        / combined_rates
        * (
            np.exp(-combined_rates * interval_widths)
            - np.exp(-2 * combined_rates * interval_widths)
        )
    )
    return BUCKETS * density @ (interval_widths / (1 << MANTISSA_BITS))


def _firsts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values within the lists delimited by ``offsets``."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence (Shrivastava, 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    probe_order = np.argsort(
        splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            BUCKETS, BUCKETS
        ),
        axis=0,
    )
    dense = registers.copy()
    sketch_indices, empty_buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe in probe_order:
        probed_values = registers[sketch_indices, probe[empty_buckets]]
        found = probed_values > 0
        dense[sketch_indices[found], empty_buckets[found]] = probed_values[found]
        sketch_indices = sketch_indices[~found]
        empty_buckets = empty_buckets[~found]
    return dense
