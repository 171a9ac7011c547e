"""Tests that near-duplicate groups match those from a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from heliofleet.llm import hyperminhash, near_duplicates
from heliofleet.llm.arrays import lengths_to_offsets
from heliofleet.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from heliofleet.toolkit import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    split_lowercase_words,
    prose,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def groups_by_brute_force(
    texts: dict[int, str | None], threshold: str
) -> dict[int, int]:
    shingle_sets, roots = {doc_id: shingles(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        n_shared = len(left_set & right_set)
        if n_shared and n_shared >= Fraction(threshold) * (
            len(left_set) + len(right_set) - n_shared
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return roots


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_corpus() -> dict[int, str | None]:
    """Build a corpus of transitive chains, clusters near the threshold, pairs exactly at it, and texts sharing a passage."""
    chain_words = prose(1, 400).split()
    long_text = prose(2, 40_000)
    shared_passage = prose(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "Ça",
        "ça",
        long_text,
        apply_random_edits(long_text, 0, 300),
        apply_random_edits(long_text, 1, 1500),
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)]
    texts += [apply_random_edits(prose(4, 150), seed, seed % 6) for seed in range(150)]
    texts += [
        apply_random_edits(apply_random_edits(prose(4, 150), 999, 4), seed, 1)
        for seed in range(150, 160)
    ]
    texts += [
        f"{shared_passage} {prose(seed, 4 + seed % 12)}" for seed in range(10, 70)
    ]
    texts += [
        " ".join(prose(seed, 24).split()[:length])
        for seed in range(70, 90)
        for length in (24, 20 + seed % 2)
    ]
    random.Random(0).shuffle(texts)
    return {3 * i - 100: text for i, text in enumerate(texts)}


def sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    offsets = lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    return hyperminhash.compute_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]), offsets
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = int("00000011" + "0001" + "1010101010" + "1" * 42, 2)
    registers = sketches([np.array([min_hash, min_hash + 2**55], np.uint64)])[0]
    assert (
        registers[3] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a b c d e",
        "a A a a a a a",
        prose(0, 500),
    ]
    assert np.diff(
        hyperminhash.compute_shingle_sets(pa.array(texts), 5)[1]
    ).tolist() == [len(shingles(text)) for text in texts]


def test_jaccard_estimate_corrects_for_collisions_in_short_registers(monkeypatch):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    registers = sketches(
        list(
            np.random.default_rng(0).integers(2**64, size=(400, 3000), dtype=np.uint64)
        )
    )
    pairs = zip(registers[:200], registers[200:])
    estimates = [
        hyperminhash.estimate_jaccard(left, 3000, right[None], np.array([3000]))[0]
        for left, right in pairs
    ]
    assert (
        np.mean(registers[:200] == registers[200:]) > 0.04
        and abs(np.mean(estimates)) < 0.003
    )


@pytest.mark.parametrize("union", [20, 100, 1000])
def test_sets_at_threshold_share_lsh_band_and_disjoint_sets_do_not(union):
    supersets = np.random.default_rng(union).integers(
        2**64, size=(2000, union), dtype=np.uint64
    )
    rows_per_band = hyperminhash.choose_rows_per_band(0.85, 1e-5)
    subsets = supersets[:, : union * 85 // 100]
    superset_keys, subset_keys = (
        hyperminhash.compute_band_keys(sketches(list(sets)), rows_per_band)
        for sets in (supersets, subsets)
    )
    assert (superset_keys == subset_keys).any(axis=1).all() and not (
        superset_keys[1:] == superset_keys[:-1]
    ).any()


@pytest.mark.parametrize(
    ("threshold", "tile_shingles", "broadcast_bytes"),
    [("0.85", 1 << 19, joins.BROADCAST_BYTES), ("0.8", 6000, 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, threshold, tile_shingles, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_adversarial_corpus()
    input_df = documents(
        spark, [*texts.items(), *list(texts.items())[:9], (None, "one")]
    )
    actual = collect_dicts(
        find_near_duplicates(input_df, float(threshold), tile_shingles=tile_shingles)
    )
    assert (
        len(actual) == len(texts)
        and sum(row["n_rows"] for row in actual) == len(texts) + 9
    )
    assert {
        row["doc_id"]: row["component_id"] for row in actual
    } == groups_by_brute_force(texts, threshold)
    assert all(
        row["n_shingles"] == len(shingles(texts[row["doc_id"]])) for row in actual
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)


def test_variants_are_compared_with_original_instead_of_pairwise(spark, monkeypatch):
    text = prose(5, 150)
    original_links = near_duplicates._links
    probe_counts = []

    def spy_links(members_df, *args):
        probe_counts.append(members_df.filter("probes").count())
        return original_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    rows = enumerate(
        [*[apply_random_edits(text, seed, 2) for seed in range(500)], text]
    )
    assert {
        row["component_id"]
        for row in collect_dicts(find_near_duplicates(documents(spark, rows), 0.85))
    } == {0}
    assert probe_counts[1] == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(0, 200)
    rows = [
        (5, apply_random_edits(text, 0, 1)),
        (2, text),
        (2, text),
        (7, None),
        (8, None),
        (None, text),
        (9, "a"),
        (9, "b"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row["doc_id"] for row in collect_dicts(deduplicated_df)) == Counter(
        [2, 7, 8, 9, None]
    )


@pytest.mark.parametrize("order", [1, -1])
def test_duplicate_id_keeps_text_used_for_grouping(spark, order):
    text_a, text_b = prose(1, 30), prose(2, 30)
    input_df = documents(
        spark, [*[(1, text_a), (1, text_b)][::order], (2, text_a), (3, text_b)]
    ).coalesce(1)
    assert sorted(
        row["text"] for row in collect_dicts(drop_near_duplicates(input_df))
    ) == sorted([text_a, text_b])


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(find_near_duplicates(documents(spark, []))) == []
