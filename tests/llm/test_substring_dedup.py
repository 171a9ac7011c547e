"""Tests that substring deduplication with partitioned suffix trees matches a brute-force n-gram reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heliofleet.llm import suffix_trees
from heliofleet.llm.arrays import unpack_binary
from heliofleet.llm.passages import find_candidate_passages
from heliofleet.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_dicts, prose, words
from tests.support import table


def deduplicate_by_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words, removed_positions = words(texts[doc_id]), set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
    return deduplicated


def make_repetitive_corpus() -> dict[int, str | None]:
    rng, boilerplate = random.Random(0), prose(1, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS[1:] * 2),
        "la " * 3000,
        prose(2, 30_000) + " " + prose(2, 25),
    ]
    texts += [
        f"{prose(seed, rng.randrange(30))}\n{boilerplate}\n{prose(-seed, 9)}"
        for seed in range(10, 70)
    ]
    texts += [" ".join(rng.choices(["a", "b"], [9, 1], k=60)) for _ in range(20)]
    texts += [
        "\t".join(words(prose(3, 200))[start : start + size])
        for start in (0, 5, 90)
        for size in (19, 20, 21)
    ]
    texts += [prose(4, 80)] * 5 + [prose(4, 80).upper()]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@given(
    st.lists(st.text("ab\0é", max_size=20), min_size=1, max_size=40),
    st.sampled_from([1, 1 << 20]),
)
def test_only_equal_strings_share_a_terminal_inner_node(stems, range_bytes):
    strings = [f"{'x' * 9}{stem} " for stem in stems + stems[::3]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_trees, "RANGE_BYTES", range_bytes)
        nodes = suffix_trees.find_terminal_inner_nodes(
            *unpack_binary(pa.array(strings), np.uint8)
        ).tolist()
    assert [node >= 0 for node in nodes] == [
        strings.count(string) > 1 for string in strings
    ]
    node_string_pairs = {
        (node, string) for node, string in zip(nodes, strings) if node >= 0
    }
    assert (
        len(node_string_pairs)
        == len({node for node, _ in node_string_pairs})
        == len({string for _, string in node_string_pairs})
    )


@pytest.mark.parametrize(
    ("window", "group_bytes", "max_crowded"),
    [(20, 16 << 20, 1000), (20, 8000, 2000), (5, 4000, 2), (1, 1 << 16, 1000)],
)
def test_matches_brute_force_for_any_partitioning(
    spark, monkeypatch, window, group_bytes, max_crowded
):
    monkeypatch.setattr(suffix_trees, "MAX_CROWDED", max_crowded)
    texts = make_repetitive_corpus()
    actual = collect_dicts(
        remove_repeated_substrings(
            documents(spark, texts.items()).repartition(3), window, group_bytes
        )
    )
    assert {
        row["doc_id"]: words(row["text"]) for row in actual
    } == deduplicate_by_brute_force(texts, window)
    for row in actual:
        assert (
            row["n_words"]
            == len(words(texts[row["doc_id"]]))
            == row["n_removed"] + len(words(row["text"]))
        )
        assert row["n_removed"] == sum(repeat["length"] for repeat in row["repeats"])


def test_skewed_prefix_is_split_by_following_words(spark):
    text = "".join(f"the {word} " for word in words(prose(0, 20_000, stops="of")))
    passages_df = table(
        spark, "doc_key long, text_key long, start long, text string", [(0, 0, 0, text)]
    )
    plan = suffix_trees.plan_prefixes(passages_df, 20, 20 * len(text), 100_000)
    (suffixes,) = suffix_trees._iter_suffixes(passages_df.toArrow().to_batches(), 20)
    assert 2 < plan.longest < 20
    assert (
        np.bincount(plan.groups(suffixes, 20), suffixes.ends - suffixes.begins).max()
        < 2 * 100_000
    )


def test_planning_shuffles_small_prefix_sample_with_unbiased_weights():
    text = pa.array(["".join(f"{word} " for word in words(prose(0, 100_000)))])
    passage_batch = pa.record_batch(
        {"doc_key": [0], "text_key": [0], "start": [0], "text": text}
    )
    prefix_weights = pa.concat_batches(
        list(suffix_trees._compute_prefix_weights([passage_batch], 20, 1 << 15))
    )
    assert prefix_weights.num_rows < 100_000 / 5
    assert prefix_weights["units"].to_numpy().sum() / 20 * (1 << 15) == pytest.approx(
        20 * text.nbytes, rel=0.15
    )


def test_candidate_passages_exclude_unique_text(spark):
    rows = [
        (doc_key, 0, f"{prose(doc_key, 500)} {prose(99, 30) if doc_key < 2 else ''}")
        for doc_key in range(20)
    ]
    passages = collect_dicts(
        find_candidate_passages(
            table(spark, "doc_key long, text_key long, text string", rows), 20
        )
    )
    assert sorted(row["doc_key"] for row in passages) == [0, 1] and all(
        row["n_windows"] < 25 for row in passages
    )


def test_preserves_whitespace_and_handles_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c d"),
        (2, " x\n\na b\tc\ny a b c\n"),
        (3, "p q r s"),
        (3, "p q r"),
    ]
    actual = collect_dicts(remove_repeated_substrings(documents(spark, rows), window=3))
    texts = [(row["doc_id"], row["text"]) for row in actual if row["doc_id"] != 3]
    assert sorted(texts, key=str) == [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\ny "),
        (None, "d"),
    ]
    assert sorted(row["n_removed"] for row in actual if row["doc_id"] == 3) == [0, 3]
    assert [row["repeats"] for row in actual if row["doc_id"] == 2] == [
        [{"start": start, "length": 3} for start in (1, 5)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_substrings(documents(spark, []))) == []
