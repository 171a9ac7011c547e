"""Tests that the forward and backward sweeps produce the same Merkle tree and proofs as level-by-level hashing."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from heliofleet.llm.manifest import (
    HASHED_FIELDS,
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from heliofleet.llm.time_forward import sweep_back, sweep_forward
from heliofleet.workspace import materialize
from tests.llm import plain_manifest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    prose,
    with_conflicting_columns,
)
from tests.support import table

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"
SOURCES = [None, "", "-", "1:a", "a", "B", "é", "￿", "😀", "lone"]


def make_corpus(spark, rows):
    return with_conflicting_columns(table(spark, COLUMNS, rows))


def index_by_source_position(entries: list[dict]) -> dict:
    return {(entry["source"], entry["position"]): entry for entry in entries}


@given(st.integers(1, 100), st.integers(2, 5))
def test_sweeps_match_level_by_level_hashing(n_leaves, fan_out):
    leaves = [plain_manifest.digest(str(i)) for i in range(n_leaves)]
    nodes = list(
        sweep_forward(
            [("t", i, 0, n_leaves, i, leaf, None) for i, leaf in enumerate(leaves)],
            fan_out,
            9,
        )
    )
    root_message = (*nodes[-1][:3], None, None, None, None, nodes[-1].digest, "", None)
    paths = list(
        sweep_back(
            [root_message, *[(*node, None, None, None) for node in reversed(nodes)]],
            fan_out,
        )
    )
    assert [node[:3] for node in nodes] == sorted(node[:3] for node in nodes)
    assert (
        nodes[-1].digest,
        [path[-2].split() for path in reversed(paths)],
    ) == plain_manifest.tree(leaves, fan_out)


@pytest.mark.parametrize(("fan_out", "band_levels"), [(3, 9), (3, 2), (2, 3)])
def test_manifest_matches_reference_with_edge_cases_and_skew_for_any_band_size(
    spark, fan_out, band_levels
):
    rows = [(1000 - i, "hot", "en", i, prose(i, 3)) for i in range(82)]
    rows += [(i, "full", None, None, "x") for i in range(9)]
    rows += [(-i, SOURCES[i % 9], "de", -1, EDGE_CASE_TEXTS[i % 8]) for i in range(30)]
    rows += [
        (5, "lone", "en", 0, "long " * 200_000),
        (None, "a", None, None, None),
        (1000, "hot", "", 0, "other"),
    ]
    rows += rows[:2]
    expected = plain_manifest.entries(
        [dict(zip(HASHED_FIELDS, row)) for row in rows], fan_out
    )
    manifest = build_manifest(make_corpus(spark, rows), fan_out, band_levels)
    actual = collect_dicts(manifest.entries)
    assert (
        len(actual) == len(rows)
        and index_by_source_position(actual) == index_by_source_position(expected)
        and manifest.root == expected[0]["root"]
    )
    expected_sources = {
        entry["source"]: (entry["position"] + 1, entry["subroot"]) for entry in expected
    }
    assert {
        row["source"]: (row["n_documents"], row["subroot"])
        for row in collect_dicts(manifest.sources)
    } == expected_sources


def test_audit_detects_modified_missing_and_added_documents(spark):
    rows = [
        (doc_id, "web", "en", 4, f"text {doc_id}") for doc_id in (1, 2, 3, 4, 4, None)
    ] + [(4, "web", "", 0, "")]
    manifest = build_manifest(make_corpus(spark, rows))
    entries_df = materialize(manifest.entries)
    modified_row = (2, "web", "en", 4, "changed")
    modified_df = make_corpus(
        spark, [rows[0], modified_row, *rows[3:], (9, "web", "en", 3, "new")]
    )
    audit_rows = collect_dicts(verify_documents(entries_df, modified_df))
    assert index_by_source_position(
        collect_dicts(manifest.verify(modified_df))
    ) == index_by_source_position(audit_rows)
    failures = {row["doc_id"]: row for row in audit_rows if not row["verified"]}
    assert (
        len(audit_rows) == len(rows)
        and failures.keys() == {2, 3}
        and failures[3]["folded_root"] is None
    )
    leaf = plain_manifest.leaf(dict(zip(HASHED_FIELDS, modified_row)))
    assert failures[2]["folded_root"] == plain_manifest.compute_root_from_proof(
        leaf, failures[2]["proof"]
    )
    assert sorted(
        row["doc_id"]
        for row in collect_dicts(find_unlisted_documents(entries_df, modified_df))
    ) == [2, 9]


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark):
    (entry,) = collect_dicts(build_manifest(make_corpus(spark, [(None,) * 5])).entries)
    assert (
        entry["leaf"] == entry["root"] == plain_manifest.digest("-----")
        and entry["proof"] == []
    )
    empty_manifest = build_manifest(make_corpus(spark, []))
    assert (
        empty_manifest.root,
        collect_dicts(empty_manifest.sources),
        collect_dicts(empty_manifest.entries),
    ) == (None, [], [])
