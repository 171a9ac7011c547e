"""Tests that the quality rules match a pure-Python reference implementation and run without Python UDFs."""

from collections import Counter

import pytest

from heliofleet.llm.quality_rules import QualityRule, apply_quality_rules
from heliofleet.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    junk,
    prose,
    words,
)
from tests.support import physical_plan

COUNT_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()


def counts_by_brute_force(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e y A b c d e",
        "ab c d e f a bc d e f",
        "x y " * 50_000,
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                prose(0, 50_000),
                *[junk(seed, 30) for seed in range(3)],
            ]
        )
    ]
    rows += [rows[3], (None, "no id")]
    actual = collect_dicts(
        apply_quality_rules(documents(spark, rows)).select(COUNT_COLUMNS)
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        (doc_id, *counts_by_brute_force(text)) for doc_id, text in rows
    )


def test_each_rule_flags_its_violation_and_accepts_prose(spark):
    lines = [prose(seed, 7) for seed in range(12)]
    cases = {
        "": prose(0, 300),
        "n_words": prose(0, 9),
        "mean_word_length": " ".join(f"the {i}{'x' * 40}" for i in range(20)),
        "symbol_ratio": prose(0, 60).replace(" ", " | "),
        "stop_word_ratio": prose(0, 100, stops="kari"),
        "duplicate_line_ratio": "\n".join([prose(0, 39), *["home"] * 5]),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
        "repeated_word_ratio": f"{prose(0, 30)} {prose(0, 30)}",
    }
    actual = collect_dicts(
        apply_quality_rules(documents(spark, enumerate(cases.values())))
    )
    assert [",".join(row["failed_rules"]) for row in actual] == list(cases)
    assert [row["doc_id"] for row in actual if row["kept"]] == [0]


def test_rule_bounds_are_inclusive(spark):
    input_df = documents(spark, enumerate(["#", "# a", "# a b c", "# a b c d"]))
    result_df = apply_quality_rules(
        input_df, [QualityRule("symbol_ratio", 0.25, 0.5), QualityRule("n_lines")]
    )
    assert [row["kept"] for row in collect_dicts(result_df)] == [
        False,
        True,
        True,
        False,
    ]
    assert apply_quality_rules(input_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="charm"):
        apply_quality_rules(input_df, [QualityRule("charm", least=1)])


def test_filtered_plan_tokenizes_once_without_python_udfs_or_shuffle(
    spark, small_fleet
):
    plan = physical_plan(
        apply_quality_rules(
            spark.read.parquet(f"{small_fleet}/documents.parquet")
        ).filter("kept")
    )
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(apply_quality_rules(documents(spark, []))) == []
