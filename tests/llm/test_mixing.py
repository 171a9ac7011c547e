"""Tests that histogram-based sampling thresholds match those from a full sort of each source."""

from collections import Counter
from itertools import accumulate, groupby

import pytest
from pytest import approx

from heliofleet.llm import mixing
from heliofleet.llm.mixing import cyclic_weights, plan_mix, allocate_budget
from heliofleet.toolkit import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_dicts, words
from tests.support import physical_plan, table

SOURCES = ["hot"] * 12 + ["b", "B", None, "hot", "é"]
ROWS = [
    *[
        (doc_id, "word " * (doc_id * 7 % 23), "en", SOURCES[doc_id % 17])
        for doc_id in range(3000)
    ],
    *[(doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 3000)],
    (3100, "long " * 20_000, "en", "hot"),
    (3101, None, "en", "wordless"),
    (None, "no id", "en", "b"),
    *[(3102, "said twice", "en", "B")] * 2,
]


def collect_by_source(df, name: str) -> dict:
    return {row["source"]: row[name] for row in collect_dicts(df)}


def test_redistributes_excess_budget_from_capped_sources(spark):
    def compute_targets(*weights: float | None) -> dict:
        sources_df = table(
            spark,
            "source string, source_size long, weight double",
            zip("abcd", [1, 10, 89, 0], weights),
        )
        return collect_by_source(allocate_budget(sources_df, 1.0, 3), "target")

    assert compute_targets(2, 1, 1, 5) == {"a": 3, "b": 30, "c": 67, "d": 0}
    assert compute_targets(None, 1, 0, None) == {"a": 0, "b": 30, "c": 0, "d": 0}
    sorted_sources = ["B", "b", "é", "～", "\U0001f600", None]
    weights_df = cyclic_weights(
        table(spark, "source string", zip(sorted_sources[::-1]))
    )
    assert collect_by_source(weights_df, "weight") == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3])
    )


def test_handles_source_table_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    input_df = spark.range(200_004).selectExpr(
        "id AS doc_id", "'word' AS text", "lpad(id DIV 2, 6, '0') AS source"
    )
    counts_df = (
        plan_mix(input_df, cyclic_weights).apply(input_df).groupBy("source").count()
    )
    assert counts_df.filter("count = source % 3 + 1").count() == 100_002


@pytest.mark.parametrize("bucket_bits", [4, 10])
def test_samples_each_source_in_hash_order_to_size_closest_to_target(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    mix = plan_mix(documents(spark, ROWS).repartition(bucket_bits), cyclic_weights)
    report = collect_dicts(mix.report())
    hashes = {row["doc_id"]: row["hash"] for row in collect_dicts(mix.sizes)}
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (r[0], len(words(r[1]))) for r in ROWS
    )
    targets = {row["source"]: row["target"] for row in report}
    assert sum(targets.values()) == approx(sum(row["size"] for row in report))
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in report if row["source"] == source),
            key=lambda row: hashes[row["doc_id"]],
        )
        group_sizes = [
            sum(row["size"] for row in group)
            for _, group in groupby(source_rows, lambda row: row["doc_id"])
        ]
        min_error = min(
            abs(total - target) for total in accumulate(group_sizes * 3, initial=0)
        )
        copies = [row["copies"] for row in source_rows]
        assert abs(sum(row["taken"] for row in source_rows) - target) == approx(
            min_error
        )
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 3
        )


def test_smaller_budget_yields_subset_and_apply_avoids_shuffle(spark):
    input_df = documents(spark, ROWS)
    small_mix, large_mix = (
        plan_mix(input_df, {"hot": 1, None: 2, "b": 1}, budget) for budget in (0.1, 0.6)
    )
    small_counts, large_counts = (
        Counter(row["doc_id"] for row in collect_dicts(mix.apply(input_df)))
        for mix in (small_mix, large_mix)
    )
    assert small_counts < large_counts and max(large_counts.values()) == 3
    assert large_counts == Counter(
        {row["doc_id"]: row["copies"] for row in collect_dicts(large_mix.report())}
    )
    assert large_mix.apply(
        input_df
    ).columns == input_df.columns and "Exchange hash" not in physical_plan(
        large_mix.apply(input_df)
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), cyclic_weights)
    assert (
        collect_dicts(mix.report())
        == collect_dicts(mix.apply(documents(spark, [])))
        == []
    )
