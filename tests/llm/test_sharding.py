"""Tests that shard assignment matches standard extendible hashing and that shard files round-trip the corpus."""

from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from heliofleet.llm import sharding
from heliofleet.llm.sharding import build_shard_directory, write_shards
from heliofleet.toolkit import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_dicts
from tests.support import physical_plan

SHARD_SIZE_LIMIT = 1000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "é" * 100_000,
            "x" * SHARD_SIZE_LIMIT,
            *["é" * (i % 40) for i in range(600)],
        ]
    ),
    *[(900, "copy " * 30)] * 10,
    (None, "no id"),
]


def split_by_brute_force(rows: list[dict], bucket: int = 1) -> dict[int | None, int]:
    if (
        sum(len((row["text"] or "").encode()) for row in rows) <= SHARD_SIZE_LIMIT
        or len({row["doc_id"] for row in rows}) == 1
    ):
        return {row["doc_id"]: bucket for row in rows}
    halves = [
        [row for row in rows if row["bits"] >> (64 - bucket.bit_length()) & 1 == bit]
        for bit in (0, 1)
    ]
    return split_by_brute_force(halves[0], 2 * bucket) | split_by_brute_force(
        halves[1], 2 * bucket + 1
    )


def test_splits_only_oversized_buckets_across_multiple_directory_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "SPARE_BITS", -2)
    monkeypatch.setattr(sharding, "PAGE_BITS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    input_df = documents(spark, ROWS)
    directory = build_shard_directory(input_df, SHARD_SIZE_LIMIT)
    expected = split_by_brute_force(
        collect_dicts(
            input_df.select("doc_id", "text", xxhash64(lit(0), "doc_id").alias("bits"))
        )
    )
    assigned_df = directory.assign(input_df)
    assert Counter(
        (row["doc_id"], row["shard_id"]) for row in collect_dicts(assigned_df)
    ) == Counter((doc_id, expected[doc_id]) for doc_id, _ in ROWS)
    shards = collect_dicts(directory.shards)
    assert len(directory.depths) > 2 and sorted(
        row["shard_id"] for row in shards
    ) == sorted(set(expected.values()))
    oversized = {
        (row["shard_bytes"], row["shard_documents"])
        for row in shards
        if row["oversized"]
    }
    assert oversized == {(200_000, 1), (1500, 10)}
    assert not any(
        node in physical_plan(assigned_df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    input_df = documents(spark, ROWS).withColumn("shard_id", lit("stale"))
    directory = build_shard_directory(input_df, 8 * SHARD_SIZE_LIMIT)
    written_df = write_shards(input_df, directory, str(tmp_path / "shards"))
    before, after = (
        Counter(tuple(row.values()) for row in collect_dicts(df.drop("shard_id")))
        for df in (input_df, written_df)
    )
    assert before == after
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard_id={row['shard_id']}" for row in collect_dicts(directory.shards)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    directory = build_shard_directory(empty_df)
    assert (
        collect_dicts(directory.shards)
        == collect_dicts(write_shards(empty_df, directory, str(tmp_path / "shards")))
        == []
    )
