"""Tests for physical plan properties that matter at scale: pushdown, scan reuse, broadcast limits and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from heliofleet import Fleet, queries
from heliofleet.operators.cleaning import clean_series
from heliofleet.operators.quality import validate_timeline
from heliofleet.toolkit import joins
from heliofleet.toolkit.ordering import (
    SLICE_COLUMN,
    partition_by_quantiles,
    with_group_positions,
)
from heliofleet.workspace import materialize
from tests.support import physical_plan, values

QUERIES = queries.get_queries()


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, small_fleet):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(dataset, \[irradiance,meter\]",
        physical_plan(QUERIES["plant_pr"](spark, small_fleet)),
    )
    pruned_plan = physical_plan(QUERIES["string_underperformance"](spark, small_fleet))
    assert "dc_voltage_v" not in pruned_plan and "received_at" not in pruned_plan


@pytest.mark.parametrize(
    "name",
    [
        "plant_pr",
        "clean_series",
        "interpolate_readings",
        "channel_statistics",
        "resample_readings",
    ],
)
def test_readings_are_scanned_once(spark, small_fleet, name):
    result_df = QUERIES[name](spark, small_fleet)
    result_df.collect()
    assert physical_plan(result_df).count("FileScan parquet [row_id") == 1


@pytest.mark.parametrize(
    "name", ["plant_pr", "string_pr", "data_gaps", "temperature_coefficient"]
)
def test_no_broadcast_above_size_threshold(spark, small_fleet, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert "Broadcast" not in physical_plan(QUERIES[name](spark, small_fleet))


def test_long_series_is_distributed_across_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    two_year_series_df = no_coalesce_session.range(210_000).selectExpr(
        "id AS row_id",
        "1 AS plant_id",
        "'meter' AS dataset",
        "'a' AS channel",
        "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 5 MINUTES AS ts",
        "7 AS reading",
    )
    cleaned_df = clean_series(
        Fleet.from_sources(
            no_coalesce_session, {"readings": two_year_series_df}
        ).readings
    )
    partition_counts_df = cleaned_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n_rows"), count("cleaned").alias("n_kept")
    )
    max_partition_rows, n_kept = partition_counts_df.agg(
        F.max("n_rows"), F.sum("n_kept")
    ).first()
    assert max_partition_rows < 210_000 / 4 and n_kept == 1


def test_series_with_sparse_ids_is_validated_in_balanced_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = no_coalesce_session.range(40_000).selectExpr(
        "id * id * id * id AS row_id",
        "1 AS plant_id",
        "TIMESTAMP_NTZ '2022-01-01' - id * INTERVAL 5 MINUTES AS ts",
    )
    df = materialize(df)
    partition_sizes = values(
        partition_by_quantiles(df, "plant_id", "row_id").groupBy(SLICE_COLUMN).count(),
        "count",
        by=[SLICE_COLUMN],
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 40_000 / 4
    assert values(
        validate_timeline(df, ["plant_id"]), "n_rows", "n_backward", by=["plant_id"]
    ) == [(40_000, 39_999)]
    numbered_df = with_group_positions(
        df.withColumn("plant_id", col("row_id") % 2), "plant_id", ["row_id"]
    )
    assert values(numbered_df, "position", "group_size", by=["row_id"]) == [
        (n // 2, 20_000) for n in range(40_000)
    ]


def test_skewed_key_is_split_when_lookup_size_limits_salting(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "COPIED_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id AS ts", "IF(id % 50 = 0, id, 0) AS id"
    )
    joined_df = joins.lookup_join(
        skewed_df, session.range(1000).selectExpr("id", "id AS detail"), ["id"]
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("n_rows"), F.max("ts"))
        .collect()
    )
    assert max(partition.n_rows for partition in partition_stats) < 200_000 / 10
