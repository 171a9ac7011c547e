"""Check that the partitioned toolkit operations match unpartitioned reference implementations.

Each generated example contains many independent series, so a single Spark job covers many cases.
"""

from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pytest import approx

from heliofleet import Fleet
from heliofleet.functions.numeric import count_distinct_up_to_three
from heliofleet.plans.analysis import filter_to_period
from heliofleet.toolkit import density, joins
from heliofleet.toolkit.components import connected_components
from heliofleet.toolkit.density import cluster_by_density
from heliofleet.toolkit.series import (
    with_interpolated,
    with_offset_values,
    with_row_number,
    with_sample_flag,
)
from heliofleet.workspace import estimate_bytes
from tests.support import at, label_by_density, physical_plan, table, values

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

# Row intervals range from five minutes to several weeks, so a time slice can be empty or hold an entire series.
STEP_STRATEGY = st.sampled_from([1, 1, 300, 700, 2016, 9000])
VALUE_STRATEGY = st.sampled_from([None, 1.0, 1.0, 1.0, 2.0, 7.5])
SERIES_LIST_STRATEGY = st.lists(
    st.lists(st.tuples(STEP_STRATEGY, VALUE_STRATEGY), min_size=1, max_size=40),
    min_size=40,
    max_size=60,
)
TIME_SORT_KEYS = ["id", "ts"]


def timed(many_series: list) -> list[list[tuple]]:
    """Convert each series of ``(gap, value)`` pairs to ``(id, ts, value)`` rows."""
    return [
        [
            (series_id, at(step), value)
            for step, (_, value) in zip(accumulate(gap for gap, _ in series), series)
        ]
        for series_id, series in enumerate(many_series)
    ]


def make_series_df(spark, series_list: list[list[tuple]]):
    return table(
        spark,
        "id int, ts timestamp_ntz, value double",
        [row for rows in series_list for row in rows],
    ).repartition(5)


@few_examples
@given(SERIES_LIST_STRATEGY.map(timed))
def test_lag_lead_and_row_number_across_slice_boundaries(spark, series_list):
    result_df = with_offset_values(
        with_row_number(make_series_df(spark, series_list), ["id"]),
        ["id"],
        "ts",
        before=-3,
        after=2,
    )
    expected = [
        (
            index + 1,
            rows[index - 3][1] if index >= 3 else None,
            rows[index + 2][1] if index + 2 < len(rows) else None,
        )
        for rows in series_list
        for index in range(len(rows))
    ]
    assert (
        values(result_df, "position", "before", "after", by=TIME_SORT_KEYS) == expected
    )


@few_examples
@given(SERIES_LIST_STRATEGY.map(timed))
def test_interpolates_across_empty_slices(spark, series_list):
    expected = []
    for rows in series_list:
        times = [(ts - at(0)).total_seconds() for _, ts, _ in rows]
        known_points = [
            (time, value)
            for time, (_, _, value) in zip(times, rows)
            if value is not None
        ]
        expected.extend(
            np.interp(times, *zip(*known_points))
            if known_points
            else [None] * len(rows)
        )
    interpolated_df = with_interpolated(
        make_series_df(spark, series_list), ["id"], "value", "filled"
    )
    assert values(interpolated_df, "filled", by=TIME_SORT_KEYS) == approx(expected)


@few_examples
@given(SERIES_LIST_STRATEGY.map(timed))
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, series_list):
    df = make_series_df(spark, series_list)
    sample_flags = values(
        with_sample_flag(df, ["id"], "chosen", 0.33, 42),
        "id",
        "chosen",
        by=TIME_SORT_KEYS,
    )
    assert [
        sample_flags.count((series_id, True)) for series_id in range(len(series_list))
    ] == [-(-33 * len(rows) // 100) for rows in series_list]
    assert (
        values(
            with_sample_flag(df.coalesce(1), ["id"], "chosen", 0.33, 42),
            "id",
            "chosen",
            by=TIME_SORT_KEYS,
        )
        == sample_flags
    )


def test_sample_accepts_repeating_decimal_fraction(spark):
    df = make_series_df(spark, [[(1, at(step), 0.0) for step in range(6000)]])
    assert (
        sum(values(with_sample_flag(df, ["id"], "chosen", 1 / 3, 42), "chosen")) == 2000
    )


def test_sample_varies_with_seed_and_is_uniform_over_time(spark):
    df = make_series_df(spark, [[(1, at(step), 0.0) for step in range(6000)]])
    first_mask, second_mask = (
        np.array(values(with_sample_flag(df, ["id"], "chosen", 0.33, seed), "chosen"))
        for seed in (1, 2)
    )
    assert first_mask.sum() == second_mask.sum() == 1980
    assert (first_mask & second_mask).mean() == approx(0.33**2, abs=0.02)
    assert first_mask.reshape(10, -1).mean(axis=1) == approx(0.33, abs=0.07)


def test_connected_components_of_long_shuffled_chains(spark):
    rng = np.random.default_rng(1)
    chains = [rng.permutation(60) + 100 * chain_index for chain_index in range(3)]
    edges = [
        ("one", int(a), int(b)) for chain in chains for a, b in zip(chain, chain[1:])
    ] + [("other", 150, 7), ("other", 9, 9)]
    roots_df = connected_components(
        table(spark, "graph string, a bigint, b bigint", edges), ["graph"], "a", "b"
    )
    expected = [
        ("one", node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    ] + [("other", 150, 7)]
    assert values(roots_df, "graph", "node", "root", by=["graph", "node"]) == expected


@pytest.mark.parametrize("tile_size", [6, 256])
def test_density_clustering_matches_brute_force_for_any_tile_size(spark, tile_size):
    rng = np.random.default_rng(11)
    dense_points = rng.normal(0, 0.12, (40, 12))
    sparse_points = rng.normal(0, 0.4, (25, 12))
    duplicate_points = np.tile(rng.normal(-3, 1, 12), (15, 1))
    chain_points = np.linspace(2, 8, 36)[:, None] + rng.normal(0, 0.08, (36, 12))
    radius_boundary_points = np.array([20.0, 20.0, 20.0, 20.0, 20.5, 21.0])[
        :, None
    ] * np.ones(12)
    profiles = rng.permutation(
        np.vstack(
            [
                dense_points,
                sparse_points,
                duplicate_points,
                duplicate_points[:2] + 0.3,
                chain_points,
                radius_boundary_points,
                rng.normal(0, 3, (20, 12)),
            ]
        )
    )
    rows = [
        (1, point_id, segment_id, list(segment_values))
        for point_id, profile in enumerate(profiles)
        for segment_id, segment_values in enumerate(np.split(profile, [5]))
    ]
    segments_df = table(
        spark,
        "group bigint, point bigint, segment bigint, values array<double>",
        [*rows, (2, 0, 0, [1.0])],
    )
    result_df = cluster_by_density(
        segments_df, {"rms": lit(0.5)}, 5, min_length=2, tile_size=tile_size
    )
    is_core, cluster_labels = label_by_density(
        ((profiles[:, None] - profiles) ** 2).mean(axis=2) <= 0.25, 5
    )
    assert len(set(cluster_labels)) >= 5
    assert values(result_df, "is_core", "cluster", by=["point"]) == list(
        zip(is_core, cluster_labels)
    )


def test_prunes_tile_pairs_between_distinct_clusters_in_same_grid_cell(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    original_tile_pairs = density._tile_pairs
    recorded_pairs = []

    def spy_tile_pairs(members_df):
        recorded_pairs.extend(original_tile_pairs(members_df).collect())
        return original_tile_pairs(members_df)

    monkeypatch.setattr(density, "_tile_pairs", spy_tile_pairs)
    base_profile = rng.normal(0, 2, 16)
    centroids = np.array([rng.permutation(base_profile) for _ in range(4)])
    profiles = centroids[np.arange(120) % 4] + rng.normal(0, 0.33, (120, 16))
    rows = [
        (1, point_id, segment_id, list(profile[segment_id::2]))
        for point_id, profile in enumerate(profiles)
        for segment_id in (0, 1)
    ]
    segments_df = table(
        spark, "group bigint, point bigint, segment bigint, values array<double>", rows
    )
    result_df = cluster_by_density(segments_df, {"rms": lit(0.5)}, 5, tile_size=20)
    is_core, cluster_labels = label_by_density(
        ((profiles[:, None] - profiles) ** 2).mean(axis=2) <= 0.25, 5
    )
    assert values(result_df, "is_core", "cluster", by=["point"]) == list(
        zip(is_core, cluster_labels)
    )
    assert recorded_pairs and all(
        pair.tile % 4 == pair.partner % 4 for pair in recorded_pairs
    )


@pytest.mark.parametrize(
    ("how", "expected"), [("left", ["a", "a", None, None]), ("inner", ["a", "a"])]
)
@pytest.mark.parametrize(
    "limit", [0, joins.BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_salted_and_broadcast_lookup_joins_return_same_rows(
    spark, monkeypatch, limit, how, expected
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    fact_df = table(
        spark,
        "id int, ts timestamp_ntz",
        [(key, at(0) + timedelta(hours=n)) for n, key in enumerate([1, 1, 2, None])],
    )
    lookup_df = table(spark, "id int, name string", [(1, "a"), (3, "c"), (None, "n")])
    assert (
        values(joins.lookup_join(fact_df, lookup_df, ["id"], how), "name") == expected
    )


def test_broadcasts_small_aggregate_but_not_large_compressed_table(spark, tmp_path):
    spark.range(3_000_000).selectExpr("id % 2 AS id", "'x' AS name").write.parquet(
        f"{tmp_path}/side"
    )
    compressed_df = spark.read.parquet(f"{tmp_path}/side")
    fact_df = spark.range(4).selectExpr("id", "id AS ts")
    assert estimate_bytes(compressed_df) < 100_000
    assert "Broadcast" not in physical_plan(
        joins.lookup_join(fact_df, compressed_df, ["id"])
    )
    aggregated_df = (
        spark.range(5_000_000)
        .groupBy(expr("id % 3 AS id"))
        .agg(F.sum("id").alias("total"))
    )
    assert estimate_bytes(aggregated_df) > joins.BROADCAST_BYTES
    assert "_salt" not in physical_plan(
        joins.lookup_join(fact_df, aggregated_df, ["id"])
    )


def test_measured_size_includes_variable_length_values(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "sequence(1, 1000) AS numbers"
    )
    assert joins.measured(wide_df.select("text"))[1] == 10 * (16 + 1000)
    assert joins.measured(wide_df.select("numbers").repartition(2))[1] >= 10 * 8000
    assert joins.measured(wide_df.filter("false"))[1] == 0


def test_dimension_table_size_is_cached_and_bounds_only_non_expanding_plans(
    spark, small_fleet, monkeypatch
):
    fleet = Fleet.from_folder(spark, small_fleet)
    recorded_calls = []
    original_add_up = joins._add_up
    monkeypatch.setattr(
        joins,
        "_add_up",
        lambda widths: recorded_calls.append(widths) or original_add_up(widths),
    )
    bounded_dfs = [
        fleet.plants,
        filter_to_period(fleet)
        .plants.filter("expected_pr > 0")
        .selectExpr("plant_id", "plant_name", "2 * expected_pr AS pr"),
        fleet.raw("plants").groupBy("plant_id").count(),
    ]
    for lookup_df in bounded_dfs:
        assert "BroadcastHashJoin" in physical_plan(
            joins.lookup_join(fleet.raw("readings"), lookup_df, ["plant_id"])
        )
    assert len(recorded_calls) == 1
    assert all(
        joins.measured(lookup_df)[1] <= joins.Register.bound(lookup_df)
        for lookup_df in bounded_dfs
    )
    unbounded_dfs = [
        fleet.plants.selectExpr("repeat(plant_name, 1000) AS plant_name"),
        fleet.plants.selectExpr("explode(sequence(1, 1000)) AS plant_id"),
        fleet.plants.select("plant_id").join(
            fleet.raw("readings").select("plant_id"), "plant_id"
        ),
        fleet.plants.union(fleet.plants),
        spark.read.parquet(f"{small_fleet}/plants.parquet"),
    ]
    assert {joins.Register.bound(lookup_df) for lookup_df in unbounded_dfs} == {
        float("inf")
    }


def test_distinct_count_is_capped_at_three(spark):
    samples = [
        [0.1] * 7,
        [0.1, 900.7] * 50 + [0.1],
        [0.1, 900.7] * 50 + [0.2],
        [1.0, 2.0, 3.0, 4.0],
    ]
    df = table(
        spark,
        "id int, x double",
        [(sample_id, x) for sample_id, sample in enumerate(samples) for x in sample],
    )
    counts_df = (
        df.repartition(5).groupBy("id").agg(count_distinct_up_to_three("x").alias("n"))
    )
    assert values(counts_df, "n", by=["id"]) == [1, 2, 3, 3]
