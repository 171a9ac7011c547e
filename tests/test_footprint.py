"""Tests for the shuffle volume, disk usage and task sizing of jobs, using a dense synthetic fleet."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame

from heliofleet import Fleet, queries
from heliofleet.models import clustering
from heliofleet.operators import signals
from heliofleet.plans import analysis
from heliofleet.schemas import TABLE_SCHEMAS, conform_to_schema
from heliofleet.sources import lines, portal
from heliofleet.streaming import jobs
from heliofleet.toolkit import days, density, joins
from heliofleet.workspace import SHUFFLE_CLEANUP_KEY, releasing_shuffles
from tests.support import (
    assert_same_rows,
    at,
    make_folder,
    physical_plan,
    table,
    values,
)

QUERIES = queries.get_queries()

# Rows per telemetry table: two plants over two days, with twenty series per plant.
N_ROWS = 2 * 576 * 20


@pytest.fixture(scope="module")
def dense_fleet(spark, tmp_path_factory) -> str:
    equipment = spark.range(40, numPartitions=1).selectExpr(
        "id % 2 AS plant_id",
        "id AS string_id",
        "id AS inverter_id",
        "'U0001_CB01.M01.S' || id AS string_name",
        "'T' AS transformer",
        "elt(int(id DIV 2 % 4) + 1, 'irradiance', 'irradiance', 'temperature', 'meter') AS dataset",
        "'sensor ' || id AS channel",
        *[
            f"10 AS {name}"
            for name in ("tilt", "azimuth", "capacity_kw", "power_limit_kw", "working")
        ],
    )
    measure_cols = ("reading", "dc_current_a", "dc_voltage_v", "ac_power_kw")
    samples = equipment.selectExpr("*", "explode(sequence(0, 575)) AS step").selectExpr(
        "*",
        "step * 40 + string_id AS row_id",
        *[
            f"TIMESTAMP_NTZ '2024-01-01' + step * INTERVAL 5 MINUTES AS {name}"
            for name in ("ts", "received_at")
        ],
        *[
            f"{500 if name in ('reading', 'dc_voltage_v') else 10} + step % 7 AS {name}"
            for name in measure_cols
        ],
    )
    tables = {"plants": equipment.filter("string_id < 2")}
    tables |= dict.fromkeys(("inverters", "string_map", "pyranometers"), equipment)
    tables |= dict.fromkeys(("readings", "string_data", "inverter_data"), samples)
    folder = tmp_path_factory.mktemp("dense")
    for name, df in tables.items():
        conform_to_schema(df, TABLE_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def iter_plan_operators(plan) -> Iterator:
    """Yield every operator in an executed plan. An exchange reused by several branches is yielded once."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_operators(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_operators(plan.children().apply(index))


def shuffled_rows(rows: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    exchanges = [
        node
        for node in iter_plan_operators(execution.executedPlan())
        if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


@pytest.fixture
def on_write(monkeypatch) -> Callable:
    """Return a function that runs a callback on each DataFrame before it is written and collects the results."""

    def register_callback(callback: Callable[[DataFrame], object]) -> list:
        results, get_writer = [], DataFrame.write.fget
        monkeypatch.setattr(
            DataFrame,
            "write",
            property(lambda rows: results.append(callback(rows)) or get_writer(rows)),
        )
        return results

    return register_callback


@pytest.fixture
def passes(spark, dense_fleet, on_write) -> Callable[[str], float]:
    """Return a function that measures a query's shuffle volume in multiples of N_ROWS, including intermediate writes."""

    def measure_shuffle_ratio(query_name: str) -> float:
        intermediate_counts = on_write(shuffled_rows)
        final_count = shuffled_rows(QUERIES[query_name](spark, dense_fleet))
        return (final_count + sum(intermediate_counts)) / N_ROWS

    return measure_shuffle_ratio


@pytest.fixture
def as_if_large(spark, monkeypatch) -> int:
    """Treat every table as large enough to need more tasks than there are cores, and return the task count."""
    n_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(days, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(days, "UNSORTED_PARTITIONS", n_tasks)
    return n_tasks


def measure_leftover_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Run a job and return the total size of the shuffle files it leaves on disk."""

    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    job()
    return sum(
        file.stat().st_size
        for file in list_shuffle_files() - existing_files
        if file.exists()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("keys", [["unit"], ["plant_id"], ["plant_id", "unit", "name"]])
def test_non_broadcast_lookup_matches_join_on_duplicate_and_null_keys(
    spark, monkeypatch, keys, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup_keys = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 2, None),
        (2, 1, "b"),
        (None, 1, "a"),
        (1, None, "a"),
    ]
    key_schema = "plant_id bigint, unit bigint, name string"
    fact_rows = [
        (*key, ts)
        for key in [*lookup_keys, (3, 9, "z")]
        if key[0]
        for ts in (at(0), at(1), at(300), None)
    ]
    facts = table(spark, f"{key_schema}, ts timestamp_ntz", fact_rows)
    lookup = table(
        spark,
        f"{key_schema}, detail int",
        [(*key, n or None) for n, key in enumerate(lookup_keys)],
    )
    lookup = lookup.select(*keys, "detail")
    assert_same_rows(
        days.lookup_by_day(facts, lookup, keys, how).toArrow(),
        facts.join(lookup, keys, how).toArrow(),
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_job_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    original = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    after_first_exit = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    second.__exit__(None, None, None)
    assert (after_first_exit, spark.conf.get(SHUFFLE_CLEANUP_KEY)) == ("true", original)


def test_cleaned_dataset_export_removes_telemetry_shuffle_files(spark, dense_fleet):
    assert (
        measure_leftover_shuffle_bytes(
            spark, lambda: QUERIES["cleaned_dataset_export"](spark, dense_fleet)
        )
        < N_ROWS
    )


def test_string_analyses_do_not_shuffle_cleaned_telemetry(
    spark, dense_fleet, as_if_large
):
    tables = analysis.ANALYSES["strings"](
        analysis.prepare_fleet(Fleet.from_folder(spark, dense_fleet))
    )
    assert sum(map(shuffled_rows, tables.values())) < N_ROWS / 10
    for name, df in tables.items():
        assert_same_rows(df.toArrow(), QUERIES[name](spark, dense_fleet).toArrow())


def test_quality_report_shuffles_each_telemetry_table_once(passes):
    assert passes("data_quality_report") < 3.1


def test_results_export_shuffles_each_telemetry_table_once(passes, as_if_large):
    assert passes("results_export") < 3.5


def test_equipment_pr_joins_plane_irradiance_without_extra_shuffle(passes):
    assert passes("equipment_pr") < 4


def test_non_broadcast_model_join_does_not_reshuffle_samples(
    passes, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert passes("current_model") < 3


def test_maintenance_recommendations_deduplicate_each_table_once(passes, as_if_large):
    assert passes("maintenance_recommendations") < 3.5


def test_readings_batch_is_merged_and_written_with_one_shuffle(
    spark, dense_fleet, on_write, tmp_path
):
    job = jobs.ReadingsMerge(spark, str(tmp_path))
    batch = Fleet.from_folder(spark, dense_fleet).raw("readings")
    shuffle_counts = on_write(shuffled_rows)
    job.process(batch, 0)
    assert sum(shuffle_counts) == job.result().count() == N_ROWS


def test_inverter_fault_detection_reuses_deduplication_shuffle(passes):
    assert passes("inverter_fault_periods") < 1.7


def test_current_imbalance_is_computed_within_plant_day_partitions(passes):
    assert passes("current_imbalance") < 1.01


def test_fleet_comparison_deduplicates_each_table_once(passes, as_if_large):
    assert passes("fleet_comparison") < 3.5


def test_union_sources_shuffles_only_keys_to_fill_missing_cells(spark, dense_fleet):
    raw_readings = Fleet.from_folder(spark, dense_fleet).raw("readings")
    combined = signals.union_sources(
        raw_readings.filter("row_id % 7 > 0"), raw_readings.filter("row_id = 1")
    )
    assert shuffled_rows(combined) < N_ROWS
    assert (combined.count(), combined.filter("reading IS NULL").count()) == (
        N_ROWS + 1,
        len(range(0, N_ROWS, 7)),
    )


def test_export_parsing_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    text = "DateTime;G\n;W\n01.01.2024 00:00;1,5\n"
    n_files = spark.sparkContext.defaultParallelism + 12
    monkeypatch.setattr(lines, "PARSED_BYTES_PER_TASK", len(text))
    landing = make_folder(
        tmp_path, {f"plant1/{index}.csv": text for index in range(n_files)}
    )
    records = portal.read_exports(portal.list_portal_files(spark, landing))
    assert records.rdd.getNumPartitions() == portal.cells(records).count() == n_files


def test_non_broadcast_percentile_brackets_join_readings_without_salting(
    spark, dense_fleet, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    statistics = QUERIES["channel_statistics"](spark, dense_fleet)
    assert "_salt" not in physical_plan(statistics)
    assert (
        values(statistics, "p25", "median_value", "p75", by=["channel"])
        == [(501, 503, 505)] * 40
    )


def test_large_batch_is_repartitioned_for_log_write_and_detection(
    spark, dense_fleet, as_if_large, on_write, tmp_path
):
    job = jobs.FrozenSensors(spark, str(tmp_path))
    plans = on_write(physical_plan)
    job.start(f"{dense_fleet}/readings.parquet").awaitTermination()
    partitionings = re.findall(
        rf"Exchange (\w+)\(.*, {as_if_large}\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    assert sorted(partitionings) == ["hashpartitioning", "rangepartitioning"]


def test_string_batch_is_shuffled_once_for_log_write_and_once_for_faults(
    spark, dense_fleet, on_write, tmp_path
):
    fleet = Fleet.from_folder(spark, dense_fleet)
    shuffle_counts = on_write(shuffled_rows)
    jobs.StringFaultsJob(spark, str(tmp_path), fleet.string_map).process(
        fleet.raw("string_data"), 0
    )
    assert sum(shuffle_counts) < 2.1 * N_ROWS


def test_non_broadcast_string_map_does_not_reshuffle_batch(
    spark, dense_fleet, on_write, tmp_path, monkeypatch
):
    fleet = Fleet.from_folder(spark, dense_fleet)
    shuffle_counts = on_write(shuffled_rows)
    # High enough to broadcast the changed plant-days, but not the string map.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    jobs.StringFaultsJob(spark, str(tmp_path), fleet.string_map).process(
        fleet.raw("string_data"), 0
    )
    assert sum(shuffle_counts) < 2.1 * N_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "string_underperformance",
        "string_pr",
        "mppt_clipping",
        "temperature_coefficient",
        "inverter_fault_periods",
        "multi_azimuth_pr",
        "equipment_pr",
    ],
)
def test_non_broadcast_dimension_join_reuses_telemetry_shuffle(
    spark, dense_fleet, monkeypatch, name
):
    with_broadcast = QUERIES[name](spark, dense_fleet)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    without_broadcast = QUERIES[name](spark, dense_fleet)
    assert (
        shuffled_rows(without_broadcast) < shuffled_rows(with_broadcast) + N_ROWS / 10
    )
    assert_same_rows(without_broadcast.toArrow(), with_broadcast.toArrow())


def test_sensor_cleaning_for_fusion_reuses_deduplication_shuffle(passes):
    assert passes("fuse_irradiance") < 0.7


def test_string_profiles_are_built_within_plant_day_partitions(spark, dense_fleet):
    fleet = Fleet.from_folder(spark, dense_fleet)
    assert (
        shuffled_rows(
            clustering._build_profile_segments(fleet.string_data, fleet.irradiance)
        )
        < 1.6 * N_ROWS
    )


def test_cluster_counts_shuffle_currents_and_keys_at_most_once_each(passes):
    assert passes("string_cluster_counts") < 2.7


def test_per_plant_string_count_reuses_currents_shuffle(passes):
    assert passes("string_cluster_counts") < 1.7


def test_profiles_exclude_plant_days_where_a_string_has_no_readings(spark):
    by_day = {
        (1, 0): [1, 2, 3],
        (1, 288): [1, 2],
        (1, 576): [1, 2, None],
        (2, 0): [1, 2],
        (2, 288): [1, 2, None],
    }
    rows = [
        (plant, i, at(step), current)
        for (plant, step), amps in by_day.items()
        for i, current in enumerate(amps)
    ]
    currents = table(
        spark,
        "plant_id bigint, string_id bigint, ts timestamp_ntz, dc_current_a double",
        rows,
    )
    irradiance = currents.selectExpr(
        "plant_id", "ts", "double(500) AS irradiance"
    ).distinct()
    segments = clustering._build_profile_segments(currents, irradiance)
    assert values(segments, "group", "point", by=["point"]) == [(1, 0), (1, 1), (1, 2)]


def test_profiles_are_shuffled_to_tiles_once_for_all_metrics(spark, on_write):
    points = spark.range(10).selectExpr(
        "1L AS group", "id AS point", "explode(sequence(1L, 200L)) AS segment"
    )
    segments = points.selectExpr("*", "array(point / 100) AS values")
    shuffle_counts = on_write(shuffled_rows)
    clusters = density.cluster_by_density(
        segments, {"wide": lit(0.5), "narrow": lit(0.001)}, 5
    )
    assert max(shuffle_counts) < 2.2 * segments.count()
    assert values(clusters, "cluster", by=["metric"]) == [None] * 10 + [0] * 10


def test_temperature_coefficient_joins_weather_without_reshuffling_string_data(passes):
    assert passes("temperature_coefficient") < 1.8


def test_gap_interpolation_reuses_deduplication_shuffle(passes):
    assert passes("interpolate_readings") < 0.8


def test_string_deviations_are_grouped_into_periods_without_extra_shuffle(
    passes, as_if_large
):
    assert passes("string_deviation_faults") < 1.6
