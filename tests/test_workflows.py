"""Tests for the plant-level workflows, their configuration and the CLI."""

from datetime import date
from types import SimpleNamespace

import pytest

from heliofleet import Fleet, cli
from heliofleet.plans import analysis
from heliofleet.plans.capacity import run_capacity_analysis
from heliofleet.plans.layout import partition_by_day
from heliofleet.workspace import (
    exists,
    materialize_and_clean_up,
    materialize,
    materialize_all,
    get_shared_folder,
)
from tests.support import assert_same_rows, make_folder, readings, table, values


def test_plant_analysis_writes_all_tables(spark, small_fleet, tmp_path):
    cli.main(
        ["analyse", small_fleet, str(tmp_path), "--period", "2023-01-01", "2024-12-31"]
    )
    expected_tables = """
        summary data_quality_report monthly_summary performance_summary channel_availability dataset_availability
        plant_pr plant_pr_temp_corrected inverter_pr multi_azimuth_pr string_pr string_underperformance
        inverter_clipping mppt_clipping status_downtime downtime_events alarm_downtime"""
    assert {path.parent.stem for path in tmp_path.glob("*.parquet/_SUCCESS")} >= set(
        expected_tables.split()
    )
    assert {"dataset=meter", "dataset=irradiance"} <= {
        path.name for path in (tmp_path / "monthly_summary.csv").iterdir()
    }


def test_analysis_with_missing_inputs_is_skipped(spark, small_fleet):
    fleet = Fleet.from_sources(
        spark,
        {name: f"{small_fleet}/{name}.parquet" for name in ("plants", "readings")},
    )
    tables, summary = analysis.run_plant_analysis(
        fleet, analyses=["strings"], period=(None, None)
    )
    assert "plant_pr" not in tables and tables["string_pr"].isEmpty()
    assert {
        (row.string_fault_days, row.quality_score > 0) for row in summary.collect()
    } == {(0, True)}


def test_invalid_configuration_fails_fast(spark, small_fleet, tmp_path):
    spark.read.parquet(f"{small_fleet}/alarms.parquet").drop(
        "duration_check_seconds"
    ).write.parquet(f"{tmp_path}/alarms")
    fleet = Fleet.from_sources(spark, {"alarms": f"{tmp_path}/alarms"})
    with pytest.raises(ValueError, match="duration_check_seconds"):
        analysis.run_plant_analysis(fleet, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="string_id"):
        Fleet.from_sources(
            spark, {"string_data": f"{small_fleet}/readings.parquet"}
        ).raw("string_data")
    with pytest.raises(ValueError, match="Unknown analyses"):
        analysis.run_plant_analysis(fleet, analyses=["horoscope"])
    with pytest.raises(ValueError, match="Unknown tables"):
        Fleet.from_sources(spark, {"reading": "a typing error"})
    with pytest.raises(FileNotFoundError):
        Fleet.from_folder(spark, str(tmp_path / "absent")).raw("plants")
    assert not (tmp_path / "out").exists()


def test_explicit_period_overrides_per_plant_periods(spark, awkward_fleet):
    health = analysis.run_quick_assessment(
        Fleet.from_folder(spark, awkward_fleet), (date(2024, 3, 1), None)
    )
    assert values(health, "plant_id", "month_start", by=["plant_id"]) == [
        (plant, date(2024, 3, 1)) for plant in range(1, 6)
    ]


def test_explicit_period_applies_to_plants_missing_from_plants_table(
    spark, awkward_fleet
):
    day = date(2023, 12, 31)
    fleet = analysis.filter_to_period(
        Fleet.from_folder(spark, awkward_fleet), (day, day)
    )
    plant_days = fleet.readings.selectExpr("plant_id", "date(ts) AS day").distinct()
    assert values(plant_days, "plant_id", "day", by=["plant_id"]) == [
        (plant, day) for plant in range(1, 7)
    ]


def test_period_filter_prunes_day_partitions(spark, tmp_path):
    meter_values = [1.0, *[...] * 287] * 30
    periods = [
        (1, date(2024, 1, 10), date(2024, 1, 11)),
        (2, date(2024, 1, 11), date(2024, 1, 12)),
    ]
    plants = table(
        spark, "plant_id bigint, period_start date, period_end date", periods
    )
    unpartitioned = Fleet.from_sources(
        spark,
        {"plants": plants, "readings": readings(spark, meter={"m": meter_values})},
    )
    partitioned = partition_by_day(unpartitioned, str(tmp_path), n_buckets=1)
    # Corrupt every file outside the periods except the first, which Spark reads to infer the schema.
    for path in tmp_path.glob("readings.parquet/*/day=*/*.parquet"):
        if path.parent.name[-2:] not in ("01", "10", "11", "12"):
            path.write_bytes(b"spoiled")
    for period in (None, (date(2024, 1, 12), date(2024, 1, 12))):
        assert_same_rows(
            *[
                analysis.run_quick_assessment(fleet, period).toArrow()
                for fleet in (partitioned, unpartitioned)
            ]
        )
    assert analysis.filter_to_period(partitioned).readings.count() == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        partitioned.readings.count()


def test_focus_filters_findings_without_changing_them(spark, awkward_fleet):
    def collect_findings(investigation: analysis.FaultInvestigation) -> set[tuple]:
        return set(investigation.findings().filter("kind <> 'string_faults'").collect())

    fleet = Fleet.from_folder(spark, awkward_fleet)
    unfiltered, focused = (
        analysis.run_fault_investigation(fleet, focus=focus)
        for focus in ([], ["Inv 2"])
    )
    assert collect_findings(focused) < collect_findings(unfiltered)
    clipped_inverters = values(
        focused.recommendations().filter("recommendation = 'clipping'"),
        "subject",
        by=["subject"],
    )
    assert clipped_inverters and all(
        inverter.endswith("2") for inverter in clipped_inverters
    )


def test_daylight_only_capacity_analysis_finds_more_working_strings(
    spark, sample_fleet
):
    fleet = Fleet.from_folder(spark, sample_fleet)
    all_day, daylight = (
        run_capacity_analysis(fleet, daylight_only=flag) for flag in (False, True)
    )
    assert (
        daylight.plants.agg({"working_strings": "sum"}).first()
        > all_day.plants.agg({"working_strings": "sum"}).first()
    )
    level_totals = (
        all_day.units.groupBy("unit_level").sum("working_strings").drop("unit_level")
    )
    assert level_totals.count() == 4 and level_totals.distinct().count() == 1


def test_other_cli_commands_write_output(spark, small_fleet, tmp_path):
    files = {
        "landing/site-1/meter_20240101.csv": "DateTime;A\nW\n01.01.2024 00:00;1",
        "archive/1/2024/meter/a.csv": "ts,A\n2024-01-01 00:00:00,1\ncut",
    }
    folder = make_folder(tmp_path, files)
    out = str(tmp_path / "out")
    pattern = folder + "/archive/{plant}/{year}/{dataset}/*.csv"
    spark.read.parquet(f"{small_fleet}/readings.parquet").write.parquet(
        f"{folder}/inbox"
    )
    commands = {
        "pr.json": ["query", "plant_pr", small_fleet, "--output", f"{out}/pr.json"],
        "quick_assessment.csv": ["assess", small_fleet, out, "--format", "csv"],
        "recommendations.parquet": [
            "investigate",
            small_fleet,
            out,
            "--focus",
            "Inv_1",
        ],
        "portal_records.parquet": ["portal-ingest", f"{folder}/landing", out],
        "signals.parquet": [
            "portal-report",
            small_fleet,
            f"{folder}/landing",
            "2024",
            "1",
            out,
            "--keyword",
            "meter=a",
        ],
        "cells.json": [
            "read-sources",
            out,
            f"--source=1:meter={folder}/archive/1/*/meter/a.csv",
            "--format=json",
        ],
        "gaps.parquet": ["consolidate", pattern, out, "--years", "2024", "2024"],
        "joined_files.parquet": ["compact", pattern, out, "--years", "2024", "2024"],
        "results": ["stream", "daily-pr", small_fleet, f"{folder}/inbox", out],
    }
    for output_name, command in commands.items():
        cli.main(command)
        assert list((tmp_path / "out" / output_name).rglob("part-*")), command


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def build():
        (intermediate_df,) = materialize_all(spark, {"step": existing_df}).values()
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_and_clean_up(spark, build).count() == existing_df.count() == 3
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
