"""Tests that partitioned, indexed and bucketed layouts reduce reads or shuffles without changing results.

Files that should be pruned are deliberately corrupted, so reading one fails the test.
"""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliofleet import Fleet, cli
from heliofleet.operators import cleaning, performance
from heliofleet.plans import analysis, layout
from heliofleet.sources import periods
from heliofleet.sources.fleet import get_indexed_table
from tests.support import assert_same_rows, physical_plan, table, values

PLANTS_SCHEMA = "plant_id bigint, period_start date, period_end date"


def january_date(day: int | None) -> date | None:
    return day and date(2024, 1, day)


def make_daily_readings(spark, plant_ids: list[int], days: range):
    rows = [
        (100 * plant + day, plant, january_date(day))
        for plant in plant_ids
        for day in days
    ]
    return table(spark, "row_id bigint, plant_id bigint, on date", rows).selectExpr(
        "row_id",
        "plant_id",
        "'meter' AS dataset",
        "'m' AS channel",
        "`on`::timestamp_ntz AS ts",
        "1D AS reading",
    )


def plants(spark, plant_periods: dict[int, tuple]):
    return table(
        spark,
        PLANTS_SCHEMA,
        [
            (plant, january_date(start), january_date(end))
            for plant, (start, end) in plant_periods.items()
        ],
    )


def corrupt_file(path: Path) -> None:
    """Overwrite a file with garbage, preserving its size and timestamps to simulate silent corruption."""
    stat = path.stat()
    path.write_bytes(b"x" * stat.st_size)
    os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def collect_plant_days(fleet: Fleet, period=None) -> list[tuple]:
    df = analysis.filter_to_period(fleet, period).readings.selectExpr(
        "plant_id", "day(ts) AS day"
    )
    return values(df, "plant_id", "day", by=["plant_id", "day"])


def read_plant_days_by_file(folder: Path) -> dict[Path, set[tuple]]:
    """Return the (plant_id, day) pairs in each file of the partitioned readings table."""
    files = {
        path: pq.read_table(path).to_pylist()
        for path in folder.glob("readings.parquet/*=*/*=*/*.parquet")
    }
    return {
        path: {(row["plant_id"], row["ts"].day) for row in rows}
        for path, rows in files.items()
    }


def test_unbounded_period_does_not_prevent_pruning_in_other_buckets(
    spark, tmp_path, monkeypatch
):
    plant_periods = {
        1: (None, None),
        2: (9, None),
        3: (2, 3),
        4: (9, 10),
        5: (6, 5),
        6: (5, 5),
    }
    df = make_daily_readings(spark, [*plant_periods, 7], range(1, 11))
    unpartitioned = Fleet.from_sources(
        spark, {"plants": plants(spark, plant_periods), "readings": df}
    )
    partitioned = layout.partition_by_day(unpartitioned, str(tmp_path), 3)
    expected = collect_plant_days(unpartitioned)
    assert len(expected) == 10 + 2 + 2 + 2 + 0 + 1 + 10
    with monkeypatch.context() as patch:
        patch.setattr(periods, "GAPS_PER_BUCKET", 1)
        assert collect_plant_days(partitioned) == expected

    pruned_files = [
        path
        for path, keys in read_plant_days_by_file(tmp_path).items()
        if keys.isdisjoint(expected)
    ]
    assert len(pruned_files) == 7 + 8
    for path in pruned_files:
        corrupt_file(path)
    assert collect_plant_days(partitioned) == expected
    for run in (
        lambda fleet: analysis.run_plant_analysis(fleet, analyses=[]).summary,
        lambda fleet: analysis.run_fault_investigation(fleet).monthly_pr,
    ):
        assert_same_rows(run(partitioned).toArrow(), run(unpartitioned).toArrow())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        partitioned.readings.count()


def test_unbounded_periods_share_buckets_and_periods_can_change_after_partitioning(
    spark, tmp_path
):
    plant_periods = {
        plant: [(None, None), (2, 3), (7, 8), (None, 1)][plant % 4]
        for plant in range(40)
    }
    df = make_daily_readings(spark, list(plant_periods), range(1, 11))
    layout.partition_by_day(
        Fleet.from_sources(
            spark, {"plants": plants(spark, plant_periods), "readings": df}
        ),
        tmp_path,
        4,
    )

    def select_days(active_periods: dict, readings) -> list[tuple]:
        return collect_plant_days(
            Fleet.from_sources(
                spark, {"plants": plants(spark, active_periods), "readings": readings}
            )
        )

    new_periods = {
        plant: period for plant, period in plant_periods.items() if plant != 1
    } | {2: (1, 9), 4: (5, 5)}
    assert select_days(new_periods, f"{tmp_path}/readings.parquet") == select_days(
        new_periods, df
    )
    expected = select_days(plant_periods, df)
    pruned_files = [
        path
        for path, keys in read_plant_days_by_file(tmp_path).items()
        if not keys <= set(expected)
    ]
    assert len(pruned_files) == 8 + 8 + 9
    for path in pruned_files:
        corrupt_file(path)
    assert select_days(plant_periods, f"{tmp_path}/readings.parquet") == expected


@pytest.mark.parametrize("command", ["partition", "bucket", "index"])
def test_append_preserves_table_layout_and_tolerates_duplicate_batches(
    spark, tmp_path, command
):
    plants_df = plants(spark, {1: (2, 6), 2: (None, None)})
    history = make_daily_readings(spark, [1, 2], range(1, 5))
    batch = make_daily_readings(spark, [1, 2, 3], range(4, 9))
    for name, df in {
        "old/plants": plants_df,
        "old/readings": history,
        "new/readings": batch,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = f"{tmp_path}/{'old' if command == 'index' else command}"
    cli.main(
        [command, folder]
        if command == "index"
        else [command, f"{tmp_path}/old", folder, "--buckets=2"]
    )
    for _ in range(2):
        cli.main(["add", folder, f"{tmp_path}/new"])
    fleet = Fleet.from_folder(spark, folder)
    expected = Fleet.from_sources(
        spark, {"plants": plants_df, "readings": history.union(batch)}
    )
    assert fleet.raw("readings").count() == 8 + 2 * 15 and collect_plant_days(
        fleet
    ) == collect_plant_days(expected)
    assert ("Exchange hashpartitioning" in physical_plan(fleet.readings)) == (
        command != "bucket"
    )
    if command == "index":
        ranges = layout.get_time_ranges(spark, [get_indexed_table("readings", folder)])
        assert values(ranges, "n_rows", by=["plant_id"]) == [14, 14, 10]


def test_append_writes_nothing_if_any_table_has_an_incompatible_layout(spark, tmp_path):
    df = make_daily_readings(spark, [1], range(1, 3))
    df.write.parquet(f"{tmp_path}/string_data.parquet", partitionBy="dataset")
    batches = {"readings": df, "string_data": df.selectExpr("*", "1 AS string_id")}
    with pytest.raises(
        ValueError,
        match="string_data.parquet is one file or has partitions of another kind",
    ):
        layout.append_telemetry(Fleet.from_sources(spark, batches), str(tmp_path))
    assert not (tmp_path / "readings.parquet").exists()


def test_time_index_prunes_files_outside_period_and_reads_unindexed_files(
    spark, tmp_path
):
    def append_file(plant: int, days: range) -> Path:
        existing_files = set(tmp_path.rglob("readings.parquet/*.parquet"))
        make_daily_readings(spark, [plant], days).coalesce(1).write.parquet(
            f"{tmp_path}/readings.parquet", "append"
        )
        (new_file,) = set(tmp_path.rglob("readings.parquet/*.parquet")) - existing_files
        return new_file.rename(
            new_file.with_name(f"plant {plant} [from {days[0]}].parquet")
        )

    plants(spark, {1: (None, None), 2: (4, 5)}).write.parquet(
        f"{tmp_path}/plants.parquet"
    )
    files = {
        (plant, start): append_file(plant, range(start, start + 3))
        for plant in (1, 2)
        for start in (1, 4, 7)
    }
    cli.main(["index", str(tmp_path)])
    corrupt_file(files[2, 1])
    corrupt_file(files[2, 7])
    append_file(1, range(10, 11))
    expected = [*((1, day) for day in range(1, 11)), (2, 4), (2, 5)]
    assert collect_plant_days(Fleet.from_folder(spark, str(tmp_path))) == expected

    ranges = layout.get_time_ranges(
        spark, layout.build_time_index(spark, str(tmp_path))
    )
    assert values(
        ranges.selectExpr("*", "day(last_ts) AS day"), "n_rows", "day", by=["plant_id"]
    ) == [(10, 10), (9, 9)]
    corrupt_file(files[1, 7])
    fleet = Fleet.from_folder(spark, str(tmp_path))
    assert collect_plant_days(fleet, (january_date(6), january_date(6))) == [
        (1, 6),
        (2, 6),
    ]
    assert collect_plant_days(fleet, (january_date(20), None)) == []


@pytest.fixture(scope="module")
def bucketed(spark, awkward_fleet, tmp_path_factory) -> Fleet:
    folder = str(tmp_path_factory.mktemp("bucketed") / "o'clock fleet")
    cli.main(["bucket", awkward_fleet, folder, "--buckets=4"])
    return Fleet.from_folder(spark.newSession(), folder)


def test_bucketed_tables_deduplicate_and_join_irradiance_without_shuffle(bucketed):
    def count_shuffles(df) -> int:
        return physical_plan(df).count("Exchange hashpartitioning")

    assert [
        count_shuffles(df)
        for df in (bucketed.readings, bucketed.inverter_data, bucketed.irradiance)
    ] == [0, 0, 0]
    assert (
        count_shuffles(
            performance.string_pr(
                bucketed.string_data, bucketed.string_map, bucketed.irradiance
            )
        )
        == 1
    )
    assert not bucketed.spark.catalog.listTables()


def test_bucketing_does_not_change_results(spark, awkward_fleet, bucketed):
    for run in (
        lambda fleet: cleaning.clean_series(fleet.readings),
        lambda fleet: performance.string_pr(
            fleet.string_data, fleet.string_map, fleet.irradiance
        ),
    ):
        assert_same_rows(
            run(bucketed).toArrow(),
            run(Fleet.from_folder(spark, awkward_fleet)).toArrow(),
        )
