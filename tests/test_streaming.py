"""Check that streaming output tables stay correct after late data, replayed batches and crashes."""

import os
from collections.abc import Sequence
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from heliofleet import Fleet
from heliofleet.functions.clock import truncate_to_day
from heliofleet.queries.streams_sql import STREAM_FROZEN_SENSORS
from heliofleet.schemas import TABLE_SCHEMAS
from heliofleet.streaming import jobs, tables
from heliofleet.streaming.backfill import backfill
from heliofleet.streaming.base import StreamJob
from heliofleet.toolkit import joins
from heliofleet.workspace import OwnedFiles, read_text
from tests.support import assert_same_rows, at, physical_plan, run_sql, table, values


def upload_and_process(job: StreamJob, rows: Sequence[dict]) -> None:
    """Append rows to the job's inbox, then run it from its checkpoint until all available input is processed."""
    table(job.spark, TABLE_SCHEMAS[job.source], rows).coalesce(1).write.parquet(
        f"{job.folder}/inbox", "append"
    )
    job.start(f"{job.folder}/inbox").awaitTermination()


def make_sensor_reading(
    dataset: str,
    step: float | None,
    reading: float | None,
    row_id: int = 50,
    plant_id: int = 1,
) -> dict:
    ts = None if step is None else at(step)
    series_key = {"plant_id": plant_id, "dataset": dataset, "channel": "a"}
    return series_key | {
        "row_id": row_id,
        "ts": ts,
        "reading": reading,
        "received_at": at(0),
    }


def test_merge_keeps_lowest_row_id_regardless_of_arrival_order(spark, tmp_path):
    job = jobs.ReadingsMerge(spark, str(tmp_path))
    assert job.result().isEmpty()
    upload_and_process(
        job,
        [
            make_sensor_reading("meter", 0, 5),
            make_sensor_reading("meter", 300, 6),
            make_sensor_reading("meter", None, 7),
        ],
    )
    upload_and_process(
        job,
        [
            make_sensor_reading("meter", 0, None, row_id=1),
            make_sensor_reading("meter", 300, 9, row_id=99),
        ],
    )
    assert values(job.result(), "row_id", "reading") == [(1, None), (50, 6)]
    assert values(job.set_aside(), "reading") == [7]


def test_late_row_updates_only_affected_plant_day(spark, tmp_path):
    job = jobs.DailyPrJob(
        spark, str(tmp_path), table(spark, TABLE_SCHEMAS["plants"], [])
    )
    paired_readings = [
        make_sensor_reading(*row, plant_id=plant_id)
        for plant_id in (1, 2)
        for row in [("meter", 0, 8e5), ("irradiance", 0, 1000)]
    ]
    upload_and_process(job, [*paired_readings, make_sensor_reading("meter", 1, 4e5)])
    assert values(job.result(), "pr", by=["plant_id"]) == approx([0.8, 0.8])
    upload_and_process(job, [make_sensor_reading("irradiance", 1, 1000)])
    upload_and_process(
        job,
        [
            make_sensor_reading("wind_speed", 1, 3),
            make_sensor_reading("meter", 1, 3) | {"plant_id": None},
        ],
    )
    assert values(job.result(), "pr", by=["plant_id"]) == approx([0.6, 0.8])


def test_late_rows_create_and_split_frozen_run_across_midnight(spark, tmp_path):
    job = jobs.FrozenSensors(spark, str(tmp_path))
    upload_and_process(
        job, [make_sensor_reading("meter", step, 7) for step in (286, 287, 289, 9000)]
    )
    assert job.result().isEmpty()
    upload_and_process(job, [make_sensor_reading("meter", 20_000, 7)])
    assert values(job.result(), "start_ts", "end_ts", "n_points", by=["start_ts"]) == [
        (at(286), at(20_000), 5)
    ]
    upload_and_process(job, [make_sensor_reading("meter", 288, 8)])
    assert job.result().isEmpty()


def test_late_rows_merge_and_retract_downtime_events(spark, tmp_path):
    job = jobs.DowntimeEventsJob(spark, str(tmp_path))
    upload_and_process(
        job,
        [
            *(make_sensor_reading("status", step, 0) for step in (287, 288, 289)),
            *(make_sensor_reading("irradiance", step, 120) for step in (287, 289)),
        ],
    )
    assert values(job.result(), "duration_s", by=["start_ts"]) == [300, 300]
    upload_and_process(job, [make_sensor_reading("irradiance", 288, 120)])
    assert values(
        job.result(), "start_ts", "duration_s", "lost_wh_m2", by=["start_ts"]
    ) == [(at(287), 900, 30)]
    upload_and_process(job, [make_sensor_reading("status", 287, 1, row_id=1)])
    assert values(job.result(), "start_ts", "duration_s", by=["start_ts"]) == [
        (at(288), 600)
    ]


def test_late_row_retracts_only_remaining_string_fault(spark, tmp_path):
    def make_current_reading(
        string_id: int, step: int, current_a: float, row_id: int = 50
    ) -> dict:
        return {
            "row_id": row_id,
            "plant_id": 1,
            "string_id": string_id,
            "ts": at(step),
            "dc_current_a": current_a,
        }

    string_map_rows = [
        {"string_id": string_id, "string_name": "U0001_CB01", "working": 1}
        for string_id in range(3)
    ]
    job = jobs.StringFaultsJob(
        spark, str(tmp_path), table(spark, TABLE_SCHEMAS["string_map"], string_map_rows)
    )
    upload_and_process(
        job,
        [
            make_current_reading(string_id, step, 8 if string_id else 1)
            for string_id in range(3)
            for step in range(43)
        ],
    )
    assert values(job.result(), "string_id", "report_day", "hits", by=["hits"]) == [
        (0, date(2024, 1, 1), 43)
    ]
    upload_and_process(job, [make_current_reading(0, 5, 8, row_id=1)])
    assert job.result().isEmpty()


def test_crash_before_commit_causes_no_partial_writes_or_data_loss(
    spark, tmp_path, monkeypatch
):
    job = jobs.ReadingsMerge(spark, str(tmp_path))
    upload_and_process(job, [make_sensor_reading("meter", 0, 1)])
    snapshot_df = job.result()

    def simulate_crash(*_) -> None:
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(OwnedFiles, "publish", simulate_crash)
        upload_and_process(job, [make_sensor_reading("meter", 1, 2)])
    assert values(job.result(), "reading") == [1]
    upload_and_process(
        jobs.ReadingsMerge(spark, str(tmp_path)), [make_sensor_reading("meter", 2, 3)]
    )
    assert values(job.result(), "reading") == [1, 2, 3] and values(
        snapshot_df, "reading"
    ) == [1]
    with pytest.raises(ValueError, match="64 buckets"):
        jobs.ReadingsMerge(spark, str(tmp_path), buckets=8).result()


@pytest.mark.parametrize(
    ("job_type", "n_written"), [(jobs.ReadingsMerge, 7), (jobs.FrozenSensors, 2)]
)
def test_late_row_rewrites_only_affected_partition(
    spark, tmp_path, job_type, n_written
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/version=*/*/*.parquet")
        }

    job = job_type(spark, str(tmp_path))
    upload_and_process(
        job,
        [
            make_sensor_reading("meter", step, 7, plant_id=plant_id)
            for plant_id in range(1, 6)
            for step in range(282, 294)
        ],
    )
    mtimes_before = get_file_mtimes()
    upload_and_process(job, [make_sensor_reading("meter", 281, 7, plant_id=3)])
    assert mtimes_before.items() < get_file_mtimes().items()
    written_plant_ids = [
        plant_id
        for path in get_file_mtimes().keys() - mtimes_before.keys()
        for plant_id in pq.ParquetFile(path).read()["plant_id"]
    ]
    assert [plant_id.as_py() for plant_id in written_plant_ids] == [3] * n_written


def test_job_deletes_own_superseded_versions_and_lists_others_as_unused(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    previous_job, job = (jobs.ReadingsMerge(spark, str(tmp_path)) for _ in range(2))
    for batch_id, runner in enumerate([previous_job, job, job]):
        runner.process(
            table(
                spark,
                TABLE_SCHEMAS["readings"],
                [make_sensor_reading("meter", batch_id, batch_id)],
            ),
            batch_id,
        )
    assert sorted(
        path.parent.name[:9] for path in tmp_path.glob("readings/*/period=*")
    ) == ["version=0", "version=2"]
    assert ["/version=0-" in folder for folder in job.unused_folders()] == [True]
    assert values(job.result(), "reading") == [0, 1, 2]


def test_small_appends_are_compacted_without_reading_metadata_of_other_months(
    spark, tmp_path, monkeypatch
):
    metadata_reads = []
    monkeypatch.setattr(tables, "MERGED_FOLDERS", 3)
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    monkeypatch.setattr(
        tables,
        "read_text",
        lambda *args: metadata_reads.append(read_text(*args)) or metadata_reads[-1],
    )
    readings_table = tables.PartitionedTable(
        spark, str(tmp_path), TABLE_SCHEMAS["readings"], truncate_to_day(), buckets=4
    )
    readings_table.append(
        0,
        table(
            spark,
            TABLE_SCHEMAS["readings"],
            [make_sensor_reading("meter", -288 * day, 0) for day in range(1, 60)],
        ),
    )
    for batch_id in range(1, 12):
        metadata_reads.clear()
        readings_table.append(
            batch_id,
            table(
                spark,
                TABLE_SCHEMAS["readings"],
                [make_sensor_reading("meter", batch_id, batch_id, plant_id=batch_id)],
            ),
        )
        assert (
            len(list(tmp_path.glob("*/period=2024-01-01"))) <= 4
            and len("".join(metadata_reads)) < 800
        )
    assert values(readings_table.read().filter("reading > 0"), "reading") == list(
        range(1, 12)
    )
    assert (
        len(list(tmp_path.glob("pages/[0-9]*"))) == 3
        and not readings_table.unused_folders()
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert "Broadcast" not in physical_plan(readings_table.read())


def test_frozen_runs_are_independent_of_batch_and_bucket_counts(
    spark, awkward_fleet, tmp_path
):
    job = jobs.FrozenSensors(spark, str(tmp_path), buckets=2)
    backfill(
        job,
        Fleet.from_folder(spark, awkward_fleet).raw("readings"),
        f"{tmp_path}/inbox",
        batches=6,
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 6
    assert_same_rows(
        job.result().toArrow(), run_sql(STREAM_FROZEN_SENSORS, awkward_fleet)
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = jobs.ReadingsMerge(spark, str(tmp_path))
    upload_and_process(job, [make_sensor_reading("meter", 0, 1)])
    table(
        spark, TABLE_SCHEMAS["readings"], [make_sensor_reading("meter", 1, 2)]
    ).write.parquet(f"{tmp_path}/inbox", "append")
    for path in (tmp_path / "inbox").iterdir():
        os.utime(path, (0, at(0).timestamp()))
    job.start(f"{tmp_path}/inbox").awaitTermination()
    assert values(job.result(), "reading") == [1, 2]


def test_batch_replay_is_idempotent(spark, tmp_path):
    job = jobs.DailyPrJob(
        spark, str(tmp_path), table(spark, TABLE_SCHEMAS["plants"], [])
    )
    batch_df = table(
        spark,
        TABLE_SCHEMAS["readings"],
        [
            make_sensor_reading("meter", 0, 12_000),
            make_sensor_reading("irradiance", 0, 1000),
        ],
    )
    for batch_id in (0, 0, 1):
        job.process(batch_df, batch_id)
    assert values(job.result(), "n_samples", "energy_kwh", by=["plant_id"]) == [(1, 1)]
    with pytest.raises(ValueError, match="not of its stream"):
        job.process(batch_df, 0)


def test_portal_ingest_deduplicates_files_and_records_outcomes(spark, tmp_path):
    def make_file_record(file_id: int, path: str, content: str | None) -> dict:
        return {
            "file_id": file_id,
            "plant_id": 1,
            "file_path": path,
            "content": content,
        }

    job = jobs.PortalIngestJob(spark, str(tmp_path))
    assert job.result().isEmpty()
    valid_file = make_file_record(1, "a.csv", "DateTime;A;B\n\n01.01.2024 00:00;1,5;")
    upload_and_process(job, [valid_file, valid_file, make_file_record(2, "b.tmp", "x")])
    upload_and_process(
        job,
        [
            valid_file,
            make_file_record(3, "c.csv", None),
            make_file_record(4, "d.csv", "DateTime;A\n\nnever;1"),
        ],
    )
    upload_and_process(job, [])
    assert values(job.result(), "outcome", "n_cells", "reason", by=["file_id"]) == [
        ("loaded", 2, None),
        ("ignored", 0, "not_an_export"),
        ("rejected", 0, "missing"),
        ("rejected", 0, "no_valid_cells"),
    ]
