"""Queries that backfill a streaming job from the fleet's historical data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.sources.fleet import Fleet
from heliofleet.streaming import jobs
from heliofleet.streaming.backfill import backfill
from heliofleet.streaming.base import StreamJob
from heliofleet.workspace import create_scratch_folder


def _run_backfill(
    job: StreamJob, fleet: Fleet, arrival_col: str = "received_at"
) -> DataFrame:
    backfill(job, fleet.raw(job.source), f"{job.folder}/inbox", arrival_col)
    return job.result()


def stream_portal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each portal file exactly once on arrival and return the ingestion log."""
    job = jobs.PortalIngestJob(spark, create_scratch_folder(spark, "portal-stream"))
    return _run_backfill(job, Fleet.from_folder(spark, folder), "modified_at").drop(
        "reason"
    )


def stream_readings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed readings into a consolidated table, handling late, duplicate and resent rows."""
    job = jobs.ReadingsMerge(spark, create_scratch_folder(spark, "readings-stream"))
    return _run_backfill(job, Fleet.from_folder(spark, folder))


def stream_daily_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's daily performance ratio, updating it when late data arrives."""
    fleet = Fleet.from_folder(spark, folder)
    return _run_backfill(
        jobs.DailyPrJob(spark, create_scratch_folder(spark, "pr-stream"), fleet.plants),
        fleet,
    )


def stream_frozen_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally detect intervals in the sensor stream where a pyranometer, thermometer or meter was stuck."""
    job = jobs.FrozenSensors(spark, create_scratch_folder(spark, "frozen-stream"))
    return _run_backfill(job, Fleet.from_folder(spark, folder))


def stream_downtime_events(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally detect daylight outages by joining the breaker status stream with irradiance."""
    job = jobs.DowntimeEventsJob(spark, create_scratch_folder(spark, "downtime-stream"))
    return _run_backfill(job, Fleet.from_folder(spark, folder))


def stream_string_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The work list of underperforming string-days, kept current from the string current stream."""
    fleet = Fleet.from_folder(spark, folder)
    return _run_backfill(
        jobs.StringFaultsJob(
            spark, create_scratch_folder(spark, "string-stream"), fleet.string_map
        ),
        fleet,
    )
