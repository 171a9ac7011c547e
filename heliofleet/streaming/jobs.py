"""Streaming jobs. Each resumes from the checkpoint in its folder and accepts arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from heliofleet.functions.clock import STEP_MINUTES, truncate_to_day
from heliofleet.functions.numeric import fill_null
from heliofleet.operators import losses
from heliofleet.operators.cleaning import (
    MIN_FROZEN_RUN_LENGTH,
    SENSOR_RANGES,
    check_ranges,
)
from heliofleet.operators.deliveries import deduplicate_by_row_id, filter_valid_rows
from heliofleet.operators.faults import string_underperformance
from heliofleet.operators.performance import plant_pr
from heliofleet.operators.signals import align_signals
from heliofleet.schemas import CHANNEL_KEYS, SENSOR_KEYS, TABLE_SCHEMAS
from heliofleet.sources import portal
from heliofleet.streaming.base import (
    BUCKETS,
    PLANT_DAY_KEYS,
    PlantDayJob,
    RunJob,
    StreamJob,
    TelemetryJob,
    build_run_schema,
)
from heliofleet.streaming.tables import PART, PartitionedTable
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.toolkit.runs import AT_SEAM


class PortalIngestJob(StreamJob):
    """Parses portal files as they land and appends their cells to a table.

    Each ``file_id`` is loaded exactly once, even if it is redelivered.
    """

    source = "portal_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"file_id bigint, plant_id bigint, file_path string, {portal.RECORD_COLUMNS}"
        self._records = PartitionedTable(
            spark, f"{folder}/records", schema, col("record")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        loaded_file_ids = self._records.read([("file", 0)]).select("file_id")
        incoming_files = batch_df.drop("modified_at").dropDuplicates(["file_id"])
        self._records.append(
            batch_id,
            portal.parse_exports(
                sort_merge_join(
                    incoming_files, loaded_file_ids, ["file_id"], "left_anti"
                )
            ),
        )

    def records(self) -> DataFrame:
        """Return all records ingested so far; see ``parse_exports``."""
        return self._records.read()

    def result(self) -> DataFrame:
        """Return the ingestion outcome of each file, including the reason if it produced no data."""
        return portal.summarize_file_outcomes(self.records())


class ReadingsMerge(TelemetryJob):
    """Deduplicates readings by series and timestamp, keeping the lowest ``row_id`` regardless of arrival order."""

    source = "readings"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder, buckets)
        self._merged = self._table(
            "readings", TABLE_SCHEMAS["readings"], truncate_to_day()
        )
        self._untimed = self._table(
            "untimed", TABLE_SCHEMAS["readings"], fill_null(year("received_at"), 0)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self._merged.parts_of(batch_df)
        dated_partitions = {
            (day, bucket) for day, bucket in partitions if day is not None
        }
        if dated_partitions != partitions:
            self._untimed.append(batch_id, batch_df.filter("ts IS NULL"))
        if dated_partitions:
            self._merged.revise(
                batch_id,
                dated_partitions,
                lambda existing_df: self._first_deliveries(
                    existing_df.unionByName(batch_df)
                ),
            )

    def _first_deliveries(self, df: DataFrame) -> DataFrame:
        """Deduplicate samples. Duplicates share a table partition, so this reuses the shuffle needed for the write."""
        keys = [*SENSOR_KEYS, "ts"]
        return deduplicate_by_row_id(
            self._merged.dealt(filter_valid_rows(df, keys)), [*keys, *PART]
        )

    def result(self) -> DataFrame:
        return self._merged.read().select(
            *SENSOR_KEYS, "ts", "row_id", "reading", "received_at"
        )

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for having a null timestamp."""
        return self._untimed.read().distinct()


class DailyPrJob(PlantDayJob):
    """Maintains each plant's daily performance ratio."""

    source = "readings"
    datasets = ("meter", "irradiance")
    columns = "report_day date, n_samples bigint, energy_kwh double, pr double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plants: DataFrame,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._plants = plants

    def _recompute(self, df: DataFrame) -> DataFrame:
        daily_pr = plant_pr(df, self._plants, ["day"]).withColumn(
            "report_day", truncate_to_day("period_start")
        )
        return daily_pr.select(*PLANT_DAY_KEYS, "n_samples", "energy_kwh", "pr")

    def result(self) -> DataFrame:
        return self._results.read()


class StringFaultsJob(PlantDayJob):
    """Maintains the table of faulty string-days. Late data can add or retract a fault."""

    source = "string_data"
    columns = "string_id bigint, report_day date, hits bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        string_map: DataFrame,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._string_map = string_map

    def _recompute(self, df: DataFrame) -> DataFrame:
        return (
            string_underperformance(df, self._string_map)
            .filter("faulty")
            .drop("faulty")
        )

    def result(self) -> DataFrame:
        return self._results.read()


class FrozenSensors(RunJob):
    """Tracks the intervals in which a pyranometer, thermometer or meter is stuck at a constant value."""

    source = "readings"
    datasets = tuple(SENSOR_RANGES)
    series = SENSOR_KEYS
    columns = f"dataset string, channel string, {build_run_schema('double')}"

    def _recompute(self, df: DataFrame) -> DataFrame:
        return self._pieces(check_ranges(df), col("checked")).filter(
            f"{AT_SEAM} OR n_points >= {MIN_FROZEN_RUN_LENGTH}"
        )

    def result(self) -> DataFrame:
        frozen_runs = self._results.read().filter(
            col("n_points") >= MIN_FROZEN_RUN_LENGTH
        )
        return frozen_runs.selectExpr(
            *SENSOR_KEYS,
            "start_ts",
            "last_ts AS end_ts",
            "n_points",
            "state AS stuck_value",
        )


class DowntimeEventsJob(RunJob):
    """Tracks daylight outages, detected by combining breaker status and irradiance."""

    source = "readings"
    datasets = ("status", "irradiance")
    series = CHANNEL_KEYS
    step_seconds = STEP_MINUTES * 60
    sums = ("irradiance",)
    columns = f"channel string, {build_run_schema('boolean', sums)}"

    def _recompute(self, df: DataFrame) -> DataFrame:
        downtime_df = losses.down_samples(df, align_signals(df, "irradiance"))
        return self._pieces(
            downtime_df.withColumn("report_day", truncate_to_day()), lit(True)
        )

    def result(self) -> DataFrame:
        return losses.runs_as_events(self._results.read())
