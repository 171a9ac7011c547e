"""Base classes for the streaming jobs. Each job stores its tables and checkpoint in one folder.

Data loggers upload days late and those rows must still be processed, so there is no watermark. Without one, a state
store would grow without bound. The jobs instead persist their state in tables partitioned by day and plant, and each
batch reprocesses only the plant-days it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline
from pyspark.sql.streaming import StreamingQuery

from heliofleet.functions.clock import truncate_to_day, truncate_to_month
from heliofleet.functions.numeric import fill_null
from heliofleet.operators.deliveries import deduplicate_samples
from heliofleet.operators.signals import filter_datasets
from heliofleet.schemas import SERIES_KEYS, TABLE_SCHEMAS
from heliofleet.streaming.tables import PartitionKey, PartitionedTable
from heliofleet.toolkit.days import day_partition_key
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.runs import run_pieces, stitch_pieces
from heliofleet.workspace import materialize, run_concurrently, scratch_scope

PLANT_DAY_KEYS = ("plant_id", "report_day")
BUCKETS = 64

# Sentinel month partition for open runs, which no later row has closed yet.
OPEN_RUN_DATE = date(9999, 12, 1)

# By default Spark ignores files more than a week older than the newest one, which could skip late uploads.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that reads Parquet files from an input directory using the schema of the ``source`` table."""

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process the files added since the last run and stop, or keep running if a trigger ``interval`` is given."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(input_path).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def relevant(self, df: DataFrame) -> DataFrame:
        """Filter the source rows to those the job needs."""
        return df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retries are idempotent, whether or not the first attempt finished."""
        with scratch_scope(self.spark):
            self._apply(batch_df, batch_id)

    def unused_folders(self) -> list[str]:
        """List the table folders superseded by later batches. They are safe to delete between runs."""
        tables = [
            attr for attr in vars(self).values() if isinstance(attr, PartitionedTable)
        ]
        return [folder for table in tables for folder in table.unused_folders()]

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update each of the job's tables, committing under ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class TelemetryJob(StreamJob):
    """A job that incrementally updates stored tables from each batch of telemetry.

    Plants are hashed into ``buckets``, so a late row only requires reprocessing one day of telemetry and one month of
    results in its own bucket. Use more buckets for fleets of many thousands of plants. The bucket count cannot be
    changed for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        self._buckets = buckets

    def _table(self, name: str, schema: str, period: Column) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, period, self._buckets
        )


class PlantDayJob(TelemetryJob):
    """A job that computes results per plant-day from the given ``datasets``, with ``columns`` as the result schema.

    Each batch is appended to a delivery log. The affected plant-days are then recomputed from the log, so the results
    never depend on arrival order or batch boundaries.
    """

    datasets: Sequence[str] | None = None
    columns: str

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder, buckets)
        self._log = self._table(
            "deliveries", TABLE_SCHEMAS[self.source], truncate_to_day()
        )
        self._results = self._table(
            "results", f"plant_id bigint, {self.columns}", self._month()
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        valid_df = df.filter("plant_id IS NOT NULL AND ts IS NOT NULL")
        return filter_datasets(valid_df, *self.datasets) if self.datasets else valid_df

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.relevant(batch_df)
        plant_days = batch_df.select(
            "plant_id", truncate_to_day().alias("report_day")
        ).distinct()
        append_to_log = partial(self._log.append, batch_id, self._log.dealt(batch_df))
        changed_days = run_concurrently(
            self.spark,
            {"log": append_to_log, "changed": partial(materialize, plant_days)},
        )["changed"]
        if day_partitions := self._log.parts_of(
            changed_days.withColumnRenamed("report_day", "ts")
        ):
            log_df = self._log.read(day_partitions).withColumn(
                "report_day", truncate_to_day()
            )
            affected_df = lookup_join(
                log_df, changed_days, PLANT_DAY_KEYS, "left_semi", spread="row_id"
            ).drop("report_day")
            deduplicated_df = deduplicate_samples(
                affected_df, SERIES_KEYS[self.source]
            ).withColumn("report_day", day_partition_key())
            self._update(
                batch_id,
                {(f"{day[:-2]}01", bucket) for day, bucket in day_partitions},
                changed_days,
                self._recompute(deduplicated_df),
            )

    def _month(self) -> Column:
        """Return the expression that assigns each result to a month partition."""
        return truncate_to_month("report_day")

    @abstractmethod
    def _recompute(self, df: DataFrame) -> DataFrame:
        """Compute results for whole plant-days. ``df`` has one row per series and timestamp, with ``report_day``."""

    def _update(
        self,
        batch_id: int,
        month_partitions: set[PartitionKey],
        changed_days: DataFrame,
        updates_df: DataFrame,
    ) -> None:
        """Replace all results for ``changed_days`` with ``updates_df``, deleting any that are no longer produced."""

        def upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                changed_days, list(PLANT_DAY_KEYS), "left_anti"
            ).unionByName(updates_df)

        self._results.revise(batch_id, month_partitions, upsert)


class RunJob(PlantDayJob):
    """A job whose results are runs that may span days. It recomputes their daily segments with ``run_pieces``.

    A stored run retains its daily segments and is partitioned by the month of the row that closed it. A batch reopens
    only the runs that had not closed before their plant's first changed day, replaces the segments of the changed
    days, and merges the segments back into runs. Earlier months and other buckets are neither read nor written.
    """

    series: Sequence[str]
    step_seconds: int | None = None
    sums: Sequence[str] = ()

    def _month(self) -> Column:
        return fill_null(truncate_to_month("next_ts"), OPEN_RUN_DATE)

    def _pieces(self, df: DataFrame, state: Column) -> DataFrame:
        return run_pieces(
            df,
            self.series,
            {"run": state},
            by="report_day",
            step_seconds=self.step_seconds,
            sums=self.sums,
        )

    def _update(
        self,
        batch_id: int,
        month_partitions: set[PartitionKey],
        changed_days: DataFrame,
        updates_df: DataFrame,
    ) -> None:
        def rebuild_runs(existing_df: DataFrame) -> DataFrame:
            first_changed_days = changed_days.groupBy("plant_id").agg(
                F.min("report_day").alias("since")
            )
            joined_df = lookup_join(
                existing_df, first_changed_days, ["plant_id"], spread="start_ts"
            )
            is_reopened = expr(
                "since IS NOT NULL AND (next_ts IS NULL OR date(next_ts) >= since)"
            )
            segments = joined_df.filter(is_reopened).select(
                *self.series, "kind", "state", inline("pieces")
            )
            segments = segments.join(
                changed_days, list(PLANT_DAY_KEYS), "left_anti"
            ).unionByName(updates_df)
            runs = stitch_pieces(
                segments,
                self.series,
                by="report_day",
                step_seconds=self.step_seconds,
                sums=self.sums,
            )
            return joined_df.filter(~is_reopened).drop("since").unionByName(runs)

        first_month_by_bucket = {
            bucket: month for month, bucket in sorted(month_partitions, reverse=True)
        }
        existing_partitions = self._results.parts(
            since=min(first_month_by_bucket.values())
        )
        affected_partitions = {
            (month, bucket)
            for month, bucket in existing_partitions
            if bucket in first_month_by_bucket
            and month >= first_month_by_bucket[bucket]
        }
        self._results.revise(batch_id, affected_partitions, rebuild_runs)


def build_run_schema(state_type: str, sum_cols: Sequence[str] = ()) -> str:
    """Return the DDL schema of a stored run, excluding its series keys."""
    timestamp_fields = [
        "start_ts timestamp_ntz",
        "last_ts timestamp_ntz",
        "next_ts timestamp_ntz",
    ]
    aggregate_fields = ["n_points bigint", *(f"{name} double" for name in sum_cols)]
    segment_schema = ", ".join(
        ["report_day date", *timestamp_fields, "opens_slice boolean", *aggregate_fields]
    )
    return ", ".join(
        [
            "kind string",
            f"state {state_type}",
            *timestamp_fields,
            *aggregate_fields,
            f"pieces array<struct<{segment_schema}>>",
        ]
    )
