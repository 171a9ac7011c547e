"""Three storage layouts that reduce scans or shuffles in downstream jobs. None of them affects results.

* ``partition_by_day`` suits date-range jobs: each plant bucket is pruned to the days in its plants' periods.
* ``build_time_index`` provides the same pruning at file level, for tables that cannot be rewritten.
* ``bucket_by_instant`` suits full-history jobs, which can then deduplicate rows without a shuffle.

``append_telemetry`` updates any of these layouts incrementally, without rewriting existing data.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heliofleet.functions.clock import truncate_to_day
from heliofleet.schemas import (
    DAY,
    ROW_ID_COLUMNS,
    SERIES_KEYS,
    TABLE_SCHEMAS,
    TIME_COLUMNS,
)
from heliofleet.sinks.tables import write_table
from heliofleet.sources.buckets import append_bucketed, is_bucketed, write_bucketed
from heliofleet.sources.fleet import Fleet, get_indexed_table
from heliofleet.sources.periods import (
    BUCKET,
    PLACEMENT,
    UNPLACED,
    Periods,
    read_bucket_assignments,
)
from heliofleet.sources.time_index import IndexedTable
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import (
    children,
    exists,
    is_folder,
    materialize,
    run_concurrently,
    scratch_scope,
)

PLANT_BUCKETS = 16
INSTANT_BUCKETS = 64


def partition_by_day(
    fleet: Fleet, folder: str, n_buckets: int = PLANT_BUCKETS
) -> Fleet:
    """Copy a fleet's tables to a new folder, partitioning telemetry and alarms by plant bucket and day.

    Plants with similar periods share a bucket. Choose ``n_buckets`` so that each bucket and day still fills a
    reasonably sized file. Unlisted plants go to an extra bucket, which is read for the fleet's entire date range.
    """

    def write_partitioned(rows: DataFrame, name: str, destination: str) -> None:
        _write_day_partitions(rows, name, destination, placement, "errorifexists")
        write_table(placement.hint("rebalance"), f"{destination}/{PLACEMENT}")

    with scratch_scope(fleet.spark):
        placement = materialize(
            Periods.of_plants(fleet.plants).placement(n_buckets), "placement"
        )
        return _copy_fleet(
            fleet, folder, dict.fromkeys(TIME_COLUMNS, write_partitioned)
        )


def bucket_by_instant(
    fleet: Fleet, folder: str, n_buckets: int = INSTANT_BUCKETS
) -> Fleet:
    """Copy a fleet's tables to a new folder, writing telemetry in sorted buckets keyed by plant and timestamp.

    Each bucket is read by a single task, so use about one bucket per ten million rows of the largest table.
    """
    return _copy_fleet(
        fleet,
        folder,
        dict.fromkeys(SERIES_KEYS, partial(write_bucketed, n_buckets=n_buckets)),
    )


def build_time_index(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> list[IndexedTable]:
    """Create or refresh the index of a fleet's telemetry and alarm files, at the path ``Fleet.from_folder`` reads."""
    tables = [get_indexed_table(name, folder, index_folder) for name in TIME_COLUMNS]
    existing_tables = [table for table in tables if exists(spark, table.location)]
    if not existing_tables:
        raise FileNotFoundError(f"No telemetry or alarms in {folder}")
    run_concurrently(
        spark, {table: partial(table.refresh, spark) for table in existing_tables}
    )
    return existing_tables


def append_telemetry(
    batch: Fleet, folder: str, index_folder: str | None = None
) -> Fleet:
    """Append new telemetry and alarms to a stored fleet, preserving each table's layout.

    Every job deduplicates rows, so this is safe to retry after a failure. A table that is a single file or has an
    unsupported partitioning scheme is rejected before anything is written.
    """
    spark = batch.spark
    tables = [
        get_indexed_table(name, folder, index_folder)
        for name in TIME_COLUMNS
        if batch.has(name)
    ]

    def append_table(
        table: IndexedTable, rows: DataFrame, writer: Callable[[DataFrame], object]
    ) -> None:
        writer(rows)
        if exists(spark, table.index):
            table.refresh(spark)

    run_concurrently(
        spark,
        {
            table: partial(
                append_table,
                table,
                batch.raw(table.name),
                _make_append_writer(spark, table),
            )
            for table in tables
        },
    )
    return Fleet.from_folder(spark, folder, index_folder)


def get_time_ranges(spark: SparkSession, tables: list[IndexedTable]) -> DataFrame:
    """Return the row count and first and last timestamp per table (``origin``) and plant, reading only the index."""
    entries = reduce(
        DataFrame.union,
        [
            table.entries(spark).withColumn("origin", lit(table.name))
            for table in tables
        ],
    )
    return entries.groupBy("origin", "plant_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _write_day_partitions(
    rows: DataFrame, name: str, destination: str, placement: DataFrame | None, mode: str
) -> None:
    df = rows.withColumn(DAY, truncate_to_day(TIME_COLUMNS[name]))
    partition_cols = [DAY]
    if placement is not None:
        df = lookup_join(
            df, placement, ["plant_id"], spread=ROW_ID_COLUMNS[name]
        ).fillna(UNPLACED, BUCKET)
        partition_cols = [BUCKET, DAY]
    rebalanced = df.select(*rows.columns, *partition_cols).hint(
        "rebalance", *partition_cols
    )
    write_table(rebalanced, destination, mode=mode, partition_by=partition_cols)


def _make_append_writer(
    spark: SparkSession, table: IndexedTable
) -> Callable[[DataFrame], object]:
    name, location, _ = table
    if is_bucketed(spark, location):
        return partial(append_bucketed, name=name, location=location)
    placement = read_bucket_assignments(spark, location)
    partition_cols = {
        child.partition("=")[0] for child in children(spark, location) if "=" in child
    }
    if placement is not None or partition_cols == {DAY}:
        return partial(
            _write_day_partitions,
            name=name,
            destination=location,
            placement=placement,
            mode="append",
        )
    if partition_cols or (exists(spark, location) and not is_folder(spark, location)):
        raise ValueError(
            f"{location} is one file or has partitions of another kind, so nothing can be added to it."
        )
    return partial(write_table, destination=location, mode="append")


def _copy_fleet(
    fleet: Fleet, folder: str, writers: dict[str, Callable[[DataFrame, str, str], None]]
) -> Fleet:
    def copy_table(name: str) -> None:
        rows = fleet.raw(name)
        destination = f"{folder}/{name}.parquet"
        if name in writers and not rows.isEmpty():
            writers[name](rows, name, destination)
        else:
            write_table(rows, destination)

    run_concurrently(
        fleet.spark,
        {name: partial(copy_table, name) for name in TABLE_SCHEMAS if fleet.has(name)},
    )
    return Fleet.from_folder(fleet.spark, folder)
