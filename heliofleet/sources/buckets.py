"""Sorted telemetry tables bucketed by plant and timestamp, so downstream jobs avoid their initial shuffles.

All records for a given plant and timestamp land in the same bucket. Spark can then deduplicate, aggregate a plant's
sensors, compare a string with its peers and join it to irradiance without a shuffle. Including the timestamp in the
bucket key prevents skew, however large a single plant or series is.

Spark normally stores the bucket spec in its catalog. Here it is stored in a sidecar file, so no metastore is needed.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heliofleet.schemas import PLANT_TS_KEYS, SERIES_KEYS, TABLE_SCHEMAS
from heliofleet.workspace import (
    COMPACT_PARQUET_OPTIONS,
    OwnedFiles,
    exists,
    is_folder,
    qualify_path,
    read_text,
    create_scratch_folder,
)

BUCKET_METADATA_FILE = "_buckets.json"

_BUCKETED_MARKER = "bucketed_by_instant"


def write_bucketed(rows: DataFrame, name: str, location: str, n_buckets: int) -> None:
    """Write a telemetry table to a new folder with one file per bucket, sorted by series key and timestamp."""
    spark = rows.sparkSession
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already, and is left alone.")
    writer = (
        rows.repartition(n_buckets, *PLANT_TS_KEYS)
        .write.bucketBy(n_buckets, *PLANT_TS_KEYS)
        .sortBy(*SERIES_KEYS[name], "ts")
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(table, "parquet", path=qualify_path(spark, location))
    OwnedFiles(spark).publish(
        f"{location}/{BUCKET_METADATA_FILE}", json.dumps({"buckets": n_buckets})
    )


def is_bucketed(spark: SparkSession, location: str) -> bool:
    """Return whether the table at ``location`` was written by ``write_bucketed``."""
    return is_folder(spark, location) and exists(
        spark, f"{location}/{BUCKET_METADATA_FILE}"
    )


def read_bucketed(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a bucketed table, exposing its bucket spec to the optimizer."""
    with _temp_bucketed_table(spark, name, location) as table:
        return spark.table(table).withMetadata("ts", {_BUCKETED_MARKER: True})


def is_bucketed_by_timestamp(rows: DataFrame) -> bool:
    """Return whether the ``ts`` column comes from a table loaded with ``read_bucketed``."""
    return _BUCKETED_MARKER in rows.schema["ts"].metadata


def append_bucketed(rows: DataFrame, name: str, location: str) -> None:
    """Append rows to a bucketed table, adding one file per bucket."""
    with _temp_bucketed_table(rows.sparkSession, name, location) as table:
        rows.repartition(
            _read_bucket_count(rows.sparkSession, location), *PLANT_TS_KEYS
        ).write.insertInto(table)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, label: str
) -> DataFrame:
    """Like ``materialize``, but bucket by ``keys`` so later operations on those keys avoid a shuffle."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.options(**COMPACT_PARQUET_OPTIONS)
        .bucketBy(n_buckets, *keys)
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(
            table, "parquet", path=f"{create_scratch_folder(spark, label)}/rows"
        )
        return spark.table(table)


def _read_bucket_count(spark: SparkSession, location: str) -> int:
    return int(
        json.loads(read_text(spark, f"{location}/{BUCKET_METADATA_FILE}"))["buckets"]
    )


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession, name: str, location: str
) -> Iterator[str]:
    n_buckets = _read_bucket_count(spark, location)
    bucket_spec = f"CLUSTERED BY ({', '.join(PLANT_TS_KEYS)}) SORTED BY ({', '.join(SERIES_KEYS[name])}, ts) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as table:
        ddl = f"CREATE TABLE {table} ({TABLE_SCHEMAS[name]}) USING parquet {bucket_spec} LOCATION {{location}}"
        spark.sql(ddl, location=qualify_path(spark, location))
        yield table


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files in place."""
    table = f"heliofleet_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
