"""Read the fleet's dimension and telemetry tables with their declared schemas."""

import logging
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators.deliveries import deduplicate_samples, nullify_non_finite
from heliofleet.operators.signals import align_signals
from heliofleet.schemas import (
    ALARM_INTERVAL_COLUMNS,
    DIMENSION_TABLES,
    ROW_ID_COLUMNS,
    SERIES_KEYS,
    TABLE_SCHEMAS,
    TIME_COLUMNS,
    conform_to_schema,
    empty_table,
    require_columns,
)
from heliofleet.sources.buckets import is_bucketed, read_bucketed
from heliofleet.sources.periods import Periods, read_bucket_assignments
from heliofleet.sources.time_index import IndexedTable
from heliofleet.toolkit.joins import Register
from heliofleet.workspace import exists

log = logging.getLogger(__name__)

Source = str | DataFrame | IndexedTable

# If any of these columns were missing, the table's rows would be silently ignored downstream.
REQUIRED_COLUMNS = {
    "alarms": ("alarm_id", "plant_id", *ALARM_INTERVAL_COLUMNS),
    **{name: (*series_keys, "ts") for name, series_keys in SERIES_KEYS.items()},
}


def get_indexed_table(
    name: str, folder: str, index_folder: str | None = None
) -> IndexedTable:
    """Return a table in a fleet folder, with its index under ``index_folder`` (default: ``<folder>/time_index``)."""
    return IndexedTable(
        name,
        f"{folder}/{name}.parquet",
        f"{index_folder or f'{folder}/time_index'}/{name}.parquet",
    )


def _table(name: str, description: str) -> property:
    return property(lambda fleet: fleet.table(name), doc=description)


class Fleet:
    """Lazy access to the operators' input tables.

    Table attributes are cleaned for analysis: series are deduplicated by timestamp, alarms are deduplicated by ID,
    and NaN and infinity are replaced with null. ``raw`` returns the uncleaned data. A table without a source is
    empty, so an analysis that depends on it returns no rows instead of failing. Each dimension table is opened and
    sized only once.
    """

    plants = _table("plants", "One row per plant, with its analysis settings.")
    inverters = _table("inverters", "One row per inverter, with its ratings.")
    string_map = _table(
        "string_map", "One row per monitored string, with its wiring and orientation."
    )
    pyranometers = _table(
        "pyranometers", "The plane that each irradiance channel measures."
    )
    irradiance_zones = _table(
        "irradiance_zones",
        "Each plant's fields, with their weights and channel patterns.",
    )
    readings = _table("readings", "Plant-level sensor values.")
    string_data = _table("string_data", "Current and voltage per string.")
    inverter_data = _table(
        "inverter_data", "Power, voltage, current and efficiency per inverter."
    )
    tracker_data = _table("tracker_data", "Angle and power per sun tracker.")
    alarms = _table("alarms", "Logged alarm intervals.")

    def __init__(
        self, spark: SparkSession, resolve_source: Callable[[str], Source | None]
    ):
        self.spark = spark
        self._locate = resolve_source
        self._ready: dict[str, DataFrame] = {}
        self._registers: dict[str, Register] = {}

    @classmethod
    def from_sources(
        cls, spark: SparkSession, sources: Mapping[str, Source]
    ) -> "Fleet":
        """Create a fleet from a mapping of table names to Parquet paths or DataFrames."""
        unknown_tables = sorted(set(sources) - set(TABLE_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
        return cls(spark, sources.get)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, index_folder: str | None = None
    ) -> "Fleet":
        """Create a fleet from a folder of ``<table>.parquet`` tables, in any layout supported by ``plans.layout``."""

        def resolve_source(name: str) -> Source | None:
            table = get_indexed_table(name, folder, index_folder)
            if exists(spark, table.location):
                return (
                    table
                    if name in TIME_COLUMNS and exists(spark, table.index)
                    else table.location
                )
            if not exists(spark, folder):
                raise FileNotFoundError(f"No such folder: {folder}")
            log.warning("%s has no table %s; treating it as empty", folder, name)
            return None

        return cls(spark, resolve_source)

    def has(self, name: str) -> bool:
        """Return whether the table has a source."""
        return self._locate(name) is not None

    def raw(self, name: str, periods: Periods | None = None) -> DataFrame:
        """Return an uncleaned table in its declared schema, filtering telemetry and alarms to ``periods`` if given.

        A source that is missing any of its ``REQUIRED_COLUMNS`` raises an error. Other missing columns are null.
        Partitions and indexed files outside the periods are pruned.
        """
        source = self._locate(name)
        if source is None:
            return empty_table(self.spark, TABLE_SCHEMAS[name])
        path_or_df = source.location if isinstance(source, IndexedTable) else source
        df = self._open(name, path_or_df)
        if periods is None or name not in TIME_COLUMNS:
            return conform_to_schema(df, TABLE_SCHEMAS[name])
        if isinstance(source, IndexedTable):
            df = source.read(self.spark, periods)
        df = periods.prune(
            df,
            (
                read_bucket_assignments(self.spark, path_or_df)
                if isinstance(path_or_df, str)
                else None
            ),
        )
        return periods.keep(
            conform_to_schema(df, TABLE_SCHEMAS[name]),
            TIME_COLUMNS[name],
            TIME_COLUMNS[name],
            ROW_ID_COLUMNS[name],
        )

    def _open(self, name: str, source: str | DataFrame) -> DataFrame:
        is_dataframe = isinstance(source, DataFrame)
        if name in REQUIRED_COLUMNS:
            require_columns(
                source if is_dataframe else self.spark.read.parquet(source),
                REQUIRED_COLUMNS[name],
                name,
            )
        if is_dataframe:
            return source
        if name in SERIES_KEYS and is_bucketed(self.spark, source):
            return read_bucketed(self.spark, name, source)
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        if name not in DIMENSION_TABLES:
            return reader.parquet(source)
        if name not in self._registers:
            self._registers[name] = Register(reader.parquet(source))
        return self._registers[name].rows

    def table(self, name: str) -> DataFrame:
        """Return a table cleaned for analysis."""
        if name not in self._ready:
            raw_df = self.raw(name)
            if name in SERIES_KEYS:
                self._ready[name] = deduplicate_samples(raw_df, SERIES_KEYS[name]).drop(
                    "row_id", "received_at"
                )
            elif name == "alarms":
                self._ready[name] = raw_df.dropDuplicates(["alarm_id"])
            else:
                self._ready[name] = nullify_non_finite(raw_df)
        return self._ready[name]

    @cached_property
    def irradiance(self) -> DataFrame:
        """``plant_id, ts, irradiance``: the mean of each plant's pyranometers, where at least one has a value."""
        return align_signals(self.readings, "irradiance")
