"""A per-file min/max timestamp index for data skipping, so reads open only the files that overlap a period.

Indexing neither rewrites nor locks the table. Files are identified by path, size and modification time, so new or
modified files are always read until the index is refreshed.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from heliofleet.schemas import TABLE_SCHEMAS, TIME_COLUMNS, empty_table
from heliofleet.sources.periods import Periods
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import exists, is_folder

INDEX_ENTRY_SCHEMA = "file_key bigint, plant_id bigint, n_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


class IndexedTable(NamedTuple):
    """The Parquet table ``name`` stored at ``location``, with its time index in the ``index`` folder."""

    name: str
    location: str
    index: str

    def refresh(self, spark: SparkSession) -> None:
        """Incrementally update the index, reading only the plant ID and time columns of files not yet indexed."""
        time_col = TIME_COLUMNS[self.name]
        by_file_and_plant = self._read_except(spark, self._stored(spark)).groupBy(
            _file_key(), "plant_id"
        )
        new_entries = by_file_and_plant.agg(
            count("*").alias("n_rows"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
        )
        new_entries.write.parquet(self.index, "append")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one ``INDEX_ENTRY_SCHEMA`` row per plant for each indexed file that still exists."""
        return sort_merge_join(
            self._stored(spark).distinct(),
            self._files(spark),
            ["file_key"],
            "left_semi",
        )

    def read(self, spark: SparkSession, periods: Periods) -> DataFrame:
        """Read the files that may contain rows within their plant's period."""
        index_entries = self._stored(spark)
        overlapping_entries = periods.keep(
            index_entries, "first_ts", "last_ts", spread="file_key"
        )
        return self._read_except(
            spark,
            index_entries.select("file_key").subtract(
                overlapping_entries.select("file_key")
            ),
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(self.index)
            if exists(spark, self.index)
            else empty_table(spark, INDEX_ENTRY_SCHEMA)
        )

    def _files(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .load(self.location)
            .select(_file_key(), "path")
        )

    def _read_except(self, spark: SparkSession, excluded_files: DataFrame) -> DataFrame:
        """Read all but ``excluded_files``. Collects only the paths to read, which the driver must hold for any scan."""
        files_to_read = sort_merge_join(
            self._files(spark),
            excluded_files.select("file_key").distinct(),
            ["file_key"],
            "left_anti",
        )
        paths = [
            re.sub(r"[][\\*?{}]", r"\\\g<0>", row.path)
            for row in files_to_read.select("path").collect()
        ]
        reader = spark.read.schema(TABLE_SCHEMAS[self.name])
        if is_folder(spark, self.location):
            reader = reader.option("basePath", self.location)
        return reader.parquet(*paths or [self.location]).filter(lit(bool(paths)))


def _file_key() -> Column:
    return xxhash64(
        *[
            f"_metadata.file_{attribute}"
            for attribute in ("path", "size", "modification_time")
        ]
    ).alias("file_key")
