"""Copy-on-write Parquet tables that each micro-batch updates atomically, rewriting only the affected partitions.

A table is partitioned by period and plant bucket. A batch writes its changed partitions once, to a new version
folder, and then commits a manifest that maps every partition to the versions holding its current rows. Committed
files are immutable, so readers always see a consistent snapshot, even if a write fails.

The manifest is split into one page per month, and a batch reads and writes only the pages it affects. Appended folders
are merged by tiered compaction, which keeps both the folder count per period and write amplification low.
"""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, struct, to_json

from heliofleet.schemas import conform_to_schema, empty_table
from heliofleet.toolkit import joins
from heliofleet.toolkit.days import tasks_for
from heliofleet.workspace import (
    COMPACT_PARQUET_OPTIONS,
    OwnedFiles,
    children,
    read_text,
)

# (period as a string, bucket)
PartitionKey = tuple[str, int]
PART = ("period", "bucket")
# Maps each version/period folder to the buckets whose rows in that folder are current.
Manifest = dict[str, list[int]]

# Minimum time to retain superseded files, so that in-flight readers can finish.
RETENTION_SECONDS = 3600
# Compact a period's folders once this many are at the same compaction level.
MERGED_FOLDERS = 8


class PartitionedTable:
    """A table with the given ``schema``, partitioned by ``period`` and hashed by plant into ``buckets``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        period: Column,
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.buckets = buckets
        self._bucket = pmod(F.hash("plant_id"), lit(buckets))
        self._period = period.cast("string")
        self._own_files = OwnedFiles(spark)
        self._superseded: dict[str, float] = {}

    def parts(self, since: str = "") -> set[PartitionKey]:
        """Return the non-empty partitions from the month of ``since`` onwards."""
        _, pages = self._published()
        manifest = self._manifest(
            pages, [month for month in pages if month >= _period_to_month(since)]
        )
        return {
            (_parse_period(folder), bucket)
            for folder, buckets in manifest.items()
            for bucket in buckets
        }

    def parts_of(self, df: DataFrame) -> set[PartitionKey]:
        """Collect the distinct partition keys of ``df``. The result size is bounded by periods times buckets."""
        return set(
            map(tuple, df.select(self._period, self._bucket).distinct().collect())
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add the ``PART`` columns to telemetry and range-partition by them, so writing needs no further shuffle.

        Each table partition goes to one task. Adjacent partitions share a task, which keeps the file count low, while
        a high-volume period is spread across many tasks.
        """
        keyed_df = self._placed(df)
        n_tasks = tasks_for(df)
        return (
            keyed_df.repartitionByRange(n_tasks, *PART)
            if n_tasks
            else keyed_df.repartitionByRange(*PART)
        )

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the files of other periods."""
        _, pages = self._published()
        return self._read(
            self._manifest(pages, pages)
            if partitions is None
            else self._of_parts(pages, partitions)
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        self.revise(batch_id, (), lambda _: df)

    def revise(
        self,
        batch_id: int,
        partitions: Collection[PartitionKey],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows of ``partitions`` with their ``transform`` output, unless the batch is already committed."""
        last_batch_id, pages = self._published()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder} is at batch {last_batch_id}, so batch {batch_id} is not of its stream."
            )
        if batch_id == last_batch_id:
            return
        new_entries = self._write(
            batch_id, transform(self._read(self._of_parts(pages, partitions)))
        )
        affected_months = {
            _period_to_month(period)
            for period in [
                *map(_parse_period, new_entries),
                *(period for period, _ in partitions),
            ]
        }
        old_manifest = self._manifest(pages, affected_months)
        manifest, compacted_folders = self._merge(
            batch_id,
            _filter_manifest(
                old_manifest, lambda partition: partition not in partitions
            )
            | new_entries,
        )
        unchanged_pages = {
            month: page for month, page in pages.items() if month not in affected_months
        }
        commit_metadata = {
            "buckets": self.buckets,
            "pages": unchanged_pages | self._write_pages(manifest),
        }
        self._own_files.publish(
            self._manifest_file(batch_id), json.dumps(commit_metadata)
        )
        superseded_paths = [
            *(old_manifest.keys() - manifest.keys()),
            *compacted_folders,
            *(pages[month] for month in affected_months & pages.keys()),
        ]
        self._retire(
            [
                self._manifest_file(last_batch_id),
                *(f"{self.folder}/{path}" for path in superseded_paths),
            ]
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. A job cleans up its own; those of earlier runs are left to the caller."""
        _, pages = self._published()
        versions = [
            name
            for name in children(self.spark, self.folder)
            if name.startswith("version=")
        ]
        folders = {
            f"{version}/{name}"
            for version in versions
            for name in children(self.spark, f"{self.folder}/{version}")
        }
        unreferenced = folders - self._manifest(pages, pages).keys()
        return sorted(
            f"{self.folder}/{name}" for name in unreferenced if "/period=" in name
        )

    def _read(self, manifest: Manifest) -> DataFrame:
        if not manifest:
            return empty_table(self.spark, self.schema)
        folder_buckets = [
            (folder, bucket)
            for folder, buckets in manifest.items()
            for bucket in buckets
        ]
        manifest_table = pa.table(list(zip(*folder_buckets)), ["_folder", "_bucket"])
        join_hint = (
            "broadcast" if manifest_table.nbytes <= joins.BROADCAST_BYTES else "merge"
        )
        reader = self.spark.read.schema(
            f"{self.schema}, bucket int, version string, period string"
        )
        df = reader.option("basePath", self.folder).parquet(
            *[f"{self.folder}/{folder}" for folder in manifest]
        )
        df = df.filter(
            f"bucket IN ({', '.join(map(str, set().union(*manifest.values())))})"
        )
        is_current = expr(
            "concat('version=', version, '/period=', period) = _folder AND bucket = _bucket"
        )
        current_df = df.join(
            self.spark.createDataFrame(manifest_table).hint(join_hint),
            is_current,
            "left_semi",
        )
        return current_df.drop("bucket", "version", "period")

    def _placed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumns(
            {"bucket": self._bucket, "period": self._period}
        )

    def _write(
        self, batch_id: int, df: DataFrame, compaction_level: int = 0
    ) -> Manifest:
        """Write a new version and return its manifest entries. Files are sorted by bucket to enable data skipping."""
        version = f"version={batch_id}-{uuid.uuid4().hex}-{compaction_level}"
        observation = Observation()
        partitioned_df = (
            df
            if set(PART) <= set(df.columns)
            else self._placed(df).hint("rebalance", "period")
        )
        partitions_metric = to_json(collect_set(struct("period", "bucket"))).alias(
            "parts"
        )
        sorted_df = partitioned_df.observe(
            observation, partitions_metric
        ).sortWithinPartitions("period", "bucket")
        sorted_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{self.folder}/{version}", partitionBy="period"
        )
        manifest: Manifest = {}
        for partition in json.loads(observation.get["parts"]):
            manifest.setdefault(f"{version}/period={partition['period']}", []).append(
                partition["bucket"]
            )
        self._own_files.adopt(f"{self.folder}/{folder}" for folder in manifest)
        return manifest

    def _merge(self, batch_id: int, manifest: Manifest) -> tuple[Manifest, list[str]]:
        """Compact until no period has ``MERGED_FOLDERS`` at one level. Return the manifest and the replaced folders."""
        replaced_folders, level = [], 0
        while True:
            folders_by_period = defaultdict(list)
            for folder in manifest:
                if folder.partition("/")[0].endswith(f"-{level}"):
                    folders_by_period[_parse_period(folder)].append(folder)
            to_compact = {
                folder: manifest[folder]
                for folders in folders_by_period.values()
                if len(folders) >= MERGED_FOLDERS
                for folder in folders
            }
            if not to_compact:
                return manifest, replaced_folders
            replaced_folders = [*replaced_folders, *to_compact]
            level = level + 1
            unchanged_entries = {
                folder: buckets
                for folder, buckets in manifest.items()
                if folder not in to_compact
            }
            manifest = unchanged_entries | self._write(
                batch_id, self._read(to_compact), level
            )

    def _write_pages(self, manifest: Manifest) -> dict[str, str]:
        entries_by_month = defaultdict(dict)
        for folder, buckets in manifest.items():
            entries_by_month[_period_to_month(_parse_period(folder))][folder] = buckets
        pages = {
            month: f"pages/{month}-{uuid.uuid4().hex}.json"
            for month in entries_by_month
        }
        for month, page in pages.items():
            self._own_files.publish(
                f"{self.folder}/{page}", json.dumps(entries_by_month[month])
            )
        return pages

    def _retire(self, paths: Iterable[str]) -> None:
        self._superseded |= dict.fromkeys(paths, time.monotonic())
        for path, superseded_at in list(self._superseded.items()):
            if time.monotonic() - superseded_at >= RETENTION_SECONDS:
                self._own_files.release(path)
                del self._superseded[path]

    def _published(self) -> tuple[int, dict[str, str]]:
        """Return the last committed batch ID and its mapping from month to manifest page."""
        file_names = children(self.spark, f"{self.folder}/manifests")
        batch_id = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=-1,
        )
        if batch_id < 0:
            return batch_id, {}
        commit_metadata = json.loads(
            read_text(self.spark, self._manifest_file(batch_id))
        )
        if commit_metadata["buckets"] != self.buckets:
            raise ValueError(
                f"{self.folder} has {commit_metadata['buckets']} buckets, not {self.buckets}."
            )
        return batch_id, commit_metadata["pages"]

    def _manifest(self, pages: dict[str, str], months: Iterable[str]) -> Manifest:
        page_contents = [
            read_text(self.spark, f"{self.folder}/{pages[month]}")
            for month in months
            if month in pages
        ]
        return {
            folder: buckets
            for content in page_contents
            for folder, buckets in json.loads(content).items()
        }

    def _of_parts(
        self, pages: dict[str, str], partitions: Collection[PartitionKey]
    ) -> Manifest:
        return _filter_manifest(
            self._manifest(
                pages, {_period_to_month(period) for period, _ in partitions}
            ),
            lambda partition: partition in partitions,
        )

    def _manifest_file(self, batch_id: int) -> str:
        return f"{self.folder}/manifests/{batch_id}.json"


def _parse_period(folder: str) -> str:
    return folder.rpartition("=")[2]


def _period_to_month(period: str) -> str:
    return period[: len("yyyy-mm")]


def _filter_manifest(
    manifest: Manifest, predicate: Callable[[PartitionKey], bool]
) -> Manifest:
    filtered = {
        folder: [
            bucket for bucket in buckets if predicate((_parse_period(folder), bucket))
        ]
        for folder, buckets in manifest.items()
    }
    return {folder: buckets for folder, buckets in filtered.items() if buckets}
