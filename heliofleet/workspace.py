"""Shared scratch storage for intermediate tables, so that jobs tolerate executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_ACTIONS = 8
# Roughly 10,000 rows of a file listing.
REPARTITION_BYTES_PER_TASK = 256 << 10
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writer options for intermediate telemetry. Parquet v2 delta-encodes its increasing IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scratch folders of the innermost scope", default=None
)
# Per-session stack of config values to restore, one for each active ``releasing_shuffles`` block.
_PENDING_CLEANUP: dict[SparkSession, list[str]] = {}
_PENDING_CLEANUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="heliofleet-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder in shared storage and return its path.

    The folder is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    file_system, path = _resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (scoped_folders := _SCOPED_SCRATCH_FOLDERS.get()) is not None:
        scoped_folders.append(path.toString())
    return path.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Write any results before leaving the block."""
    scoped_folders: list[str] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scoped_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in the block completes, instead of waiting for garbage collection.

    Use this for a sequence of materialized steps whose combined shuffle files would exhaust disk space.
    Blocks may overlap across threads; the original session config is restored when the last one exits.
    """
    with _PENDING_CLEANUP_LOCK:
        _PENDING_CLEANUP.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _PENDING_CLEANUP_LOCK:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _PENDING_CLEANUP[spark].pop())
            if not _PENDING_CLEANUP[spark]:
                del _PENDING_CLEANUP[spark]


def materialize(
    rows: DataFrame,
    label: str = "table",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that downstream steps avoid recomputing them.

    ``options`` and ``partition_by`` are passed to the Parquet writer.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, label), options, partition_by
    )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str = "result"
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), folder)


def materialize_all(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        spark, {name: partial(materialize, df, name) for name, df in tables.items()}
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Outcome]]
) -> dict[Name, Outcome]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes: the source file size, scaled to the selected columns.

    Spark assumes that filters and aggregations remove no rows, and treats sources of unknown size as very large.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, min_tasks: int = 0
) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as paths of files to read.

    The partition count is derived from the estimated size and capped at ``spark.sql.shuffle.partitions``, but is
    never below the default parallelism or ``min_tasks``. Without an explicit count, adaptive query execution would
    coalesce the rows into a few partitions.
    """
    spark = rows.sparkSession
    partitions_by_size = min(
        estimate_bytes(rows) // REPARTITION_BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(
        max(partitions_by_size, min_tasks, spark.sparkContext.defaultParallelism), *keys
    )


class OwnedFiles:
    """Track the files and folders created in this run. An instance only deletes paths that it tracks."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def publish(self, location: str, text: str) -> None:
        """Create a small file by writing to a temporary path and renaming it, so readers never see a partial write."""
        file_system, path = _resolve_hadoop_path(self._spark, location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{location} has been written by another job.")
        self._made.add(location)

    def adopt(self, locations: Iterable[str]) -> None:
        """Track newly written folders. The paths must not have existed before the write."""
        self._made.update(locations)

    def release(self, location: str) -> None:
        """Delete a tracked file or folder. Untracked paths are ignored."""
        if location in self._made:
            file_system, path = _resolve_hadoop_path(self._spark, location)
            file_system.delete(path, True)
            self._made.remove(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file from any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively. Return an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a scheme, so that it resolves identically on every node."""
    return _resolve_hadoop_path(spark, location)[1].toString().rstrip("/")


def _write_and_reload(
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(
        f"{folder}/rows", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
