"""Partition telemetry once by plant and day, and reuse that partitioning to avoid further shuffles.

A row that takes a few bytes in Parquet is many times larger in every shuffle. Nearly all telemetry operations need
only one plant's rows for one day: deduplication, irradiance joins, peer comparisons and time-series windows. A
grouping or window whose keys include the plant and ``SLICE`` does not reshuffle the telemetry, and neither do the
joins in this module. Because the day is part of the key, a large plant or a long series still spans many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
)

from heliofleet.functions.clock import EPOCH, truncate_to_day
from heliofleet.schemas import PLANT_TS_KEYS
from heliofleet.sources.buckets import is_bucketed_by_timestamp, materialize_bucketed
from heliofleet.toolkit import joins
from heliofleet.workspace import COMPACT_PARQUET_OPTIONS, materialize

SLICE = "time_slice"

# Target on-disk input size per task. Telemetry has about half a million rows per megabyte.
MIN_TASK_BYTES, MAX_TASK_BYTES = 2 << 20, 16 << 20
# Spark skips the shuffle sort up to this many partitions, so at this limit task size grows before task count does.
UNSORTED_PARTITIONS = 200
MAX_TASKS = 20_000

# Map lookups are linear scans, so each plant-day's entries are hashed into this many sub-maps.
_SHELVES = 32


def day_partition_key() -> Column:
    """Return the day of ``ts``. It is non-nullable, so joins on it add no null filter that would block scan reuse."""
    return coalesce(truncate_to_day(), lit(EPOCH.date()))


def sliced(rows: DataFrame) -> DataFrame:
    """Add each row's day as the ``SLICE`` column, unless that column already exists."""
    return (
        rows if SLICE in rows.columns else rows.withColumn(SLICE, day_partition_key())
    )


def time_columns(rows: DataFrame) -> list[str]:
    """Return ``ts``, plus ``SLICE`` if present. Spark loses the stored partitioning if ``SLICE`` is dropped."""
    return ["ts", SLICE] if SLICE in rows.columns else ["ts"]


def tasks_for(rows: DataFrame) -> int | None:
    """Estimate a task count from the size of the source files, or return None to defer to the session.

    Adaptive query execution sizes partitions by compressed bytes and would give each task many millions of rows. It
    decides only when there is less than a task's worth of data per core, or the size is unknown.
    """
    source_bytes = _estimate_source_bytes(rows._jdf.queryExecution().analyzed())
    n_tasks = max(
        min(source_bytes // MIN_TASK_BYTES, UNSORTED_PARTITIONS),
        source_bytes // MAX_TASK_BYTES,
    )
    return (
        n_tasks
        if rows.sparkSession.sparkContext.defaultParallelism < n_tasks <= MAX_TASKS
        else None
    )


def repartition_by_day(rows: DataFrame, owner: str = "plant_id") -> DataFrame:
    """Repartition by ``owner`` and day, and add ``SLICE``. Input already bucketed by timestamp is not shuffled."""
    if is_bucketed_by_timestamp(rows):
        return sliced(rows)
    partition_keys = (owner, day_partition_key())
    n_tasks = tasks_for(rows)
    rows = rows.drop(SLICE)
    return sliced(
        rows.repartition(n_tasks, *partition_keys)
        if n_tasks
        else rows.repartition(*partition_keys)
    )


def materialize_by_day(
    rows: DataFrame, label: str, owner: str = "plant_id"
) -> DataFrame:
    """Add ``SLICE`` and materialize. Large tables are bucketed to keep the ``repartition_by_day`` partitioning."""
    if n_tasks := tasks_for(rows):
        return materialize_bucketed(sliced(rows), [owner, SLICE], n_tasks, label)
    return materialize(sliced(rows), label, COMPACT_PARQUET_OPTIONS)


def join_by_day(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    owner: str = "plant_id",
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join on ``owner``, day and additional ``keys``, shuffling only ``right_df``.

    Spark shuffles both sides of a join by all join keys. To avoid that, each plant-day of ``right_df`` is packed into
    a single row holding a map, in which the remaining keys are looked up.
    """
    explode_fn = {"inner": inline, "left": inline_outer}[how]
    partition_keys, right_df = [owner, SLICE], sliced(right_df)
    keys = [key for key in keys if key not in partition_keys]
    value_cols = [
        name for name in right_df.columns if name not in (*partition_keys, *keys)
    ]
    if not keys or not value_cols:
        return joins.sort_merge_join(
            sliced(rows), right_df, [*partition_keys, *keys], how
        ).select(*rows.columns, *value_cols)
    map_key = struct(*keys) if len(keys) > 1 else col(keys[0])
    hash_bucket = pmod(F.hash(*keys), lit(_SHELVES))

    def collect_map(key_col: Column | str) -> Column:
        return map_from_entries(collect_list(struct(key_col, "_found"))).alias("_found")

    packed_df = (
        right_df.withColumns(
            {name: col(name).try_cast(rows.schema[name].dataType) for name in keys}
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
        .groupBy(*partition_keys, *keys)
        .agg(collect_list(struct(*value_cols)).alias("_found"))
        .groupBy(*partition_keys, hash_bucket.alias("_shelf"))
        .agg(collect_map(map_key))
        .groupBy(*partition_keys)
        # Aggregating the day hides its partitioning, so Spark shuffles this side to match the left, never the reverse.
        .agg(collect_map("_shelf"), F.min(SLICE).alias("_day"))
        .select(owner, col("_day").alias(SLICE), "_found")
    )
    matches = try_element_at(try_element_at("_found", hash_bucket), map_key)
    return joins.sort_merge_join(
        sliced(rows), packed_df, partition_keys, "left"
    ).select(*rows.columns, explode_fn(matches))


def join_on_timestamp(
    rows: DataFrame, signals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``signals`` to ``rows`` on plant and timestamp."""
    if is_bucketed_by_timestamp(rows):
        return joins.sort_merge_join(rows, signals, PLANT_TS_KEYS, how)
    joined_df = join_by_day(rows, signals, PLANT_TS_KEYS, how)
    return joined_df.select(*dict.fromkeys([*PLANT_TS_KEYS, *joined_df.columns]))


def lookup_by_day(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    owner: str = "plant_id",
    *,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Perform a ``lookup_join`` on telemetry in which every row has a non-null ``owner``.

    A lookup table that is too large to broadcast is replicated to the plant-days that contain its keys. If ``rows``
    comes from a shuffle, pass the columns used downstream as ``measures``. Spark reuses an exchange only between
    branches that read the same columns, and would otherwise shuffle every row a second time to find those keys.
    """
    lookup_df, size_bytes = joins.measure_join_side(lookup_df)
    if size_bytes <= joins.BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    group_keys = list(dict.fromkeys([owner, SLICE, *keys]))
    counts_df = (
        sliced(rows)
        .groupBy(group_keys)
        .agg(call_function("count", owner, *measures).alias("_n_filled"))
    )
    # This filter is always true; it only prevents column pruning from dropping the measures.
    distinct_keys_df = counts_df.filter("_n_filled >= 0").select(group_keys)
    joined_df = join_by_day(
        rows, joins.sort_merge_join(distinct_keys_df, lookup_df, keys), keys, how, owner
    )
    return joined_df.select(*dict.fromkeys([*keys, *joined_df.columns]))


def _estimate_source_bytes(plan) -> int:
    """Estimate the total size of a logical plan's source tables, ignoring the right side of each join."""
    children = plan.children()
    if children.isEmpty():
        return int(plan.stats().sizeInBytes())
    return sum(
        _estimate_source_bytes(children.apply(i))
        for i in range(1 if plan.nodeName() == "Join" else children.size())
    )
