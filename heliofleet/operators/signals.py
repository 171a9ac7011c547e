"""Plant-level signals and timestamp alignment of other telemetry with them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from heliofleet.functions.clock import SECONDS_PER_DAY, add_seconds, steps_between
from heliofleet.functions.numeric import fill_null
from heliofleet.schemas import CHANNEL_KEYS, DATASET, PLANT_TS_KEYS, SENSOR_KEYS
from heliofleet.toolkit.days import SLICE, repartition_by_day, join_on_timestamp, sliced
from heliofleet.toolkit.joins import sort_merge_join, lookup_join
from heliofleet.toolkit.series import with_interpolated, with_row_number
from heliofleet.workspace import COMPACT_PARQUET_OPTIONS, materialize

DAYLIGHT_W_M2 = 50.0
WEATHER_DATASETS = ("irradiance", "temperature", "ambient_temperature", "wind_speed")


def filter_datasets(readings: DataFrame, *datasets: str) -> DataFrame:
    """Filter readings to the given datasets. The predicate is pushed down to the scan."""
    return readings.filter(col("dataset").isin(list(datasets)))


def pivot_plant_signals(readings: DataFrame, *datasets: str) -> DataFrame:
    """Pivot readings to one column per dataset and one row per plant and ``ts`` present in any of the datasets.

    Meter readings are summed across feeders, with nulls treated as 0. Other datasets are averaged across sensors.
    """

    def aggregate_signal(dataset: str) -> Column:
        in_dataset = col("dataset") == dataset
        if dataset == "meter":
            return F.sum(when(in_dataset, fill_null("reading", 0.0)))
        return avg(when(in_dataset, col("reading")))

    grouped = sliced(filter_datasets(readings, *datasets)).groupBy(
        *PLANT_TS_KEYS, SLICE
    )
    signals = grouped.agg(*[aggregate_signal(name).alias(name) for name in datasets])
    return signals if SLICE in readings.columns else signals.drop(SLICE)


def align_signals(readings: DataFrame, *datasets: str) -> DataFrame:
    """Return the ``pivot_plant_signals`` rows in which every signal is non-null."""
    return pivot_plant_signals(readings, *datasets).dropna(subset=list(datasets))


def with_irradiance(df: DataFrame, irradiance: DataFrame) -> DataFrame:
    """Add the plant's ``irradiance`` at each row's timestamp, or null if there is no match."""
    return join_on_timestamp(df, irradiance, "left")


def filter_daylight(
    df: DataFrame,
    irradiance: DataFrame,
    threshold: float = DAYLIGHT_W_M2,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Keep rows recorded while the plant's irradiance was above ``threshold``, and add the ``irradiance`` column."""
    irradiance_col = col("irradiance")
    return join_on_timestamp(
        df,
        irradiance.filter(
            irradiance_col >= threshold if inclusive else irradiance_col > threshold
        ),
    )


def filter_common_timestamps(
    df: DataFrame, readings: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Keep rows whose timestamp appears in all given datasets, ignoring datasets the plant does not have."""
    presence_flags = [F.max(col("dataset") == name).cast("int") for name in datasets]
    n_present = sum(presence_flags, lit(0))
    selected = filter_datasets(readings, *datasets)
    ts_counts = selected.groupBy(*PLANT_TS_KEYS).agg(n_present.alias("_now"))
    plant_counts = selected.groupBy("plant_id").agg(n_present.alias("_ever"))
    with_counts = lookup_join(
        sort_merge_join(df, ts_counts, PLANT_TS_KEYS, "left"),
        plant_counts,
        ["plant_id"],
    )
    return with_counts.filter(col("_now").eqNullSafe(col("_ever"))).select(*df.columns)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union readings and densify them so that every channel of a dataset has a row at each of its timestamps.

    Added rows have a null reading. Unlike missing rows, they interrupt a run of frozen values and can be interpolated.
    """
    keys = [*SENSOR_KEYS, "ts"]
    unioned = reduce(DataFrame.union, [df.select(*keys, "reading") for df in sources])
    unioned = materialize(unioned, "union", COMPACT_PARQUET_OPTIONS)
    # Wrap the channel in a struct so that collect_set and collect_list keep null channel names.
    channel = struct("channel")
    has_all_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    dataset_channels = unioned.groupBy(*DATASET).agg(
        collect_set(channel).alias("channels")
    )
    present_channels = sort_array(collect_list(when(has_all_keys, channel))).alias(
        "own"
    )
    ts_channels = (
        repartition_by_day(unioned.select(*keys))
        .groupBy(*DATASET, SLICE, "ts")
        .agg(present_channels)
    )
    # Most timestamps in a day share a channel set, so compute the missing channels once per distinct set.
    channel_sets = ts_channels.groupBy(*DATASET, SLICE, "own").agg(
        collect_list(struct("ts")).alias("times")
    )
    channel_sets = lookup_join(
        channel_sets, dataset_channels, DATASET, "inner", spread=SLICE
    )
    missing = channel_sets.select(
        *DATASET, "times", inline(array_except("channels", "own"))
    )
    missing = missing.select(*SENSOR_KEYS, inline("times"))
    return unioned.filter(has_all_keys).unionByName(missing, allowMissingColumns=True)


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return ``plant_id, ts`` rows at one-day intervals, starting at each plant's first timestamp, up to its last."""
    time_ranges = df.groupBy("plant_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    day_offsets = sequence(
        lit(0), steps_between("first_ts", "last_ts", SECONDS_PER_DAY)
    )
    exploded = time_ranges.select(
        "plant_id", "first_ts", explode(day_offsets).alias("day_no")
    )
    return exploded.select(
        "plant_id", add_seconds("first_ts", col("day_no") * SECONDS_PER_DAY).alias("ts")
    )


def interpolate_readings(readings: DataFrame, method: str = "time") -> DataFrame:
    """Linearly interpolate null readings within each series, by elapsed ``time`` or by row ``position``."""
    if method not in ("time", "position"):
        raise ValueError(f"Unknown interpolation method: {method!r}")
    df, axis = (
        (readings, "ts")
        if method == "time"
        else (with_row_number(readings, SENSOR_KEYS), "position")
    )
    filled = with_interpolated(df, SENSOR_KEYS, "reading", "filled", axis)
    return filled.select(
        *SENSOR_KEYS, "ts", "filled", col("reading").isNull().alias("was_null")
    )


def align_to_timeline(
    secondary: DataFrame, primary: DataFrame, method: str = "position"
) -> DataFrame:
    """Reindex each channel of a secondary source to the timestamps of its plant's primary source.

    Only secondary readings that match a primary timestamp exactly are used; those rows are flagged as ``measured``.
    Gaps between them are interpolated by ``position`` in the timeline or by elapsed ``time``, or left null (``none``).
    """
    if method not in ("position", "time", "none"):
        raise ValueError(f"Unknown interpolation method: {method!r}")
    timeline = primary.select(*PLANT_TS_KEYS).distinct()
    if method == "position":
        timeline = with_row_number(timeline, ["plant_id"])
    grid = lookup_join(
        timeline, secondary.select(*CHANNEL_KEYS).distinct(), ["plant_id"], "inner"
    )
    df = sort_merge_join(
        grid,
        secondary.select(*CHANNEL_KEYS, "ts", "reading"),
        [*CHANNEL_KEYS, "ts"],
        "left",
    )
    if method == "none":
        df = df.withColumn("aligned", col("reading"))
    else:
        df = with_interpolated(
            df,
            CHANNEL_KEYS,
            "reading",
            "aligned",
            "ts" if method == "time" else "position",
        )
    return df.select(
        *CHANNEL_KEYS, "ts", "aligned", col("reading").isNotNull().alias("measured")
    )
