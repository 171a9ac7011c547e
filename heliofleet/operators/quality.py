"""Data quality checks for telemetry completeness and timestamp ordering."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    floor,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    stack,
    try_divide,
    when,
)

from heliofleet.functions.clock import (
    MINUTES_PER_DAY,
    DATASET_STEP_MINUTES,
    STEP_MINUTES,
    dataset_step_minutes,
    truncate_to_day,
    distance,
    explode_periods,
    start_of_day,
    add_seconds,
    steps_between,
)
from heliofleet.functions.numeric import fill_null, percent
from heliofleet.operators.cleaning import CleanedTelemetry
from heliofleet.operators.signals import filter_datasets
from heliofleet.schemas import (
    CHANNEL_KEYS,
    DATASET,
    PLANT_TS_KEYS,
    SENSOR_KEYS,
    SERIES_KEYS,
)
from heliofleet.toolkit.days import SLICE as DAY_SLICE
from heliofleet.toolkit.days import sliced
from heliofleet.toolkit.joins import lookup_join, with_group_aggregates
from heliofleet.toolkit.ordering import SLICE_COLUMN, partition_by_quantiles
from heliofleet.toolkit.series import over, with_offset_values


def validate_timeline(
    raw_df: DataFrame, series_keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Count missing, duplicate and out-of-order timestamps per raw series, and report the first failed check.

    Rows with the same ``row_id`` are duplicates and are counted once. A row is out of order if its timestamp is
    earlier than the previous non-null timestamp in delivery order. Long series are range-partitioned on ``row_id``
    quantiles, which handles sparse ids, and only each partition's first and last timestamps are compared across
    partitions.
    """
    df = partition_by_quantiles(
        raw_df.select(*series_keys, "row_id", "ts").distinct(), *series_keys, "row_id"
    )
    timestamped_row_id = when(col("ts").isNotNull(), col("row_id"))
    partition_stats = (
        df.selectExpr(
            "*",
            f"ts < lag(ts) IGNORE NULLS {over([*series_keys, SLICE_COLUMN], 'row_id')} AS backward",
        )
        .groupBy(*series_keys, SLICE_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count("ts").alias("n_timed"),
            count_if("backward").alias("n_backward"),
            min_by("ts", timestamped_row_id).alias("opening_ts"),
            max_by("ts", timestamped_row_id).alias("closing_ts"),
        )
    )
    series_counts = (
        partition_stats.selectExpr(
            "*",
            f"opening_ts < lag(closing_ts) IGNORE NULLS {over(series_keys, SLICE_COLUMN)} AS backward",
        )
        .groupBy(*series_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_timed").alias("n_timed"),
            (F.sum("n_backward") + count_if("backward")).alias("n_backward"),
        )
    )
    distinct_ts_counts = raw_df.groupBy(*series_keys).agg(
        count_distinct("ts").alias("n_times")
    )
    report = series_counts.join(distinct_ts_counts, list(series_keys)).select(
        *series_keys,
        "n_rows",
        (col("n_rows") - col("n_timed")).alias("n_missing_ts"),
        (col("n_timed") - col("n_times")).alias("n_duplicates"),
        "n_backward",
    )
    verdict = (
        when(col("n_missing_ts") > 0, "missing_ts")
        .when(col("n_duplicates") > 0, "duplicates")
        .when(col("n_backward") > 0, "unsorted")
    )
    return report.withColumn("verdict", verdict.otherwise("valid"))


def data_gaps(
    readings: DataFrame,
    dataset_steps: Mapping[str, int] = DATASET_STEP_MINUTES,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Return runs of consecutive time grid points at which a plant's dataset has no rows.

    The grid starts at the dataset's first timestamp and is never materialized: gaps are derived from the distance
    between consecutive observed points. Off-grid rows do not fill gaps.
    """
    step_seconds = dataset_step_minutes(dataset_steps, step_minutes) * 60
    timestamps = readings.select(*DATASET, "ts").distinct()
    grid_specs = timestamps.groupBy(*DATASET).agg(
        step_seconds.alias("step"),
        F.min("ts").alias("first_ts"),
        (steps_between(F.min("ts"), F.max("ts"), step_seconds) + 1).alias("n_points"),
    )
    observed_points = (
        lookup_join(timestamps, grid_specs, DATASET)
        .selectExpr("*", "ts - first_ts AS elapsed")
        .selectExpr("*", "bigint(elapsed) DIV step AS point")
        .filter("elapsed = INTERVAL 1 SECOND * (point * step)")
    )
    gaps = (
        with_offset_values(observed_points, DATASET, "point", next_point=1)
        .selectExpr("*", "coalesce(next_point, n_points) - point - 1 AS missing_points")
        .filter("missing_points > 0")
    )
    duration = col("missing_points") * col("step")
    return gaps.select(
        *DATASET,
        add_seconds("ts", col("step")).alias("start_ts"),
        add_seconds("ts", duration).alias("end_ts"),
        "missing_points",
        duration.alias("duration_s"),
    )


def channel_availability(
    readings: DataFrame,
    resolutions: Sequence[str] = ("day", "month"),
    dataset_steps: Mapping[str, int] = DATASET_STEP_MINUTES,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Compute each channel's non-null readings as a percentage of a full calendar day or month, capped at 100."""
    if not set(resolutions) <= {"day", "month"}:
        raise ValueError("Availability is measured by 'day' or 'month'.")
    daily_counts = readings.groupBy(*SENSOR_KEYS, truncate_to_day().alias("day")).agg(
        count("reading").alias("n_values")
    )
    period_counts = (
        daily_counts.select("*", explode_periods(resolutions, "day"))
        .groupBy(
            *SENSOR_KEYS,
            "resolution",
            truncate_to_day("period_start").alias("period_start"),
        )
        .agg(F.sum("n_values").alias("n_values"))
    )
    n_days = when(
        col("resolution") == "month", dayofmonth(last_day("period_start"))
    ).otherwise(1)
    n_expected = floor(
        n_days * MINUTES_PER_DAY / dataset_step_minutes(dataset_steps, step_minutes)
    )
    availability_pct = least(percent("n_values", n_expected), lit(100.0))
    return period_counts.withColumns(
        {"n_expected": n_expected, "availability_pct": availability_pct}
    )


def dataset_availability(
    readings: DataFrame,
    dataset_steps: Mapping[str, int] = DATASET_STEP_MINUTES,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Compute each dataset's non-null readings as a percentage of those expected from all channels over its time range.

    ``quality_score`` is the mean availability across the plant's datasets.
    """
    channel_stats = readings.groupBy(*SENSOR_KEYS).agg(
        count("reading").alias("n_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    n_points = (
        steps_between(
            F.min("first_ts"),
            F.max("last_ts"),
            dataset_step_minutes(dataset_steps, step_minutes) * 60,
        )
        + 1
    )
    dataset_counts = channel_stats.groupBy(*DATASET).agg(
        count("*").alias("n_channels"),
        F.sum("n_values").alias("n_values"),
        (count("*") * n_points).alias("n_expected"),
    )
    availability = dataset_counts.withColumn(
        "availability_pct", percent("n_values", "n_expected")
    )
    return with_group_aggregates(
        availability, ["plant_id"], quality_score=avg("availability_pct")
    )


def compute_period_coverage(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Count rows, non-null values and days with data per dataset, for each plant in ``plants``.

    ``readings`` must already be filtered to each plant's period. ``days_pct`` is the percentage of days in the period
    that have rows, or null if the period is open-ended.
    """
    counts = [count("*").alias("n_rows"), count("reading").alias("n_values")]
    totals = (
        readings.groupBy(*DATASET, truncate_to_day().alias("day"))
        .agg(*counts)
        .groupBy(*DATASET)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    period_lengths = plants.selectExpr(
        "plant_id", "datediff(period_end, period_start) + 1 AS period_days"
    )
    joined = lookup_join(totals, period_lengths, ["plant_id"], "inner", spread=None)
    return joined.select(
        *totals.columns, percent("n_days", "period_days").alias("days_pct")
    )


def compute_sensor_coverage(
    readings: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Compute the fraction of expected samples received per pyranometer, by day and month, including days with no data.

    Only grid points between the plant's first and last irradiance timestamp are expected. ``plant_coverage`` is the
    fraction of a full day during which at least one of the plant's pyranometers had a value.
    """
    step_seconds = step_minutes * 60
    irradiance = filter_datasets(readings, "irradiance")
    daily_counts = irradiance.groupBy(
        *CHANNEL_KEYS, truncate_to_day().alias("day")
    ).agg(count("reading").alias("n_values"))
    sensor_counts = irradiance.groupBy(*PLANT_TS_KEYS).agg(
        count("reading").alias("n_sensors")
    )
    covered_counts = sensor_counts.groupBy(
        "plant_id", truncate_to_day().alias("day")
    ).agg(count_if(col("n_sensors") > 0).alias("n_covered"))
    time_ranges = irradiance.groupBy("plant_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )

    def count_points_before(day: Column) -> Column:
        elapsed_steps = greatest(
            ceil(distance("first_ts", start_of_day(day)) / step_seconds), lit(0)
        )
        return least(
            elapsed_steps, steps_between("first_ts", "last_ts", step_seconds) + 1
        )

    date_spine = (
        time_ranges.withColumn(
            "day",
            explode(sequence(truncate_to_day("first_ts"), truncate_to_day("last_ts"))),
        )
        .select(
            "plant_id",
            "day",
            (
                count_points_before(date_add("day", 1))
                - count_points_before(col("day"))
            ).alias("points"),
        )
        .join(covered_counts, ["plant_id", "day"], "left")
    )
    period_counts = (
        lookup_join(
            date_spine,
            irradiance.select(*CHANNEL_KEYS).distinct(),
            ["plant_id"],
            "inner",
            spread="day",
        )
        .join(daily_counts, [*CHANNEL_KEYS, "day"], "left")
        .select("*", explode_periods(("day", "month"), "day"))
        .groupBy(
            *CHANNEL_KEYS,
            "resolution",
            truncate_to_day("period_start").alias("period_start"),
        )
        .agg(
            F.sum("points").alias("n_expected"),
            fill_null(F.sum("n_values"), 0).alias("n_values"),
            fill_null(F.sum("n_covered"), 0).alias("n_covered"),
        )
    )
    points_per_day = MINUTES_PER_DAY / step_minutes
    coverage_cols = {
        "coverage": try_divide("n_values", "n_expected"),
        "plant_coverage": when(
            col("resolution") == "day", col("n_covered") / points_per_day
        ),
    }
    return (
        period_counts.filter(col("n_expected") > 0)
        .withColumns(coverage_cols)
        .drop("n_covered")
    )


def data_quality_report(cleaned: CleanedTelemetry) -> DataFrame:
    """Report each dataset's completeness before and after cleaning.

    A dataset is treated as a matrix of all its timestamps by all its channels, so an absent row counts as a missing cell.
    """
    cell_counts = reduce(
        DataFrame.unionByName,
        [_count_cells(cleaned, origin) for origin in cleaned._fields],
    )
    return cell_counts.selectExpr(
        "plant_id",
        "origin",
        "dataset",
        "n_cells",
        "n_cells - n_raw AS raw_missing",
        "n_cells - n_clean AS clean_missing",
        "100 * n_raw / n_cells AS raw_pct",
        "100 * n_clean / n_cells AS clean_pct",
    )


def _count_cells(cleaned: CleanedTelemetry, origin: str) -> DataFrame:
    """Count a table's cells in one pass by summing daily timestamp and value counts and merging daily channel sets."""
    *keys, channel_col = SERIES_KEYS[origin]
    datasets = cleaned.datasets(origin)
    value_cols = [
        name
        for cleaned_name in datasets
        for name in (f"raw_{cleaned_name}", cleaned_name)
    ]
    counts = (
        sliced(getattr(cleaned, origin))
        .groupBy(*keys, DAY_SLICE)
        .agg(
            collect_set(channel_col).alias("channels"),
            size(collect_set("ts")).alias("n_times"),
            *[expr(f"count({name}) AS {name}") for name in value_cols],
        )
        .selectExpr(
            *keys,
            "n_times",
            *value_cols,
            f"posexplode_outer(channels) AS (place, {channel_col})",
        )
        .groupBy(*keys)
        .agg(
            count_distinct(channel_col).alias("n_channels"),
            *[
                expr(f"sum(IF(place > 0, 0, {name})) AS {name}")
                for name in ("n_times", *value_cols)
            ],
        )
        .withColumn("n_cells", col("n_channels") * col("n_times"))
    )
    stack_args = [
        arg
        for name, dataset in datasets.items()
        for arg in (dataset, col(f"raw_{name}"), col(name))
    ]
    per_dataset = stack(lit(len(datasets)), *stack_args).alias(
        "dataset", "n_raw", "n_clean"
    )
    return counts.select(
        "plant_id", lit(origin).alias("origin"), "n_cells", per_dataset
    )
