"""Physical range checks and the removal of frozen values."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, stack, when

from heliofleet.functions.names import contains_any
from heliofleet.functions.numeric import percent
from heliofleet.operators.signals import filter_datasets
from heliofleet.schemas import DATASET, INVERTER, SENSOR_KEYS, SERIES_KEYS, STRING_KEYS
from heliofleet.toolkit.days import SLICE, materialize_by_day, tasks_for, time_columns
from heliofleet.toolkit.joins import with_group_aggregates
from heliofleet.toolkit.series import with_offset_values
from heliofleet.workspace import COMPACT_PARQUET_OPTIONS, materialize, run_concurrently

MIN_FROZEN_RUN_LENGTH = 5


@dataclass(frozen=True)
class ValidRange:
    """The inclusive range of valid values for a measurement.

    Values above the range become null. Values below it become ``when_low``, or null if that is None.
    """

    low: float
    high: float = math.inf
    when_low: float | None = None

    def apply(self, value: Column) -> Column:
        """Return the value, replaced or set to null if it is out of range."""
        return when(value < self.low, lit(self.when_low)).when(
            value <= self.high, value
        )

    def verdict(self, value: Column) -> Column:
        """Return the range check status: ``missing``, ``low``, ``high`` or ``ok``."""
        failure_reason = (
            when(value.isNull(), "missing")
            .when(value < self.low, "low")
            .when(value > self.high, "high")
        )
        return failure_reason.otherwise("ok")


IRRADIANCE_RANGE = ValidRange(0.0, 1500.0, when_low=0.0)
TEMPERATURE_RANGE = ValidRange(-20.0, 70.0)
POWER_RANGE = ValidRange(0.0, when_low=0.0)

SENSOR_RANGES = {
    "irradiance": IRRADIANCE_RANGE,
    "temperature": TEMPERATURE_RANGE,
    "ambient_temperature": TEMPERATURE_RANGE,
    "meter": POWER_RANGE,
}

# Ranges for arbitrary datasets, matched by a keyword in the dataset name. The first matching rule applies.
IRRADIANCE_KEYWORDS = ("irradiance", "gti")
RANGES_BY_KEYWORD = {
    IRRADIANCE_KEYWORDS: IRRADIANCE_RANGE,
    ("temperature",): ValidRange(-50.0, 100.0),
    ("current",): ValidRange(0.0, 30.0, when_low=0.0),
    ("power",): POWER_RANGE,
}

# The dataset name under which each device measurement is cleaned and published.
INVERTER_DATASETS = {"ac_power_kw": "inverter_power"}
STRING_DATASETS = {"dc_current_a": "string_current", "dc_voltage_v": "string_voltage"}


def check_ranges(
    readings: DataFrame, ranges: Mapping[str, ValidRange] = SENSOR_RANGES
) -> DataFrame:
    """Filter to the datasets in ``ranges`` and add the ``checked`` value and its ``range_check`` status."""
    reading = col("reading")
    rules = [
        (col("dataset") == dataset, valid_range)
        for dataset, valid_range in ranges.items()
    ]
    return filter_datasets(readings, *ranges).withColumns(
        {
            "checked": coalesce(
                *[
                    when(is_dataset, valid_range.apply(reading))
                    for is_dataset, valid_range in rules
                ]
            ),
            "range_check": coalesce(
                *[
                    when(is_dataset, valid_range.verdict(reading))
                    for is_dataset, valid_range in rules
                ]
            ),
        }
    )


def flag_frozen(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    *,
    min_run: int = MIN_FROZEN_RUN_LENGTH,
    ignore_zero: bool = False,
) -> DataFrame:
    """Add a ``frozen`` flag, true for all but the first of ``min_run`` or more consecutive equal values.

    A null breaks a run; a time gap does not. Runs of zeros, as at night, are also flagged unless ``ignore_zero`` is set.
    """
    if min_run < 2:
        raise ValueError("A frozen run has at least two values.")
    offsets = {
        f"_neighbour_{min_run + offset}": offset
        for offset in range(1 - min_run, min_run - 1)
        if offset
    }
    equality_checks = [f"{neighbour_col} = {value_col}" for neighbour_col in offsets]
    # Check every window of min_run rows that contains both the current and the previous row.
    in_run = " OR ".join(
        " AND ".join(equality_checks[start : start + min_run - 1])
        for start in range(min_run - 1)
    )
    is_eligible = f"{value_col} <> 0" if ignore_zero else "true"
    with_neighbours = with_offset_values(df, series_keys, value_col, **offsets)
    return with_neighbours.selectExpr(
        *df.columns, f"({is_eligible} AND ({in_run})) IS TRUE AS frozen"
    )


def clean_series(
    readings: DataFrame,
    ranges: Mapping[str, ValidRange] = SENSOR_RANGES,
    *,
    min_run: int = MIN_FROZEN_RUN_LENGTH,
    ignore_zero: bool = False,
) -> DataFrame:
    """Range-check the datasets in ``ranges``, then set frozen values to null. The result is in ``cleaned``."""
    flagged_df = flag_frozen(
        check_ranges(readings, ranges),
        SENSOR_KEYS,
        "checked",
        min_run=min_run,
        ignore_zero=ignore_zero,
    )
    cleaned = when(~col("frozen"), col("checked"))
    return flagged_df.select(
        *SENSOR_KEYS, "ts", cleaned.alias("cleaned"), "range_check", "frozen"
    )


def build_cleaning_report(cleaned_df: DataFrame) -> DataFrame:
    """Summarize the changes made by ``clean_series`` per channel, with dataset-level totals on each row.

    ``n_null`` and ``valid_pct`` describe the series after the range check and before frozen values are removed.
    """
    n_null = count_if(col("cleaned").isNull() & ~col("frozen"))
    channel_stats = cleaned_df.groupBy(*SENSOR_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(col("range_check") == "low").alias("n_low"),
        count_if(col("range_check") == "high").alias("n_high"),
        count_if("frozen").alias("n_frozen"),
        n_null.alias("n_null"),
        percent(count("*") - n_null, count("*")).alias("valid_pct"),
    )
    return with_group_aggregates(
        channel_stats,
        DATASET,
        dataset_series=count("*"),
        dataset_rows=F.sum("n_rows"),
        dataset_nulls=F.sum("n_null"),
        dataset_valid_pct=avg("valid_pct"),
    )


class CleanedTelemetry(NamedTuple):
    """Cleaned telemetry tables in their standard layout. Original values are kept in ``raw_<column>``."""

    readings: DataFrame
    inverter_data: DataFrame
    string_data: DataFrame

    def datasets(self, origin: str) -> dict[str, Column]:
        """Map each cleaned column of the ``origin`` table to an expression for its dataset name."""
        dataset_by_column = {
            "inverter_data": INVERTER_DATASETS,
            "string_data": STRING_DATASETS,
        }.get(origin)
        return (
            {name: lit(dataset) for name, dataset in dataset_by_column.items()}
            if dataset_by_column
            else {"reading": col("dataset")}
        )

    def materialized(self) -> "CleanedTelemetry":
        """Materialize the tables to shared storage. Device tables stay partitioned by plant and day."""
        writers = {
            origin: partial(materialize_by_day, df, origin)
            for origin, df in self._asdict().items()
        }
        writers["readings"] = partial(
            materialize,
            self.readings.sortWithinPartitions("dataset"),
            "readings",
            COMPACT_PARQUET_OPTIONS,
        )
        # Write sequentially if any table is large: it saturates the cluster alone, and concurrent shuffles add up on disk.
        if any(map(tasks_for, self)):
            return CleanedTelemetry(
                **{origin: write() for origin, write in writers.items()}
            )
        return CleanedTelemetry(**run_concurrently(self.readings.sparkSession, writers))

    def without_raw_values(self) -> dict[str, DataFrame]:
        """Return the three tables by name, without the raw value and ``SLICE`` columns."""
        return {
            origin: df.drop(SLICE, *[f"raw_{name}" for name in self.datasets(origin)])
            for origin, df in self._asdict().items()
        }

    def as_delivered(self, origin: str) -> DataFrame:
        """Return the ``origin`` table with its raw values in place of the cleaned ones."""
        rename_map = {f"raw_{name}": name for name in self.datasets(origin)}
        return (
            getattr(self, origin)
            .drop(*rename_map.values())
            .withColumnsRenamed(rename_map)
        )

    def stacked(self) -> DataFrame:
        """Unpivot and union all three tables into long format: ``plant_id, origin, dataset, channel, ts, cleaned``."""

        def unpivot(origin: str, df: DataFrame) -> DataFrame:
            stack_args = [
                arg
                for name, dataset in self.datasets(origin).items()
                for arg in (dataset, col(name))
            ]
            long_df = df.select(
                "plant_id",
                lit(origin).alias("origin"),
                col(SERIES_KEYS[origin][-1]).cast("string").alias("channel"),
                "ts",
                stack(lit(len(stack_args) // 2), *stack_args).alias(
                    "dataset", "cleaned"
                ),
            )
            return long_df.select(
                "plant_id", "origin", "dataset", "channel", "ts", "cleaned"
            )

        return reduce(
            DataFrame.unionByName,
            [unpivot(origin, df) for origin, df in self._asdict().items()],
        )


def get_valid_range(dataset: str) -> ValidRange | None:
    """Return the first range with a keyword in the dataset name, or None if there is no match."""
    for keywords, valid_range in RANGES_BY_KEYWORD.items():
        if any(keyword in dataset.lower() for keyword in keywords):
            return valid_range
    return None


def clean_readings_by_name(readings: DataFrame) -> DataFrame:
    """Range-check each dataset by the rule matching its name. For irradiance only, also set frozen values to null."""
    checked_df = readings.select(
        *SENSOR_KEYS,
        *time_columns(readings),
        _check_range_by_name(col("dataset"), col("reading")).alias("reading"),
        col("reading").alias("raw_reading"),
    )
    is_irradiance = contains_any("dataset", IRRADIANCE_KEYWORDS)
    irradiance_df = flag_frozen(
        checked_df.filter(is_irradiance), SENSOR_KEYS, "reading"
    )
    irradiance_df = irradiance_df.withColumn(
        "reading", when(~col("frozen"), col("reading"))
    ).drop("frozen")
    return checked_df.filter(~is_irradiance).unionByName(irradiance_df)


def clean_by_dataset(
    readings: DataFrame, inverter_data: DataFrame, string_data: DataFrame
) -> CleanedTelemetry:
    """Clean sensor, inverter and string telemetry, using the rule that matches each dataset's name."""

    def clean_device_data(
        df: DataFrame, series_keys: Sequence[str], datasets: Mapping[str, str]
    ) -> DataFrame:
        with_raw_values = df.selectExpr(
            *series_keys,
            *time_columns(df),
            *datasets,
            *[f"{name} AS raw_{name}" for name in datasets],
        )
        ranges = {name: get_valid_range(dataset) for name, dataset in datasets.items()}
        return with_raw_values.withColumns(
            {
                name: valid_range.apply(col(name))
                for name, valid_range in ranges.items()
                if valid_range
            }
        )

    return CleanedTelemetry(
        clean_readings_by_name(readings),
        clean_device_data(inverter_data, INVERTER, INVERTER_DATASETS),
        clean_device_data(string_data, STRING_KEYS, STRING_DATASETS),
    )


def _check_range_by_name(dataset: Column, value: Column) -> Column:
    checked = value
    for keywords, valid_range in reversed(RANGES_BY_KEYWORD.items()):
        checked = when(
            contains_any(dataset, keywords), valid_range.apply(value)
        ).otherwise(checked)
    return checked
