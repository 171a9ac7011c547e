"""Queries for channel selection, unit conversion, time alignment and aggregation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import aggregation, channels, consolidation, signals
from heliofleet.sources.archive import Archive
from heliofleet.sources.fleet import Fleet
from heliofleet.sources.lines import split_into_line_blocks


def channel_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Select and unit-convert numbered in-plane irradiance and module temperature channels, except R and west fields."""
    readings = Fleet.from_folder(spark, folder).readings
    selected = channels.filter_channels(
        readings, include=["gti|tmod", "[0-9]"], exclude=["R_[0-9]", "west"]
    )
    return channels.convert_units(selected)


def meter_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify meter registers as power, energy or yield, and convert cumulative yield counters to increments."""
    registers = signals.filter_datasets(
        Fleet.from_folder(spark, folder).readings, "meter_register"
    )
    return reduce(
        DataFrame.unionByName, channels.split_meter_registers(registers).values()
    )


def interpolate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null weather readings by linear interpolation in time."""
    weather = signals.filter_datasets(
        Fleet.from_folder(spark, folder).readings, *signals.WEATHER_DATASETS
    )
    return signals.interpolate_readings(weather)


def side_source_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsample the satellite feed to each plant's meter timestamps, interpolating missing values."""
    readings = Fleet.from_folder(spark, folder).readings
    return signals.align_to_timeline(
        signals.filter_datasets(readings, "satellite"),
        signals.filter_datasets(readings, "meter"),
    )


def align_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's metered power, irradiance and module temperature where all three are non-null."""
    return signals.align_signals(
        Fleet.from_folder(spark, folder).readings, "meter", "irradiance", "temperature"
    )


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union archived and live readings into a dense channel-by-timestamp grid per dataset, with nulls for gaps."""
    fleet = Fleet.from_folder(spark, folder)
    archived = consolidation.consolidate(
        Archive(split_into_line_blocks(fleet.raw("archive_files"), skip_empty=True))
    )
    return signals.union_sources(archived.dropna(subset="channel"), fleet.readings)


def daylight_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return daylight tracker samples joined with the plant's irradiance."""
    fleet = Fleet.from_folder(spark, folder)
    return signals.filter_daylight(fleet.tracker_data, fleet.irradiance)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one row per day in each plant's date range, including days with no data."""
    return signals.build_date_spine(Fleet.from_folder(spark, folder).readings)


def resample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each channel by hour, day, week and month, with standard aggregates and a dataset-specific one."""
    return aggregation.resample(Fleet.from_folder(spark, folder).readings)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each channel by month: energy in kWh, irradiation in kWh/m^2, and the mean for other datasets."""
    return aggregation.monthly_summary(Fleet.from_folder(spark, folder).readings)


def channel_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each channel, including exact quartiles."""
    return aggregation.channel_statistics(Fleet.from_folder(spark, folder).readings)


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, the latest value and the trend of each channel's daily and monthly aggregates."""
    return aggregation.performance_summary(Fleet.from_folder(spark, folder).readings)


def plant_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up inverter power and efficiency to plant level at timestamps common to the plant's main datasets."""
    fleet = Fleet.from_folder(spark, folder)
    return aggregation.plant_rollup(
        fleet.inverter_data, fleet.inverters, fleet.readings
    )


def approx_string_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of daylight string current per plant and month."""
    fleet = Fleet.from_folder(spark, folder)
    return aggregation.string_current_percentiles(fleet.string_data, fleet.irradiance)
