"""Fault detection queries for strings, inverters and trackers."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import faults
from heliofleet.sources.fleet import Fleet


def string_low_current(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daylight samples where a string's current is below 10% of the maximum string current on its device."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.flag_string_low_current(
        fleet.string_data, fleet.string_map, fleet.irradiance
    )


def inverter_low_power(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daylight samples where an inverter produces less than 10% of its expected power."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.flag_inverter_low_power(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def string_underperformance(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a working string deviates from its combiner box's median current for several hours."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.string_underperformance(fleet.string_data, fleet.string_map)


def string_fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count string faults per plant by day and month, with totals for fault-days and affected strings."""
    return faults.count_string_faults(string_underperformance(spark, folder))


def string_deviation_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods where string current or voltage deviates from the plant median, excluding low irradiance."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.string_deviation_faults(fleet.string_data, fleet.irradiance)


def inverter_fault_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of low or high power, low or high voltage, and zero output for each inverter."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.inverter_fault_periods(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def current_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of DC current imbalance across a plant's inverters."""
    return faults.current_imbalance(Fleet.from_folder(spark, folder).inverter_data)


def fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count inverter fault periods by plant and fault type, and assign an alert level."""
    fleet = Fleet.from_folder(spark, folder)
    return faults.summarize_faults(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def stuck_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods where a tracker is stationary for at least 30 minutes."""
    return faults.detect_stuck_trackers(Fleet.from_folder(spark, folder).tracker_data)


def tracker_deviation_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods where a tracker deviates from its expected angle or underperforms the plant's median power."""
    return faults.detect_tracker_deviations(
        Fleet.from_folder(spark, folder).tracker_data
    )
