"""Queries for cleaned sensor data and the irradiance signals derived from it."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import cleaning, irradiance
from heliofleet.sources.fleet import Fleet


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Apply physical range checks to sensor and meter readings and set frozen values to null."""
    return cleaning.clean_series(Fleet.from_folder(spark, folder).readings)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the changes made by range checks and frozen-value removal, per channel and per dataset."""
    return cleaning.build_cleaning_report(clean_series(spark, folder))


def clean_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sensor, inverter and string telemetry with rules selected by dataset name, returning one long-format table."""
    fleet = Fleet.from_folder(spark, folder)
    return cleaning.clean_by_dataset(
        fleet.readings, fleet.inverter_data, fleet.string_data
    ).stacked()


def fuse_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse each plant's irradiance sensors into one signal, falling back to the maximum reading when sensors fail."""
    return irradiance.fuse_irradiance(Fleet.from_folder(spark, folder).readings)


def irradiance_cleaning_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pyranometer's readings after each cleaning level: false zeros, then outliers, then flatlines."""
    return irradiance.irradiance_cleaning_levels(
        Fleet.from_folder(spark, folder).readings
    ).drop("flat")


def multilevel_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's irradiance signal after all three levels of sensor cleaning."""
    return irradiance.multilevel_irradiance(Fleet.from_folder(spark, folder).readings)


def zone_weighted_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zone-weighted plant irradiance, matching sensors to zones by name pattern."""
    fleet = Fleet.from_folder(spark, folder)
    return irradiance.zone_weighted_irradiance(
        fleet.readings, fleet.irradiance_zones
    ).irradiance


def plants_without_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plants that have pyranometers, none of which matches any of the plant's zones."""
    fleet = Fleet.from_folder(spark, folder)
    return irradiance.zone_weighted_irradiance(
        fleet.readings, fleet.irradiance_zones
    ).unmatched_plants


def multi_azimuth_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plant irradiance weighted by each orientation's share of capacity."""
    fleet = Fleet.from_folder(spark, folder)
    return irradiance.multi_azimuth_irradiance(
        fleet.readings, fleet.pyranometers, fleet.string_map
    )


def equipment_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute irradiance per inverter and transformer from the orientations of their strings."""
    fleet = Fleet.from_folder(spark, folder)
    return irradiance.equipment_irradiance(
        fleet.readings, fleet.pyranometers, fleet.string_map
    )
