"""Queries for working equipment and capacity utilization."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import capacity
from heliofleet.plans.capacity import run_capacity_analysis
from heliofleet.sources.fleet import Fleet


def derive_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each string's name into its inverter input (MPPT), combiner box and device."""
    hierarchy = capacity.derive_hierarchy(Fleet.from_folder(spark, folder).string_map)
    return hierarchy.select(
        "string_id", "plant_id", "string_name", "mppt", "box", "device"
    )


def working_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active monitored inputs, with each one's string count (one or two) inferred from its peak current."""
    return capacity.infer_working_channels(Fleet.from_folder(spark, folder).string_data)


def working_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each string is working, based on how often its current is within the operating range."""
    return capacity.working_strings(Fleet.from_folder(spark, folder).string_data)


def capacity_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate working string counts and capacity at each level of the equipment hierarchy."""
    fleet = Fleet.from_folder(spark, folder)
    return capacity.compute_capacity_by_level(
        capacity.working_strings(fleet.string_data), fleet.string_map, fleet.plants
    )


def inverter_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each inverter's mean output as a percentage of its rated power."""
    fleet = Fleet.from_folder(spark, folder)
    return capacity.compute_inverter_utilization(fleet.inverter_data, fleet.inverters)


def capacity_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each plant's working strings, their distribution by combiner box, working capacity and capacity factor."""
    return run_capacity_analysis(Fleet.from_folder(spark, folder)).plants
