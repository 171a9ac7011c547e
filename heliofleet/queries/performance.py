"""Performance ratio (PR) of plants, inverters and strings."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import performance
from heliofleet.sources.fleet import Fleet


def plant_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's PR per sample, day and month from meter and irradiance readings."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.plant_pr(fleet.readings, fleet.plants)


def plant_pr_temp_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plant PR with the reference energy corrected for module temperature."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.plant_pr(
        fleet.readings, fleet.plants, temperature_corrected=True
    )


def pr_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and exact quantiles of positive PR values per plant and resolution."""
    return performance.compute_pr_statistics(plant_pr(spark, folder))


def pr_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram and box plot statistics of daily PR for each plant."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.compute_pr_distribution(
        performance.plant_pr(fleet.readings, fleet.plants, ["day"])
    )


def inverter_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PR per inverter and sample."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.inverter_pr(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def multi_azimuth_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly inverter PR using the irradiance for each inverter's string orientations."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.multi_azimuth_pr(
        fleet.inverter_data,
        fleet.inverters,
        fleet.readings,
        fleet.pyranometers,
        fleet.string_map,
    )


def equipment_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and monthly PR per transformer and string, using orientation-specific irradiance."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.equipment_pr(
        fleet.inverter_data,
        fleet.string_data,
        fleet.inverters,
        fleet.string_map,
        fleet.readings,
        fleet.pyranometers,
    )


def string_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each string's monthly PR from its current and voltage."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.string_pr(fleet.string_data, fleet.string_map, fleet.irradiance)


def string_normalized_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly daylight output per inverter and plant, normalized by irradiance and string count."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.compute_string_normalized_pr(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def performance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's total power, range-limited PR, capacity factor and specific yield per sample and month."""
    fleet = Fleet.from_folder(spark, folder)
    return performance.compute_performance_metrics(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def target_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plant's mean inverter PR with its benchmark and target."""
    fleet = Fleet.from_folder(spark, folder)
    daylight_pr = performance.compute_daylight_inverter_pr(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )
    return performance.compare_to_targets(daylight_pr, fleet.plants)


def approx_fleet_pr_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentiles of inverter PR as a fleet-wide benchmark."""
    fleet = Fleet.from_folder(spark, folder)
    daylight_pr = performance.compute_daylight_inverter_pr(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )
    return performance.compute_fleet_pr_percentiles(daylight_pr)
