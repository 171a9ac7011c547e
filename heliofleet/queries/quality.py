"""Data quality queries for completeness and timestamp validity."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import quality
from heliofleet.operators.cleaning import clean_by_dataset
from heliofleet.sources.fleet import Fleet


def timeline_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each raw series for missing, duplicate and out-of-order timestamps."""
    return quality.validate_timeline(Fleet.from_folder(spark, folder).raw("readings"))


def data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find time intervals with no rows for each plant and dataset."""
    return quality.data_gaps(Fleet.from_folder(spark, folder).readings)


def channel_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's daily and monthly availability as a percentage of the expected sample count."""
    return quality.channel_availability(Fleet.from_folder(spark, folder).readings)


def dataset_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each dataset's availability over its own time range, and each plant's data quality score."""
    return quality.dataset_availability(Fleet.from_folder(spark, folder).readings)


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected samples received from each pyranometer per day and month."""
    return quality.compute_sensor_coverage(Fleet.from_folder(spark, folder).readings)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dataset's completeness before and after cleaning."""
    fleet = Fleet.from_folder(spark, folder)
    return quality.data_quality_report(
        clean_by_dataset(fleet.readings, fleet.inverter_data, fleet.string_data)
    )
