"""Queries that run efficiently on partitioned, indexed or bucketed fleet tables.

Each query first writes its storage layout to the shared working folder. To persist a layout, see ``plans.layout``.
"""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import quality
from heliofleet.operators.deliveries import count_resends
from heliofleet.plans import layout
from heliofleet.plans.analysis import filter_to_period
from heliofleet.schemas import SENSOR_KEYS
from heliofleet.sources.fleet import Fleet
from heliofleet.workspace import create_scratch_folder


def _load_fleet_subset(spark: SparkSession, folder: str, *table_names: str) -> Fleet:
    fleet = Fleet.from_folder(spark, folder)
    return Fleet.from_sources(spark, {name: fleet.raw(name) for name in table_names})


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sensor data coverage within each plant's analysis period, using partition pruning by day."""
    fleet = layout.partition_by_day(
        _load_fleet_subset(spark, folder, "plants", "readings"),
        create_scratch_folder(spark, "by-day"),
    )
    return quality.compute_period_coverage(
        filter_to_period(fleet).readings, fleet.plants
    )


def recorded_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and first and last timestamp per plant and table, from the file-level time index."""
    return layout.get_time_ranges(
        spark,
        layout.build_time_index(
            spark, folder, create_scratch_folder(spark, "time-index")
        ),
    )


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sensor's resent samples and those with conflicting values, using bucketed readings."""
    fleet = layout.bucket_by_instant(
        _load_fleet_subset(spark, folder, "readings"),
        create_scratch_folder(spark, "bucketed"),
    )
    return count_resends(fleet.raw("readings"), SENSOR_KEYS, "reading")
