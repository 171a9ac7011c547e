"""Queries for production losses from clipping and downtime."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import losses
from heliofleet.operators.irradiance import fuse_irradiance
from heliofleet.sources.fleet import Fleet


def inverter_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each inverter clips at its power limit and the irradiance at which clipping begins."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.inverter_clipping(
        fleet.inverter_data, fleet.inverters, fleet.irradiance
    )


def energy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each inverter's monthly clipping and downtime losses, using its normal output as the baseline."""
    fleet = Fleet.from_folder(spark, folder)
    irradiance = fuse_irradiance(fleet.readings).selectExpr(
        "plant_id", "ts", "fused AS irradiance"
    )
    return losses.energy_losses(fleet.inverter_data, fleet.inverters, irradiance)


def mppt_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Find MPPT inputs whose total string current repeatedly exceeds the input limit."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.mppt_clipping(fleet.string_data, fleet.string_map).inputs


def mppt_clipped_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the samples above the current limit for MPPT inputs that clip repeatedly."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.mppt_clipping(fleet.string_data, fleet.string_map).samples


def status_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly daylight downtime from breaker status, with the percentage of irradiation lost."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.status_downtime(
        losses.down_samples(fleet.readings, fleet.irradiance), fleet.irradiance
    )


def downtime_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive daylight breaker-off samples into events and compute the irradiation lost in each."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.downtime_events(losses.down_samples(fleet.readings, fleet.irradiance))


def alarm_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the irradiation and energy lost during each logged alarm."""
    fleet = Fleet.from_folder(spark, folder)
    return losses.alarm_downtime(fleet.alarms, fleet.irradiance, fleet.plants)


def alarm_downtime_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alarm hours and losses by plant and alarm start month."""
    return losses.alarm_downtime_monthly(alarm_downtime(spark, folder))
