"""Queries for end-to-end plant workflows and cross-plant assessments."""

from pyspark.sql import DataFrame, SparkSession

from heliofleet.operators import (
    assessment,
    capacity,
    channels,
    faults,
    losses,
    performance,
    quality,
)
from heliofleet.operators.cleaning import clean_by_dataset
from heliofleet.operators.signals import align_signals
from heliofleet.plans import analysis
from heliofleet.sources.fleet import Fleet
from heliofleet.toolkit.days import materialize_by_day
from heliofleet.workspace import create_scratch_folder


def plant_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis for each plant's period, write the results and return per-plant KPIs."""
    _, summary = analysis.run_plant_analysis(
        Fleet.from_folder(spark, folder), create_scratch_folder(spark, "analysis")
    )
    return summary.drop("mean_inverter_pr", "mean_string_pr")


def quick_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PR, monthly energy, availability and a health score from meter and irradiance data only."""
    return analysis.run_quick_assessment(Fleet.from_folder(spark, folder))


def quarter_hour_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quick assessment on 15-minute meter register and satellite data, for plants without on-site sensors."""
    fleet = Fleet.from_folder(spark, folder)
    sources = {
        "plants": fleet.raw("plants"),
        "readings": channels.normalize_register_and_satellite(fleet.raw("readings")),
    }
    return analysis.run_quick_assessment(
        Fleet.from_sources(spark, sources), step_minutes=15
    )


def fault_investigation(spark: SparkSession, folder: str) -> DataFrame:
    """Find string faults, clipping, downtime and low PR in each plant's period, filtered by ``focus_equipment``."""
    return analysis.run_fault_investigation(Fleet.from_folder(spark, folder)).findings()


def plant_health_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each plant's health from data availability, performance ratio and the percentage of working strings."""
    fleet = Fleet.from_folder(spark, folder)
    return assessment.compute_plant_health_score(
        fleet.plants,
        quality.dataset_availability(fleet.readings),
        performance.plant_pr(fleet.readings, fleet.plants, ["month"]),
        capacity.working_strings(fleet.string_data).join(
            fleet.string_map, "string_id", "left_semi"
        ),
    )


def performance_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plants with low monthly PR or string faults, with a severity for each deviation."""
    fleet = Fleet.from_folder(spark, folder)
    return assessment.find_performance_deviations(
        performance.plant_pr(fleet.readings, fleet.plants, ["month"]),
        faults.string_underperformance(fleet.string_data, fleet.string_map),
    )


def maintenance_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Generate maintenance recommendations from data quality, performance, string faults and clipping."""
    fleet = Fleet.from_folder(spark, folder)
    cleaned = clean_by_dataset(
        fleet.readings, fleet.inverter_data, fleet.string_data
    ).materialized()
    readings, inverter_data, string_data = map(cleaned.as_delivered, cleaned._fields)
    return assessment.maintenance_recommendations(
        fleet.plants,
        quality.data_quality_report(cleaned),
        losses.clipping_shares(inverter_data, fleet.inverters),
        performance.plant_pr(readings, fleet.plants, ["month"]),
        faults.string_underperformance(string_data, fleet.string_map),
    )


def fleet_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all plants by daily PR, availability and fault counts."""
    fleet = Fleet.from_folder(spark, folder)
    readings = materialize_by_day(fleet.readings, "readings")
    inverter_data = materialize_by_day(
        fleet.inverter_data.drop("dc_power_kw", "efficiency_pct", "status"), "inverters"
    )
    return assessment.fleet_comparison(
        fleet.plants,
        performance.plant_pr(readings, fleet.plants, ["day"]),
        quality.dataset_availability(readings),
        faults.summarize_faults(
            inverter_data, fleet.inverters, align_signals(readings, "irradiance")
        ),
        faults.string_underperformance(fleet.string_data, fleet.string_map),
    )
