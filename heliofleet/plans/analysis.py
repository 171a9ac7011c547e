"""The three standard workflows: a full analysis, a quick health check and a fault investigation.

Each takes a ``Fleet``, which provides the source tables and the per-plant settings in its ``plants`` table. All plants
are analysed together. A plant without the inputs for an analysis has no rows in that analysis' results.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit

from heliofleet.functions.clock import STEP_MINUTES, Period
from heliofleet.operators import (
    aggregation,
    assessment,
    faults,
    losses,
    performance,
    quality,
)
from heliofleet.operators.cleaning import (
    CleanedTelemetry,
    clean_by_dataset,
    clean_readings_by_name,
)
from heliofleet.operators.signals import align_signals, filter_datasets
from heliofleet.plans.exports import export_results
from heliofleet.sinks.tables import publish_tables, write_table
from heliofleet.sources.fleet import Fleet
from heliofleet.sources.periods import Periods
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import (
    materialize,
    materialize_all,
    releasing_shuffles,
    run_concurrently,
    scratch_scope,
)

DEFAULT_ASSESSMENT_PERIOD = (date(2023, 1, 1), date(2023, 12, 31))


def filter_to_period(
    fleet: Fleet, period: Period | None = None, default: Period = (None, None)
) -> Fleet:
    """Return the fleet with its telemetry and alarms filtered to each plant's period.

    ``period`` overrides the per-plant bounds, and ``default`` fills in unset bounds. Unlisted plants use the range
    that covers all listed plants' periods. Tables partitioned or indexed by ``plans.layout`` are pruned to the data
    that overlaps at least one plant's period; other tables are scanned in full.
    """
    periods = (
        Periods(tuple(period)) if period else Periods.of_plants(fleet.plants, default)
    )
    return Fleet(fleet.spark, partial(fleet.raw, periods=periods))


@dataclass(frozen=True)
class PreparedFleet:
    """A fleet's telemetry, cleaned once and materialized to shared storage for reuse by downstream analyses."""

    fleet: Fleet
    cleaned: CleanedTelemetry
    irradiance: DataFrame
    step_minutes: int


def prepare_fleet(fleet: Fleet, step_minutes: int = STEP_MINUTES) -> PreparedFleet:
    """Clean the fleet's telemetry and derive each plant's irradiance from it."""
    cleaned = clean_by_dataset(
        fleet.readings, fleet.inverter_data, fleet.string_data
    ).materialized()
    irradiance = materialize(
        align_signals(cleaned.readings, "irradiance"), "irradiance"
    )
    return PreparedFleet(fleet, cleaned, irradiance, step_minutes)


def _build_performance_tables(data: PreparedFleet) -> dict[str, DataFrame]:
    fleet, (readings, inverter_data, _) = data.fleet, data.cleaned
    plant_pr = partial(
        performance.plant_pr, readings, fleet.plants, step_minutes=data.step_minutes
    )
    return {
        "plant_pr": plant_pr(),
        "plant_pr_temp_corrected": plant_pr(temperature_corrected=True),
        "inverter_pr": performance.inverter_pr(
            inverter_data, fleet.inverters, data.irradiance
        ),
        "multi_azimuth_pr": performance.multi_azimuth_pr(
            inverter_data,
            fleet.inverters,
            readings,
            fleet.pyranometers,
            fleet.string_map,
        ),
    }


def _build_string_tables(data: PreparedFleet) -> dict[str, DataFrame]:
    string_data = data.cleaned.string_data
    string_map = data.fleet.string_map
    return {
        "string_underperformance": _compute_string_underperformance(
            string_data, string_map, data.step_minutes
        ),
        "string_pr": performance.string_pr(string_data, string_map, data.irradiance),
    }


def _compute_string_underperformance(
    string_data: DataFrame, string_map: DataFrame, step_minutes: int
) -> DataFrame:
    return faults.string_underperformance(
        string_data, string_map, max_hits=faults.FAULT_MINUTES // step_minutes
    )


def _build_clipping_tables(data: PreparedFleet) -> dict[str, DataFrame]:
    fleet, (_, inverter_data, string_data) = data.fleet, data.cleaned
    return {
        "inverter_clipping": losses.inverter_clipping(
            inverter_data, fleet.inverters, data.irradiance
        ),
        "mppt_clipping": losses.mppt_clipping(string_data, fleet.string_map).inputs,
    }


def _build_downtime_tables(data: PreparedFleet) -> dict[str, DataFrame]:
    down_samples = losses.down_samples(data.cleaned.readings, data.irradiance)
    step = data.step_minutes
    return {
        "status_downtime": losses.status_downtime(
            down_samples, data.irradiance, step_minutes=step
        ),
        "downtime_events": losses.downtime_events(down_samples, step),
        "alarm_downtime": losses.alarm_downtime(
            data.fleet.alarms, data.irradiance, data.fleet.plants, step
        ),
    }


def _build_overview_tables(data: PreparedFleet) -> dict[str, DataFrame]:
    readings = data.cleaned.readings
    step = data.step_minutes
    return {
        "data_quality_report": quality.data_quality_report(data.cleaned),
        "monthly_summary": aggregation.monthly_summary(readings, step_minutes=step),
        "performance_summary": aggregation.performance_summary(
            readings, step_minutes=step
        ),
        "channel_availability": quality.channel_availability(
            readings, step_minutes=step
        ),
        "dataset_availability": quality.dataset_availability(
            readings, step_minutes=step
        ),
    }


ANALYSES: dict[str, Callable[[PreparedFleet], dict[str, DataFrame]]] = {
    "performance": _build_performance_tables,
    "strings": _build_string_tables,
    "clipping": _build_clipping_tables,
    "downtime": _build_downtime_tables,
}


class PlantAnalysis(NamedTuple):
    """Result tables keyed by name, and a summary with one row of KPIs per plant."""

    tables: dict[str, DataFrame]
    summary: DataFrame


def run_plant_analysis(
    fleet: Fleet,
    output_folder: str | None = None,
    analyses: Sequence[str] = tuple(ANALYSES),
    period: Period | None = None,
    step_minutes: int = STEP_MINUTES,
    *,
    export_cleaned: bool = False,
) -> PlantAnalysis:
    """Clean the telemetry for each plant's period, run the selected ``ANALYSES``, and compute summaries and quality.

    If ``output_folder`` is set, every table is written there as Parquet, and the monthly summary is also written as
    CSV partitioned by dataset; ``export_cleaned`` also writes the cleaned telemetry. Otherwise the tables stay lazy.
    ``step_minutes`` is the sampling interval used to compute energy, durations and availability.
    """
    if unknown := [name for name in analyses if name not in ANALYSES]:
        raise ValueError(f"Unknown analyses: {', '.join(unknown)}")
    fleet = filter_to_period(fleet, period)
    if "downtime" in analyses:
        # Loading the alarms table validates its schema, so do it now to fail fast before the slow cleaning step.
        fleet.table("alarms")
    spark = fleet.spark

    def run_builder(
        builder: Callable[[PreparedFleet], dict[str, DataFrame]], data: PreparedFleet
    ) -> dict[str, DataFrame]:
        return (
            builder(data)
            if output_folder is None
            else publish_tables(spark, builder(data), output_folder)
        )

    with (
        nullcontext() if output_folder is None else scratch_scope(spark)
    ), releasing_shuffles(spark):
        data = prepare_fleet(fleet, step_minutes)
        builders = {
            "overview": _build_overview_tables,
            **{name: ANALYSES[name] for name in analyses},
        }
        results = run_concurrently(
            spark,
            {
                name: partial(run_builder, builder, data)
                for name, builder in builders.items()
            },
        )
        if export_cleaned and output_folder is not None:
            export_results(
                spark,
                {},
                output_folder,
                ["parquet"],
                cleaned=data.cleaned.without_raw_values(),
            )
    tables = {name: df for result in results.values() for name, df in result.items()}
    summary = _compute_plant_kpis(fleet.plants, tables)
    if output_folder is not None:
        csv_path = f"{output_folder}/monthly_summary.csv"
        write_table(
            tables["monthly_summary"],
            csv_path,
            mode="overwrite",
            partition_by=["dataset"],
        )
        summary = publish_tables(spark, {"summary": summary}, output_folder)["summary"]
    return PlantAnalysis(tables, summary)


def _compute_plant_kpis(plants: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Aggregate the result tables into one row of KPIs per plant, skipping KPIs whose table was not computed."""
    kpi_specs = {
        "energy_kwh": ("monthly_summary", assessment.metered_kwh()),
        "mean_monthly_pr": ("plant_pr", performance.mean_positive_pr("month")),
        "mean_inverter_pr": ("inverter_pr", avg("pr")),
        "mean_string_pr": ("string_pr", avg("pr")),
        "string_fault_days": ("string_underperformance", count_if("faulty")),
        "clipping_inverters": ("inverter_clipping", count("*")),
        "clipping_mppts": ("mppt_clipping", count("*")),
        "down_hours": ("status_downtime", F.sum("down_hours")),
        "alarm_lost_kwh": ("alarm_downtime", F.sum("lost_energy_kwh")),
        "quality_score": ("dataset_availability", F.max("quality_score")),
    }
    kpi_dfs = [
        tables[table].groupBy("plant_id").agg(agg_expr.alias(name))
        for name, (table, agg_expr) in kpi_specs.items()
        if table in tables
    ]
    summary = assessment.join_plant_metrics(plants.select("plant_id"), kpi_dfs)
    return summary.fillna(
        0, [name for name, dtype in summary.dtypes if dtype == "bigint"]
    )


def run_quick_assessment(
    fleet: Fleet, period: Period | None = None, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Compute each plant's monthly energy and PR and its overall KPIs, using only cleaned meter and irradiance data."""
    fleet = filter_to_period(fleet, period, DEFAULT_ASSESSMENT_PERIOD)
    cleaned = clean_readings_by_name(
        filter_datasets(fleet.readings, "meter", "irradiance")
    )
    readings = materialize(cleaned.drop("raw_reading"), "readings")
    plant_pr = performance.plant_pr(
        readings, fleet.plants, ("day", "month"), step_minutes=step_minutes
    )
    monthly_summary = aggregation.monthly_summary(readings, step_minutes=step_minutes)
    availability = quality.dataset_availability(readings, step_minutes=step_minutes)
    return assessment.compute_monthly_health(
        fleet.plants, monthly_summary, plant_pr, availability
    )


class FaultInvestigation(NamedTuple):
    """Diagnostic tables for the focus equipment, with methods to derive findings and recommendations."""

    plants: DataFrame
    cleaned: CleanedTelemetry
    monthly_pr: DataFrame
    faulty_string_days: DataFrame
    clipping: DataFrame
    alarm_losses: DataFrame

    def findings(self) -> DataFrame:
        """Return all findings in a single table."""
        return assessment.build_fault_findings(
            self.monthly_pr, self.faulty_string_days, self.clipping, self.alarm_losses
        )

    def recommendations(self) -> DataFrame:
        """Return the maintenance recommendations for the period."""
        completeness = quality.data_quality_report(self.cleaned)
        return assessment.maintenance_recommendations(
            self.plants,
            completeness,
            self.clipping,
            self.monthly_pr,
            self.faulty_string_days,
        )


def run_fault_investigation(
    fleet: Fleet,
    period: Period | None = None,
    focus: Sequence[str] | None = None,
    step_minutes: int = STEP_MINUTES,
) -> FaultInvestigation:
    """Detect string faults, clipping, downtime and low PR in the cleaned telemetry for each plant's period.

    ``focus`` lists inverters and overrides every plant's ``focus_equipment``. It filters only the reported results,
    not the baseline data that the equipment is compared against.
    """
    fleet = filter_to_period(fleet, period)
    plants = fleet.plants
    if focus is not None:
        plants = plants.withColumn(
            "focus_equipment", lit(list(focus)).cast("array<string>")
        )
    filter_to_focus = partial(
        assessment.in_focus, plants=plants, inverters=fleet.inverters
    )
    alarms = filter_to_focus(fleet.alarms, "alarm_id", keep_plant_wide=True)
    cleaned = clean_by_dataset(fleet.readings, fleet.inverter_data, fleet.string_data)
    faulty = _compute_string_underperformance(
        cleaned.string_data, fleet.string_map, step_minutes
    ).filter("faulty")
    with_inverter = lookup_join(
        faulty,
        fleet.string_map.select("string_id", "inverter_id"),
        ["string_id"],
        spread="report_day",
    )
    reused_tables = {
        "sensors": filter_datasets(cleaned.readings, "meter", "irradiance").drop(
            "raw_reading"
        ),
        "string_days": filter_to_focus(with_inverter, "string_id"),
    }
    sensors, string_days = materialize_all(fleet.spark, reused_tables).values()
    return FaultInvestigation(
        plants,
        cleaned,
        performance.plant_pr(sensors, plants, ["month"]).join(
            plants, "plant_id", "left_semi"
        ),
        string_days,
        filter_to_focus(
            losses.clipping_shares(cleaned.inverter_data, fleet.inverters),
            "inverter_id",
        ),
        losses.alarm_downtime(
            alarms, align_signals(sensors, "irradiance"), plants, step_minutes
        ),
    )
