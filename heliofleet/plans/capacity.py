"""Capacity analysis: installed capacity, working capacity and utilisation."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from heliofleet.operators import capacity
from heliofleet.operators.signals import filter_daylight
from heliofleet.sources.fleet import Fleet


class CapacityAnalysis(NamedTuple):
    """Metrics per plant, working strings and capacity per equipment unit, and utilisation per inverter."""

    plants: DataFrame
    units: DataFrame
    inverters: DataFrame


def run_capacity_analysis(
    fleet: Fleet, *, daylight_only: bool = False
) -> CapacityAnalysis:
    """Analyse capacity, detecting working strings by current. ``daylight_only`` excludes night samples from detection."""
    currents = (
        filter_daylight(fleet.string_data, fleet.irradiance)
        if daylight_only
        else fleet.string_data
    )
    units = capacity.compute_capacity_by_level(
        capacity.working_strings(currents), fleet.string_map, fleet.plants
    )
    return CapacityAnalysis(
        capacity.with_capacity_factor(
            capacity.compute_equipment_statistics(units, fleet.plants), fleet.readings
        ),
        units,
        capacity.compute_inverter_utilization(fleet.inverter_data, fleet.inverters),
    )
