"""Unit tests for the performance, fault, loss and capacity operators, using hand-computed expected values."""

from collections.abc import Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pytest import approx

from heliofleet.operators import capacity, faults, performance
from heliofleet.operators.signals import align_signals
from heliofleet.schemas import TABLE_SCHEMAS
from tests.support import at, readings, table, values


def light(spark, irradiance_values: Sequence) -> DataFrame:
    return align_signals(
        readings(spark, irradiance={"a": irradiance_values}), "irradiance"
    )


def make_telemetry(
    spark, name: str, column: str, *device_series: Sequence
) -> DataFrame:
    """Build single-metric telemetry for plant 1's strings or inverters, with device IDs starting at 0."""
    id_column = name.replace("data", "id")
    rows = [
        {"plant_id": 1, id_column: device_id, "ts": at(step), column: value}
        for device_id, series in enumerate(device_series)
        for step, value in enumerate(series)
    ]
    return table(spark, TABLE_SCHEMAS[name], rows)


def make_dimension_table(spark, name: str, *rows: dict) -> DataFrame:
    return table(spark, TABLE_SCHEMAS[name], [{"plant_id": 1} | row for row in rows])


def test_daily_plant_pr_is_ratio_of_sums(spark):
    readings_df = readings(
        spark, meter={"a": [400, 900, None, 5]}, irradiance={"a": [500, 1000, 0, None]}
    )
    pr_df = performance.plant_pr(
        readings_df,
        make_dimension_table(spark, "plants", {"dc_capacity_kw": 1.0}),
        ["sample", "day"],
    )
    assert values(pr_df, "pr", by=["resolution", "period_start"]) == approx(
        [1300 / 1500, 0.8, 0.9, 0]
    )


def test_high_module_temperature_lowers_reference_energy(spark):
    readings_df = readings(
        spark, meter={"a": [720_000]}, irradiance={"a": [1000]}, temperature={"a": [50]}
    )
    pr_df = performance.plant_pr(
        readings_df,
        make_dimension_table(spark, "plants"),
        ["month"],
        temperature_corrected=True,
        step_minutes=15,
    )
    assert values(pr_df, "energy_kwh", "pr", by=["period_start"]) == [
        approx((180, 0.8))
    ]


@pytest.mark.parametrize(
    ("daylight_only", "expected"), [(False, 1.7 / 3), (True, 0.85)]
)
def test_daily_string_pr_is_mean_of_ratios(spark, daylight_only, expected):
    string_data_df = make_telemetry(
        spark, "string_data", "dc_current_a", [4, 9, 0]
    ).withColumn("power_kw", col("dc_current_a"))
    string_map_df = make_dimension_table(
        spark, "string_map", {"string_id": 0, "capacity_kw": 10.0}
    )
    options = {"daylight_only": daylight_only, "power_column": "power_kw"}
    daily_pr_df = performance.string_pr(
        string_data_df, string_map_df, light(spark, [500, 1000, 0]), "day", **options
    )
    assert values(daily_pr_df, "pr", by=["report_day"]) == approx([expected])


def test_pr_is_clipped_at_zero_irradiance(spark):
    power_df = make_telemetry(spark, "inverter_data", "ac_power_kw", [5, 0, -5, 5])
    inverters_df = make_dimension_table(
        spark, "inverters", {"inverter_id": 0, "capacity_kw": 10.0}
    )
    metrics_df = performance.compute_performance_metrics(
        power_df, inverters_df, light(spark, [0, 0, 0]), ["sample"]
    )
    assert values(metrics_df, "pr", by=["period_start"]) == [2, None, 0, None]


def test_detects_inverter_faults_against_predicted_power(spark):
    power_df = make_telemetry(
        spark, "inverter_data", "ac_power_kw", [8, 7.9, 12, 12.1]
    ).withColumn("predicted", lit(10.0))
    periods_df = faults.inverter_fault_periods(
        power_df,
        make_dimension_table(spark, "inverters"),
        light(spark, []),
        expected_column="predicted",
    )
    assert values(periods_df, "kind", "start_ts", by=["start_ts"]) == [
        ("low_power", at(1)),
        ("high_power", at(3)),
    ]


def test_daily_string_fault_threshold_is_43_hits(spark):
    healthy_currents = [8.0] * 50
    currents_df = make_telemetry(
        spark,
        "string_data",
        "dc_current_a",
        *[healthy_currents] * 3,
        [1] * 42 + [8] * 8,
        [1] * 43,
        [0] * 50,
    )
    string_map_rows = [
        {"string_id": n, "string_name": f"U0001_CB01.{n}", "working": int(n < 5)}
        for n in range(6)
    ]
    daily_df = faults.string_underperformance(
        currents_df, make_dimension_table(spark, "string_map", *string_map_rows)
    )
    assert values(daily_df, "hits", "faulty", by=["string_id"])[2:] == [
        (0, False),
        (42, False),
        (43, True),
        (0, False),
    ]


def test_working_string_requires_min_samples_and_majority_in_range(spark):
    currents_df = make_telemetry(
        spark,
        "string_data",
        "dc_current_a",
        [0.5] * 50 + [0] * 50,
        [30] * 51 + [0] * 49,
        [5] * 99,
    )
    assert values(capacity.working_strings(currents_df), "works", by=["string_id"]) == [
        False,
        True,
        False,
    ]


def test_infers_paired_strings_from_peak_current(spark):
    currents_df = make_telemetry(
        spark, "string_data", "dc_current_a", [18, 30], [17], [9], [3], [1]
    )
    assert values(
        capacity.infer_working_channels(currents_df),
        "peak_a",
        "n_strings",
        by=["string_id"],
    ) == [(18, 2), (17, 2), (9, 1)]


@pytest.mark.parametrize(
    ("rating_kw", "expected"), [(None, [10, 75]), (60.0, [10, 50])]
)
def test_unrated_inverter_utilization_falls_back_to_given_rating_or_peak_power(
    spark, rating_kw, expected
):
    power_df = make_telemetry(spark, "inverter_data", "ac_power_kw", [20, 40], [20, 40])
    inverters_df = make_dimension_table(
        spark, "inverters", {"inverter_id": 0, "power_limit_kw": 300.0}
    )
    assert (
        values(
            capacity.compute_inverter_utilization(power_df, inverters_df, rating_kw),
            "utilization_pct",
            by=["inverter_id"],
        )
        == expected
    )
