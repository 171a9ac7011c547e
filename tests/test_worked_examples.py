"""Hand-calculated examples covering the boundary conditions of each rule. All plants and readings are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pytest import approx

from heliofleet import Fleet
from heliofleet.functions.clock import timestamp_literal
from heliofleet.models.regression import filter_healthy_samples
from heliofleet.operators import (
    assessment,
    capacity,
    channels,
    faults,
    performance,
    quality,
    signals,
)
from heliofleet.operators.cleaning import clean_by_dataset
from heliofleet.plans import analysis
from heliofleet.schemas import SERIES_KEYS, TABLE_SCHEMAS
from tests.support import at, readings, table, values

RATIOS_SCHEMA = (
    "plant_id bigint, resolution string, period_start timestamp_ntz, pr double"
)
STRING_DAYS_SCHEMA = (
    "plant_id bigint, string_id bigint, report_day date, faulty boolean"
)
JANUARY_PERIOD = {"period_start": date(2024, 1, 1), "period_end": date(2024, 1, 31)}


def make_device_telemetry(
    spark: SparkSession, name: str, **columns: dict[object, Sequence]
) -> DataFrame:
    """Build 5-minute telemetry for plant 1 from one series per column and device. Use ``...`` to omit a sample."""
    rows: dict[tuple, dict] = {}
    for column, by_device in columns.items():
        for device, series in by_device.items():
            for step, value in enumerate(series):
                if value is not ...:
                    base_row = {
                        "plant_id": 1,
                        SERIES_KEYS[name][-1]: device,
                        "ts": at(step),
                    }
                    rows.setdefault((device, step), base_row)[column] = value
    return table(spark, TABLE_SCHEMAS[name], rows.values()).drop(
        "row_id", "received_at"
    )


def make_dimension_table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a dimension table for plant 1, assigning sequential IDs starting at 1."""
    key = TABLE_SCHEMAS[name].split()[0]
    return table(
        spark,
        TABLE_SCHEMAS[name],
        [{"plant_id": 1, key: row_id} | row for row_id, row in enumerate(rows, 1)],
    )


def light(spark: SparkSession, *levels: float | None) -> DataFrame:
    return signals.align_signals(
        readings(spark, irradiance={"g": levels}), "irradiance"
    )


def make_performance_ratios(
    spark: SparkSession, resolution: str, *plants: Sequence[float]
) -> DataFrame:
    rows = [
        (plant, resolution, at(288 * day), pr)
        for plant, prs in enumerate(plants, 1)
        for day, pr in enumerate(prs)
    ]
    return table(spark, RATIOS_SCHEMA, rows)


def test_hierarchy_uses_long_mppt_prefix_from_15_character_names(spark):
    rows = [
        {"string_name": name} for name in ("U0007_CB01.M02.", "U0007_CB01B.34", "short")
    ]
    result = capacity.derive_hierarchy(make_dimension_table(spark, "string_map", *rows))
    assert values(result, "mppt", "box", "device", by=["string_id"]) == [
        ("U0007_CB01.M02", "U0007_CB01", "U0007"),
        ("U0007_CB01B", "U0007_CB01", "U0007"),
        ("short", "short", "short"),
    ]


def test_pr_distribution_assigns_edge_values_to_upper_bin(spark):
    result = performance.compute_pr_distribution(
        make_performance_ratios(spark, "day", [0, 0.58, 0.14, 0.5799999, 1], [0.7, 0.7])
    )
    assert values(
        result, "bin_no", "bin_low", "bin_high", "n_days", by=["plant_id", "bin_no"]
    ) == [
        (1, 0, 0.02, 1),
        (8, 0.14, 0.16, 1),
        (29, 0.56, 0.58, 1),
        (30, 0.58, 0.6, 1),
        (50, 0.98, 1, 1),
        (1, 0.7, 0.7, 2),
    ]


def test_pr_statistics_exclude_non_positive_values_and_interpolate_percentiles(spark):
    result = performance.compute_pr_statistics(
        make_performance_ratios(spark, "day", [0, -1, 0.2, 0.4, 0.9])
    )
    columns = ["n_values", "mean_pr", "median_pr", "std_pr", "p25", "p75", "p90"]
    assert values(result, *columns, by=["plant_id"]) == [
        approx((3, 0.5, 0.4, 0.13**0.5, 0.3, 0.65, 0.8))
    ]


def test_target_comparison_weights_inverters_equally(spark):
    samples = table(
        spark,
        "plant_id bigint, inverter_id bigint, pr double",
        [(1, 1, 0.5)] * 3 + [(1, 2, 0.9)],
    )
    result = performance.compare_to_targets(
        samples,
        make_dimension_table(spark, "plants", {"benchmark_pr": 0.8, "expected_pr": 0}),
    )
    assert values(result, *result.columns[1:], by=["plant_id"]) == [
        approx((2, 0.7, -0.1, -12.5, -0.7, None))
    ]


def test_inverter_pr_is_zero_without_reference_and_null_without_power(spark):
    power = make_device_telemetry(
        spark, "inverter_data", ac_power_kw={1: [40, 40, 40, None], 2: [1]}
    )
    inverters = make_dimension_table(spark, "inverters", {"capacity_kw": 100})
    result = performance.inverter_pr(power, inverters, light(spark, 500, 0, None, 9))
    assert values(result, "reference_kw", "pr") == [
        (50, 0.8),
        (0, 0),
        (None, 0),
        (0.9, None),
    ]


def test_string_normalized_pr_requires_irradiance_above_50(spark):
    power = make_device_telemetry(
        spark, "inverter_data", ac_power_kw={1: [9, 20], 2: [9, 60]}
    )
    inverters = make_dimension_table(
        spark, "inverters", {"string_count": 2}, {"string_count": 3}
    )
    result = performance.compute_string_normalized_pr(
        power, inverters, light(spark, 50, 100)
    )
    assert values(result, "n_samples", "ratio", by=["unit_level", "unit_id"]) == [
        (1, 0.1),
        (1, 0.2),
        (1, 0.16),
    ]


def test_exactly_10_percent_of_peer_max_or_expected_is_not_flagged_low(spark):
    irradiance = light(spark, 500, 500, 50)
    currents = make_device_telemetry(
        spark, "string_data", dc_current_a={1: [10, 10, 10], 2: [1, 0.99, 0], 3: [0.5]}
    )
    strings = make_dimension_table(
        spark, "string_map", *[{"string_name": name} for name in ("A_1", "A_2", "B_1")]
    )
    low_current = faults.flag_string_low_current(currents, strings, irradiance).filter(
        "is_low"
    )
    assert values(low_current, "string_id", "ts") == [(2, at(1))]
    power = make_device_telemetry(
        spark, "inverter_data", ac_power_kw={1: [5, 4.9, 0], 2: [0.49, 0.5, 0]}
    )
    low_power = faults.flag_inverter_low_power(
        power,
        make_dimension_table(spark, "inverters", {"capacity_kw": 100}),
        irradiance,
    ).filter("is_low")
    assert values(low_power, "inverter_id", "basis", "expected_kw") == [
        (2, "peers", 5),
        (1, "capacity", 50),
    ]


def test_deviation_period_spans_low_irradiance_samples(spark):
    currents = make_device_telemetry(
        spark,
        "string_data",
        dc_current_a={1: [10] * 5, 2: [10] * 5, 3: [8, 7, 10, 5, 10]},
    )
    result = faults.string_deviation_faults(
        currents, light(spark, 100, 100, 99, 100, 100)
    )
    columns = [
        "string_id",
        "measure",
        "start_ts",
        "end_ts",
        "max_deviation",
        "fault_pct",
    ]
    assert values(result, *columns, by=["start_ts"]) == [
        (3, "current", at(1), at(4), 0.5, 50)
    ]


def test_current_spread_of_exactly_15_percent_is_not_an_imbalance(spark):
    currents = make_device_telemetry(
        spark,
        "inverter_data",
        dc_current_a={1: [85, 84, 84, 9], 2: [100] * 3, 3: [115, 116, 116]},
    )
    assert values(
        faults.current_imbalance(currents), "start_ts", "duration_s", by=["start_ts"]
    ) == [(at(1), 600)]


def test_tracker_is_stuck_after_1800_seconds_but_not_1500(spark):
    angles = make_device_telemetry(
        spark, "tracker_data", angle_deg={"brief": [1] * 6 + [2], "long": [1] * 7 + [2]}
    )
    assert values(
        faults.detect_stuck_trackers(angles),
        "tracker",
        "start_ts",
        "duration_s",
        by=["tracker"],
    ) == [("long", at(1), 1800)]


def test_tracker_tolerance_includes_5_degree_error_and_90_percent_of_median_power(
    spark,
):
    angle = {"a": [5, 5.5, 0, 0]}
    expected_angle = {"a": [0] * 4}
    power = {"a": [10] * 4, "b": [10] * 4, "c": [9, 9, 8.9, 8.9]}
    result = faults.detect_tracker_deviations(
        make_device_telemetry(
            spark,
            "tracker_data",
            angle_deg=angle,
            expected_deg=expected_angle,
            power_kw=power,
        )
    )
    assert values(result, "tracker", "kind", "start_ts", "end_ts", by=["tracker"]) == [
        ("a", "angle", at(1), at(2)),
        ("c", "power", at(2), at(3)),
    ]


def test_alert_level_is_warning_at_four_fault_periods_and_danger_at_five(spark):
    voltages = make_device_telemetry(
        spark, "inverter_data", dc_voltage_v={1: [399, 400] * 4 + [1001, 1000]}
    )
    summary = faults.summarize_faults(
        voltages, make_dimension_table(spark, "inverters"), light(spark)
    )
    result = summary.filter("kind RLIKE 'all|voltage|zero'")
    assert values(result, "kind", "n_periods", "alert_level", by=["kind"]) == [
        ("all", 5, "danger"),
        ("high_voltage", 1, "warning"),
        ("low_voltage", 4, "warning"),
        ("zero_output", 0, "success"),
    ]


def test_string_with_repeated_faults_is_counted_as_affected_once(spark):
    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]
    rows = [
        (1, 1, days[0], True),
        (1, 2, days[0], True),
        (1, 3, days[1], False),
        (1, 1, days[2], True),
    ]
    result = faults.count_string_faults(table(spark, STRING_DAYS_SCHEMA, rows))
    assert values(result, *result.columns[2:], by=["report_day"]) == [
        (2, 2, 3, 2),
        (0, 2, 3, 2),
        (1, 1, 3, 2),
    ]


def test_completeness_counts_missing_rows_and_values_removed_by_cleaning(spark):
    raw_readings = readings(
        spark, temperature={"a": [5, 101, ..., None], "b": [5]}, wind={"w": [1, 2]}
    )
    availability = quality.dataset_availability(raw_readings)
    assert values(
        availability, "n_expected", "availability_pct", "quality_score", by=["dataset"]
    ) == [
        (8, 37.5, 68.75),
        (2, 100, 68.75),
    ]
    cleaned = clean_by_dataset(
        raw_readings,
        make_device_telemetry(spark, "inverter_data"),
        make_device_telemetry(spark, "string_data"),
    )
    report = quality.data_quality_report(cleaned)
    assert values(
        report, "n_cells", "raw_missing", "clean_missing", by=["dataset"]
    ) == [(6, 3, 4), (2, 0, 0)]


def test_capacity_and_capacity_factor_are_derived_from_working_strings(spark):
    schema = "plant_id bigint, unit_level string, total_strings bigint, working_strings bigint"
    units = table(
        spark, schema, [(1, "box", 4, 4), (1, "box", 4, 1), (1, "device", 8, 5)]
    )
    statistics = capacity.compute_equipment_statistics(
        units, make_dimension_table(spark, "plants", {})
    )
    sensor_readings = readings(spark, meter={"m": [0, 30_000]}, irradiance={"g": [500]})
    result = capacity.with_capacity_factor(statistics, sensor_readings)
    assert values(result, *result.columns[1:], by=["plant_id"]) == [
        (8, 5, 62.5, 2, 2.5, 1, 4, 64, 40, 75)
    ]


def test_healthy_sample_bounds_are_exclusive(spark):
    rows = [
        (0, 0.8, 669, 669),
        (1, 0.7, 1, 1),
        (2, 0.93, 1, 1),
        (3, 0.8, 670, 1),
        (4, 0.8, 1, 670),
        (-1, 0.8, 1, 1),
    ]
    schema = "ts timestamp_ntz, pr double, ac_power_kw double, dc_power_kw double"
    assert values(
        filter_healthy_samples(
            table(spark, schema, [(at(step), *rest) for step, *rest in rows]), 1
        ),
        "ts",
    ) == [at(0)]


def test_date_spine_preserves_time_of_day_of_first_timestamp(spark):
    df = table(
        spark, "plant_id bigint, ts timestamp_ntz", [(1, at(12)), (1, at(2 * 288 + 11))]
    )
    assert values(signals.build_date_spine(df), "ts") == [
        datetime(2024, 1, 1, 1),
        datetime(2024, 1, 2, 1),
    ]


def test_union_sources_fills_missing_channel_readings_with_nulls(spark):
    result = signals.union_sources(
        readings(spark, meter={"a": [1]}), readings(spark, meter={"b": [..., 2]})
    )
    assert values(result, "reading", by=["ts", "channel"]) == [1, None, None, 2]


def test_assessments_at_threshold_values(spark):
    plants = make_dimension_table(spark, "plants", {}, {}, {})
    monthly_pr = make_performance_ratios(spark, "month", [0.75, 0], [0.68])
    availability = table(
        spark, "plant_id bigint, availability_pct double", [(2, 100), (2, 80)]
    )
    strings = table(spark, "plant_id bigint, works boolean", [(2, True), (2, False)])
    scores = assessment.compute_plant_health_score(
        plants, availability, monthly_pr, strings
    )
    assert values(scores, "health_score", by=["plant_id"]) == approx(
        [37.5 / 0.85, (90 + 80 + 50) / 3, 0]
    )

    string_days = table(
        spark,
        STRING_DAYS_SCHEMA,
        [(1, 1, date(2024, 1, 1), False), (2, 1, date(2024, 1, 1), True)],
    )
    deviations = assessment.find_performance_deviations(monthly_pr, string_days)
    assert values(deviations, *deviations.columns, by=["kind"]) == [
        (2, "low_pr", 0.68, "high"),
        (2, "string_faults", 1, "medium"),
    ]

    quality_rows = [(1, "r", "m", 80), (3, "r", "m", 79)]
    quality_report = table(
        spark,
        "plant_id bigint, origin string, dataset string, clean_pct double",
        quality_rows,
    )
    clipping = table(
        spark,
        "plant_id bigint, inverter_id bigint, clipped_pct double",
        [(1, 7, 5), (3, 8, 5.5)],
    )
    recommendations = assessment.maintenance_recommendations(
        plants, quality_report, clipping, monthly_pr, string_days
    )
    assert values(
        recommendations.filter("plant_id <> 2"),
        *recommendations.columns,
        by=["plant_id", "recommendation"],
    ) == [
        (1, "no_issues", "plant", None),
        (3, "clipping", "8", 5.5),
        (3, "data_quality", "r.m", 79),
    ]

    fault_summary = table(
        spark,
        "plant_id bigint, kind string, n_periods bigint",
        [(2, "all", 6), (2, "low_power", 4)],
    )
    daily_pr = make_performance_ratios(spark, "day", [], [0, 0.4, 0.8])
    comparison = assessment.fleet_comparison(
        plants, daily_pr, availability, fault_summary, string_days
    )
    assert values(
        comparison.filter("plant_id < 3"), *comparison.columns[3:], by=["plant_id"]
    ) == [
        (0, None, None, None, None, None, 0, 0),
        approx((3, 0.4, 0, 0.8, 0.4, 90, 6, 1)),
    ]


@pytest.fixture(scope="module")
def quarter_hour_fleet(spark) -> Fleet:
    """Build a fleet with one hour of 15-minute readings at a PR of 0.5 and one string that deviates for 15 steps."""
    sensor_readings = readings(
        spark,
        meter={"m": [500, 1000, 1500, 1000]},
        irradiance={"g": [100, 200, 300, 200]},
        status={"s": [0, 0, 1, 1]},
    )
    currents = make_device_telemetry(
        spark, "string_data", dc_current_a={1: [8] * 15, 2: [8] * 15, 3: [1] * 15}
    )
    alarm = {"occurred_round": at(0), "cleared_round": at(3)}
    tables = {
        "plants": make_dimension_table(
            spark, "plants", JANUARY_PERIOD | {"dc_capacity_kw": 10}
        ),
        "string_map": make_dimension_table(
            spark, "string_map", *[{"string_name": "U0001_CB01", "working": 1}] * 3
        ),
        "alarms": make_dimension_table(spark, "alarms", alarm),
    }
    return Fleet.from_sources(
        spark,
        tables
        | {
            "readings": stretch_to_15_minutes(sensor_readings),
            "string_data": stretch_to_15_minutes(currents),
        },
    )


def stretch_to_15_minutes(df: DataFrame) -> DataFrame:
    """Rescale timestamps from 5-minute to 15-minute intervals."""
    return df.withColumn("ts", df["ts"] + 2 * (df["ts"] - timestamp_literal(at(0))))


def test_plant_analysis_respects_sampling_interval(quarter_hour_fleet):
    summary = analysis.run_plant_analysis(quarter_hour_fleet, step_minutes=15).summary
    columns = [
        "energy_kwh",
        "mean_monthly_pr",
        "string_fault_days",
        "down_hours",
        "alarm_lost_kwh",
        "quality_score",
    ]
    assert values(summary, *columns, by=["plant_id"]) == [
        approx((1, 0.5, 1, 0.5, 0.75, 100))
    ]


def test_fault_investigation_respects_sampling_interval(quarter_hour_fleet):
    findings = analysis.run_fault_investigation(
        quarter_hour_fleet, step_minutes=15
    ).findings()
    assert values(findings, "kind", "subject_id", "amount", by=["kind"]) == [
        ("downtime", 1, 75),
        ("low_pr", 1, 0.5),
        ("string", 3, 1),
        ("string_faults", 1, 1),
    ]


def test_quick_assessment_integrates_15_minute_power_into_kwh(spark):
    raw_readings = readings(
        spark,
        meter_register={"Pac": [1] * 4, "Hz": [50]},
        satellite={"GHI": [100, ..., 400], "T": [3]},
    )
    sources = {
        "plants": make_dimension_table(
            spark, "plants", JANUARY_PERIOD | {"dc_capacity_kw": 10}
        ),
        "readings": channels.normalize_register_and_satellite(
            stretch_to_15_minutes(raw_readings)
        ),
    }
    health = analysis.run_quick_assessment(
        Fleet.from_sources(spark, sources), step_minutes=15
    )
    availability = (100 + 200 / 3) / 2
    assert values(
        health,
        "energy_kwh",
        "month_pr",
        "availability_pct",
        "health_score",
        by=["plant_id"],
    ) == [approx((1, 0.4, availability, (availability + 40 / 0.85) / 2))]
