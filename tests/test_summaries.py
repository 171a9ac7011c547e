"""Unit tests for resampling, data quality checks and report formatting, using hand-computed expected values."""

from datetime import date

import pytest
from pytest import approx

from heliofleet.operators import quality, reports
from tests.support import at, readings, table, values

DAY = [...] * 287


def test_gap_spans_first_to_last_missing_point(spark):
    timestamps = [at(0), at(1), at(2.5), at(5), at(7.5)]
    df = table(
        spark,
        "plant_id bigint, dataset string, ts timestamp_ntz",
        [(1, "meter", ts) for ts in timestamps],
    )
    gaps = values(
        quality.data_gaps(df),
        "start_ts",
        "end_ts",
        "missing_points",
        "duration_s",
        by=["start_ts"],
    )
    assert gaps == [(at(2), at(4), 3, 900), (at(6), at(7), 2, 600)]


def test_availability_uses_per_dataset_sampling_interval(spark):
    readings_df = readings(
        spark, meter={"a": [1] * 72 + [None]}, soiling={"a": [1] * 30}
    )
    daily_df = quality.channel_availability(readings_df, ["day"])
    assert values(daily_df, "n_expected", "availability_pct", by=["dataset"]) == [
        (288, 25),
        (24, 100),
    ]


def test_coverage_includes_days_without_readings(spark):
    daily_df = quality.compute_sensor_coverage(
        readings(spark, irradiance={"a": [1, *DAY, ..., *DAY, 1]})
    ).filter("resolution = 'day'")
    expected = [
        (date(2024, 1, 1), 288, 1),
        (date(2024, 1, 2), 288, 0),
        (date(2024, 1, 3), 1, 1),
    ]
    assert (
        values(daily_df, "period_start", "n_expected", "n_values", by=["period_start"])
        == expected
    )


def test_validates_timestamp_order_across_sparse_row_ids(spark):
    rows = [
        (1, 1, at(5)),
        (1, 10**6, None),
        (1, 10**12, at(4)),
        (2, 2, at(1)),
        (2, 2, at(1)),
        (2, 10**9, at(2)),
    ]
    report_df = quality.validate_timeline(
        table(spark, "id int, row_id bigint, ts timestamp_ntz", rows), ["id"]
    )
    assert values(report_df, "n_rows", "n_backward", "verdict", by=["id"]) == [
        (3, 1, "missing_ts"),
        (2, 0, "valid"),
    ]


def test_flattens_deeply_nested_columns(spark):
    schema = (
        "id int, top double, a struct<b: map<string, struct<c: array<int>, d: double>>>"
    )
    nested_df = table(
        spark,
        schema,
        [
            (1, None, {"b": [("k", {"c": [4, 5], "d": None}), ("gone", None)]}),
            (2, 1.5, None),
        ],
    )
    flat_rows = values(
        reports.flatten_results(nested_df, ["id"]),
        "metric",
        "amount",
        by=["id", "metric"],
    )
    assert flat_rows == [
        ("a_b_k_c_0", 4),
        ("a_b_k_c_1", 5),
        ("a_b_k_d", None),
        ("top", None),
        ("top", 1.5),
    ]
    assert reports.flatten_columns(nested_df).columns == ["id", "top", "a_b"]


def test_report_summary_skips_empty_sections(spark):
    faults_df = table(
        spark,
        "plant_id bigint, item string, amount double",
        [(1, "a", 1.0), (1, "b", 4.0)],
    )
    report_df = reports.build_combined_report(
        {"faults": faults_df, "temperature": faults_df.limit(0)}, "annual", at(0)
    )
    rows = values(
        report_df,
        "report_section",
        "item",
        "median_value",
        by=["report_section", "item"],
    )
    assert rows[2:] == [
        ("Metadata", "annual", None),
        ("Summary", "Fault_Analysis", approx(2.5)),
    ]
