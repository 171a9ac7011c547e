"""Tests for cleaning, fusion and alignment against hand-computed results."""

import math

import pytest
from pytest import approx

from heliofleet.operators import channels, cleaning, signals
from heliofleet.operators.deliveries import deduplicate_samples
from heliofleet.schemas import SENSOR_KEYS
from tests.support import at, readings, table, values

CHANNEL_SORT_KEYS = ["channel", "ts"]


def test_deduplication_keeps_first_record_even_if_invalid(spark):
    rows = [
        (2, 1, at(0), 5.0),
        (1, 1, at(0), math.nan),
        (3, 1, at(1), 7.0),
        (3, 1, at(1), 7.0),
        (4, 1, None, 9.0),
    ]
    input_df = table(
        spark, "row_id bigint, plant_id bigint, ts timestamp_ntz, reading double", rows
    )
    assert values(deduplicate_samples(input_df, ["plant_id"]), "row_id", "reading") == [
        (1, None),
        (3, 7.0),
    ]


@pytest.mark.parametrize(
    ("dataset", "given", "cleaned", "verdicts"),
    [
        (
            "irradiance",
            [-5, 0, 1500, 1501, None],
            [0, 0, 1500, None, None],
            "low ok ok high missing",
        ),
        ("temperature", [-21, -20, 70, 71], [None, -20, 70, None], "low ok ok high"),
        ("meter", [-1, 1e12], [0, 1e12], "low ok"),
    ],
)
def test_range_check_bounds_are_inclusive(spark, dataset, given, cleaned, verdicts):
    result_df = cleaning.clean_series(
        readings(spark, **{dataset: {"a": given}}, status={"b": [1]})
    )
    assert values(result_df, "cleaned", "range_check") == list(
        zip(cleaned, verdicts.split())
    )


def test_run_of_five_equal_values_flags_all_but_first_as_frozen(spark):
    series = {
        "four": [7] * 4,
        "gap": [7, 7, ..., 7, 7, 7],
        "null": [7, 7, 7, None, 7, 7, 7],
        "zero": [0] * 5,
    }
    input_df = readings(spark, meter=series)
    frozen_df = cleaning.flag_frozen(input_df, SENSOR_KEYS, "reading").filter("frozen")
    expected = [("gap", at(step)) for step in (1, 3, 4, 5)] + [
        ("zero", at(step)) for step in (1, 2, 3, 4)
    ]
    assert values(frozen_df, "channel", "ts", by=CHANNEL_SORT_KEYS) == expected
    short_run_df = cleaning.flag_frozen(
        input_df, SENSOR_KEYS, "reading", min_run=4, ignore_zero=True
    ).filter("frozen")
    assert (
        values(short_run_df, "channel", by=CHANNEL_SORT_KEYS)
        == ["four"] * 3 + ["gap"] * 4
    )


def test_cleaning_report_counts_nulls_before_removing_frozen_values(spark):
    input_df = readings(
        spark, irradiance={"a": [-5, 0, 1500, 1501, None], "b": [3] * 5}
    )
    report_df = cleaning.build_cleaning_report(cleaning.clean_series(input_df))
    columns = [
        "n_low",
        "n_high",
        "n_frozen",
        "n_null",
        "valid_pct",
        "dataset_valid_pct",
    ]
    assert values(report_df, *columns, by=["channel"]) == [
        (1, 1, 0, 2, 60, 80),
        (0, 0, 4, 0, 100, 80),
    ]


def test_first_matching_keyword_in_dataset_name_selects_cleaning_rule(spark):
    series = {"a": [-60, 90, 2000]}
    input_df = readings(
        spark,
        GTI_power=series,
        cell_temperature=series,
        dc_current=series,
        other=series,
        power=series,
    )
    cleaned = values(
        cleaning.clean_readings_by_name(input_df), "reading", by=["dataset", "ts"]
    )
    assert cleaned == [0, 90, None] + [None, 90, None] + [0, None, None] + [
        -60,
        90,
        2000,
    ] + [0, 90, 2000]


@pytest.mark.parametrize(
    ("method", "expected"),
    [("position", [10, 10, 20, 30, 40, 40]), ("time", [10, 10, 17.5, 25, 40, 40])],
)
def test_interpolates_by_position_or_time(spark, method, expected):
    input_df = readings(spark, wind_speed={"a": [None, 10, None, None, ..., 40, None]})
    assert values(signals.interpolate_readings(input_df, method), "filled") == approx(
        expected
    )


@pytest.mark.parametrize(
    ("method", "middle"), [("position", 15), ("time", 10), ("none", None)]
)
def test_alignment_drops_readings_not_on_reference_timeline(spark, method, middle):
    reference_df = readings(spark, meter={"m": [1, None, ..., 1]})
    secondary_df = readings(spark, satellite={"s": [0, ..., 999, 30]})
    assert values(
        signals.align_to_timeline(secondary_df, reference_df, method), "aligned"
    ) == approx([0, middle, 30])


def test_counter_is_cumulative_when_exactly_four_of_five_steps_increase(spark):
    counter = {"Total Yield": [10, 12, 15, 1, 4, 6]}
    datasets = channels.split_meter_registers(
        readings(spark, meter_register=counter | {"PAC": [3, 2], "Hz": [50]})
    )
    assert values(datasets["yield"], "amount") == [0, 2, 3, 0, 3, 2]
    assert values(datasets["power"], "amount", "differenced") == [
        (3, False),
        (2, False),
    ]
    assert datasets["energy"].isEmpty()
    mixed_datasets = channels.split_meter_registers(
        readings(spark, meter_register=counter | {"yield now": [2, 1]})
    )
    assert values(mixed_datasets["yield"], "amount", by=CHANNEL_SORT_KEYS) == [
        10,
        12,
        15,
        1,
        4,
        6,
        2,
        1,
    ]


def test_include_patterns_ignore_case_and_exclude_patterns_are_case_sensitive(spark):
    input_df = readings(
        spark,
        irradiance={
            name: [120]
            for name in ("GTI 1", "gti 2 WEST", "GTI 3 west", "GTI", "GHI 4")
        },
    )
    result_df = channels.convert_units(
        channels.filter_channels(input_df, ["gti", r"\d"], ["west"])
    )
    assert values(result_df, "channel", "converted", by=CHANNEL_SORT_KEYS) == [
        ("GTI 1", 10),
        ("gti 2 WEST", 10),
    ]


def test_union_sources_fills_missing_channels_with_nulls(spark):
    earlier_df = readings(spark, meter={"a": [1]})
    later_df = readings(spark, meter={"b": [..., 2]}, status={"c": [3]})
    assert values(
        signals.union_sources(earlier_df, later_df), "reading", by=CHANNEL_SORT_KEYS
    ) == [1, None, None, 2, 3]
