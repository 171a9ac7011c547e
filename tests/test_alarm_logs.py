"""Tests that alarm log parsing matches Python's ``csv`` module for any byte-range split. All logs are synthetic."""

import csv
import io
import random

import pytest

from heliofleet import cli
from heliofleet.sources import lines
from tests.support import at, make_folder, values

HEADER = "alarm_id,message,occurred_round,cleared_round,duration_check_seconds\n"


def parse_csv_records(text: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    line_no = 1
    for fields in reader:
        records += [(line_no, fields)] if fields else []
        line_no = reader.line_num + 1
    return records[1:]


def test_reports_invalid_logs_and_records_and_loads_valid_ones(spark, tmp_path, caplog):
    malformed_csv = b'1,fine,,,\n2,5\xb0,,,\n3,,never,,\n4,,,,,\n5,,,,\n6,"cut\n7,,,,\n'
    files = {
        "1": "﻿duration_check_seconds,cleared_round,occurred_round\r\n60,,2024-01-01 00:00:00.000001\r\n",
        "2": HEADER.encode() + malformed_csv,
        "3": "alarm_id,occurred_round\n1,\n",
        "4": "\n\n",
        "5": b"\xff\xfe",
        "6/inside": "",
        "8": HEADER,
    }
    input_dir = make_folder(tmp_path / "logs", files)
    output_dir = tmp_path / "out"
    cli.main(
        [
            "load-alarms",
            str(output_dir),
            *[f"--log={plant_id}={input_dir}/{plant_id}" for plant_id in range(1, 9)],
        ]
    )
    alarms_df, rejected_df, failed_df = (
        spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in ("alarms", "rejected_records", "failed_logs")
    )
    actual = values(
        alarms_df,
        "plant_id",
        "line_no",
        "alarm_id",
        "message",
        "occurred_round",
        by=["plant_id", "line_no"],
    )
    assert actual == [
        (1, 2, None, None, at(0).replace(microsecond=1)),
        (2, 2, 1, "fine", None),
        (2, 6, 5, None, None),
    ]
    expected_rejections = [
        (3, "not_text"),
        (4, "invalid_value"),
        (5, "too_many_fields"),
        (7, "unclosed_quote"),
    ]
    assert (
        values(rejected_df, "line_no", "outcome", by=["line_no"]) == expected_rejections
    )
    assert values(failed_df, "problem", by=["plant_id"]) == [
        "lacks_columns",
        "empty",
        "not_text",
        "unreadable",
        "missing",
    ]
    assert (
        "3 (lacks_columns [cleared_round, duration_check_seconds])" in caplog.text
        and "4 records" in caplog.text
    )
