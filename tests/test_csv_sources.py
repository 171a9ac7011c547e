"""Tests that generic CSV sources load without silent data loss. All files, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest
from pytest import approx

from heliofleet import cli
from heliofleet.schemas import TABLE_SCHEMAS
from tests.support import at, make_folder, table, values

CELL_SORT_KEYS = ["source_id", "line_no", "column_no"]


def test_analyses_sensor_inverter_and_string_sources_end_to_end(spark, tmp_path):
    files = {
        "meter": f"t,M\n{at(0)},40000\n{at(0)},1\n{at(3)},40000\nsum,80000",
        "irradiance": f"t,G\n{at(0)},500\n{at(3)},500",
        "inverter_power": f"t,Inv A,unlisted\n{at(0)},49,1\n{at(3)},41,1",
        "string_current": f"t,S1\n{at(0)},5",
        "string_voltage": f"t,11\n{at(0)},400",
        "string_data": f"ts,dc_voltage_v,string_id,dc_current_a\n{at(3)},500,11,2",
    }
    dimension_rows = {
        "plants": {"dc_capacity_kw": 100},
        "inverters": {
            "inverter_id": 5,
            "inverter_name": "Inv A",
            "capacity_kw": 100,
            "power_limit_kw": 50,
        },
        "string_map": {"string_id": 11, "string_name": "S1", "capacity_kw": 5},
    }
    input_dir = make_folder(tmp_path, files)
    output_dir = tmp_path / "out"
    for name, row in dimension_rows.items():
        table(spark, TABLE_SCHEMAS[name], [row | {"plant_id": 1}]).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    cli.main(
        [
            "analyse-csv",
            input_dir,
            str(output_dir),
            "--step=15",
            *[f"--source=1:{name}={input_dir}/{name}" for name in files],
        ]
    )

    summary_df = spark.read.parquet(f"{output_dir}/summary.parquet")
    columns = [
        "energy_kwh",
        "mean_monthly_pr",
        "mean_inverter_pr",
        "mean_string_pr",
        "clipping_inverters",
    ]
    assert values(summary_df, *columns, by=["plant_id"]) == [
        approx((20, 0.8, 0.9, 0.6, 1))
    ]
    assert values(
        spark.read.parquet(f"{output_dir}/rejected_lines.parquet"),
        "line_no",
        by=["line_no"],
    ) == [5]
    metadata_jsonl = "".join(
        path.read_text()
        for path in output_dir.glob("cleaned_data/metadata.json/part-*")
    )
    metadata_by_name = {
        entry["name"]: entry for entry in map(json.loads, metadata_jsonl.splitlines())
    }
    string_data_df = spark.read.parquet(
        f"{output_dir}/cleaned_data/string_data_cleaned.parquet"
    )
    assert string_data_df.columns == [
        "plant_id",
        "string_id",
        "ts",
        "dc_current_a",
        "dc_voltage_v",
    ]
    expected = {"n_rows": 2, "n_columns": 5, "types": dict(string_data_df.dtypes)}
    assert {
        key: metadata_by_name["string_data_cleaned"][key] for key in expected
    } == expected
