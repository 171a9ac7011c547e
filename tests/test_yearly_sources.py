"""Tests for loading archives by each plant's year range. All files, including the corrupt ones, are synthetic."""

from datetime import date

from heliofleet import cli
from heliofleet.plans.yearly_sources import load_yearly_sources
from tests.support import make_folder, table, values

PLANTS_SCHEMA = "plant_id bigint, period_start date, period_end date"


def archive(year: int, value: int) -> str:
    return f"ts,A\n{year}-06-01 00:00:00,{value}\ncut"


def test_loads_per_plant_year_range_and_reports_failure_reasons(
    spark, tmp_path, caplog
):
    files = {
        f"{plant}/{year}/a.csv": archive(year, plant)
        for plant in (1, 2)
        for year in (2020, 2021, 2024)
    }
    files |= {
        "1/2021/b.csv": b"ts,A\n2019-01-01 00:00:00,5\n2019-01-02 00:00:00,5\xb0\ncut",
        "1/2022/blank.csv": "\n",
        "1/2022/latin.csv": "ts,°C".encode("latin-1"),
        "3/2021/bare.csv": "ts\n2021-01-01 00:00:00\ncut",
        "4/2021/cut.csv": "ts,A\n2021-01-01 00:00:00,1",
        # This corrupt file is outside the plant's year range and would be reported as a problem if it were read.
        "5/2020/spoiled.csv": b"\xff",
    }
    periods = [
        (1, date(2021, 12, 31), date(2023, 1, 1)),
        (2, None, None),
        (3, None, None),
        (4, None, date(2021, 1, 1)),
    ]
    plants = table(spark, PLANTS_SCHEMA, [*periods, (5, date(2021, 1, 1), None)])
    result = load_yearly_sources(
        {"meter": make_folder(tmp_path, files) + "/{plant}/{year}/*.csv"}, plants
    )
    assert values(
        result.sources,
        "outcome",
        "n_files",
        "n_times",
        "value_sum",
        "problems",
        by=["plant_id"],
    ) == [
        ("partial", 4, 2, 6, ["empty", "not_text"]),
        ("loaded", 3, 3, 6, []),
        ("failed", 1, 0, None, ["no_channels"]),
        ("failed", 1, 0, None, ["no_valid_lines"]),
        ("no_files", 0, 0, None, None),
    ]
    empty_years = values(
        result.empty_years(), "plant_id", "folder_year", "problem", by=["folder_year"]
    )
    assert empty_years == [(1, 2022, "no_data"), (1, 2023, "no_files")]
    assert values(result.undecodable_lines, "line_text", by=["line_no"]) == [
        "2019-01-02 00:00:00,5�"
    ]
    expected_warnings = [
        "4 files gave",
        "latin.csv (not_text)",
        "3 sources gave",
        "(no_files 2023)",
        "b.csv (not_text 3)",
    ]
    assert all(warning in caplog.text for warning in expected_warnings)


def test_inventory_replaces_directory_listing_and_reports_missing_files(
    spark, tmp_path
):
    folder = make_folder(
        tmp_path, {"m_1_2021.csv": archive(2021, 7), "m_1_2023.csv": archive(2023, 9)}
    )
    inventory_rows = [
        (f"{folder}/m_{name}.csv",)
        for name in ("1_2021", "1_2022", "1_2019", "11_2021", "1_20210")
    ]
    table(spark, "location string", inventory_rows).write.parquet(f"{folder}/inventory")
    table(spark, PLANTS_SCHEMA, [(1, date(2020, 1, 1), None)]).write.parquet(
        f"{folder}/plants.parquet"
    )
    dataset_arg = f"--dataset=meter={folder}/m_{{plant}}_{{year}}.csv"
    cli.main(
        [
            "load-years",
            folder,
            f"{folder}/out",
            dataset_arg,
            f"--inventory={folder}/inventory",
        ]
    )
    sources = spark.read.parquet(f"{folder}/out/sources.parquet")
    assert values(
        sources, "outcome", "n_files", "n_missing", "value_sum", by=["plant_id"]
    ) == [("partial", 2, 1, 7)]
