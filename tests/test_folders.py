"""Tests for jobs that read export and archive folders on disk. All file contents, even corrupt ones, are synthetic."""

import logging
import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pytest import approx

from heliofleet.plans import archive
from heliofleet.plans.compaction import compact_files, read_compacted
from heliofleet.plans.portal import ingest_folder, load_period, run_monthly_report
from heliofleet.schemas import TABLE_SCHEMAS
from heliofleet.sources import lines, portal
from heliofleet.sources.archive import list_archive
from tests.support import at, make_folder, table, values

CELL_SORT_KEYS = ["plant_id", "line_no", "column_no"]


def export(header: str, *data_lines: str) -> str:
    """Build the text of a portal export with data lines at five-minute intervals."""
    timestamped_lines = [
        f"{at(step):%d.%m.%Y %H:%M};{line}" for step, line in enumerate(data_lines)
    ]
    return "\n".join([f"DateTime;{header}", "units", *timestamped_lines, ""])


def test_ingest_parses_per_file_headers_and_reports_invalid_input(spark, tmp_path):
    files = {
        "site 1/a b%20.csv": "\ufeffDateTime;A;B\r\n;W;W\r\n01.01.2024 00:00;1,5;n/a\r\n31.02.2024 00:00;1;2\r\n",
        "site 2/deep/_b.csv": "B;Time;Date\n\n-2;00:05:00;01/01/2024\n1;00:10;01/01/2024;9\n",
        "site 3/c.csv": "Date Time;A\nunits\n01.01.2024 00:10",
        "site 3/empty.csv": "",
        "site 3/error.csv": "Export failed",
        "site 3/latin.csv": "DateTime;Rückseite".encode("latin-1"),
        "site 3/partial.csv.tmp": export("A", "1"),
        "stray.csv": export("A", "1"),
    }
    load = ingest_folder(
        spark, make_folder(tmp_path / "landing [new]", files), str(tmp_path / "out")
    )
    expected = [
        (1, "A", at(0), 1.5),
        (1, "B", at(0), None),
        (2, "B", at(1), -2),
        (3, "A", at(2), None),
    ]
    assert (
        values(load.cells, "plant_id", "channel", "ts", "reading", by=CELL_SORT_KEYS)
        == expected
    )
    assert values(load.skipped_files, "reason", by=["file_path"]) == [
        "empty",
        "no_time_column",
        "not_text",
        "not_an_export",
        "unknown_plant",
    ]
    assert values(load.rejected_lines, "line_no", "reason", by=["reason"]) == [
        (4, "bad_time"),
        (4, "too_many_fields"),
    ]


@pytest.mark.parametrize("range_bytes", [30, 1 << 20])
def test_undecodable_byte_rejects_one_line_unless_encoding_matches(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(lines, "RANGE_BYTES", range_bytes)
    texts = {"1/a.csv": export("A", "1", "2 °C", "3"), "2/b.csv": export("Süd", "4")}
    files = {name: text.encode("latin-1") for name, text in texts.items()}
    listing = portal.list_portal_files(spark, make_folder(tmp_path, files))

    def read(encoding: str) -> list[tuple]:
        records = portal.read_exports(listing, portal.Dialect(encoding=encoding))
        return values(
            records.filter("record <> 'file' OR reason IS NOT NULL"),
            "channel",
            "reason",
            by=CELL_SORT_KEYS,
        )

    assert read("utf-8") == [
        ("A", None),
        (None, "not_text"),
        ("A", None),
        (None, "not_text"),
    ]
    assert read("latin-1") == [("A", None)] * 3 + [("Süd", None)]
    assert read("utf-16") == [(None, "unsupported_encoding")] * 2


def test_parses_custom_dialect(spark):
    files = table(
        spark,
        TABLE_SCHEMAS["portal_files"],
        [(1, 1, "a.csv", None, "DateTime|A\n2024-01-01 00:00:00|2.5")],
    )
    dialect = portal.Dialect(separator="|", decimal=".", unit_lines=0, day_first=False)
    assert values(
        portal.cells(portal.parse_exports(files, dialect)), "ts", "reading"
    ) == [(at(0), 2.5)]


def test_load_period_prunes_files_by_name(spark, tmp_path, caplog):
    selected_files = {
        "1/pyran_20240102.csv": export("GTI;Station GTI", "1;2"),
        "1/x_20990101/meteo_20240103.csv": export("TEMP;Wind", "3;4"),
    }
    excluded_names = [
        "pyran_20240104.csv",
        "pyran_20240102_change.csv",
        "PYRAN_20240102.csv",
        "20240102/pyran.csv",
        "cbVolt_20240102.csv",
    ]
    # The excluded files are not valid text, so reading one would report it as a skipped file.
    landing = make_folder(
        tmp_path, selected_files | {f"1/{name}": b"\xff" for name in excluded_names}
    )
    selection = portal.Selection(
        2024,
        1,
        portal.get_report_datasets(2),
        {"meteo": "temp"},
        first_day=2,
        last_day=3,
    )
    with caplog.at_level(logging.WARNING):
        load = load_period(spark, landing, selection)
    assert values(load.cells, "dataset", "channel", by=["dataset"]) == [
        ("meteo", "TEMP"),
        ("pyran", "GTI"),
    ]
    assert load.skipped_files.isEmpty()
    assert load.datasets_without_files == ("meter",) and "meter" in caplog.text
    assert load_period(
        spark, landing, portal.Selection(2024, 1, portal.get_report_datasets(99))
    ).cells.isEmpty()


@pytest.mark.parametrize(
    "period", [{"month": 13}, {"month": 1, "first_day": 9, "last_day": 8}]
)
def test_rejects_invalid_period(period):
    with pytest.raises(ValueError):
        portal.Selection(year=2024, datasets=["meter"], **period)


@pytest.mark.parametrize(("robust_gti", "gti"), [(True, 600), (False, 300)])
def test_monthly_report_writes_signals_temperature_and_availability(
    spark, tmp_path, robust_gti, gti
):
    files = {
        "pyran_20240101.csv": export("GTI 1;GTI 2;GHI", "600;-3;480"),
        "pyran_20240101_v2.csv": export("GTI 1", "999"),
        "meter_20240101.csv": export("A;B", "100;-5", ";"),
        "meter_20240102.csv": "Export failed",
        "invPOut_20240101.csv": export("WR 1", "3000"),
        "meteo_20240101.csv": export("ModTemp;Air TEMP", "41;2", "99;2"),
    }
    listing = portal.list_portal_files(
        spark, make_folder(tmp_path / "in", files), plant=7
    )
    plants = table(
        spark, TABLE_SCHEMAS["plants"], [{"plant_id": 7, "dc_capacity_kw": 10.0}]
    )
    selection = portal.Selection(2024, 1, portal.get_report_datasets(10))
    report = run_monthly_report(
        spark,
        listing,
        selection,
        plants,
        str(tmp_path / "out"),
        file_format="csv",
        robust_gti=robust_gti,
    )
    signals = values(report.signals, "gti_wh_m2", "ghi_wh_m2", "meter_w", "pr")
    assert signals == [approx((gti / 12, 40, 100, 300 / gti)), (None, None, 0, None)]
    assert values(report.module_temperature, "cleaned") == [41, None]
    assert values(
        report.meter_availability, "period_start", "n_values", by=["plant_id"]
    ) == [(date(2024, 1, 1), 1)]
    assert values(report.skipped_files, "reason", by=["file_id"]) == ["no_time_column"]
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        f"{name}.csv" for name in report._fields
    }


@pytest.fixture
def archive_pattern(tmp_path: Path) -> str:
    files = {
        "site-4/2022/meter/a.csv": "ts,A\n2023-01-01 00:00:00,1\n2023-01-01 00:0",
        "site-4/2023/meter/b.csv": "ts,B,A\n2023-01-01 00:00:00,8,8\n2023-01-01 00:15:00,3,4000\ncut",
        "site-4/2023/meter/bad.csv": b"\xff",
        "site-4/2023/meter/notes.txt": "ts,C\n2023-01-01 00:20:00,5\ncut",
        "site-4/2024/meter/c.csv": "ts,A\n2024-01-01 00:00:00,5\ncut",
    }
    return (
        make_folder(tmp_path / "archive", files)
        + "/site-{plant}/{year}/{dataset}/*.csv"
    )


def test_consolidates_years_by_channel_name_and_logs_warnings(
    spark, archive_pattern, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        merged = archive.consolidate_years(
            spark, archive_pattern, 2022, 2023, str(tmp_path / "out")
        )
    assert values(merged.history, "plant_id", "reading", by=["ts", "channel"]) == [
        (4, 1),
        (4, None),
        (4, 4000),
        (4, 3),
    ]
    assert (
        list(merged.warnings.values()) == [1, 1, 1, 0]
        and caplog.text.count("Archive consolidation") == 3
    )
    assert values(merged.gaps(), "start_ts", "missing_points", by=["start_ts"]) == [
        (datetime(2023, 1, 1, 0, 5), 2)
    ]
    assert values(merged.quality(), "channel_pct", "coverage_pct", by=["channel"]) == [
        (100, 50),
        (50, 50),
    ]
    assert values(merged.cross_year_findings(), "kind", by=["channel"]) == [
        "max_differs",
        "max_differs",
        "missing",
    ]


def test_consolidation_fails_without_writing_if_no_data_is_loaded(
    spark, archive_pattern, tmp_path
):
    with pytest.raises(archive.NothingLoadedError):
        archive.consolidate_years(
            spark, archive_pattern, 2019, 2020, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_compaction_concatenates_files_by_header_and_preserves_data_lines(
    spark, tmp_path
):
    files = {
        "1/2023/m/a.csv": "h",
        "1/2023/m/b.csv": "h\r\n1\r\n\r\n2\r\n2",
        "1/2023/m/c.csv": "h\n3\n4,\n",
        "1/2023/m/d.csv": "H\n5",
    }
    pattern = make_folder(tmp_path / "in", files) + "/{plant}/{year}/{dataset}/*"
    compacted = compact_files(
        list_archive(spark, pattern, 2023, 2023), str(tmp_path / "out")
    )
    texts = sorted(
        path.read_text() for path in (tmp_path / "out" / "1" / "2023").iterdir()
    )
    assert texts == ["H\n5\n", "h\n1\n2\n2\n3\n4,\n"]
    actual = values(
        read_compacted(compacted),
        "first_path",
        "line_no",
        "line_text",
        by=["first_path", "line_no"],
    )
    assert actual == [
        *(
            ("1/2023/m/a.csv", *line)
            for line in enumerate(["1", "2", "2", "3", "4,"], 1)
        ),
        ("1/2023/m/d.csv", 1, "5"),
    ]


def test_compaction_rerun_overwrites_output_and_reports_unreadable_files(
    spark, tmp_path, caplog
):
    new_files = {
        "1/2023/m/a.csv": "h\n1",
        "1/2023/m/c.csv": b"h\n\xff",
        "1/2023/m/d.csv": b"\xff\n3",
    }
    for files in ({"1/2023/m/b.csv": "h\n2"}, new_files):
        pattern = make_folder(tmp_path / "in", files) + "/{plant}/{year}/{dataset}/*"
        compact_files(list_archive(spark, pattern, 2023, 2023), str(tmp_path / "out"))
    assert [
        path.read_bytes() for path in (tmp_path / "out" / "1" / "2023").iterdir()
    ] == [b"h\n1\n2\n\xff\n"]
    assert "1 files could not be read" in caplog.text


def test_wildcard_does_not_consume_placeholder_digits(spark, tmp_path):
    pattern = (
        make_folder(tmp_path, {"site-12/meter_20230115.csv": ""})
        + "/*{plant}/*{year}*.csv"
    )
    listing = list_archive(spark, pattern, 2023, 2023, dataset="meter")
    assert values(listing, "plant_id", "folder_year", by=["file_id"]) == [(12, 2023)]


def test_compaction_writes_one_file_per_group_and_smaller_rerun_leaves_no_stale_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "RANGE_BYTES", 300_000)
    for n_lines in (260_000, 10):
        halves = [
            "".join(f"{n}\n" for n in range(start, start + n_lines // 2))
            for start in (0, n_lines // 2)
        ]
        files = {
            f"1/2023/m/{index}.csv": f"h\n{half}" for index, half in enumerate(halves)
        }
        pattern = make_folder(tmp_path / "in", files) + "/{plant}/{year}/{dataset}/*"
        compacted = compact_files(
            list_archive(spark, pattern, 2023, 2023), str(tmp_path / "out")
        )
        assert [
            path.read_text() == "".join(["h\n", *halves])
            for path in (tmp_path / "out/1/2023").iterdir()
        ] == [True]
        assert (
            read_compacted(compacted).filter("line_text = string(line_no - 1)").count()
            == n_lines
        )


def test_load_period_does_not_reread_source_files(spark, tmp_path):
    landing = make_folder(tmp_path, {"1/meter_20240101.csv": export("A", "1")})
    load = load_period(spark, landing, portal.Selection(2024, 1, ["meter"]))
    make_folder(tmp_path, {"1/meter_20240101.csv": "spoiled since"})
    assert values(load.cells, "reading") == [1] and load.skipped_files.isEmpty()
