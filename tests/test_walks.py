"""Tests for distributed file listing.

Each file must be listed exactly once regardless of partitioning, and no single task should load the full listing of a
large remote directory.
"""

from datetime import date
from itertools import groupby

import pytest

from heliofleet import cli
from tests.support import make_folder, table, values


def test_arrivals_are_checked_against_previous_inventory(spark, tmp_path):
    days_by_dataset = {"meter": [1, 2, 6, 7], "pyran": [3, 3, 4], "meteo": [5]}
    file_paths = [
        f"7/{dataset}_202401{day:02}_{n}.csv"
        for dataset, days in days_by_dataset.items()
        for n, day in enumerate(days)
    ]
    landing_dir = make_folder(
        tmp_path / "in",
        dict.fromkeys([*file_paths, "7/meter_20240103.csv.tmp", "7/meter.csv"], ""),
    )
    cli.main(["take-inventory", landing_dir, f"{tmp_path}/out"])
    (tmp_path / "in" / file_paths[-1]).rename(tmp_path / "in/7/meter_20240109.csv")
    cli.main(
        [
            "portal-arrivals",
            landing_dir,
            f"{tmp_path}/out",
            f"--inventory={tmp_path}/out/inventory.parquet",
        ]
    )
    columns = "dataset n_files n_absent_files n_days_without longest_gap_days latest_day".split()
    assert values(
        spark.read.parquet(f"{tmp_path}/out/arrivals.parquet"), *columns, by=["dataset"]
    ) == [
        ("meteo", 0, 1, 9, 9, None),
        ("meter", 5, 0, 4, 3, date(2024, 1, 9)),
        ("pyran", 3, 0, 7, 5, date(2024, 1, 4)),
    ]
