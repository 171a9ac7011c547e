"""Generate a small fleet dataset with many edge cases. All data is synthetic, including the corrupted files."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from heliofleet.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table, at

# (start, number of five-minute steps). The ranges cross day, week and year boundaries and the daylight saving gap.
# Some weeks have only one or two rows, and others have none.
TIME_RANGES = [
    (datetime(2023, 12, 6, 17, 0), 170),
    (datetime(2023, 12, 15, 12, 0), 1),
    (datetime(2023, 12, 22, 12, 0), 2),
    (datetime(2023, 12, 31, 22, 0), 50),
    (datetime(2024, 1, 3, 23, 50), 4),
    (datetime(2024, 3, 10, 1, 30), 25),
]
TIMESTAMPS = [
    at(step, start) for start, length in TIME_RANGES for step in range(length)
]
PLANT_IDS = range(1, 7)
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def write_edge_case_fleet(folder: Path, seed: int = 7) -> None:
    """Write all fleet tables to ``folder`` as Parquet. Requires an active Spark session to parse the schemas."""
    generator = _FleetGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(getattr(generator, name)())
        generator.random.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")


class _FleetGenerator:
    """Generate rows with one method per table. Values are multiples of 1/64 to keep float sums order-independent."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.row_ids = count(1, 50_000)
        self.light = {
            (plant, ts): self._light(index)
            for plant in PLANT_IDS
            for index, ts in enumerate(TIMESTAMPS)
        }

    def _light(self, index: int) -> float:
        if 150 <= index < 166:
            return self.random.choice([0, 0, 0, -2, 1])
        return (
            self.random.choice([10, 50, 100, 200, 400])
            if index % 17 == 0
            else self.random.randrange(300, 1100)
        )

    def _or(self, default, *alternatives, share: float = 0.15):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def _series(
        self,
        plant: int,
        labels: dict,
        columns: dict[str, Callable[[float], float]],
        anomaly_rate: float = 0.03,
    ) -> Iterator[dict]:
        """Yield a time series with gaps, stuck values, outliers, bad timestamps, late data, resends and duplicates."""
        values, stuck_steps = {}, 0
        for index, ts in enumerate(TIMESTAMPS):
            if stuck_steps:
                stuck_steps -= 1
            else:
                clean_values = {
                    name: round(value_fn(self.light[plant, ts]) * 64) / 64
                    for name, value_fn in columns.items()
                }
                outliers = [
                    *INVALID_VALUES,
                    0.0,
                    -0.0,
                    -30.0,
                    30.0,
                    70.0,
                    1500.0,
                    2047.0,
                ]
                values = {
                    name: self._or(value, *outliers, share=anomaly_rate)
                    for name, value in clean_values.items()
                }
                near_boundary = index in (81, 168, 222)
                stuck_steps = (
                    self.random.randrange(2, 9)
                    if self.random.random() < (0.6 if near_boundary else anomaly_rate)
                    else 0
                )
            if self.random.random() < anomaly_rate:
                continue
            reported_ts = self._or(
                ts,
                None,
                ts + timedelta(seconds=77),
                ts + timedelta(milliseconds=250),
                share=anomaly_rate / 2,
            )
            received_at = ts + timedelta(hours=self._or(1, 900, 3000, share=0.1))
            row = {
                "plant_id": plant,
                **labels,
                "ts": reported_ts,
                **values,
                "received_at": received_at,
            }
            yield from [row | {"row_id": next(self.row_ids)}] * self._or(
                1, 2, 3, share=0.03
            )
            if self.random.random() < 0.03:
                resend_overrides = dict.fromkeys(columns, 5.0) | {
                    "received_at": received_at
                    + timedelta(days=self._or(40, -40, share=0.5))
                }
                yield row | resend_overrides | {"row_id": next(self.row_ids)}

    def _noisy(
        self, gain: float, offset: float = 0.0, noise: float = 0.0
    ) -> Callable[[float], float]:
        return (
            lambda irradiance: gain * irradiance
            + offset
            + self.random.uniform(-noise, noise)
        )

    def plants(self) -> Iterator[dict]:
        periods = [
            (None, None),
            (date(2023, 12, 7), date(2024, 1, 1)),
            (None, date(2023, 12, 7)),
            (date(2024, 1, 1), None),
        ]
        focus_equipment_lists = [None, [], ["Inv 1", None, "gone"], ["gone"]]
        for plant in (1, 2, 3, 4, 5, 9):
            yield {
                "plant_id": plant,
                "plant_name": "Twin",
                "country": self._or("CL", None, ""),
                "dc_capacity_kw": {2: None, 3: 0.0, 4: math.nan}.get(plant, 100.0),
                "string_dc_capacity_kw": self._or(7.5, None, math.inf, share=0.4),
                "temp_coefficient": self._or(-0.00390625, None, share=0.4),
                "expected_pr": self._or(0.8, None, 0.0, share=0.5),
                "benchmark_pr": self._or(0.82, None, 0.0, share=0.5),
                **dict(zip(("period_start", "period_end"), periods[(plant - 1) % 4])),
                "focus_equipment": focus_equipment_lists[(plant + 1) % 4],
            }

    def inverters(self) -> Iterator[tuple]:
        for plant in PLANT_IDS:
            for number in range(1, 4 if plant != 4 else 1):
                capacity = (
                    50.0
                    if number == 1
                    else self._or(50.0, None, 0.0, -50.0, math.nan, share=0.5)
                )
                power_limit = self._or(36.0, None, 0.0, share=0.3)
                n_strings = self._or(6, None, 0, share=0.3)
                yield plant * 10 + number, self._or(
                    plant, 1, share=0.1
                ), f"Inv {number}", "TR", capacity, power_limit, n_strings

    def string_map(self) -> Iterator[tuple]:
        for plant in PLANT_IDS:
            for number in range(1, 12):
                valid_name = f"U000{number // 6}_CB01.M0{number // 3}.S{number:02d}"
                name = self._or(
                    valid_name,
                    "U0000_CB01B.3",
                    "U0000_CB01.M01",
                    "solo",
                    "_",
                    "Ü😀000_CB01.M01.S01",
                    "",
                )
                inverter_id = self._or(plant * 10 + 1 + number % 3, None, 999)
                orientation = self._or(20, None, 5), self._or(
                    90 + 180 * (number % 2), None
                )
                capacity = self._or(8.0, None, 0.0, -8.0, math.nan)
                working_flag = self._or(1, 0, 2, None)
                mapped_plant = self._or(plant, 2, share=0.05)
                transformer = self._or("TR", None, "11", "")
                yield plant * 100 + number, mapped_plant, name, inverter_id, transformer, *orientation, capacity, working_flag

    def pyranometers(self) -> Iterator[tuple]:
        mounts = [
            ("GTI east 1", 20, 90),
            ("GTI east 1", 20, 90),
            ("GTI west 2", 20, 270),
            ("gti R_3", 20, 90),
        ]
        edge_case_mounts = [
            ("GTI east 1", 5, 90),
            ("absent", 5, 270),
            ("gti R_3", None, 90),
        ]
        sensors = [
            (plant, *mount)
            for plant in (1, 2, 3, 6)
            for mount in mounts + edge_case_mounts[: plant % 4]
        ]
        return ((sensor_id, *row) for sensor_id, row in enumerate(sensors))

    def irradiance_zones(self) -> Iterator[tuple]:
        zones = [
            (1, ["east", "GTI e"], 0.5),
            (1, ["west", None], 0.75),
            (1, ["."], 1.0),
            (2, [""], -1.0),
            (2, None, 1.0),
        ]
        zones += [
            (3, ["EAST"], 1.0),
            (3, [], 1.0),
            (4, ["east"], None),
            (6, ["R_3"], 0.0),
            (6, ["west"], math.nan),
        ]
        return (
            (zone_id, plant, "field", patterns, weight)
            for zone_id, (plant, patterns, weight) in enumerate(zones)
        )

    def readings(self) -> Iterator[dict]:
        for plant in PLANT_IDS:
            energy_counter, soiling_steps = count(), count()
            channels = {
                ("irradiance", "GTI east 1"): self._noisy(1),
                ("irradiance", "GTI west 2"): self._noisy(1),
                ("irradiance", "gti R_3"): lambda irradiance: irradiance
                * self._or(1, 0.5, 0.1, 0, share=0.1),
                ("meter", "Feeder A"): self._noisy(30 + 4 * plant),
                ("meter", 'B;"x"\ny'): self._noisy(40),
                ("temperature", "Tmod 1"): self._noisy(0.03, 10, 4),
                ("ambient_temperature", "Tamb"): self._noisy(0, 15, 5),
                ("wind_speed", "Mast"): self._noisy(0, 4, 0 if plant == 2 else 3),
                ("status", "Q1"): lambda _: self._or(1, 0, share=0.5),
                ("status", "Q2"): lambda _: 0,
                (
                    "meter_register",
                    "Energy YIELD",
                ): lambda _, counter=energy_counter: next(counter)
                % 90,
                ("meter_register", "pac yield" if plant == 2 else "PAC"): self._noisy(
                    0.1
                ),
                ("satellite", "GHI"): self._noisy(1),
                ("soiling", "Dust"): lambda _, steps=soiling_steps: 0.7
                + 0.31 * math.exp(-next(steps) / 90),
                (
                    ["Energy", "gti_Power", "../a b%/é", "", "DC Current", "power"][
                        plant - 1
                    ],
                    "x",
                ): self._noisy(0.1, -20),
            }
            missing_datasets = {3: ("meter", "temperature"), 5: ("irradiance",)}.get(
                plant, ()
            )
            for (dataset, channel), value_fn in channels.items():
                if dataset not in missing_datasets:
                    labels = {"dataset": dataset, "channel": channel}
                    yield from self._series(
                        plant,
                        labels,
                        {"reading": value_fn},
                        0.4 if dataset == "satellite" else 0.03,
                    )
        for dataset, overrides in [
            ("irradiance", {"ts": None}),
            ("satellite", {}),
            ("wind_speed", {}),
        ]:
            labels = {"dataset": dataset, "channel": "silent"}
            yield from (
                row | {"reading": None} | overrides
                for row in self._series(1, labels, {"reading": float})
            )

    def string_data(self) -> Iterator[dict]:
        for plant in PLANT_IDS:
            for string_id in [*range(plant * 100 + 1, plant * 100 + 13), 101][
                : 2 if plant == 4 else 12 + plant % 2
            ]:
                if (plant, string_id) != (1, 101):
                    gain = self._or(0.012, 0.0, 0.009, 0.024, share=0.3)
                    columns = {
                        "dc_current_a": self._noisy(gain, 0, gain * 30),
                        "dc_voltage_v": self._noisy(-0.05, 650, 50),
                    }
                    yield from self._series(
                        plant, {"string_id": string_id}, columns, 0.01
                    )

    def inverter_data(self) -> Iterator[dict]:
        for plant in PLANT_IDS:
            for inverter_id in [
                plant * 10 + 1,
                plant * 10 + 2,
                plant * 10 + 3 if plant % 2 else 11,
            ]:
                columns = {
                    "ac_power_kw": lambda irradiance: min(
                        36, irradiance * self.random.uniform(0.037, 0.045)
                    ),
                    "dc_power_kw": self._noisy(0.045),
                    "dc_voltage_v": self._noisy(0.2, 560, 320),
                    "dc_current_a": lambda irradiance: irradiance
                    * self.random.uniform(0.05, 0.07),
                    "efficiency_pct": self._noisy(0, 97, 1),
                }
                yield from self._series(plant, {"inverter_id": inverter_id}, columns)

    def tracker_data(self) -> Iterator[dict]:
        for plant, tracker in [
            (1, "Row 1"),
            (1, "Row 2"),
            (1, "row 1"),
            (1, ""),
            (2, "Row 1"),
        ]:
            columns = {
                "angle_deg": self._noisy(0, 0, 8 if tracker else 0),
                "expected_deg": self._noisy(0),
                "power_kw": lambda irradiance: irradiance
                * self.random.uniform(0.014, 0.02),
            }
            yield from self._series(plant, {"tracker": tracker}, columns)

    def alarms(self) -> Iterator[dict]:
        for alarm_id in range(250):
            plant = self.random.choice([*PLANT_IDS, 9])
            start = self.random.choice(TIMESTAMPS)
            end = start + timedelta(
                minutes=self.random.choice(
                    [-5, 0, 5, 55, 60, 700, 1440, 50_000, 200_000]
                )
            )
            alarm = {
                "alarm_id": alarm_id,
                "plant_id": plant,
                "inverter_id": self._or(
                    plant * 10 + 1 + alarm_id % 2, None, 999, share=0.4
                ),
                "occurred_round": self._or(
                    start, None, datetime(1960, 1, 1), start + timedelta(seconds=1)
                ),
                "cleared_round": self._or(end, None, datetime(2099, 12, 31)),
                "duration_check_seconds": self._or(
                    int((end - start).total_seconds()), None, -60
                ),
            }
            yield from [alarm] * self._or(1, 2)

    def _text(self, header: str, lines: Sequence[str]) -> str:
        newline = self.random.choice(["\n", "\r\n"])
        return newline.join([header, *lines]) + self.random.choice(
            [newline, newline, "", "\r", newline * 2]
        )

    def _lines(
        self,
        timestamps: Sequence[str],
        n_channels: int,
        separator: str,
        decimal_mark: str,
    ) -> list[str]:
        edge_case_cells = [
            "",
            "n/a",
            "NaN",
            "1e3",
            " 1",
            "+1",
            "-",
            f"1{decimal_mark}",
            f"{decimal_mark}5",
            "1.2,3",
            "٣",
            '"4"',
            "-0",
            "-7",
            "1600",
        ]
        lines, cells = [], []
        for timestamp in timestamps:
            if not cells or self.random.random() < 0.5:
                cells = [
                    self._or(
                        f"{self.random.randrange(900)}{decimal_mark}5",
                        *edge_case_cells,
                        "0",
                    )
                    for _ in range(n_channels)
                ]
            line = separator.join([timestamp, *cells])
            lines.append(
                self._or(
                    line,
                    "",
                    "\r",
                    line[:13],
                    line[:22],
                    f"{line}{separator}1",
                    f"{line}\r",
                    share=0.1,
                )
            )
        return lines

    def portal_files(self) -> Iterator[tuple]:
        layouts = [
            ("DateTime", "%d.%m.%Y %H:%M"),
            ("Date Time", "%d/%m/%Y %H:%M:%S"),
            ("Date;Time", "%d.%m.%Y;%H:%M"),
        ]
        channel_names = [
            "GTI 1",
            "gti 2",
            "GHI gti",
            "Station GTI",
            "ModTemp",
            "I total",
            "WR",
            "",
            "GTI 1",
            "Time",
            "DateTime",
            "é`.",
        ]
        date_suffixes = [
            "20231231",
            "20231230_2",
            "20231232",
            "20240101",
            "120231231",
            "20231231_change",
            "x",
            "meter_20231201",
        ]
        invalid_timestamps = [
            "31.02.2023 10:00",
            "31.12/2023 10:00",
            "31.12.2023 24:00",
            "31.12.2023 10:00:60",
            "1.12.2023 10:00",
        ]
        for file_id in range(120):
            time_header, time_format = self.random.choice(layouts)
            channels = self.random.sample(channel_names, self._or(4, 0, 1))
            steps = range(-40, 2200) if file_id == 0 else range(-10, 14)
            timestamps = [
                self._or(
                    at(step).strftime(time_format), *invalid_timestamps, share=0.05
                )
                for step in steps
            ]
            header = self._or("", "\ufeff", "\n") + ";".join(
                [self._or(time_header, "Date", "time", share=0.1), *channels]
            )
            content = self._text(
                header, self._lines(timestamps, len(channels), ";", ",")
            )
            dataset = self.random.choice(
                [
                    "pyran",
                    "pyran",
                    "meteo",
                    "meter",
                    "invPOut",
                    "cbCurr",
                    "cbVolt",
                    "PYRAN",
                ]
            )
            folder = self._or("site", "../change_20231201/pyran", "/abs", "a b:[c]*")
            path = f"{folder}/_{dataset}_{self._or(date_suffixes[0], *date_suffixes, share=0.5)}{self._or('.csv', '.csv.tmp', '.CSV')}"
            content = (
                self._or(
                    content, None, "", "\ufeff", "Export failed\r;", "a\tb", header
                )
                if file_id
                else content
            )
            yield file_id, self.random.choice([1, 3, 4, 6]), path, self._or(
                at(file_id * 9), None
            ), content

    def archive_files(self) -> Iterator[tuple]:
        headers = [
            "ts,A,B",
            "ts,A,B",
            "ts,B,A",
            "ts,A,C,A",
            "A,A,",
            "ts",
            "\ufeffts,A,B",
        ]
        invalid_timestamps = [
            "2023-02-30 10:00:00",
            "2023-12-31 10:00",
            "2023-12-31T10:00:00",
            "2023-12-31 23:59:60",
        ]
        for file_id in range(70):
            header = self.random.choice(headers)
            year = self.random.choice([2022, 2023, 2024])
            steps = (
                range(2200)
                if file_id == 0
                else self.random.choices(range(-20, 20), k=self._or(12, 0, 1, 2))
            )
            timestamps = [
                self._or(str(at(step)), *invalid_timestamps, share=0.05)
                for step in steps
            ]
            content = self._text(
                self._or("", "\n", "\r\n\n") + header,
                self._lines(timestamps, header.count(","), ",", "."),
            )
            path = (
                f"{self._or('a', 'é', 'Z', '😀', '～', '..', share=0.5)}/{file_id}.csv"
            )
            content = (
                self._or(content, None, "", "\n\r\n", "\r", share=0.1)
                if file_id
                else content
            )
            yield file_id, self.random.choice([1, 2, 3]), self.random.choice(
                ["meter", "a/../b", ""]
            ), year, path, content
