"""Generate a small random fleet with far more edge cases and data quality issues than real deliveries have.

All data is synthetic, including the deliberately corrupted files.
"""

import json
import random
from datetime import date, datetime, time, timedelta, timezone
from itertools import count

from tests import builders as make
from tests.builders import RAW, REAL, days, decimals, hourly_timestamps

AUTUMN = days(date(2023, 10, 27), 7)
SPRING = days(date(2024, 3, 29), 8)
ACTIVE_DAYS = [
    *AUTUMN,
    date(2023, 12, 31),
    date(2024, 1, 1),
    *days(date(2024, 3, 3), 2),
    *SPRING,
]
MONTHS = sorted({day.replace(day=1) for day in ACTIVE_DAYS})
NAMES = ["Alder", "alder", "Birch_2", "Явір", ' Elm, "old"', "Fir.1", "Oak"]
UNREGISTERED_SITE_ID = 99
SITE_IDS = [*range(1, len(NAMES) + 1), UNREGISTERED_SITE_ID]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    "NaN",
    "1e3",
    " 5",
    "+5",
    "1.",
    ".5",
    "1.23456",
    "9" * 20,
    "n/a",
]
JUNK_LINES = ["", "# note", "#5;x;10:30;01.04.2024", "31.02.2024;10:00;5", "cut off"]
SERIALS = ["11111111", "22222222", "01234567", "555"]


class MessyFleet:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = count(1)

    def tables(self) -> dict[str, list[dict]]:
        generators = [
            self.meter_files,
            self.metering_files,
            self.hub_files,
            self.price_files,
            self.tariff_files,
        ]
        generators += [
            self.curtailment_files,
            self.quarter_hour_files,
            self.telemetry_files,
            self.portfolio_files,
        ]
        tables = {
            "sites": self.sites(),
            "tariffs": self.tariffs(),
            "price_months": self.price_months(),
            "metering_months": self.metering_months(),
            "forecasts": self.forecasts(),
            "forecast_updates": self.forecast_updates(),
            "vintages": self.vintages(),
            "devices": self.devices(),
            "telemetry": self.telemetry(),
            "meter_points": self.meter_points(),
            "correction_requests": self.correction_requests(),
            "landed_files": (
                row
                for generate in [*generators, self.buyer_files]
                for row in generate()
            ),
        }
        return {name: self.shuffled(rows) for name, rows in tables.items()}

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def shuffled(self, items) -> list:
        items = list(items)
        return self.random.sample(items, len(items))

    def some(self, items, fraction: float = 0.8) -> list:
        return [item for item in items if self.chance(fraction)]

    def holed(self, items, null_rate: float = 0.05) -> list:
        return [None if self.chance(null_rate) else item for item in items]

    def ragged(self, items: list) -> list:
        """Return the list unchanged, or occasionally with one element dropped or added."""
        return self.pick(
            items, items, items, items, items, items[:-1], items + items[:1]
        )

    def kwh(self) -> int:
        return self.pick(
            0, 0, -3, -5, 5, 15, 20, 21, 95, 100, 105, self.random.randrange(3000)
        )

    def number_text(self, invalid_rate: float = 0.1) -> str | None:
        return (
            self.pick(*INVALID_NUMBERS)
            if self.chance(invalid_rate)
            else f"{self.kwh()}{self.pick('', '.5', '.25', '.0')}"
        )

    def modified(self) -> datetime:
        return make.utc("2024-04-01") + timedelta(hours=self.random.randrange(6))

    def file(self, folder: str, name: str, content) -> dict:
        return make.landed_file(
            next(self.ids),
            folder,
            name,
            None if self.chance(0.05) else content,
            self.modified(),
        )

    def text(self, lines: list[str]) -> str:
        line_ending = self.pick("\n", "\r\n")
        return line_ending.join(lines) + self.pick("", line_ending)

    def sites(self):
        coordinates = [
            "(46.5,30.25)",
            " ( -46.1234567 , 30 ) ",
            "(1000,2)",
            "46,30",
            "(46;30)",
            None,
        ]
        update_dates = [
            None,
            date(2023, 1, 1),
            date(2023, 1, 1),
            date(2023, 10, 29),
            date(2024, 4, 1),
        ]
        for site_id, name in enumerate(NAMES, 1):
            base_loads = [
                {
                    "update_date": self.pick(*update_dates),
                    "loads_kwh": self.pick(None, monthly[:3], monthly, monthly),
                }
                for monthly in (
                    decimals(self.holed([-self.kwh() / 2 for _ in range(12)]))
                    for _ in range(4)
                )
            ]
            yield make.site(
                site_id,
                name,
                legal_entity=self.pick(1, 1, 1, 2, 3, None),
                coordinates=self.pick(*coordinates),
                region=self.pick("North", "unknown", None),
                cluster_no=self.pick(4, None),
                capacity_dc=self.pick(900, None),
                grid_capacity=800,
                dim_grid_capacity=self.pick(750, None),
                w_code=self.pick("W1", "W1", "W2", "W3", None),
                zv_code=self.pick("Z1", "Z1", "Z2", "Z3", None),
                base_loads=self.pick(None, [], *[self.holed(base_loads, 0.2)] * 4),
            )

    def tariffs(self):
        boundary_dates = [
            *MONTHS,
            date(2023, 1, 1),
            date(2024, 3, 15),
            date(9999, 12, 31),
        ]
        for tariff_id in range(1, 40):
            validity_range = self.pick(*boundary_dates), self.pick(*boundary_dates)
            yield make.tariff(
                tariff_id,
                self.pick(*SITE_IDS),
                *validity_range,
                self.pick(None, 0, 400, 412.34, 515.5),
            )

    def price_months(self):
        for month in MONTHS[:2] + MONTHS[3:]:
            hours = self.some(hourly_timestamps(*_active_days_in_month(month)), 0.97)
            dam, imsp = (
                self.ragged(
                    self.holed(
                        [
                            self.pick(0, -20, 10.1, 10.3, 2000, self.kwh() / 4)
                            for _ in hours
                        ],
                        0.01,
                    )
                )
                for _ in range(2)
            )
            exchange_rate = decimals([self.pick(None, 0, 40.1234, 42)])[0]
            row = make.price_month(
                self.holed(hours, 0.01),
                dam,
                imsp,
                self.chance(0.3),
                uah_per_eur=exchange_rate,
            )
            yield row | {"idm": row["idm"][:-5]}

    def metering_months(self):
        for site_id in SITE_IDS:
            for month in self.some(MONTHS):
                hours = self.some(
                    hourly_timestamps(*_active_days_in_month(month)),
                    self.pick(1, 1, 0.9, 0.1, 0),
                )
                row = {
                    "site_id": site_id,
                    "month_start": month,
                    "completed": self.chance(0.5),
                }
                for revision in (1, 2, 3):
                    for direction, max_kwh in (
                        ("generation", 3000),
                        ("consumption", self.pick(0, 5)),
                    ):
                        readings = self.ragged(
                            self.holed(
                                [min(abs(self.kwh()), max_kwh) for _ in hours], 0.02
                            )
                        )
                        row[f"{direction}_v{revision}"] = self.pick(
                            None, [], [None] * 3, *[readings] * 9
                        )
                yield row | {"timestamps_utc": self.holed(hours, 0.01)}

    def forecasts(self):
        for site_id in self.some(SITE_IDS, 0.9):
            dates = [*ACTIVE_DAYS, *days(date(2024, 5, 7), 2)][
                self.pick(0, 0, 2) : self.pick(None, -2, -2, -3, -9)
            ]
            for data_type in (REAL, RAW, REAL.upper()):
                for day in self.some(dates, 0.9):
                    hourly_kwh = self.holed(
                        [self.kwh() + self.pick(0, 0, 0.75, -0.5) for _ in range(25)]
                    )
                    yield from self.some(
                        make.forecast(
                            site_id,
                            day,
                            hourly_kwh,
                            data_type,
                            units=self.pick("MWh", None),
                        ),
                        0.97,
                    )

    def forecast_updates(self):
        for _ in range(150):
            day = self.pick(make.LONG_DAY, *SPRING, date(2024, 4, 6))
            hours = self.some(hourly_timestamps(day, day, day + timedelta(days=1)), 0.3)
            hours = self.holed(
                [ts + timedelta(minutes=self.pick(*[0] * 9, 15)) for ts in hours]
            )
            mwh = self.ragged(
                self.holed(
                    [
                        round(self.kwh() / 1000 + self.pick(0, 0.000999), 6)
                        for _ in hours
                    ]
                )
            )
            yield make.update(
                self.pick(*SITE_IDS),
                day,
                self.pick(-1, 0, 0, 1, 1, 2),
                *self.holed([hours, mwh]),
            )

    def vintages(self):
        issue_times = [
            time(14, 15),
            time(14, 14, 59, 999999),
            time(22),
            time(22, 15),
            time(0),
            time(5, 20),
            time(10, 10),
        ]
        headers = [["Date", "Time", "PVOUT"]] * 6 + [
            ["PVOUT", "X", "Time", "Date"],
            ["Date", "Time", "pvout"],
        ]
        for vintage_id in self.shuffled(range(1, 330)):
            day = self.pick(*ACTIVE_DAYS) - timedelta(days=self.pick(0, 1, 2))
            start = datetime.combine(day, time(0, self.pick(30, 30, 30, 0, 0, 15)))
            header, lines = self.pick(*headers), []
            for hour in [
                *self.some(range(self.pick(72, 72, 20)), 0.95),
                *self.some(range(72), 0.05),
            ]:
                ts = start + timedelta(hours=hour, minutes=30 * self.chance(0.02))
                fields = {
                    "Date": f"{ts:%d.%m.%Y}",
                    "Time": f"{ts:%H:%M}",
                    "PVOUT": self.number_text() or "",
                }
                lines.append(";".join(fields.get(name, "x") for name in header))
            for junk_line in [*JUNK_LINES, f"{day:%d.%m.%Y};24:00;5"]:
                lines.insert(self.pick(0, 3, len(lines)), junk_line)
            body = self.text(
                [
                    "#Date;Time;PVOUT",
                    "",
                    ";".join(header),
                    *lines,
                    f"{day:%d.%m.%Y};09:30",
                ]
            )
            issued_at = datetime.combine(day, self.pick(*issue_times), timezone.utc)
            from_date = day + timedelta(days=self.pick(0, 0, 0, -1, 1, 2, 30))
            yield make.vintage(
                vintage_id,
                issued_at,
                self.pick(None, "", *[body] * 15),
                self.pick(*SITE_IDS[1:]),
                from_date,
            )

    def devices(self):
        names = [
            "Inverter 1",
            "Inverter 2",
            "Meter out",
            "Meter out",
            "Inverter out",
            "inverter 3",
            "Meter out ",
            None,
        ]
        for device_id in range(1, 15):
            yield make.device(
                device_id,
                self.pick(*names),
                self.pick("W1", "W1", "W2", "W3", "w1", None),
            )

    def telemetry(self):
        for device_id in range(1, 17):
            for day in self.some(
                [make.LONG_DAY, make.SHORT_DAY, date(2024, 4, 1), date(2024, 4, 4)]
            ):
                for hour in self.some(
                    hourly_timestamps(day)[self.pick(0, 0, 6) : self.pick(25, 25, 18)],
                    0.93,
                ):
                    for _ in range(self.pick(1, 2, 4)):
                        ts = hour + timedelta(seconds=self.pick(-1800, 0, 0, 1799.999))
                        reading = self.holed(
                            [ts, self.kwh() + self.pick(0, 0.5, 0.125)]
                        )
                        yield make.sample(
                            device_id,
                            *reading,
                            station_id=2 if self.chance(0.03) else 1,
                        )

    def meter_points(self):
        for point_id in self.shuffled(range(10, 40)):
            validity_range = self.pick(*SPRING), self.pick(*SPRING, date(9999, 12, 31))
            channel = self.pick(*SERIALS), self.pick(1, 2, 3, 4)
            yield make.meter_point(
                point_id, *channel, *validity_range, self.pick(1, 2, 100000)
            ) | {
                "is_border": (True, True, False, None)[point_id % 4],
                "weight_factor": (1.0, 1 / 3, -2.5, None, float("inf"))[point_id % 5],
            }

    def correction_requests(self):
        for request_id in self.shuffled(range(-5, 90)):
            day = self.pick(*AUTUMN, *SPRING)
            bounds = (
                f"{day + timedelta(days=offset)} {self.pick('00:00', '03:00', '03:30', '09:30', '12:00:01.5', '19:30')}"
                for offset in (0, self.pick(0, 0, 1, 3, -1))
            )
            flags = {
                "repeat_daily": self.pick(True, False, None),
                "is_valid": self.pick(True, True, False, None),
            }
            yield make.request(
                request_id,
                self.pick(*NAMES, "ALDER", None),
                *self.holed(bounds),
                factor=0.5,
                **flags,
            )

    def meter_files(self):
        for _ in range(40):
            codes = [
                self.pick(*SERIALS) + self.pick("", "", "1", "1", "2", "4", "7", "0")
                for _ in range(14)
            ]
            totals = [
                self.pick(0, 0, 3, -3, 9, 9, "0.5", "007", *INVALID_NUMBERS[1::3])
                for _ in codes
            ]
            base_file = make.meter_file(0, self.pick(*SPRING), list(zip(codes, totals)))
            name = self.pick(
                *[base_file["file_name"]] * 9,
                "meter300224050000.txt",
                "meter010424.tmp",
                "m.txt",
            )
            yield self.file(
                "meter", name, base_file["body"][: self.pick(None, None, -7, -30)]
            )

    def metering_files(self):
        def make_readings(invalid_rates: list[float]) -> str:
            fields = [self.number_text(rate) or "ff" for rate in invalid_rates]
            noise = self.pick(
                "",
                "\N{NO-BREAK SPACE}",
                "\N{CYRILLIC CAPITAL LETTER VE}\N{NO-BREAK SPACE}",
            )
            return (
                "f;f"
                if self.chance(0.02)
                else ";".join(field.replace(".", noise + ",") for field in fields)
            )

        for _ in range(16):
            month = self.pick(*MONTHS)
            invalid_rates = [
                self.pick(0, 0, 0, 0, 0.05, 1) for _ in range(self.pick(6, 6, 6, 5, 7))
            ]
            day_lines = (
                self.ragged(
                    [
                        (day, make_readings(invalid_rates))
                        for _ in hourly_timestamps(day)
                    ]
                )
                for day in _active_days_in_month(month)
            )
            base_file = make.metering_csv(
                0, self.pick("Alder", "Birch-2", "Явір", "Ash"), sum(day_lines, [])
            )
            body = (
                base_file["body"]
                + "Total;1;1;1;1;1;1\n"
                + "01.06.2024 00:00;1;1;1;1;1;1\n" * 24
            )
            yield self.file(
                base_file["folder"],
                base_file["file_name"] + self.pick(*[""] * 9, ".bak"),
                body,
            )

    def hub_files(self):
        labels = [
            "Z1 A+ IN",
            "Z1 A- OUT",
            "Z1 OUT",
            "Z2",
            "Z2 OUT",
            "Z3 out",
            "Z3 x OUT",
            "Z9 IN",
            "Z9 OUT",
            "",
            None,
        ]
        for _ in range(14):
            covered_days = self.some(self.pick(AUTUMN, SPRING, ACTIVE_DAYS[7:9]), 0.7)
            cells = range(len(hourly_timestamps(*covered_days)) - self.pick(0, 0, 3))
            rows = [
                [label, *(self.number_text() for _ in cells)]
                for label in self.shuffled(self.some(labels))
            ]
            base_file = make.hub_file(
                0, self.pick(1, 1, 2, 2, 3, 3, 4), covered_days, rows
            )
            header, *body = base_file["sheets"][0]["grid"]
            yield self.file(
                base_file["folder"],
                "hub.xlsx",
                {"Data": [self.holed(header, 0.005), None, *body], "Copy": [header]},
            )

    def price_files(self):
        for month in [*MONTHS, date(2023, 3, 1)] * 3:
            n_days = self.pick(2, 29, 31, 32)
            dam, idm = (
                [[self.number_text(0.03) for _ in range(25)] for _ in range(n_days)]
                for _ in range(2)
            )
            yield make.market_file(
                next(self.ids),
                month,
                dam,
                self.pick(idm, idm, idm, []),
                self.modified(),
            )
            prices_by_day = {
                day: self.ragged(
                    [self.number_text(0.002) for _ in hourly_timestamps(day)]
                )
                + self.some([None], 0.2)
                for day in days(month, self.pick(3, 29, 31, 32))
            }
            yield make.imbalance_file(
                next(self.ids),
                month,
                self.pick(prices_by_day, prices_by_day, prices_by_day, {}),
                self.modified(),
            )
        yield self.file(
            "market_prices",
            "prices_13.2024.xlsx",
            {"Ціна_РДН": [[], [], [], ["x", "1"]]},
        )
        yield self.file(
            "market_prices",
            "prices_04.2024.xlsx",
            {"Ціна_РДН": [[], [], [], None], "Ціна_ВДР": None},
        )

    def tariff_files(self):
        for quarter in ["1_2024", "1_2024", "2_2024", "4_2023", "5_2024"]:
            rows = [
                [self.pick(*NAMES, "Alder ", None), self.number_text(0.3)]
                for _ in range(9)
            ]
            yield self.file(
                "tariffs",
                f"green_tariff_{quarter}.xlsx",
                {"Other": rows, "Sheet1": [*rows, None, ["Oak"]]},
            )

    def curtailment_files(self):
        dates = [
            *map(str, [make.LONG_DAY, make.SHORT_DAY, date(2023, 12, 31), *SPRING[:2]]),
            "2024-02-30",
            "later",
            None,
        ]
        for _ in range(4):
            names = [self.pick(*NAMES, "Ash", None) for _ in range(6)]
            sheets = {
                sheet: [["Date", "Time", *names], None]
                + [
                    [
                        self.pick(*dates),
                        self.pick(
                            "1",
                            "4",
                            "4",
                            "5",
                            "12",
                            "12.0",
                            "24",
                            "25",
                            "0",
                            "4.5",
                            "x",
                            None,
                        ),
                    ]
                    + self.ragged([self.number_text(0.3) for _ in names])
                    for _ in range(25)
                ]
                for sheet in ("2024_03", "2023_10", "Notes")
            }
            yield self.file("curtailment", "limits.xlsx", sheets)
            rows = [
                names,
                *(self.ragged([self.pick(*dates) for _ in names]) for _ in range(2)),
            ]
            yield self.file(
                "curtailment_days",
                "days.xlsx",
                {"First": rows, "Second": [names, ["2024-04-01"] * 6]},
            )

    def quarter_hour_files(self):
        for _ in range(14):
            day = self.pick(make.LONG_DAY, make.SHORT_DAY)
            start_times = [
                datetime.combine(day, time()) + timedelta(minutes=15 * step)
                for step in range(-20, 130)
            ]
            start_times = self.some(start_times) + self.some(start_times, 0.1)
            lines = [
                f"{ts:%Y-%m-%d %H:%M},x,{self.number_text() or ''}{self.pick('', '', ',x')}"
                for ts in start_times
            ]
            body = self.text([f"{day} 12:00,x,400", *lines, "", "junk", f"{day} 12:00"])
            folder = f"quarter_hour/{day:%Y-%m}/{self.pick('1_hah', '1_hah', '1_dah')}"
            yield self.file(
                folder,
                f"prognosis_{self.pick('Alder', 'Birch_2', 'Явір', 'Ash')} x.csv",
                body,
            )

    def telemetry_files(self):
        times = ["2024-03-30T10:05:00"] * 4 + [
            "2024-03-10T02:30:00",
            "2024-03-30 10:05:00",
            "2024-02-30T10:05:00",
            5,
            None,
        ]
        powers = [41.5, 7, -0.125, 1e-7, "41.5", "x", "1e3", None, True, [1], {"kW": 1}]
        for device_id in range(16):
            records = [
                {
                    "time_metric": self.pick(*times),
                    "Active power, kW": self.pick(*powers),
                }
                for _ in range(9)
            ]
            payload = json.dumps(
                self.shuffled([*records, None, 3, "x", [], {}]),
                indent=self.pick(None, 1),
            )
            body = self.pick(
                *[payload] * 6,
                payload[:-1],
                payload + "]",
                payload + " x",
                json.dumps(records[0]),
                "[]",
                "",
            )
            yield self.file(
                "telemetry",
                self.pick(*[f"1_{device_id}_20240330.json"] * 9, "notes.json"),
                body,
            )

    def portfolio_files(self):
        groups = ["a", "b", "c", "d", "e", "f", "g", "h", "A", "Oak"]
        for _ in range(3):
            lines = [
                f"{self.pick(*groups)};{self.pick(*groups, *groups, *NAMES, 'Ash')}"
                for _ in range(9)
            ]
            yield self.file(
                "portfolios",
                "groups.csv",
                self.text(["a;Alder", *lines, "a;", ";Oak", "z;Oak;x", ""]),
            )

    def buyer_files(self):
        for _ in range(8):
            month = self.pick(MONTHS[0], MONTHS[-2])
            sheets = {
                sheet: [["Plant", "Day"]]
                + [
                    [
                        "x",
                        f"{day:%d.%m.%Y}",
                        *self.ragged(
                            [self.kwh() / 1000 for _ in hourly_timestamps(day)]
                        ),
                    ]
                    for day in _active_days_in_month(month)
                ]
                for sheet in ("Остаточний прогноз", "Остаточний прогноз з обмеженням")
            }
            content = make.workbook(sheets, inline=self.chance(0.5))[
                : self.pick(None, None, None, 300)
            ]
            yield self.file(
                f"buyer/{month:%Y-%m}",
                f"{self.pick('Alder', 'Birch-2', 'Ash')}_x.xlsx",
                content,
            )


def _active_days_in_month(month: date) -> list[date]:
    return [day for day in ACTIVE_DAYS if day.replace(day=1) == month]
