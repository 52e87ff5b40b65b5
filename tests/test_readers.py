"""Test the parsed rows and validation findings of each reader. The malformed lines and cells are synthetic."""

from datetime import date
from decimal import Decimal

from suntally.operators.meters import dedupe_meter_readings
from suntally.sources.curtailment import ingest_curtailment
from suntally.sources.meter_files import ingest_meter_files
from suntally.sources.metering_csv import ingest_metering_csv
from suntally.sources.metering_hub import ingest_metering_wide
from suntally.sources.price_sheets import ingest_prices
from suntally.sources.tariff_sheets import ingest_tariffs
from suntally.sources.telemetry_json import ingest_telemetry
from suntally.sources.vendor_hourly import HOUR_ENDING_UTC_PLUS_2, ingest_vendor_hourly
from suntally.sources.vendor_quarter_hour import ingest_vendor_quarter_hour
from tests import builders as make
from tests.builders import DAY, LONG_DAY, SHORT_DAY, utc
from tests.comparing import values


def inbox(spark, *files: dict):
    return make.table(spark, "landed_files", list(files))


def alder(spark):
    return make.table(spark, "sites", [make.site(1, "Alder")])


def collect_problems(parsed) -> list:
    return values(parsed.findings, "subject_id", "problem")


def test_ingest_vendor_hourly(spark):
    body = "#note\r\nTime;Date;PVOUT\r\nbroken\r\n10:00;15.03.2024;1\r\n10:00;15.03.2024;2\r\n11:00;15.03.2024;NaN\r\n"
    vintages = [
        make.vintage(n, utc("2024-03-15"), text)
        for n, text in enumerate([body, None, "Date;Time\n"], 1)
    ]
    vintages_df = make.table(spark, "vintages", vintages)
    parsed = ingest_vendor_hourly(vintages_df)
    assert values(parsed.rows, "ts_utc", "value_kwh") == [
        ("2024-03-15 10:30", 2),
        ("2024-03-15 11:30", None),
    ]
    assert collect_problems(parsed) == [
        (1, "unreadable line"),
        *((n, "no Date, Time and PVOUT header") for n in (2, 3)),
    ]
    hour_ending_df = ingest_vendor_hourly(vintages_df, HOUR_ENDING_UTC_PLUS_2).rows
    assert values(hour_ending_df, "ts_utc") == ["2024-03-15 07:30", "2024-03-15 08:30"]


def test_quarter_hours_in_ambiguous_dst_hour_map_to_first_occurrence(spark):
    body = (
        "start,end,kw\n"
        + "2023-10-29 03:15,x,10.001\n" * 8
        + "2023-10-29 05:00,x,\n2023-11-01 00:00,x,4\n"
    )
    files = [
        make.landed_file(
            1, "quarter_hour/2023-10/1_hah", "prognosis_Alder 2023-10.csv", body
        ),
        make.landed_file(
            2, "quarter_hour/2023-10/1_hah", "prognosis_alder 2023-10.csv", body
        ),
    ]
    parsed = ingest_vendor_quarter_hour(inbox(spark, *files), alder(spark))
    hourly_rows = values(parsed.rows, "ts_utc", "forecast_kwh")
    assert len(hourly_rows) == 745
    assert [row for row in hourly_rows if row[1]] == [
        ("2023-10-29 00:30", Decimal("20.002"))
    ]
    assert collect_problems(parsed) == [(1, "unreadable line"), (2, "unknown site")]


def test_missing_meter_channels_are_assigned_round_robin(spark):
    lines = [
        *[("12345678", n) for n in range(5)],
        ("123456787", 1),
        ("123456781", "ERR"),
    ]
    files = [
        make.meter_file(1, DAY, lines),
        make.landed_file(2, "meter", "meter310224000000.txt", "x"),
    ]
    parsed = ingest_meter_files(
        inbox(
            spark, *files, make.landed_file(3, "meter", "meter150324000000.txt", None)
        )
    )
    assert values(parsed.rows, "line_no", "channel") == [
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (6, 1),
    ]
    assert collect_problems(parsed) == [
        (1, "no such channel"),
        (1, "unreadable line"),
        (2, "unexpected file name"),
        (3, "empty file"),
    ]


def test_meter_reading_deduplication_precedence(spark):
    totals_by_file = [(0, 0), (5, 9, 9), (-3, 3)]
    files = [
        make.meter_file(n, DAY, [("123456781", total) for total in totals])
        for n, totals in enumerate(totals_by_file)
    ]
    deduplicated_df = dedupe_meter_readings(
        ingest_meter_files(inbox(spark, *files)).rows
    )
    assert values(deduplicated_df, "file_id", "line_no") == [(0, 2), (1, 3), (2, 2)]


def test_ingest_metering_csv(spark):
    dirty_line = "1\N{CYRILLIC CAPITAL LETTER VE}\N{NO-BREAK SPACE}204,5;f;ff;3,0;f;ff"
    lines = [
        *[(SHORT_DAY, dirty_line)] * 22,
        (SHORT_DAY, "f;f;f;f;f;f"),
        *[(DAY, dirty_line)] * 23,
        (date(2024, 4, 1), dirty_line),
    ]
    parsed = ingest_metering_csv(inbox(spark, make.metering_csv(1, "Birch-2", lines)))
    assert (
        values(parsed.rows, "site", "generation_v1", "generation_v2")
        == [("Birch_2", Decimal("1204.5"), None)] * 22
    )
    assert collect_problems(parsed) == [
        (1, "date unreadable or outside the month"),
        (1, "day of the wrong length"),
    ]


def test_ingest_hub_workbooks(spark):
    rows = [
        ["Z1 IN", "5.9"],
        ["Z1 OUT", "1.9", None, "2"],
        ["Z1 IN", "100"],
        ["Z2 IN", "1"],
    ]
    file = make.hub_file(1, 2, [LONG_DAY, date(2023, 10, 30)], rows)
    file["sheets"][0]["grid"][0].pop()
    parsed = ingest_metering_wide(inbox(spark, file))
    (month_row,) = parsed.rows.collect()
    assert [hour[1:] for hour in month_row.hours] == [
        (5, 1),
        (0, 0),
        (0, 2),
        *[(0, 0)] * 22,
    ]
    assert collect_problems(parsed) == [
        (1, "code with one direction"),
        (1, "day of the wrong length"),
    ]


def test_ingest_price_workbooks(spark):
    march = date(2024, 3, 1)
    market_file = make.market_file(1, march, [["1", "-", *["2"] * 23]], idm=[])
    imbalance_file = make.imbalance_file(
        2, march, {DAY: ["3"] * 25, SHORT_DAY: ["4", None, *["5"] * 22]}
    )
    parsed = ingest_prices(inbox(spark, market_file, imbalance_file))
    assert values(parsed.rows.groupBy("market").count(), "market", "count") == [
        ("dam", 23),
        ("imsp", 23),
    ]
    assert collect_problems(parsed) == [
        (1, "day with missing hours"),
        (2, "day of the wrong length"),
    ]


def test_ingest_curtailment_sheets(spark):
    grid = [
        ["Date", "Time", "Ash", "Alder"],
        ["2024-03-31", "4", "1", "1"],
        ["2024-03-31", "5", "1", "7.9"],
    ]
    file = make.landed_file(
        1,
        "curtailment",
        "limits.xlsx",
        {"2024_03": [*grid, ["2024-03-31", "6"], ["remark"]]},
    )
    parsed = ingest_curtailment(inbox(spark, file), alder(spark))
    assert values(parsed.rows, "ts_utc", "curtailed_kwh") == [
        ("2024-03-31 01:30", 7),
        ("2024-03-31 02:30", 0),
    ]
    assert collect_problems(parsed) == [
        (1, "no such date and hour"),
        (1, "no such date and hour"),
        (1, "unknown site"),
    ]


def test_ingest_tariff_workbooks(spark):
    sheets = {
        "Sheet1": [
            ["Plant", "Tariff"],
            ["Alder", "412.34"],
            ["Alder ", "1"],
            ["Alder", "pending"],
        ]
    }
    files = [
        make.landed_file(n, "tariffs", f"green_tariff_{n}_2024.xlsx", sheets)
        for n in (4, 5)
    ]
    parsed = ingest_tariffs(inbox(spark, *files), alder(spark))
    assert values(parsed.rows, "valid_to", "tariff_kop") == [
        (date(2024, 12, 31), Decimal("412.34"))
    ]
    assert collect_problems(parsed) == [
        (4, "unknown site"),
        (4, "unreadable tariff"),
        (5, "unexpected file name"),
    ]


def test_ingest_telemetry_responses(spark):
    complete_json = (
        '[7, {"time_metric": "2024-03-30T10:05:00", "Active power, kW": "41.5"}]'
    )
    files = [
        make.landed_file(n, "telemetry", "5_6_20240330.json", body)
        for n, body in enumerate([complete_json, complete_json[:-1], "{}"])
    ]
    parsed = ingest_telemetry(inbox(spark, *files))
    assert values(parsed.rows, *parsed.rows.columns) == [
        (0, 2, 5, 6, "2024-03-30 10:05", 41.5)
    ]
    assert collect_problems(parsed) == [
        (0, "unreadable time"),
        *((n, "not a complete JSON array") for n in (1, 2)),
    ]
