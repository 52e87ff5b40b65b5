"""Tests for parsing binary workbooks, which the reference SQL cannot read. The corrupt files are synthetic."""

import random
import tracemalloc
from datetime import date
from decimal import Decimal
from suntally.sources.buyer import SCENARIO_BY_SHEET, ingest_buyer_forecast
from suntally.sources.sheets import as_price, read_sheet_rows
from suntally.sources.workbooks import (
    decode_workbooks,
    ingest_workbook_cells,
    iter_workbook_batches,
)
from tests import builders as make
from tests.builders import SHORT_DAY, hourly_timestamps
from tests.comparing import values

FINAL, CURTAILED = SCENARIO_BY_SHEET


def decode_contents(
    spark, contents: list[bytes], file_name: str = "Birch-2_032024.xlsx"
):
    files = [
        make.landed_file(file_id, "buyer/2024-03", file_name, content)
        for file_id, content in enumerate(contents, 1)
    ]
    return decode_workbooks(make.table(spark, "landed_files", files), cells_per_piece=7)


def test_round_trip_preserves_cells(spark):
    rng = random.Random(3)
    cell_values = [None, None, "", " padded ", "<a & b>", "Явір", "12", 0, -1.5, 1e-7]
    sheets = {
        name: [[rng.choice(cell_values) for _ in range(30)] for _ in range(5)]
        for name in ("Лист & 1", "b")
    }
    parsed = ingest_workbook_cells(
        decode_contents(
            spark, [make.workbook(sheets), make.workbook(sheets, inline=True)]
        )
    )
    assert values(parsed.rows, *parsed.rows.columns) == [
        (
            file_id,
            name,
            row_no,
            col_no,
            *((cell, None) if isinstance(cell, str) else (None, cell)),
        )
        for file_id in (1, 2)
        for name in sorted(sheets)
        for row_no, row in enumerate(sheets[name], 1)
        for col_no, cell in enumerate(row, 1)
        if cell not in (None, "")
    ]


def test_parses_rich_text_formulas_and_cells_without_address(spark):
    rows_xml = '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>x</v></c></row><row><c><f>1+1</f><v>2</v></c></row>'
    shared_strings_xml = (
        "<si><r><t>bo</t></r><r><t>ld_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells_df = ingest_workbook_cells(
        decode_contents(
            spark, [make.workbook_from_xml({"s": rows_xml}, shared_strings_xml)]
        )
    ).rows
    assert values(cells_df, "row_no", "col_no", "text_value", "number_value") == [
        (1, 1, "bold\r", None),
        (1, 3, "x", None),
        (2, 1, None, 2),
    ]


def test_corrupt_workbook_yields_no_cells_and_is_reported(spark):
    valid_workbook = make.workbook({"s": [[1]]})
    valid_sheet = '<row><c r="A1"><v>1</v></c></row>'
    malformed_sheets = [
        "<row>",
        '<row><c t="s"><v>9</v></c></row>',
        "<row><c><v>x</v></c></row>",
        '<row><c r="?"/></row>',
    ]
    corrupt_workbooks = [
        b"",
        b"text",
        valid_workbook[:-30],
        valid_workbook[:60] + bytes(20) + valid_workbook[80:],
    ]
    corrupt_workbooks += [
        make.workbook_from_xml({"good": valid_sheet, "bad": sheet})
        for sheet in malformed_sheets
    ]
    parsed = ingest_workbook_cells(
        decode_contents(spark, [valid_workbook, *corrupt_workbooks])
    )
    assert values(parsed.rows, "file_id") == [1]
    assert values(parsed.findings, "subject_id") == list(
        range(2, len(corrupt_workbooks) + 2)
    )


def test_corruption_after_valid_batches_yields_no_cells(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * 10_000
    contents = [
        make.workbook_from_xml({"s": rows_xml}),
        make.workbook_from_xml({"s": f"{rows_xml}<row>"}),
    ]
    parsed = ingest_workbook_cells(decode_contents(spark, contents))
    assert values(parsed.rows, "file_id", "row_no") == [
        (1, row_no) for row_no in range(1, 10_001)
    ]
    assert values(parsed.findings, "subject_id") == [2]


def test_peak_memory_does_not_grow_with_cell_count():
    def measure_peak_bytes(n_rows: int) -> int:
        content = make.workbook_from_xml(
            {"s": f"<row>{'<c><v>1.5</v></c>' * 100}</row>" * n_rows}
        )
        tracemalloc.start()
        sizes = {
            (last_row, len(cells))
            for _, last_row, cells in iter_workbook_batches(content, 1000)
        }
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert sizes == {(n_rows, 1000)}
        return peak

    assert measure_peak_bytes(2000) < 1.3 * measure_peak_bytes(200)


def test_read_sheet_rows_preserves_gaps_and_handles_duplicate_cell_address(spark):
    cells_xml = '<c r="B3" s="1"><v>45366</v></c><c r="E3"><v>1.005</v></c><c r="E3"><v>2</v></c><c r="A3"><v>10</v></c>'
    files = [
        make.landed_file(
            1,
            "tariffs",
            "t.xlsx",
            make.workbook_from_xml({"s": f"<row>{cells_xml}</row>"}),
        )
    ]
    rows_df = read_sheet_rows(make.table(spark, "landed_files", files), as_price)
    assert values(rows_df, "sheet", "row_no", "cells") == [
        ("s", 3, ["10", "2024-03-15", None, None, "1"])
    ]


def test_buyer_forecast_uses_latest_readable_workbook(spark):
    header = ["Plant", "Day"]
    superseded = make.workbook({FINAL: [header, ["x", "01.03.2024", *[9] * 24]]})
    latest = make.workbook(
        {
            FINAL: [
                header,
                ["x", "31.03.2024", *[1] * 23],
                ["x", "31.03.2024", 0.001005, None, "remark", *[1.1] * 22],
                ["x", "31.03.2024", *[3] * 24],
                ["x", "01.04.2024", *[4] * 24],
                ["x", date(2024, 3, 2), *[5] * 24],
            ],
            CURTAILED: [["x", "30.03.2024", *[6] * 24]],
            "Notes": [header, ["x", "30.03.2024", *[7] * 24]],
        }
    )
    sites_df = make.table(spark, "sites", [make.site(1, "Birch_2")])
    parsed = ingest_buyer_forecast(
        decode_contents(spark, [superseded, latest, latest[:200]]), sites_df
    )
    assert values(parsed.rows, "ts_utc", "scenario", "forecast_kwh") == [
        (f"{ts:%Y-%m-%d %H:%M}", "buyer", kwh)
        for ts, kwh in zip(
            hourly_timestamps(SHORT_DAY), [Decimal("1.005"), *[1100] * 22]
        )
    ]
    assert values(parsed.findings, "subject_id", "problem") == [
        *[(2, "date unreadable or outside the month")] * 2,
        (2, "day of the wrong length"),
        (3, "unreadable workbook"),
    ]
