"""Tests for parsing delimited text into cells. The malformed files are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from suntally.plans import ingest, loads
from suntally.sources.csv_cells import ingest_csv_cells
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.comparing import assert_same_rows, run_reference_sql, values


def read_by_character(text: str) -> list[tuple] | None:
    """Return (row, column, text) for each non-empty semicolon-delimited cell, or ``None`` on malformed quoting."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    cells = []
    row_no, col_no, state, cell = 1, 1, "start", ""
    for offset, character in enumerate(text + ";"):
        if state == "quoted":
            state, cell = (
                ("closed", cell) if character == '"' else (state, cell + character)
            )
        elif text.startswith("\r\n", offset):
            continue
        elif character in ";\n":
            cells += [(row_no, col_no, cell)] * bool(cell)
            row_no, col_no = (
                (row_no, col_no + 1) if character == ";" else (row_no + 1, 1)
            )
            state, cell = "start", ""
        elif character == '"' and state != "plain":
            state, cell = "quoted", cell + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, cell = "plain", cell + character
    return None if state == "quoted" else cells


def csv_files(bodies: list[str | None]) -> list[dict]:
    return [
        make.landed_file(file_id, "any", "grid.CsV", body)
        for file_id, body in enumerate(bodies)
    ]


def sheet_to_csv_file(
    file_id: int, workbook: dict, sheet_index: int, file_name: str
) -> dict:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(workbook["sheets"][sheet_index]["grid"])
    return make.landed_file(file_id, workbook["folder"], file_name, buffer.getvalue())


def test_matches_reference_parser_on_random_input(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *';;;\n\r"", é🙂1',
        "\r\n",
        '"a;\n"',
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    expected = dict(enumerate(map(read_by_character, bodies)))
    data_dir = make.write_tables(
        tmp_path / "data", landed_files=csv_files([*bodies, None])
    )
    cells_df = ingest.ingest_csv_cells(spark, data_dir, tmp_path)
    assert values(cells_df, *cells_df.columns[:4]) == [
        (file_id, *cell) for file_id, cells in expected.items() for cell in cells or []
    ]
    rejected_ids = values(
        Warehouse(spark, data_dir, tmp_path).findings("ingest_csv_cells"), "subject_id"
    )
    assert (
        rejected_ids
        == [file_id for file_id, cells in expected.items() if cells is None]
        != []
    )
    assert_same_rows(cells_df, run_reference_sql("ingest_csv_cells", data_dir))


def test_parses_only_plain_decimals_as_numbers(spark):
    raw_values = [
        "-1.50",
        '"007"',
        "1,5",
        "1e3",
        " 1",
        "1.",
        ".5",
        "+1",
        "٣",
        '"1\n"',
        "NaN",
    ]
    cells_df = ingest_csv_cells(
        make.table(spark, "landed_files", csv_files(["|".join(raw_values)])), "|"
    ).rows
    assert [number for _, number in values(cells_df, "col_no", "number_value")] == [
        -1.5,
        7,
        *[None] * 9,
    ]


def test_parses_large_cells_wide_rows_and_long_files(spark):
    bodies = [
        '"' + 'a""\n;' * 300_000 + '";end',
        ";" * 200_000 + "end",
        "\n" * 200_000 + "end",
    ]
    cells_df = ingest_csv_cells(
        make.table(spark, "landed_files", csv_files(bodies)), ";"
    ).rows
    actual = values(
        cells_df.selectExpr("*", "length(text_value) AS length"),
        "file_id",
        "row_no",
        "col_no",
        "length",
    )
    assert actual == [
        (0, 1, 1, 1_200_000),
        (0, 1, 2, 3),
        (1, 1, 200_001, 3),
        (2, 200_001, 1, 3),
    ]


def test_ingests_inbox_folder_with_custom_delimiter(spark, tmp_path):
    for name in ("grid.csv", "notes.txt"):
        make.write_inbox_file(
            tmp_path / "inbox", make.landed_file(1, "sub", name, "a;b\tc")
        )
    cells_df = ingest.ingest_csv_cells(
        spark, tmp_path / "no tables", delimiter="\t", inbox_dir=tmp_path / "inbox"
    )
    assert values(cells_df, "text_value") == ["a;b", "c"]
    with pytest.raises(ValueError, match="one character"):
        ingest.ingest_csv_cells(
            spark, tmp_path, delimiter='"', inbox_dir=tmp_path / "inbox"
        )


def test_csv_prices_match_workbook_prices_when_csv_loading_is_enabled(spark, tmp_path):
    month, rng = date(2023, 10, 1), random.Random(2)

    def make_prices(n_hours: int) -> list:
        return [f"{rng.randrange(10**5) / 100}" for _ in range(n_hours)]

    dam, idm = (
        [
            rng.choice([make_prices(25), make_prices(25), [None, "-", *make_prices(9)]])
            for _ in range(31)
        ]
        for _ in range(2)
    )
    market_file = make.market_file(1, month, dam, idm)
    market_file["sheets"][0]["grid"][0] = ['Prices, "final"\nin UAH']
    imbalance_file = make.imbalance_file(
        2,
        month,
        {
            day: make_prices(len(make.hourly_timestamps(day)))
            for day in make.days(month, 31)
        },
    )
    price_csv_files = [
        sheet_to_csv_file(1, market_file, 0, "Ціна_РДН 10.2023.csv"),
        sheet_to_csv_file(2, market_file, 1, "prices_IDM_10.2023.CSV"),
        sheet_to_csv_file(3, imbalance_file, 0, "imbalance_10.2023.csv"),
        make.landed_file(4, "market_prices", "dam_11.2023.csv", '"never closed'),
        make.landed_file(
            5, "market_prices", "amsterdam_11.2023.csv", "no sheet is named"
        ),
    ]
    data_dir = make.write_tables(tmp_path / "saved", landed_files=price_csv_files)
    assert loads.load_market_prices(spark, data_dir, tmp_path).isEmpty()

    expected = run_reference_sql(
        "load_market_prices",
        make.write_tables(
            tmp_path / "books", landed_files=[market_file, imbalance_file]
        ),
    )
    assert_same_rows(
        loads.load_market_prices(spark, data_dir, tmp_path, csv_delimiter=","), expected
    )
    findings_df = (
        Warehouse(spark, data_dir, tmp_path)
        .findings("load_price_csv")
        .where("subject_id > 3")
    )
    assert values(findings_df, "problem") == [
        "quoted cell not closed properly",
        "unexpected file name",
    ]
    assert expected.num_rows > 300
