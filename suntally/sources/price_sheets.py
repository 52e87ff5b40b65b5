"""Ingest monthly price workbooks: day-ahead and intraday market prices, and the grid operator's imbalance prices.

When ``csv_delimiter`` is set, the readers also accept single sheets exported as CSV, with a file name suffix such as
``03.2024.csv``. For market prices, the file name must contain the sheet name, ``dam`` or ``idm``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    build_findings,
    lazily,
    union_findings,
)
from suntally.functions import clock
from suntally.functions.constants import lookup
from suntally.functions.text import (
    ISO_DATE,
    is_blank,
    parse_file_month,
    parse_date,
    parse_price,
)
from suntally.operators.joins import stack
from suntally.sources.csv_cells import parse_csv_rows, is_csv
from suntally.sources.inbox import (
    align_by_position,
    cell,
    filter_by_folder,
    explode_with_position,
    with_parsed_columns,
)
from suntally.sources.sheets import as_price, read_sheet_rows

MARKET_FOLDER = "market_prices"
IMBALANCE_FOLDER = "imbalance_prices"
FOLDERS = (MARKET_FOLDER, IMBALANCE_FOLDER)

# Sheet names in the market operator's workbook: day-ahead price and intraday price.
MARKET_BY_SHEET = {"Ціна_РДН": "dam", "Ціна_ВДР": "idm"}
HEADER_ROWS = 3
COLUMNS = ["file_id", "modified_utc", "month_start", "market", "ts_utc", "price"]


def ingest_market_prices(
    files: DataFrame, keep: PersistFn = lazily, csv_delimiter: str | None = None
) -> ParseResult:
    """Return ``price`` per file, ``market`` and hour. Timestamps depend only on position in the day-by-hour grid."""
    parsed = _read_data_rows(files, MARKET_FOLDER, keep, csv_delimiter)
    days = (
        parsed.rows.withColumn("market", lookup(MARKET_BY_SHEET, "sheet"))
        .withColumn(
            "local_date", F.date_add("month_start", F.col("row_no") - (HEADER_ROWS + 1))
        )
        .where(
            F.col("market").isNotNull()
            & (F.col("local_date") <= F.last_day("month_start"))
        )
        .withColumn("expected_hours", clock.hours_in_day("local_date"))
    )
    hour_cells = F.slice(F.coalesce("cells", F.array()), 2, F.col("expected_hours"))
    days = keep(
        with_parsed_columns(days, prices=F.transform(hour_cells, parse_price)).drop(
            "cells"
        )
    )

    rows = (
        explode_with_position(days, "prices", "hour_no", "price")
        .where(F.col("price").isNotNull())
        .withColumn("ts_utc", clock.nth_hour_midpoint("local_date", F.col("hour_no")))
    )
    incomplete_days = days.withColumn(
        "n_hours", F.size(F.array_compact("prices"))
    ).where("n_hours < expected_hours")
    gap_findings = build_findings(
        incomplete_days,
        "day with missing hours",
        "market",
        "local_date",
        "n_hours",
        "expected_hours",
    )
    return ParseResult(
        rows.select(*COLUMNS), union_findings(parsed.findings, gap_findings)
    )


def ingest_imbalance_prices(
    files: DataFrame, keep: PersistFn = lazily, csv_delimiter: str | None = None
) -> ParseResult:
    """Return ``price`` per file and hour as market ``imsp``, forward-filling dates from each day's first hourly row."""
    parsed = _read_data_rows(files, IMBALANCE_FOLDER, keep, csv_delimiter)
    file_window = Window.partitionBy("file_id").orderBy("row_no")
    date_text = F.last(F.when(~is_blank(cell(1)), cell(1)), ignorenulls=True).over(
        file_window
    )
    price_rows = (
        parsed.rows.where(F.col("sheet_no") == 1)
        .withColumns(
            {
                "local_date": parse_date(date_text, ISO_DATE),
                "price": parse_price(cell(3)),
            }
        )
        .where(
            F.col("price").isNotNull()
            & (clock.month_of("local_date") == F.col("month_start"))
        )
    )
    aligned = align_by_position(keep(price_rows.drop("cells")), "row_no")
    rows = aligned.rows.withColumn("market", F.lit("imsp")).select(*COLUMNS)
    return ParseResult(rows, union_findings(parsed.findings, aligned.findings))


def ingest_prices(
    files: DataFrame, keep: PersistFn = lazily, csv_delimiter: str | None = None
) -> ParseResult:
    """Return the union of day-ahead, intraday and imbalance prices."""
    market, imbalance = (
        ingest(files, keep, csv_delimiter)
        for ingest in (ingest_market_prices, ingest_imbalance_prices)
    )
    return ParseResult(
        market.rows.unionByName(imbalance.rows),
        union_findings(market.findings, imbalance.findings),
    )


def _read_data_rows(
    files: DataFrame, folder: str, keep: PersistFn, csv_delimiter: str | None
) -> ParseResult:
    month = parse_file_month("file_name")
    if csv_delimiter is not None:
        is_known_sheet = _infer_csv_sheet_name().isNotNull() | (
            F.col("folder") == IMBALANCE_FOLDER
        )
        month = F.coalesce(
            month, F.when(is_known_sheet, parse_file_month("file_name", "(?i:csv)"))
        )
    price_files = filter_by_folder(files, folder).withColumn("month_start", month)
    valid_files = price_files.where(F.isnotnull("month_start"))
    rows = read_sheet_rows(valid_files.where(~is_csv()), as_price)
    findings = build_findings(
        price_files.where(F.isnull("month_start")), "unexpected file name", "file_name"
    )
    if csv_delimiter is not None:
        parsed_csv = parse_csv_rows(valid_files, csv_delimiter, keep)
        rows = stack(
            rows,
            parsed_csv.rows.withColumns(
                {"sheet_no": F.lit(1), "sheet": _infer_csv_sheet_name()}
            ),
        )
        findings = union_findings(findings, parsed_csv.findings)
    rows = rows.select(
        "file_id", "modified_utc", "month_start", "sheet_no", "sheet", "row_no", "cells"
    )
    return ParseResult(rows.where(F.col("row_no") > HEADER_ROWS), findings)


def _infer_csv_sheet_name() -> Column:
    patterns = {
        sheet: rf"{sheet}|(?i)(?<![a-z]){market}(?![a-z])"
        for sheet, market in MARKET_BY_SHEET.items()
    }
    return F.coalesce(
        *(
            F.when(F.col("file_name").rlike(pattern), sheet)
            for sheet, pattern in patterns.items()
        )
    )
