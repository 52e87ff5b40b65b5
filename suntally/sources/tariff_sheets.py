"""Ingest the regulator's feed-in tariffs: one workbook per quarter, one row per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    build_findings,
    lazily,
    build_rejection,
    split_valid_and_rejected,
    union_findings,
)
from suntally.functions.clock import quarter_bounds
from suntally.functions.text import parse_price
from suntally.sources.inbox import cell, filter_by_folder
from suntally.sources.schemas import DELIVERY_ORDER
from suntally.sources.sheets import as_price, read_sheet_rows

FOLDER = "tariffs"
FILE_PATTERN = r"^green_tariff_([1-4])_(\d{4})\.xlsx\z"
SHEET = "Sheet1"
COLUMNS = [*DELIVERY_ORDER, "row_no", "site_id", "valid_from", "valid_to", "tariff_kop"]


def ingest_tariffs(
    files: DataFrame, sites: DataFrame, keep: PersistFn = lazily
) -> ParseResult:
    """Return ``tariff_kop`` per file and sheet row, valid for the quarter parsed from the file name."""
    workbooks = filter_by_folder(files, FOLDER)
    has_valid_name = F.col("file_name").rlike(FILE_PATTERN)
    quarter, year = (
        F.regexp_extract("file_name", FILE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    valid_from, valid_to = quarter_bounds(year, quarter)
    valid_workbooks = workbooks.where(has_valid_name).withColumns(
        {"valid_from": valid_from, "valid_to": valid_to}
    )

    entries = (
        read_sheet_rows(valid_workbooks, as_price)
        .where((F.col("sheet") == SHEET) & (F.col("row_no") > 1))
        .withColumns(
            {"site": cell(1), "tariff": cell(2), "tariff_kop": parse_price(cell(2))}
        )
        .join(sites.select("site_id", "site"), "site", "left")
    )
    row_error = F.when(F.col("site_id").isNull(), "unknown site").when(
        F.col("tariff_kop").isNull(), "unreadable tariff"
    )
    tariffs = split_valid_and_rejected(
        entries, build_rejection(row_error, "row_no", "site", "tariff"), COLUMNS, keep
    )
    file_name_findings = build_findings(
        workbooks.where(~has_valid_name), "unexpected file name", "file_name"
    )
    return ParseResult(
        tariffs.rows, union_findings(file_name_findings, tariffs.findings)
    )
