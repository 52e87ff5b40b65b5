"""Ingest the dispatcher's curtailment records: energy that the grid operator instructed a site not to deliver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    build_findings,
    lazily,
    union_findings,
)
from suntally.functions import clock
from suntally.functions.text import (
    ISO_DATE,
    is_blank,
    parse_date,
    parse_quantity,
    parse_whole_or_zero,
)
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    cell,
    filter_by_folder,
    match_sites,
    explode_with_position,
    with_parsed_columns,
)
from suntally.sources.schemas import DELIVERY_ORDER

MONTH_SHEET_PATTERN = r"^\d{4}_\d{2}\z"
LABEL_COLUMNS = 2


def ingest_curtailment(
    files: DataFrame, sites: DataFrame, keep: PersistFn = lazily
) -> ParseResult:
    """Return ``curtailed_kwh`` per site and hour from sheets with a date, a clock hour (1-24) and a column per site.

    Duplicate hours are resolved by taking the latest file, then the last sheet, row and column within it.
    """
    sheets = _read_sheets_with_headers(files, "curtailment").where(
        F.col("sheet").rlike(MONTH_SHEET_PATTERN)
    )
    hour_value = parse_quantity(cell(2))
    clock_hour = F.when(
        hour_value.between(1, 24) & (hour_value == F.floor(hour_value)),
        hour_value.cast("int") - 1,
    )
    records = with_parsed_columns(
        _explode_and_repartition_rows(sheets),
        local_date=parse_date(cell(1), ISO_DATE),
        clock_hour=clock_hour,
    )
    records = keep(
        with_parsed_columns(
            records, ts_utc=clock.clock_hour_midpoint("local_date", F.col("clock_hour"))
        )
    )
    headers = records.where(F.col("row_no") == 1)
    data_rows = records.where(F.col("row_no") > 1)

    unpivoted = _unpivot_site_columns(
        data_rows.where(F.col("ts_utc").isNotNull()), after=LABEL_COLUMNS
    )
    entry = F.struct(
        *DELIVERY_ORDER,
        "sheet_no",
        "row_no",
        "col_no",
        parse_whole_or_zero(cell(F.col("col_no"))).alias("kwh")
    )
    entries = unpivoted.select(
        "site",
        clock.month_of("local_date").alias("month_start"),
        "ts_utc",
        entry.alias("entry"),
    )
    rows = (
        entries.groupBy("site", "month_start", "ts_utc")
        .agg(F.max("entry")["kwh"].alias("curtailed_kwh"))
        .join(sites.select("site_id", "site"), "site")
        .select("site_id", "month_start", "ts_utc", "curtailed_kwh")
    )

    rejected = data_rows.where(F.col("ts_utc").isNull()).withColumns(
        {"date": cell(1), "time": cell(2)}
    )
    findings = union_findings(
        build_findings(
            rejected, "no such date and hour", "sheet", "row_no", "date", "time"
        ),
        match_sites(
            _unpivot_site_columns(headers, after=LABEL_COLUMNS), sites
        ).findings,
    )
    return ParseResult(rows, findings)


def ingest_curtailment_days(
    files: DataFrame, sites: DataFrame, keep: PersistFn = lazily
) -> ParseResult:
    """Return the distinct ``curtailed_date`` values per site from sheets that list dates under each site name."""
    sheets = _read_sheets_with_headers(files, "curtailment_days").where(
        F.col("sheet_no") == 1
    )
    entries = _unpivot_site_columns(
        _explode_and_repartition_rows(sheets).where(F.col("row_no") > 1)
    ).withColumn("text", cell(F.col("col_no")))
    entries = with_parsed_columns(
        entries.where(~is_blank("text")), curtailed_date=parse_date("text", ISO_DATE)
    )
    entries = keep(
        entries.select("file_id", "row_no", "site", "text", "curtailed_date")
    )
    matched = match_sites(entries.where(F.col("curtailed_date").isNotNull()), sites)
    date_findings = build_findings(
        entries.where(F.col("curtailed_date").isNull()),
        "unreadable date",
        "site",
        "row_no",
        "text",
    )
    return ParseResult(
        matched.rows.select("site_id", "curtailed_date").distinct(),
        union_findings(date_findings, matched.findings),
    )


def _read_sheets_with_headers(files: DataFrame, folder: str) -> DataFrame:
    sheets = explode_with_position(
        filter_by_folder(files, folder), "sheets", "sheet_no", "tab"
    )
    return sheets.select(*DELIVERY_ORDER, "sheet_no", "tab.*").withColumn(
        "header", F.get("grid", 0)
    )


def _explode_and_repartition_rows(sheets: DataFrame) -> DataFrame:
    """Explode sheets into rows and repartition before unpivoting, since one sheet may cover much of the fleet."""
    return repartition_by_keys(
        explode_with_position(sheets, "grid", "row_no", "cells").drop("grid"),
        "file_id",
        "sheet_no",
        "row_no",
    )


def _unpivot_site_columns(df: DataFrame, after: int = 0) -> DataFrame:
    """Unpivot to one row per named column. Exploding the header, not the cells, keeps trailing blanks in short rows."""
    return explode_with_position(df, "header", "col_no", "site").where(
        (F.col("col_no") > after) & F.col("site").isNotNull()
    )
