"""Ingest metering hub workbooks: one revision for many sites, one row per code and direction, one column per hour."""

from pyspark.sql import Column, DataFrame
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
from suntally.functions.text import is_blank, parse_leading_date, parse_whole_or_zero
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    align_by_position,
    cell,
    filter_by_folder,
    explode_with_position,
    with_parsed_columns,
)
from suntally.sources.sheets import as_quantity, read_sheet_rows

FOLDER = "metering_hub"
REVISION_BY_FOLDER = {f"{FOLDER}/v1": 1, f"{FOLDER}/v2": 2, f"{FOLDER}/v3": 3}
LABEL_COLUMNS = 4
CONSUMPTION_SUFFIX = "OUT"
ROWS_PER_CHUNK = 32
CHUNK_KEY = ["file_id", "share"]


def ingest_metering_wide(files: DataFrame, keep: PersistFn = lazily) -> ParseResult:
    """Return one row per file, ``zv_code`` and month, with an ``hours`` array of (timestamp, generation, consumption).

    A workbook may cover the whole fleet, so its codes are hash-partitioned into small chunks. The header is parsed into
    timestamps once per file, replicated to each chunk and applied to the cell arrays, which avoids shuffling hourly
    rows. Use ``inline(hours)`` to get the hourly table.
    """
    sheet = read_sheet_rows(
        filter_by_folder(files, *REVISION_BY_FOLDER), as_quantity
    ).where(F.col("sheet_no") == 1)
    revision = lookup(REVISION_BY_FOLDER, "folder")
    n_chunks = F.ceil(F.col("last_row") / ROWS_PER_CHUNK)
    metadata_cols = (
        "file_id",
        "modified_utc",
        revision.alias("revision"),
        F.greatest(n_chunks, F.lit(1)).alias("n_shares"),
    )
    sheet = sheet.select(*metadata_cols, "row_no", "cells")
    sheet = sheet.withColumn("zv_code", F.substring_index(cell(1), " ", 1))
    sheet = keep(sheet.withColumn("share", F.pmod(F.xxhash64("zv_code"), "n_shares")))
    hour_columns = _parse_hour_columns(sheet.where(F.col("row_no") == 1))
    codes = _pair_directions(
        repartition_by_keys(
            sheet.where((F.col("row_no") > 1) & (F.col("zv_code") != "")), *CHUNK_KEY
        )
    )

    def build_hourly_reading(hour_column: Column) -> Column:
        energy_fields = (
            parse_whole_or_zero(F.get(direction, hour_column["col_no"] - 1)).alias(
                f"{direction}_kwh"
            )
            for direction in ("generation", "consumption")
        )
        return F.struct(hour_column["ts_utc"].alias("ts_utc"), *energy_fields)

    headers = hour_columns.rows.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    code_months = codes.rows.join(
        repartition_by_keys(headers, *CHUNK_KEY).hint("shuffle_hash"), CHUNK_KEY
    )
    rows = code_months.withColumn(
        "hours", F.transform("columns", build_hourly_reading)
    ).select("file_id", "modified_utc", "revision", "zv_code", "month_start", "hours")
    return ParseResult(rows, union_findings(hour_columns.findings, codes.findings))


def _parse_hour_columns(headers: DataFrame) -> ParseResult:
    """Parse headers into a sorted array of (timestamp, column number) per file and month."""
    labels = explode_with_position(
        repartition_by_keys(headers, "file_id"), "cells", "col_no", "label"
    ).drop("cells")
    labels = labels.where((F.col("col_no") > LABEL_COLUMNS) & ~is_blank("label"))
    labels = with_parsed_columns(labels, local_date=parse_leading_date("label"))
    aligned = align_by_position(labels.where(F.col("local_date").isNotNull()), "col_no")
    rows = aligned.rows.groupBy(
        "file_id", "n_shares", clock.month_of("local_date").alias("month_start")
    ).agg(F.sort_array(F.collect_list(F.struct("ts_utc", "col_no"))).alias("columns"))
    header_findings = build_findings(
        labels.where(F.col("local_date").isNull()),
        "unreadable column header",
        "col_no",
        "label",
    )
    return ParseResult(rows, union_findings(header_findings, aligned.findings))


def _pair_directions(df: DataFrame) -> ParseResult:
    """Pair the cells of the first generation row and the first consumption row for each file and code."""
    is_consumption = F.substring_index(cell(1), " ", -1) == CONSUMPTION_SUFFIX
    codes = df.groupBy(*CHUNK_KEY, "modified_utc", "revision", "zv_code").agg(
        F.min_by("cells", F.when(~is_consumption, F.col("row_no"))).alias("generation"),
        F.min_by("cells", F.when(is_consumption, F.col("row_no"))).alias("consumption"),
    )
    has_both_directions = (
        F.col("generation").isNotNull() & F.col("consumption").isNotNull()
    )
    return ParseResult(
        codes.where(has_both_directions),
        build_findings(
            codes.where(~has_both_directions), "code with one direction", "zv_code"
        ),
    )
