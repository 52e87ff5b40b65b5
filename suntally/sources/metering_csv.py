"""Ingest market metering CSVs: one per site and month, one line per hour with three revisions of both directions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
)
from suntally.functions import clock
from suntally.functions.text import (
    is_blank,
    parse_leading_date,
    parse_folder_month,
    parse_quantity,
    site_of_file,
)
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    DAY_DETAIL_COLUMNS,
    WRONG_DAY_LENGTH,
    filter_by_parent_folder,
    explode_lines,
    assign_hours_by_position,
    with_parsed_columns,
)
from suntally.sources.schemas import READINGS

FOLDER = "metering_csv"
LINE_SCHEMA = ", ".join(f"{name} STRING" for name in ["period", *READINGS])

# The thousands separator is a no-break space, and an encoding mismatch prefixes it with a Cyrillic Ve.
NUMBER_STRIP_CHARS = "\N{NO-BREAK SPACE}\N{CYRILLIC CAPITAL LETTER VE}"


def ingest_metering_csv(files: DataFrame, keep: PersistFn = lazily) -> ParseResult:
    """Return the six readings per file and hour, with ``site`` and ``month_start`` parsed from the file path."""
    metering_files = filter_by_parent_folder(files, FOLDER).withColumns(
        {"site": site_of_file("file_name"), "month_start": parse_folder_month("folder")}
    )
    has_valid_path = F.col("month_start").isNotNull() & F.col("file_name").endswith(
        ".csv"
    )
    metadata_cols = ["file_id", "modified_utc", "site", "month_start"]
    file_rejection = build_rejection(
        F.when(~has_valid_path, "unexpected file name"), "folder", "file_name"
    ).alias("file_objection")
    metering_files = repartition_by_keys(
        metering_files.select(*metadata_cols, file_rejection, "body"), "file_id"
    )
    lines = explode_lines(metering_files, unless=F.isnotnull("file_objection"))
    lines = lines.where(F.isnull("line") | ((F.col("line_no") > 1) & ~is_blank("line")))
    hourly_lines = assign_hours_by_position(
        with_parsed_columns(lines, local_date=parse_leading_date("line")), "line_no"
    )

    record = F.from_csv(
        F.translate("line", "," + NUMBER_STRIP_CHARS, "."),
        LINE_SCHEMA,
        {"sep": ";", "quote": ""},
    )
    readings = {name: parse_quantity(F.col("record")[name]) for name in READINGS}
    has_invalid_date = ~clock.month_of("local_date").eqNullSafe(F.col("month_start"))
    rejection = F.coalesce(
        "file_objection",
        build_rejection(
            F.when(has_invalid_date, "date unreadable or outside the month"),
            "line_no",
            "line",
        ),
        build_rejection(
            F.when(F.isnull("ts_utc") & (F.col("hour_no") == 1), WRONG_DAY_LENGTH),
            *DAY_DETAIL_COLUMNS,
        ),
    )
    records = with_parsed_columns(
        hourly_lines.withColumn("record", record), rejection=rejection, **readings
    )
    has_reading = F.isnotnull("ts_utc") & F.coalesce(*READINGS).isNotNull()
    records = records.where(has_reading | F.isnotnull("rejection"))
    return split_valid_and_rejected(
        records, F.col("rejection"), [*metadata_cols, "ts_utc", *READINGS], keep
    )
