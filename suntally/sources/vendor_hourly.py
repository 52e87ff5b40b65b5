"""Parse archived hourly vendor forecasts: ``;``-delimited text with ``#`` comments, one file per vintage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
)
from suntally.functions import clock
from suntally.functions.text import is_blank, parse_quantity
from suntally.session import repartition_by_keys
from suntally.sources.inbox import explode_lines, with_parsed_columns

# Offsets in minutes for files whose timestamps are not hour midpoints, one per timestamp convention in use.
HOUR_STARTING_UTC = 30
HOUR_ENDING_UTC_PLUS_2 = -150

HEADER_PATTERN = r"(?md)^(?!#)(?=.*\S)(.*?)\r?$"
HEADER_NAMES = {"date_at": "Date", "time_at": "Time", "value_at": "PVOUT"}


def ingest_vendor_hourly(
    vintages: DataFrame,
    off_grid_minutes: int = HOUR_STARTING_UTC,
    keep: PersistFn = lazily,
) -> ParseResult:
    """Parse forecasts into one row per ``vintage_id`` and ``ts_utc``; ``value_kwh`` is null if missing or non-numeric.

    If the first valid line's timestamp is not an hour midpoint, all timestamps in the file are shifted by
    ``off_grid_minutes``. Lines are deduplicated by timestamp, keeping the last one.
    """
    files = _with_header_positions(repartition_by_keys(vintages, "vintage_id"))
    has_header = F.coalesce(F.least(*HEADER_NAMES) >= 0, F.lit(False))
    header_rejection = build_rejection(
        F.when(~has_header, "no Date, Time and PVOUT header"), "file_name"
    )
    lines = _read_lines(with_parsed_columns(files, file_objection=header_rejection))
    line_rejection = build_rejection(
        F.when(F.isnull("written_time"), "unreadable line"), "line_no", "line"
    )
    lines = lines.withColumn("rejection", F.coalesce("file_objection", line_rejection))

    time_window = Window.partitionBy("vintage_id").orderBy("written_time", "line_no")
    file_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_line_no = F.when(F.isnotnull("written_time"), F.col("line_no"))
    windowed = lines.withColumns(
        {
            "first_time": F.min_by("written_time", valid_line_no).over(file_window),
            "next_time": F.lead("written_time").over(time_window),
        }
    )
    deduplicated = windowed.where(
        F.isnull("written_time") | ~F.col("next_time").eqNullSafe(F.col("written_time"))
    )
    offset = F.when(clock.is_hour_midpoint("first_time"), 0).otherwise(
        off_grid_minutes * clock.MINUTE
    )
    columns = [
        "vintage_id",
        clock.add_seconds("written_time", offset).alias("ts_utc"),
        "site_id",
        "issued_utc",
        "value_kwh",
    ]
    return split_valid_and_rejected(
        deduplicated, F.col("rejection"), columns, keep, subject="vintage_id"
    )


def _with_header_positions(files: DataFrame) -> DataFrame:
    """Add the header (the first non-blank, non-comment line) and the positions of the three required columns."""
    files = with_parsed_columns(
        files, header=F.regexp_extract("body", HEADER_PATTERN, 1)
    )
    names = F.split("header", ";")
    return files.withColumns(
        {
            position_col: F.array_position(names, name).cast("int") - 1
            for position_col, name in HEADER_NAMES.items()
        }
    )


def _read_lines(files: DataFrame) -> DataFrame:
    line = F.col("line")
    is_data_line = ~(line.startswith("#") | is_blank(line) | (line == F.col("header")))
    lines = explode_lines(files, unless=F.isnotnull("file_objection")).where(
        line.isNull() | is_data_line
    )
    time_text = F.concat(
        _get_field("date_at"), F.lit(" "), _get_field("time_at"), F.lit("Z")
    )
    return with_parsed_columns(
        lines.withColumn("fields", F.split(line, ";")),
        written_time=F.try_to_timestamp(time_text, F.lit("dd.MM.yyyy HH:mmX")),
    ).withColumn("value_kwh", parse_quantity(_get_field("value_at")))


def _get_field(position_col: str) -> Column:
    return F.get("fields", F.col(position_col))
