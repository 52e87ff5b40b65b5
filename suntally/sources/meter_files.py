"""Ingest daily meter files: one ``(<serial><channel>):<total>:<50 half-hour slots>:`` line per meter channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
)
from suntally.functions.text import QUANTITY_PATTERN, is_blank, parse_date
from suntally.session import repartition_by_keys
from suntally.sources.inbox import explode_lines, filter_by_folder, with_parsed_columns

FOLDER = "meter"
SLOTS = 50
SERIAL_DIGITS = 8
CHANNELS = 4
CODE_PATTERN = r"^\((\d+)\):"
READING_PATTERN = rf"{CODE_PATTERN}(?:{QUANTITY_PATTERN}:){{{SLOTS + 1}}}\z"
ENVELOPE_PATTERN = r"^(?:\(\(//|==\)\))"
FILE_METER_KEY = ["file_id", "serial_number"]


def ingest_meter_files(files: DataFrame, keep: PersistFn = lazily) -> ParseResult:
    """Return one row per reading line, without deduplicating repeated codes or redelivered files.

    One file may cover much of the fleet, so lines are repartitioned by meter before validation and parsing.
    """
    meter_files = filter_by_folder(files, FOLDER).withColumn(
        "file_date", parse_date(F.substring("file_name", 6, 6), "ddMMyy")
    )
    has_invalid_name = F.col("file_date").isNull() | ~F.col("file_name").endswith(
        ".txt"
    )
    file_error = F.when(has_invalid_name, "unexpected file name").when(
        is_blank("body"), "empty file"
    )
    metadata_cols = ["file_id", "modified_utc", "file_date"]
    meter_files = with_parsed_columns(
        meter_files, file_objection=build_rejection(file_error, "file_name")
    )
    lines = explode_lines(
        meter_files.select(*metadata_cols, "file_objection", "body"),
        unless=F.isnotnull("file_objection"),
    )
    is_data_line = ~(is_blank("line") | F.col("line").rlike(ENVELOPE_PATTERN))
    lines = parse_meter_codes(lines.where(F.isnull("line") | is_data_line))

    is_malformed = ~F.col("line").rlike(READING_PATTERN)
    has_invalid_channel = ~F.col("channel").between(1, CHANNELS)
    line_error = F.when(is_malformed, "unreadable line").when(
        has_invalid_channel, "no such channel"
    )
    lines = with_parsed_columns(
        repartition_by_keys(lines, *FILE_METER_KEY), problem=line_error
    )
    readings = F.when(
        F.isnull("problem"),
        F.slice(F.split("line", ":"), 2, SLOTS + 1).cast("array<decimal(15,3)>"),
    )
    columns = [
        *metadata_cols,
        "line_no",
        "serial_number",
        "channel",
        F.get("figures", 0).alias("daily_total"),
        F.slice("figures", 2, SLOTS).alias("sub_hourly_values"),
    ]
    rejection = F.coalesce(
        "file_objection", build_rejection(F.col("problem"), "line_no", "line")
    )
    return split_valid_and_rejected(
        repair_channel_ids(lines).withColumn("figures", readings),
        rejection,
        columns,
        keep,
    )


def parse_meter_codes(lines: DataFrame) -> DataFrame:
    """Split each line's code into ``serial_number`` and ``channel``, which is null for a serial-only code."""
    code = F.col("code")
    has_channel = F.length(code) != SERIAL_DIGITS
    return with_parsed_columns(
        lines, code=F.regexp_extract("line", CODE_PATTERN, 1)
    ).withColumns(
        {
            "serial_number": F.when(
                has_channel, F.left(code, F.length(code) - 1)
            ).otherwise(code),
            "channel": F.when(has_channel, F.right(code, F.lit(1)).try_cast("int")),
        }
    )


def repair_channel_ids(lines: DataFrame) -> DataFrame:
    """Infer missing channels from line order. Some meters send only their serial, but always list channels in order.

    Lines with a ``problem`` do not affect the numbering of valid lines.
    """
    position = F.row_number().over(
        Window.partitionBy(*FILE_METER_KEY, "channel", "problem").orderBy("line_no")
    )
    return lines.withColumn(
        "channel", F.coalesce("channel", (position - 1) % CHANNELS + 1)
    )
