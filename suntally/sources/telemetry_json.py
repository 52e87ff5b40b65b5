"""Parse landed monitoring service responses: one JSON array of samples per device and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
)
from suntally.functions.text import parse_quantity
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    filter_by_folder,
    explode_with_position,
    with_parsed_columns,
)

FOLDER = "telemetry"
FILE_PATTERN = r"^(\d+)_(\d+)_(\d{8})\.json\z"
POWER_FIELD = "Active power, kW"
SAMPLE_SCHEMA = f"time_metric STRING, `{POWER_FIELD}` VARIANT"
STRICT_JSON = {"allowSingleQuotes": "false"}


def ingest_telemetry(files: DataFrame, keep: PersistFn = lazily) -> ParseResult:
    """Parse telemetry files into one sample per array element with a valid timestamp.

    Elements are parsed individually, so a bare number or string is rejected without affecting the rest of the file.
    """
    station_id, device_id = parse_device_key("file_name")
    responses = with_parsed_columns(
        repartition_by_keys(
            filter_by_folder(files, FOLDER).select("file_id", "file_name", "body"),
            "file_id",
        ),
        station_id=station_id,
        device_id=device_id,
        elements=_parse_json_array(F.col("body")),
    )
    has_invalid_name = F.col("station_id").isNull() | F.col("device_id").isNull()
    has_invalid_body = F.col("elements").isNull()
    file_error = F.when(has_invalid_name, "unexpected file name").when(
        has_invalid_body, "not a complete JSON array"
    )
    responses = responses.withColumn(
        "file_objection", build_rejection(file_error, "file_name")
    )

    records = explode_with_position(
        responses,
        "elements",
        "record_no",
        "element",
        unless=F.isnotnull("file_objection"),
    )
    records = records.withColumn(
        "sample", F.from_json("element", SAMPLE_SCHEMA, STRICT_JSON)
    )
    time_text = F.concat("sample.time_metric", F.lit("Z"))
    records = with_parsed_columns(
        records,
        time_metric=F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
    time_rejection = build_rejection(
        F.when(F.isnull("time_metric"), "unreadable time"), "record_no", "element"
    )
    power = _parse_number(F.col("sample")[POWER_FIELD]).alias("active_power_kw")
    columns = ["file_id", "record_no", "station_id", "device_id", "time_metric", power]
    return split_valid_and_rejected(
        records, F.coalesce("file_objection", time_rejection), columns, keep
    )


def parse_device_key(file_name: str) -> list[Column]:
    """Extract ``station_id`` and ``device_id`` from a response's file name."""
    groups = enumerate(("station_id", "device_id"), 1)
    return [
        F.regexp_extract(file_name, FILE_PATTERN, group).try_cast("long").alias(name)
        for group, name in groups
    ]


def polled_day(file_name: str) -> Column:
    """Extract the requested day from a response's file name, as a yyyymmdd integer."""
    return F.regexp_extract(file_name, FILE_PATTERN, 3).try_cast("int")


def _parse_json_array(body: Column) -> Column:
    """Return the array elements as strings, or null unless the entire body is a single JSON array.

    The parser stops after the first valid value, so the body is wrapped in an object to make trailing content an error.
    """
    wrapped = F.concat(F.lit('{"elements":'), body, F.lit(',"whole":true}'))
    parsed = F.from_json(wrapped, "elements ARRAY<STRING>, whole BOOLEAN", STRICT_JSON)
    return F.get(F.filter(F.array(parsed), lambda response: response["whole"]), 0)[
        "elements"
    ]


def _parse_number(value: Column) -> Column:
    """Parse a JSON number or numeric string as a double."""
    variant_type = F.schema_of_variant(value)
    parsed_string = parse_quantity(value.try_cast("string")).cast("double")
    return F.when(variant_type == "STRING", parsed_string).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )
