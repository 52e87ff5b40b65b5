"""Parse the second vendor's forecasts: 15-minute power in local time, one CSV per site, month and horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import (
    PersistFn,
    ParseResult,
    lazily,
    build_rejection,
    split_valid_and_rejected,
    union_findings,
)
from suntally.functions import clock
from suntally.functions.text import is_blank, parse_folder_month, parse_quantity
from suntally.operators.ranking import latest_per_key
from suntally.session import repartition_by_keys
from suntally.sources.inbox import (
    filter_by_parent_folder,
    explode_lines,
    match_sites,
    with_parsed_columns,
)
from suntally.sources.schemas import DELIVERY_ORDER

FOLDER = "quarter_hour"
LINE_SCHEMA = "start STRING, end STRING, power_kw STRING"
NAME_PREFIX = "prognosis_"
QUARTERS_PER_HOUR = 4
SERIES_KEY = ["site_id", "horizon", "month_start"]


def ingest_vendor_quarter_hour(
    files: DataFrame, sites: DataFrame, keep: PersistFn = lazily
) -> ParseResult:
    """Parse the latest file per site, horizon and month into hourly ``forecast_kwh``, filling missing hours with 0."""
    files_with_metadata = filter_by_parent_folder(files, FOLDER).withColumns(
        {
            "month_start": parse_folder_month("folder", rest="/[^/]+"),
            "horizon": F.substring_index("folder", "/", -1),
            "site": F.substring_index(
                F.substr("file_name", F.lit(len(NAME_PREFIX) + 1)), " ", 1
            ),
        }
    )
    matched = match_sites(
        files_with_metadata.where(F.col("month_start").isNotNull()), sites
    )
    latest_files = repartition_by_keys(
        latest_per_key(matched.rows, SERIES_KEY, DELIVERY_ORDER).select(
            "file_id", *SERIES_KEY, "body"
        ),
        "file_id",
    )

    lines = explode_lines(latest_files).where(
        (F.col("line_no") > 1) & ~is_blank("line")
    )
    lines = with_parsed_columns(
        lines.withColumn("record", F.from_csv("line", LINE_SCHEMA, {"quote": ""})),
        start=F.try_to_timestamp(
            F.concat("record.start", F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX")
        ),
        power_kw=parse_quantity(F.col("record.power_kw")),
    )
    line_rejection = build_rejection(
        F.when(F.isnull("start") | F.isnull("power_kw"), "unreadable line"),
        "line_no",
        "line",
    )
    quarter_hours = split_valid_and_rejected(
        lines, line_rejection, ["file_id", *SERIES_KEY, "start", "power_kw"], keep
    )

    hour_spine = latest_files.select(
        *SERIES_KEY,
        F.explode(clock.month_hour_midpoints("month_start")).alias("ts_utc")
    )
    hourly_forecasts = (
        resample_quarter_hour(quarter_hours.rows)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "ts_utc")
        .agg(
            F.coalesce(F.max("energy_kwh"), F.lit(0))
            .cast("decimal(18,5)")
            .alias("forecast_kwh")
        )
    )
    return ParseResult(
        hourly_forecasts, union_findings(matched.findings, quarter_hours.findings)
    )


def resample_quarter_hour(quarter_hours: DataFrame) -> DataFrame:
    """Aggregate power to ``energy_kwh`` per local hour of the file's month. ``start`` is local time parsed as UTC."""
    hourly = quarter_hours.groupBy(
        "file_id",
        *SERIES_KEY,
        clock.utc_date("start").alias("local_date"),
        clock.utc_hour("start").alias("clock_hour")
    ).agg(
        (F.sum("power_kw") / QUARTERS_PER_HOUR)
        .cast("decimal(18,5)")
        .alias("energy_kwh")
    )
    return (
        hourly.where(clock.month_of("local_date") == F.col("month_start"))
        .select(
            *SERIES_KEY,
            clock.clock_hour_midpoint("local_date", F.col("clock_hour")).alias(
                "ts_utc"
            ),
            "energy_kwh"
        )
        .where(F.col("ts_utc").isNotNull())
    )
