"""Ingest the energy buyer's forecasts: one workbook per site and month, one row per day, in MWh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import ParseResult, build_findings, union_findings
from suntally.functions import clock
from suntally.functions.constants import lookup
from suntally.functions.numbers import mwh_to_kwh
from suntally.functions.text import (
    DOTTED_DATE,
    parse_folder_month,
    parse_date,
    site_of_file,
)
from suntally.operators.joins import SITE_MONTH_KEY
from suntally.operators.ranking import latest_per_key
from suntally.sources.inbox import (
    match_sites,
    explode_with_position,
    report_wrong_day_length,
)
from suntally.sources.schemas import DELIVERY_ORDER
from suntally.sources.workbooks import ingest_workbook_cells

FOLDER = "buyer"

# Sheet names in the buyer's workbook: the final forecast, and the final forecast with curtailment.
SCENARIO_BY_SHEET = {
    "Остаточний прогноз": "buyer",
    "Остаточний прогноз з обмеженням": "buyer_curtailed",
}
SCENARIOS = tuple(SCENARIO_BY_SHEET.values())
DATE_COLUMN = 2


def ingest_buyer_forecast(workbooks: DataFrame, sites: DataFrame) -> ParseResult:
    """Return ``forecast_kwh`` per site, ``scenario`` and hour from the latest readable workbook per site and month."""
    with_metadata = workbooks.withColumns(
        {"site": site_of_file("file_name"), "month_start": parse_folder_month("folder")}
    )
    readable = (
        with_metadata.where(F.col("piece_no") == 0)
        .dropna(subset=["cells", "month_start"])
        .drop("cells")
    )
    matched = match_sites(readable, sites)
    latest = latest_per_key(matched.rows, SITE_MONTH_KEY, DELIVERY_ORDER).select(
        "file_id", *SITE_MONTH_KEY
    )
    days = _parse_day_rows(workbooks.select("file_id", "cells").join(latest, "file_id"))

    in_month = clock.month_of("local_date").eqNullSafe(F.col("month_start"))
    has_expected_hours = F.col("n_hours") == F.col("expected_hours")
    valid_days = latest_per_key(
        days.where(in_month & has_expected_hours),
        [*SITE_MONTH_KEY, "scenario", "local_date"],
        ["row_no"],
    )
    rows = explode_with_position(
        valid_days, "energies.number_value", "hour_no", "energy_mwh"
    ).select(
        *SITE_MONTH_KEY,
        "scenario",
        clock.nth_hour_midpoint("local_date", F.col("hour_no")).alias("ts_utc"),
        mwh_to_kwh(F.col("energy_mwh").try_cast("decimal(15,6)"))
        .cast("decimal(15,3)")
        .alias("forecast_kwh"),
    )
    findings = union_findings(
        ingest_workbook_cells(workbooks).findings,
        matched.findings,
        build_findings(
            days.where(~in_month),
            "date unreadable or outside the month",
            "scenario",
            "row_no",
            "date_text",
        ),
        report_wrong_day_length(days.where(in_month & ~has_expected_hours), "scenario"),
    )
    return ParseResult(rows, findings)


def _parse_day_rows(workbooks: DataFrame) -> DataFrame:
    """Parse each row below the header into a date and the hourly energy values to its right."""
    cells = workbooks.select("file_id", *SITE_MONTH_KEY, F.inline("cells"))
    cells = cells.withColumn("scenario", lookup(SCENARIO_BY_SHEET, "sheet"))
    is_energy = (F.col("col_no") > DATE_COLUMN) & F.col("number_value").isNotNull()
    return (
        cells.where(F.col("scenario").isNotNull() & (F.col("row_no") > 1))
        .groupBy("file_id", *SITE_MONTH_KEY, "scenario", "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == DATE_COLUMN, F.col("text_value"))).alias(
                "date_text"
            ),
            F.sort_array(
                F.collect_list(F.when(is_energy, F.struct("col_no", "number_value")))
            ).alias("energies"),
        )
        .withColumn("local_date", parse_date("date_text", DOTTED_DATE))
        .withColumns(
            {
                "n_hours": F.size("energies"),
                "expected_hours": clock.hours_in_day("local_date"),
            }
        )
    )
