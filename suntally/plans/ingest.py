"""Ingestion jobs that each parse one type of delivered file and report rejected input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.findings import union_findings
from suntally.operators import metering_updates, meters
from suntally.operators.joins import stack
from suntally.plans.loads import apply_vendor_files
from suntally.plans.run import Run
from suntally.session import checkpoint
from suntally.sinks import folders
from suntally.sources import (
    buyer,
    csv_cells,
    curtailment,
    folder,
    meter_files,
    metering_csv,
    metering_hub,
    price_sheets,
    tariff_sheets,
    telemetry_json,
    vendor_hourly,
    vendor_quarter_hour,
    workbooks,
)
from suntally.sources.inbox import filter_by_parent_folder
from suntally.sources.schemas import READINGS, REVISIONS


def land_files(spark, data_dir, out_dir=None, *, inbox_dir) -> DataFrame:
    """Append new and modified files under ``inbox_dir`` to the ``landed_files`` table, and return their metadata.

    This is the only job that writes to ``data_dir``: it produces the input for the batch loads and streams. The source
    files are left in place.
    """
    table_path = f"{data_dir}/landed_files.parquet"
    files_df = folder.list_files(spark, str(inbox_dir))
    if folders.exists(spark, table_path):
        files_df = folder.filter_new_files(
            files_df, Run(spark, data_dir, out_dir).inbox()
        )
    files_df = checkpoint(files_df)
    folder.to_landed_files(files_df).write.mode("append").parquet(table_path)
    return files_df.drop("content")


def ingest_vendor_hourly(spark, data_dir, out_dir=None, *, sites=None) -> DataFrame:
    """Store the vendor archive by issue month for the replay jobs, and return one row per vintage and hour."""
    run = Run(spark, data_dir, out_dir, sites=sites)
    hourly_df = apply_vendor_files(run, run.vintages(), "ingest_vendor_hourly").select(
        "*", F.inline("hours")
    )
    return hourly_df.select(
        "vintage_id", "ts_utc", "site_id", "issued_utc", "value_kwh"
    )


def ingest_vendor_hour_ending(
    spark, data_dir, out_dir=None, *, sites=None
) -> DataFrame:
    """Parse the vendor archive, treating timestamps not aligned to the time grid as hour-ending in fixed UTC+2."""
    run = Run(spark, data_dir, out_dir, sites=sites)
    parsed = vendor_hourly.ingest_vendor_hourly(
        run.vintages(), vendor_hourly.HOUR_ENDING_UTC_PLUS_2, keep=checkpoint
    )
    return run.accept("ingest_vendor_hour_ending", parsed)


def ingest_vendor_quarter_hour(spark, data_dir, out_dir=None) -> DataFrame:
    """Resample the second vendor's 15-minute power forecasts into complete months of hourly energy."""
    run = Run(spark, data_dir, out_dir)
    parsed = vendor_quarter_hour.ingest_vendor_quarter_hour(
        run.inbox(), run.sites(), keep=checkpoint
    )
    return run.accept("ingest_vendor_quarter_hour", parsed).drop("month_start")


def ingest_workbook_cells(spark, data_dir, out_dir=None) -> DataFrame:
    """Return the non-empty cells of all binary workbooks in the inbox."""
    run = Run(spark, data_dir, out_dir)
    return run.accept(
        "ingest_workbook_cells",
        workbooks.ingest_workbook_cells(_materialize_decoded_workbooks(run.inbox())),
    )


def ingest_csv_cells(
    spark, data_dir, out_dir=None, *, delimiter=None, inbox_dir=None
) -> DataFrame:
    """Return the non-empty cells, by row and column, of all CSV files in the inbox or in ``inbox_dir``.

    ``delimiter`` defaults to a comma for the second vendor's files and a semicolon for all others. Files with an
    improperly terminated quoted cell are skipped and reported.
    """
    run = Run(spark, data_dir, out_dir)
    files = (
        run.inbox()
        if inbox_dir is None
        else folder.to_landed_files(folder.list_files(spark, str(inbox_dir)))
    )
    uses_comma = F.col("folder").startswith(f"{vendor_quarter_hour.FOLDER}/")
    groups = (
        {",": files.where(uses_comma), ";": files.where(~uses_comma)}
        if delimiter is None
        else {delimiter: files}
    )
    cell_dfs, findings_dfs = zip(
        *(csv_cells.ingest_csv_cells(df, sep, checkpoint) for sep, df in groups.items())
    )
    run.report("ingest_csv_cells", union_findings(*findings_dfs))
    return stack(*cell_dfs)


def ingest_buyer_forecast(spark, data_dir, out_dir=None) -> DataFrame:
    """Return the energy buyer's final forecasts, with and without curtailment, in hourly kWh."""
    run = Run(spark, data_dir, out_dir)
    parsed = buyer.ingest_buyer_forecast(
        _materialize_decoded_workbooks(
            filter_by_parent_folder(run.inbox(), buyer.FOLDER)
        ),
        run.sites(),
    )
    return run.accept("ingest_buyer_forecast", parsed).drop("month_start")


def ingest_market_prices(
    spark, data_dir, out_dir=None, *, csv_delimiter=None
) -> DataFrame:
    """Return day-ahead and intraday prices per file and hour, including CSV files if ``csv_delimiter`` is set."""
    run = Run(spark, data_dir, out_dir)
    parsed = price_sheets.ingest_market_prices(run.inbox(), checkpoint, csv_delimiter)
    return run.accept("ingest_market_prices", parsed).select(
        "file_id", "market", "ts_utc", "month_start", "price"
    )


def ingest_imbalance_prices(
    spark, data_dir, out_dir=None, *, csv_delimiter=None
) -> DataFrame:
    """Return imbalance settlement prices per file and hour, including CSV files if ``csv_delimiter`` is set."""
    run = Run(spark, data_dir, out_dir)
    parsed = price_sheets.ingest_imbalance_prices(
        run.inbox(), checkpoint, csv_delimiter
    )
    prices_df = run.accept("ingest_imbalance_prices", parsed)
    return prices_df.select(
        "file_id", "ts_utc", "month_start", F.col("price").alias("imsp")
    )


def ingest_metering_csv(spark, data_dir, out_dir=None) -> DataFrame:
    """Return the three revisions of generation and consumption per metering CSV and hour."""
    run = Run(spark, data_dir, out_dir)
    readings_df = run.accept(
        "ingest_metering_csv",
        metering_csv.ingest_metering_csv(run.inbox(), keep=checkpoint),
    )
    return readings_df.select("file_id", "ts_utc", "site", "month_start", *READINGS)


def pack_metering_months(spark, data_dir, out_dir=None) -> DataFrame:
    """Convert each metering CSV to the packed storage format, invalidating incomplete revisions."""
    readings_df = metering_csv.ingest_metering_csv(
        Run(spark, data_dir, out_dir).inbox()
    ).rows
    total_cols = (f"total_v{revision}" for revision in REVISIONS)
    return metering_updates.pack_metering_months(readings_df).select(
        "file_id",
        "site",
        "month_start",
        "completed",
        "timestamps_utc",
        *READINGS,
        *total_cols,
    )


def ingest_metering_wide(spark, data_dir, out_dir=None) -> DataFrame:
    """Return generation, consumption and net generation per hub workbook, site code and hour."""
    run = Run(spark, data_dir, out_dir)
    monthly_df = run.accept(
        "ingest_metering_wide",
        metering_hub.ingest_metering_wide(run.inbox(), keep=checkpoint),
    )
    hourly_df = monthly_df.select("*", F.inline("hours"))
    net_kwh = (F.col("generation_kwh") - F.col("consumption_kwh")).alias("total_kwh")
    return hourly_df.select(
        "file_id",
        "zv_code",
        "ts_utc",
        "revision",
        "generation_kwh",
        "consumption_kwh",
        net_kwh,
    )


def ingest_curtailment(spark, data_dir, out_dir=None) -> DataFrame:
    """Parse the dispatcher's sheets into curtailed energy per site and hour."""
    run = Run(spark, data_dir, out_dir)
    parsed = curtailment.ingest_curtailment(run.inbox(), run.sites(), keep=checkpoint)
    return run.accept("ingest_curtailment", parsed).drop("month_start")


def ingest_curtailment_days(spark, data_dir, out_dir=None) -> DataFrame:
    """Parse the dispatcher's lists into curtailment dates per site."""
    run = Run(spark, data_dir, out_dir)
    parsed = curtailment.ingest_curtailment_days(
        run.inbox(), run.sites(), keep=checkpoint
    )
    return run.accept("ingest_curtailment_days", parsed)


def ingest_tariffs(spark, data_dir, out_dir=None) -> DataFrame:
    """Preview the rows that loading the tariff workbooks would add."""
    run = Run(spark, data_dir, out_dir)
    parsed = tariff_sheets.ingest_tariffs(run.inbox(), run.sites(), keep=checkpoint)
    return run.accept("ingest_tariffs", parsed).drop("modified_utc")


def ingest_meter_files(spark, data_dir, out_dir=None) -> DataFrame:
    """Return all readings from the daily meter files, with missing channel digits restored."""
    run = Run(spark, data_dir, out_dir)
    return run.accept(
        "ingest_meter_files",
        meter_files.ingest_meter_files(run.inbox(), keep=checkpoint),
    ).select(
        "file_id",
        "line_no",
        "file_date",
        "serial_number",
        "channel",
        "daily_total",
        "sub_hourly_values",
    )


def dedupe_meter_readings(spark, data_dir, out_dir=None) -> DataFrame:
    """Deduplicate readings within and across files, keeping one row per meter channel and day."""
    readings_df = meter_files.ingest_meter_files(
        Run(spark, data_dir, out_dir).inbox()
    ).rows
    return meters.get_latest_readings(meters.dedupe_meter_readings(readings_df)).select(
        "file_date",
        "serial_number",
        "channel",
        "file_id",
        "line_no",
        "availability_utc",
        "daily_total",
    )


def ingest_telemetry(spark, data_dir, out_dir=None) -> DataFrame:
    """Parse power samples from the landed monitoring service responses."""
    run = Run(spark, data_dir, out_dir)
    return run.accept(
        "ingest_telemetry",
        telemetry_json.ingest_telemetry(run.inbox(), keep=checkpoint),
    )


def _materialize_decoded_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode and checkpoint the workbooks, since decoding is expensive and feeds both the findings and the rows."""
    return checkpoint(workbooks.decode_workbooks(files_df))
