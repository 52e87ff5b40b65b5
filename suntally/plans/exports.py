"""Export jobs for the market, forecast vendors and site owners.

Each run writes a new export version for its date range and sites; ``Run.latest_export`` finds the latest one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import densify
from suntally.operators.metering import (
    NEWEST_REVISION_FIRST,
    flag_curtailed_days,
    yield_version,
)
from suntally.operators.sites import enrich_sites
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.session import checkpoint
from suntally.sinks.files import read_csv_export, write_csv
from suntally.sinks.schedule import write_schedules
from suntally.sources.curtailment import ingest_curtailment_days

WATTS_PER_KW = 1000


def export_schedule(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Write each owner's daily market schedule of generation and consumption, and return the schedule rows."""
    run = Run(spark, data_dir, out_dir, (first_date, last_date), sites)
    return write_schedules(
        run.forecast("real"), "real_kwh", run.sites(), run.new_export("schedule")
    )


def export_site_forecasts(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Write the hourly ``real`` forecast as one CSV per site, and return the exported rows."""
    run = Run(spark, data_dir, out_dir, (first_date, last_date), sites)
    export_df = enrich_sites(run.forecast("real"), run.sites())
    export_df = export_df.select(
        "site", "ts_utc", F.col("real_kwh").alias("forecast_kwh"), "site_id"
    )
    return _export_csv_per_plant(
        run, "site_forecasts", export_df, order_by="ts_utc"
    ).drop("site_id")


def export_vendor_actuals(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Write metered yield in the vendor format (mean watts, hour-start timestamps), and return the exported rows."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    actuals_df = enrich_sites(run.metered(), run.sites()).select(
        clock.format_utc_hour_start("ts_utc").alias("DateTime"),
        (F.col("yield_kwh") * WATTS_PER_KW).alias("PowerWatt"),
        "site_id",
    )
    export_df = enrich_sites(
        _export_csv_per_plant(run, "vendor_actuals", actuals_df, order_by="DateTime"),
        run.sites(),
    )
    return export_df.select(
        "site",
        F.col("DateTime").alias("date_time"),
        F.col("PowerWatt").alias("power_watt"),
    )


def export_flagged_yield(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Write the latest yield revision with curtailed days flagged, so vendors can exclude them from calibration."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    days_df = run.accept(
        "export_flagged_yield",
        ingest_curtailment_days(run.inbox(), run.table("sites"), keep=checkpoint),
    )
    export_df = enrich_sites(
        flag_curtailed_days(run.metered(NEWEST_REVISION_FIRST), days_df), run.sites()
    )
    export_df = export_df.select(
        "site", "ts_utc", "yield_kwh", yield_version(), "is_curtailed", "site_id"
    )
    write_csv(
        export_df,
        run.new_export("flagged_yield"),
        file_per=["site_id"],
        order_by=["ts_utc"],
    )
    return export_df.drop("site_id")


def export_curtailment(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Write a dense curtailment series over all priced hours for each site-month that has curtailment."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    dense_df = densify(
        run.curtailment("export_curtailment"), run.prices(), "curtailed_kwh"
    )
    export_df = enrich_sites(dense_df, run.sites()).select(
        "site_id", "ts_utc", "site", "curtailed_kwh", "month_start"
    )
    export_df = checkpoint(export_df)
    write_csv(
        export_df,
        run.new_export("curtailment"),
        file_per=["month_start", "site_id"],
        order_by=["ts_utc"],
    )
    return export_df.drop("month_start")


def _export_csv_per_plant(
    run: Run, export_name: str, df: DataFrame, order_by: str
) -> DataFrame:
    export_dir = run.new_export(export_name)
    write_csv(df, export_dir, file_per=["site_id"], order_by=[order_by])
    return read_csv_export(df, export_dir)
