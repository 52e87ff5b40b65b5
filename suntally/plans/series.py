"""Base time series read directly from the stored tables: prices, yield, tariffs, forecasts and live telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import convert_currency
from suntally.operators import forecasts, mart, metering, telemetry
from suntally.operators.joins import SITE_HOUR_KEY, SITE_MONTH_KEY, align_series, stack
from suntally.operators.scenarios import scenarios_by_name, union_scenarios
from suntally.operators.sites import asof_base_load, enrich_sites
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.sinks.files import write_csv

PRICE_COLUMNS = ["dam", "idm", "imsp", "positive_price", "negative_price"]


def price_history(
    spark, data_dir, out_dir=None, *, year=None, month=None, in_euros=False
) -> DataFrame:
    """Return hourly market and imbalance prices per MWh, and export one CSV per month sorted by timestamp."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month))
    price_exprs = (
        (
            convert_currency(F.col(name), F.col("uah_per_eur")).alias(name)
            if in_euros
            else name
        )
        for name in PRICE_COLUMNS
    )
    hour_no = clock.hour_no("ts_utc").alias("hour_no")
    history_df = run.prices().select(
        "ts_utc", "local_date", hour_no, *price_exprs, "month_start"
    )
    export_dir = run.new_export("price_history_eur" if in_euros else "price_history")
    write_csv(history_df, export_dir, file_per=["month_start"], order_by=["ts_utc"])
    return history_df.drop("month_start")


def metered_yield(
    spark,
    data_dir,
    out_dir=None,
    *,
    year=None,
    month=None,
    sites=None,
    revisions=metering.SETTLEMENT_REVISIONS
) -> DataFrame:
    """Return hourly net yield, using the first available revision in ``revisions`` for each site-month."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return run.metered(revisions).select(
        "site_id",
        "ts_utc",
        clock.local_date("ts_utc").alias("local_date"),
        clock.hour_no("ts_utc").alias("hour_no"),
        metering.yield_version(),
        "yield_kwh",
    )


def tariff_lookup(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the feed-in tariff for each metered site and month."""
    return Run(spark, data_dir, out_dir, period_bounds(year, month), sites).tariffs()


def base_load_lookup(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the self-consumption per idle hour that replays assume for each site and forecast month; 0 if missing."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    site_months_df = (
        run.forecast_days()
        .select("site_id", clock.month_of("local_date").alias("month_start"))
        .distinct()
    )
    base_load = asof_base_load(F.col("month_start"), F.month("month_start"))
    return enrich_sites(site_months_df, run.sites(), "base_loads").select(
        *SITE_MONTH_KEY, base_load.alias("base_load_kwh")
    )


def forecast_scenarios(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the real, raw, zero and naive forecasts in long format, without shuffling hourly rows."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    stored_df = union_scenarios(
        run.forecast("real", "raw"), scenarios_by_name("real", "raw", "zero")
    )
    naive_df = union_scenarios(run.metered_with_naive(), scenarios_by_name("naive"))
    return stack(stored_df, naive_df).select(
        "site_id", "scenario", "ts_utc", "forecast_kwh"
    )


def legacy_forecast(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the first submission of each daily forecast, in hourly kWh."""
    return forecasts.scan_forecast_packed(
        _read_forecast_updates(
            Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
        )
    )


def overlay_updates(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the current forecast for each submitted day, taking the latest update for each hour."""
    return forecasts.overlay_updates(
        _read_forecast_updates(
            Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
        )
    )


def extend_forecast(spark, data_dir, out_dir=None, *, sites=None) -> DataFrame:
    """Extend each site's real forecast by three days using the submitted updates."""
    run = Run(spark, data_dir, out_dir, sites=sites)
    real_df = run.forecast("real")
    extended_df = forecasts.extend_forecast(
        real_df, forecasts.forecast_spans(real_df), _read_forecast_updates(run)
    )
    return extended_df.select("site_id", "ts_utc", "origin", "forecast_kwh")


def device_hourly_mean(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None
) -> DataFrame:
    """Compute hourly mean power per inverter and power meter, including rows for gaps within each device-day."""
    hourly_df = Run(spark, data_dir, out_dir, (first_date, last_date)).device_hours(
        *telemetry.DEVICE_KINDS
    )
    return hourly_df.select(
        "kind", "device_id", "ts_utc", "station_id", "n_samples", "mean_kw"
    )


def site_live_yield(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Compute hourly yield per site and device kind from telemetry, available days before the official metering."""
    live_df = Run(spark, data_dir, out_dir, (first_date, last_date), sites).live_yield(
        *telemetry.DEVICE_KINDS
    )
    return live_df.select(
        "site_id", "kind", "ts_utc", "n_devices", F.col("live_kwh").alias("yield_kwh")
    )


def stitch_actuals(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return hourly yield and its ``source``, preferring a metering revision and falling back to live power meters."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    live_df = run.live_yield(telemetry.POWER_METER).select(*SITE_HOUR_KEY, "live_kwh")
    source = F.coalesce(metering.yield_version(), F.lit(telemetry.POWER_METER)).alias(
        "source"
    )
    return mart.stitch_actuals(align_series(run.metered(), live_df)).select(
        "site_id", "ts_utc", source, "yield_kwh"
    )


def _read_forecast_updates(run: Run) -> DataFrame:
    return run.table("forecast_updates").where(run.scope.days() & run.scope.plants())
