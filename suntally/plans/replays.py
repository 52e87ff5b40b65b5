"""Jobs that rebuild point-in-time forecasts from the vendor archive, using only data available at the time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions.numbers import truncate
from suntally.operators import replay
from suntally.operators.archive import merge_vintage_logs
from suntally.operators.corrections import corrected_kwh, get_active_corrections
from suntally.operators.forecasts import DATA_TYPES
from suntally.operators.joins import align_series
from suntally.operators.metering import yield_version
from suntally.operators.scenarios import scenarios_by_name
from suntally.operators.settlement import align_actual_forecast, energy_daily
from suntally.operators.sites import enrich_sites
from suntally.plans.loads import (
    DEFAULT_UPDATE_TIME,
    apply_correction_requests,
    apply_forecast,
)
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.session import checkpoint, small_tasks
from suntally.sinks.files import write_csv
from suntally.sinks.schedule import write_schedules


def asof_vintage(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the latest vendor file available as of each cutoff in the six update schedules."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return replay.asof_vintage(
        run.forecast_days(), merge_vintage_logs(run.vintages(), run.loaded_vintages())
    ).drop("issued_utc")


def replay_forecast(
    spark,
    data_dir,
    out_dir=None,
    *,
    year=None,
    month=None,
    sites=None,
    schedules=tuple(replay.SCHEDULES)
) -> DataFrame:
    """Replay the hourly forecast for each update schedule, including each value's cutoff and source vintage."""
    replayed_df = Run(
        spark, data_dir, out_dir, period_bounds(year, month), sites
    ).replay(*schedules)
    return replayed_df.select(
        "site_id",
        "schedule",
        "ts_utc",
        "local_date",
        "cutoff_utc",
        "vintage_id",
        "forecast_kwh",
    )


def replay_two_day_ahead(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Return the vendor forecast as of 22:00 UTC two days before delivery, excluding base load."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    schedule = replay.TWO_DAYS_AHEAD_EVENING
    replayed_df = replay.replay_forecast(
        run.forecast_days(), run.vintages(), schedule, loaded=run.loaded_vintages()
    )
    return replayed_df.select(
        "site_id", "ts_utc", "local_date", "vintage_id", "forecast_kwh"
    )


def compare_forecasts(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Export hourly yield with the ``real``, day-ahead and restored forecasts as one CSV per site and month."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    replayed_df = run.replayed_series(
        {"1dah": "day_ahead_kwh", "restored": "restored_kwh"}
    )
    hourly_df = align_series(run.metered(), run.forecast("real"), replayed_df).dropna(
        subset=["yield_kwh", "real_kwh"]
    )
    output_cols = [
        "site_id",
        "ts_utc",
        "site",
        "yield_kwh",
        "real_kwh",
        "day_ahead_kwh",
        "restored_kwh",
    ]
    export_df = checkpoint(
        enrich_sites(hourly_df, run.sites()).select(*output_cols, "month_start")
    )
    write_csv(
        export_df,
        run.new_export("compare_forecasts"),
        file_per=["month_start", "site_id"],
        order_by=["ts_utc"],
    )
    return export_df.select(*output_cols)


def restored_energy_daily(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Publish daily metered energy with the forecast restored from the archive. Price data is not required."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    hourly_df = align_series(
        run.metered(), run.replayed_series({"restored": "restored_kwh"})
    )
    daily_df = enrich_sites(
        energy_daily(align_actual_forecast(hourly_df, scenarios_by_name("restored"))),
        run.sites(),
        "legal_entity",
    )
    metric_cols = ["n_hours", "yield_kwh", "forecast_kwh"]
    daily_df = daily_df.select(
        "site_id",
        "local_date",
        "site",
        "legal_entity",
        yield_version(),
        *metric_cols,
        "month_start"
    )
    published_df = run.publish("restored_energy_daily", daily_df, ["month_start"]).drop(
        "month_start"
    )
    run.report_day_lengths("restored_energy_daily", published_df)
    return published_df


def backfill_raw_forecast(
    spark,
    data_dir,
    out_dir=None,
    *,
    year=None,
    month=None,
    sites=None,
    updated_utc=DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Rebuild the raw forecast from the archive, upsert it into the forecast table and return the full table."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    _rebuild_raw_forecast(run, updated_utc)
    return run.table("forecasts")


def produce_forecast(
    spark,
    data_dir,
    out_dir=None,
    *,
    first_date=None,
    last_date=None,
    sites=None,
    updated_utc=DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Rebuild the raw forecast from the vendor archive, apply corrections, store it and write the market schedules.

    The result is stored as the ``proposed`` forecast. ``change_kwh`` is its difference from the ``real`` forecast,
    which is not modified. Where corrections overlap, the most recently recorded one takes precedence.
    """
    with small_tasks(spark):
        return _propose_forecast(
            Run(spark, data_dir, out_dir, (first_date, last_date), sites), updated_utc
        )


def _propose_forecast(run: Run, updated_utc: datetime) -> DataFrame:
    run.concurrently(
        lambda: _rebuild_raw_forecast(run, updated_utc),
        lambda: apply_correction_requests(run),
    )
    corrections_df = (
        run.store("corrections")
        .read()
        .where(run.scope.instants("from_utc") & run.scope.plants())
    )
    hourly_df = align_series(
        run.forecast("real", "raw"), get_active_corrections(corrections_df)
    ).dropna(subset=["raw_kwh"])
    change_kwh = (F.col("forecast_kwh") - F.col("real_kwh")).alias("change_kwh")
    proposed_df = checkpoint(
        hourly_df.withColumn("forecast_kwh", corrected_kwh()).select(
            "site_id", "ts_utc", "raw_kwh", "correction_id", "forecast_kwh", change_kwh
        )
    )
    run.concurrently(
        lambda: apply_forecast(run, proposed_df, DATA_TYPES["proposed"], updated_utc),
        lambda: write_schedules(
            proposed_df,
            "forecast_kwh",
            run.sites(),
            run.new_export("proposed_schedule"),
        ),
    )
    return proposed_df


def _rebuild_raw_forecast(run: Run, updated_utc: datetime) -> None:
    restored_df = run.replay("restored", base_load_known_on=F.col("local_date"))
    truncated_df = restored_df.withColumn(
        "forecast_kwh", truncate(F.col("forecast_kwh"))
    )
    apply_forecast(run, truncated_df, DATA_TYPES["raw"], updated_utc)
