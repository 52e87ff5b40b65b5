"""Jobs that refresh the operations mart from different yield and forecast sources."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from suntally.functions import clock
from suntally.operators.forecasts import extend_forecast, forecast_spans
from suntally.operators.joins import SITE_HOUR_KEY, align_series
from suntally.operators.mart import (
    MART_COLUMNS,
    MART_KEY,
    operations_mart,
    stitch_actuals,
    trim_to_forecast_start,
)
from suntally.operators.telemetry import INVERTER, POWER_METER
from suntally.plans.coverage import get_real_forecast_spans
from suntally.plans.run import DEFAULT_AS_OF, Run
from suntally.scope import month_end, period_bounds
from suntally.session import checkpoint, enough_partitions, small_tasks
from suntally.sinks.files import write_csv_parts
from suntally.sinks.tables import StoredTable

DAYS_PAST_MONTH_END = 7


def mart_metered(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Upsert metered yield and the ``real`` forecast into the mart, and return the full mart."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return _refresh_mart(run, build_metered_mart_rows(run))


def mart_inverter(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Refresh the mart like ``mart_metered``, extending yield with live inverter data and the forecast by three days."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return _refresh_mart(run, build_live_mart_rows(run, INVERTER))


def mart_power_meter(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Refresh the mart like ``mart_inverter``, using live data from the sites' power meters."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    return _refresh_mart(run, build_live_mart_rows(run, POWER_METER))


def mart_today(
    spark, data_dir, out_dir=None, *, as_of: date = DEFAULT_AS_OF, sites=None
) -> DataFrame:
    """Upsert today's power meter yield and the upcoming forecast as an intraday refresh, and return the full mart.

    Only dates on or after ``as_of`` are rewritten. If the mart does not exist, it is initialized from metered history.
    """
    run = Run(spark, data_dir, out_dir, (as_of, as_of), sites)
    horizon = run.scope.between(
        as_of, month_end(as_of) + timedelta(days=DAYS_PAST_MONTH_END)
    )
    forecast_df = run.forecast("real", scope=horizon)
    hourly_df = align_series(
        run.live_yield(POWER_METER).select(*SITE_HOUR_KEY, "live_kwh"), forecast_df
    )
    hourly_df = hourly_df.withColumnsRenamed(
        {"live_kwh": "yield_kwh", "real_kwh": "forecast_kwh"}
    )

    mart = run.store(
        "mart",
        opening=lambda: run.with_bucket(
            build_metered_mart_rows(Run(spark, data_dir, run.out_dir))
        ),
    )
    updates_df = operations_mart(
        trim_to_forecast_start(hourly_df, forecast_spans(forecast_df)), run.sites()
    )
    _upsert_mart(
        mart,
        run.with_bucket(updates_df),
        horizon.days() & horizon.plants() & run.in_own_buckets,
    )
    return mart.read().select(*MART_COLUMNS)


def build_metered_mart_rows(run: Run) -> DataFrame:
    hourly_df = align_series(
        run.metered(),
        run.forecast("real").withColumnRenamed("real_kwh", "forecast_kwh"),
    )
    return operations_mart(
        trim_to_forecast_start(hourly_df, get_real_forecast_spans(run)), run.sites()
    )


def build_live_mart_rows(run: Run, kind: str) -> DataFrame:
    spans_df = checkpoint(get_real_forecast_spans(run))
    updates_df = run.table("forecast_updates").where(
        run.scope.days() & run.scope.plants()
    )
    forecast_df = (
        extend_forecast(run.forecast("real"), spans_df, updates_df)
        .where(run.scope.months())
        .drop("origin")
    )
    hourly_df = stitch_actuals(
        align_series(
            run.metered(),
            run.live_yield(kind).select(*SITE_HOUR_KEY, "live_kwh"),
            forecast_df,
        )
    )
    return operations_mart(trim_to_forecast_start(hourly_df, spans_df), run.sites())


def _refresh_mart(run: Run, updates_df: DataFrame) -> DataFrame:
    """Upsert rows into the mart, export the rows in the run's scope as CSV, and return the full mart.

    Only the days and buckets that contain changed rows are rewritten.
    """
    mart = run.store("mart")
    in_scope = run.scope.days() & run.scope.plants() & run.in_own_buckets
    _upsert_mart(mart, run.with_bucket(updates_df), in_scope)
    mart_df = mart.read()
    export_df = mart_df.where(in_scope).select(
        *MART_COLUMNS, clock.month_of("local_date").alias("month_start")
    )
    write_csv_parts(export_df, run.new_export("mart"), ["month_start"])
    return mart_df.select(*MART_COLUMNS)


def _upsert_mart(mart: StoredTable, updates_df: DataFrame, own_rows: Column) -> None:
    with small_tasks(mart.spark), enough_partitions(updates_df):
        mart.refresh(updates_df, MART_KEY, own_rows)
