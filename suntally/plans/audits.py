"""Audit jobs: data quality checks on the settlement inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.operators import audits, meters, studies, telemetry
from suntally.operators.forecasts import scan_forecast_packed
from suntally.operators.joins import (
    SITE_HOUR_KEY,
    align_series,
    stack,
    to_long,
    to_wide,
)
from suntally.operators.scenarios import STANDARD_SCENARIOS, scenarios_by_name
from suntally.operators.settlement import period_totals, settle_hours
from suntally.operators.sites import entry_order
from suntally.operators.telemetry import INVERTER, DEVICE_KINDS
from suntally.operators.timelines import VALIDITY_COLUMNS, flatten_ranges
from suntally.plans.loads import apply_meter_files
from suntally.plans.marts import build_metered_mart_rows
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.session import checkpoint
from suntally.sources.price_sheets import ingest_prices

CHANNEL_POINT_KEY = ["serial_number", "parameter_number", "point_id"]


def audit_day_length(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Report settled days that do not have 24 hours, distinguishing DST transitions from missing data."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    daily_df = period_totals(
        settle_hours(
            run.standard_hours(), run.prices(), scenarios_by_name(*STANDARD_SCENARIOS)
        ),
        "scenario",
        "local_date",
    )
    return audits.audit_day_length(
        daily_df.select("site_id", "scenario", "local_date", "n_hours")
    )


def revision_completeness(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Report each metering revision's missing hour count for follow-up, and which revision is used for settlement."""
    return audits.revision_completeness(
        Run(
            spark, data_dir, out_dir, period_bounds(year, month), sites
        ).metering_months()
    )


def audit_duplicates(spark, data_dir, out_dir=None) -> DataFrame:
    """Report duplicate timestamps in delivered prices, telemetry and initial submissions, flagging value conflicts."""
    run = Run(spark, data_dir, out_dir)
    submissions_df = scan_forecast_packed(run.table("forecast_updates"))
    return audits.audit_duplicates(
        _to_audit_series(
            ingest_prices(run.inbox()).rows,
            F.col("market"),
            F.lit(0).cast("long"),
            "ts_utc",
            "price",
        ),
        _to_audit_series(
            run.table("telemetry"),
            F.lit("telemetry"),
            F.col("device_id"),
            "time_metric",
            "active_power_kw",
        ),
        _to_audit_series(
            submissions_df,
            F.lit("legacy_forecast"),
            F.col("site_id"),
            "ts_utc",
            "forecast_kwh",
        ),
    )


def validity_timeline(spark, data_dir, out_dir=None) -> DataFrame:
    """Build a timeline of effective tariffs and metering points, showing overlaps and gaps in their validity ranges.

    ``subject`` is a site for tariffs, and a meter (with its ``channel``) for metering points. Each row is a maximal
    date interval with the same ``winner_id``, which is null in a gap. ``max_ranges`` above 1 means that the effective
    entry overrides other overlapping entries.
    """
    run = Run(spark, data_dir, out_dir)
    tariffs_df = run.table("tariffs")
    key_cols = ["register", "subject", "channel"]

    def to_ranges(df: DataFrame, register: str, *columns: Column | str) -> DataFrame:
        return df.select(F.lit(register), *columns, *VALIDITY_COLUMNS).toDF(
            *key_cols, "winner_id", "order", *VALIDITY_COLUMNS
        )

    ranges_df = stack(
        to_ranges(
            tariffs_df,
            "tariff",
            F.col("site_id").cast("string"),
            F.lit(0),
            "tariff_id",
            entry_order(tariffs_df),
        ),
        to_ranges(
            run.input("meter_points"),
            "meter_point",
            *CHANNEL_POINT_KEY,
            F.array("point_id"),
        ),
    )
    timeline_df = flatten_ranges(ranges_df, key_cols, tie_break="order")
    return timeline_df.select(
        *key_cols, "first_date", "last_date", "winner.winner_id", "max_ranges"
    )


def idle_consumption(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compare each site's mean yield and mean forecast in idle hours. A mismatch means its base load needs updating."""
    mart_df = build_metered_mart_rows(
        Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    )
    return audits.idle_consumption(mart_df)


def reconcile_live_metered(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Reconcile daily live yield from inverters and power meters against the official metering that arrives later."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    live_df = to_wide(
        run.live_yield(*DEVICE_KINDS),
        "kind",
        F.col("live_kwh"),
        {kind: kind for kind in DEVICE_KINDS},
    )
    hourly_df = align_series(run.metered(), live_df).dropna(subset=["yield_kwh"])
    return studies.reconcile_live_metered(
        to_long(
            hourly_df, "kind", "live_kwh", {kind: F.col(kind) for kind in DEVICE_KINDS}
        )
    )


def meter_hourly_energy(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Compute hourly net energy from each site's own border meters, and its difference from the market metering.

    New meter files are loaded into the fact table first. Readings are mapped using the current metering point
    register, so points registered after their readings arrived are included.
    """
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    apply_meter_files(run, run.inbox())
    facts_df = run.store("meter_facts").read().where(run.scope.date_ids())
    points_df = run.input("meter_points")
    if sites is not None:
        facts_df = facts_df.join(
            points_df.where(run.scope.plants()), "serial_number", "semi"
        )
    hourly_df = (
        meters.border_energy(facts_df, points_df)
        .where(run.scope.plants())
        .join(run.metered(), SITE_HOUR_KEY, "left")
    )
    net_kwh = (F.col("generation_kwh") - F.col("consumption_kwh")).try_cast(
        "decimal(28,9)"
    )
    return hourly_df.select(
        *("site_id", "ts_utc", "n_channels", "generation_kwh", "consumption_kwh"),
        net_kwh.alias("net_kwh"),
        F.col("yield_kwh").alias("metered_kwh"),
        (net_kwh - F.col("yield_kwh")).try_cast("decimal(28,9)").alias("gap_kwh"),
    )


def inverter_outages(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None
) -> DataFrame:
    """Report periods when an inverter was idle or sent no data while its station produced, and the energy lost."""
    run = Run(spark, data_dir, out_dir, (first_date, last_date))
    return telemetry.inverter_outages(
        checkpoint(run.device_hours(INVERTER)), run.devices(INVERTER)
    )


def _to_audit_series(
    df: DataFrame, series_name: Column, source: Column, time: str, value: str
) -> DataFrame:
    return df.select(series_name, source, time, value).toDF(
        "series", "source_id", "ts_utc", "value"
    )
