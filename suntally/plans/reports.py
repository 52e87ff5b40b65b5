"""Reports for the operators who correct the forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators import reports
from suntally.operators.forecasts import forecast_spans
from suntally.operators.joins import SITE_HOUR_KEY, align_series
from suntally.operators.mart import stitch_actuals, trim_to_forecast_start
from suntally.operators.scenarios import scenarios_by_name, union_scenarios
from suntally.operators.sites import SITE_ATTRIBUTES, enrich_sites, with_site_attributes
from suntally.operators.telemetry import POWER_METER
from suntally.plans.run import DEFAULT_AS_OF, Run
from suntally.scope import period_bounds
from suntally.session import checkpoint
from suntally.sinks.matrices import read_matrices, write_matrices

LOOKBACK_DAYS = 31
MAX_NAMED_COLUMNS = 2000


def report_correction_factors(
    spark, data_dir, out_dir=None, *, as_of: date = DEFAULT_AS_OF, sites=None
) -> DataFrame:
    """Publish the operators' hourly forecast correction factors for ``as_of`` and the preceding 31 days."""
    run = Run(
        spark, data_dir, out_dir, (as_of - timedelta(days=LOOKBACK_DAYS), as_of), sites
    )
    hourly_df = reports.correction_factor(align_series(run.forecast("real", "raw")))
    report_df = _with_report_labels(run, hourly_df, "real_kwh", "raw_kwh", "factor")
    return _publish_as_of(run, "report_correction_factors", report_df, as_of)


def report_metered_ratios(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Publish the hourly ratios of metered yield to the real and raw forecasts.

    A correction improved the forecast if the real ratio is closer to 1 than the raw ratio.
    """
    run = Run(spark, data_dir, out_dir, (first_date, last_date), sites)
    hourly_df = align_series(run.metered(), run.forecast("real", "raw"))
    hourly_df = hourly_df.dropna(subset=["yield_kwh"]).dropna(
        how="all", subset=["real_kwh", "raw_kwh"]
    )
    report_df = _with_report_labels(
        run,
        reports.correction_factor(reports.realisation_ratio(hourly_df)),
        *reports.RATIOS,
        "month_start",
    )
    scope_filter = (
        run.scope.instants("ts_utc") & run.scope.plants()
        if first_date or last_date
        else None
    )
    published_df = run.publish(
        "report_metered_ratios",
        report_df,
        ["month_start"],
        own_rows=scope_filter,
        compact=False,
    )
    return published_df.drop("month_start")


def report_intraday_accuracy(
    spark, data_dir, out_dir=None, *, as_of: date = DEFAULT_AS_OF, sites=None
) -> DataFrame:
    """Publish power meter yield on ``as_of`` as a percentage of the real and raw forecasts.

    The previous day's forecasts are included for context.
    """
    run = Run(spark, data_dir, out_dir, (as_of - timedelta(days=1), as_of), sites)
    intraday_df = run.live_yield(POWER_METER, scope=run.scope.between(as_of, as_of))
    intraday_df = trim_to_forecast_start(
        intraday_df, forecast_spans(run.forecast("real"))
    )
    live_yield_df = intraday_df.select(
        *SITE_HOUR_KEY, F.col("live_kwh").alias("yield_kwh")
    )
    hourly_df = reports.intraday_accuracy(
        align_series(live_yield_df, run.forecast("real", "raw"))
    )
    report_df = with_site_attributes(hourly_df, run.sites()).select(
        "site_id",
        "site",
        "ts_utc",
        *SITE_ATTRIBUTES,
        clock.local_date("ts_utc").alias("local_date"),
        clock.format_local_time("ts_utc").alias("local_time"),
        *(
            "yield_kwh",
            "raw_kwh",
            "real_kwh",
            "factor",
            "real_accuracy",
            "raw_accuracy",
        ),
    )
    return _publish_as_of(run, "report_intraday_accuracy", report_df, as_of).drop(
        "site_id"
    )


def report_generation_consumption(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Publish site-by-day matrices of metered generation and site consumption, one per month and measure."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    pivoted_df = reports.pivot_site_by_day(
        reports.daily_generation_consumption(run.metered(), "yield_kwh")
    )
    report_df = enrich_sites(pivoted_df, run.sites()).select(
        "site_id", "month_start", "measure", "site", *reports.DAY_COLUMNS
    )
    return run.publish(
        "report_generation_consumption", report_df, ["month_start", "measure"]
    )


def report_forecast_totals(
    spark, data_dir, out_dir=None, *, year=None, month=None, sites=None
) -> DataFrame:
    """Publish site-by-day matrices of real and raw forecast totals, one per month, scenario and measure."""
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    hourly_df = union_scenarios(
        run.forecast("real", "raw"), scenarios_by_name("real", "raw")
    )
    daily_df = reports.daily_generation_consumption(
        hourly_df, "forecast_kwh", "scenario"
    )
    report_df = enrich_sites(
        reports.pivot_site_by_day(daily_df, "scenario"), run.sites()
    ).select(
        "site_id", "scenario", "month_start", "measure", "site", *reports.DAY_COLUMNS
    )
    return run.publish(
        "report_forecast_totals", report_df, ["month_start", "scenario", "measure"]
    )


def pivot_time_by_site(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Pivot the correction factor and both yield ratios into matrices with one row per hour and one column per site.

    Uses metered yield where available and falls back to power meter telemetry. The exported matrices use site names
    as column headers. If ``sites`` is given, the returned DataFrame has a single page with columns also named by
    site; selecting more than 2,000 sites raises ``ValueError``. Otherwise, all sites are paginated into 25 numbered
    columns per page, and ``plants`` identifies the site in each column.
    """
    run = Run(spark, data_dir, out_dir, (first_date, last_date), sites)
    headers = _column_headers(run)
    live_yield_df = run.live_yield(POWER_METER).select(*SITE_HOUR_KEY, "live_kwh")
    hourly_df = stitch_actuals(
        align_series(run.metered(), live_yield_df, run.forecast("real", "raw"))
    )
    ratios_df = checkpoint(_compute_ratios(run, hourly_df))
    write_matrices(
        reports.matrix_cells(ratios_df), reports.RATIOS, run.new_export("time_by_site")
    )
    return reports.pivot_time_by_site(
        ratios_df, reports.paginate_plants(run.sites(), len(headers)), headers
    )


def export_operator_matrices(
    spark,
    data_dir,
    out_dir=None,
    *,
    as_of: date = DEFAULT_AS_OF,
    look_back_days=LOOKBACK_DAYS,
    sites=None,
) -> DataFrame:
    """Export hour-by-site matrices of correction factors and metered yield ratios, and return their cells.

    Covers ``as_of`` and the preceding ``look_back_days`` days. Overwrites any existing export for the same date and
    site selection.
    """
    run = Run(
        spark, data_dir, out_dir, (as_of - timedelta(days=look_back_days), as_of), sites
    )
    ratios_df = _compute_ratios(
        run, align_series(run.metered(), run.forecast("real", "raw"))
    )
    export_dir = run.export_folder(f"operator_matrices/{as_of}/{run.plants_label}")
    write_matrices(reports.matrix_cells(ratios_df), reports.RATIOS, export_dir)
    return read_matrices(spark, export_dir)


def _compute_ratios(run: Run, hours: DataFrame) -> DataFrame:
    forecast_df = hours.dropna(how="all", subset=["real_kwh", "raw_kwh"])
    return enrich_sites(
        reports.correction_factor(reports.realisation_ratio(forecast_df)), run.sites()
    )


def _column_headers(run: Run) -> list[str]:
    selected_sites = (
        []
        if run.scope.site_ids is None
        else run.sites().select("site").take(MAX_NAMED_COLUMNS + 1)
    )
    if len(selected_sites) > MAX_NAMED_COLUMNS:
        raise ValueError(
            f"At most {MAX_NAMED_COLUMNS} plants can head columns; use export_operator_matrices"
        )
    numbered_headers = [
        f"plant_{number:02}" for number in range(1, reports.PLANTS_PER_PAGE + 1)
    ]
    return sorted(row.site for row in selected_sites) or numbered_headers


def _with_report_labels(run: Run, hours: DataFrame, *columns: str) -> DataFrame:
    label = clock.local_label("ts_utc").alias("local_label")
    return enrich_sites(hours, run.sites()).select(
        "site_id", "ts_utc", "site", label, *columns
    )


def _publish_as_of(run: Run, job: str, report_df: DataFrame, as_of: date) -> DataFrame:
    snapshot_df = report_df.withColumn("as_of", F.lit(as_of))
    return run.publish(
        job, snapshot_df, ["as_of"], partitions=F.col("as_of") == as_of, compact=False
    ).drop("as_of")
