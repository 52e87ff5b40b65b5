"""Load jobs that merge delivered data into the stored tables and return those tables.

Inbox loads are incremental and idempotent: they process only unarchived files, and reprocessing or reordering files
gives the same result. A load that fails at any point can be rerun. Other jobs reuse the ``apply_*`` steps.
"""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.findings import build_findings, union_findings
from suntally.functions import clock
from suntally.functions.numbers import to_uah
from suntally.operators import (
    archive,
    corrections,
    metering,
    metering_updates,
    meters,
    prices,
    settlement,
    telemetry,
)
from suntally.operators.forecasts import (
    DATA_TYPES,
    FORECAST_KEY,
    overlay_updates,
    upsert_forecast,
)
from suntally.operators.joins import SITE_MONTH_KEY, stack
from suntally.operators.ranking import assign_ids, get_max_values, latest_per_key
from suntally.operators.sites import overlay_tariffs
from suntally.plans.coverage import refresh_loaded_coverage
from suntally.plans.run import Run
from suntally.plans.series import PRICE_COLUMNS
from suntally.scope import period_bounds
from suntally.session import checkpoint
from suntally.sources import (
    meter_files,
    metering_csv,
    metering_hub,
    price_sheets,
    tariff_sheets,
    telemetry_json,
)
from suntally.sources.csv_cells import is_csv
from suntally.sources.folder import read_vintages
from suntally.sources.inbox import match_sites
from suntally.sources.schemas import DELIVERY_ORDER
from suntally.sources.vendor_hourly import ingest_vendor_hourly

# Default update timestamp for loaded forecast rows. A fixed value keeps loads idempotent.
DEFAULT_UPDATE_TIME = datetime(2024, 4, 5, tzinfo=timezone.utc)
METERING_COLUMNS = "site_id revision ts_utc month_start generation_kwh consumption_kwh total_kwh completed".split()


def load_market_prices(
    spark, data_dir, out_dir=None, *, csv_delimiter=None
) -> DataFrame:
    """Load market and imbalance price workbooks into the monthly price table, rejecting changes to completed months.

    If ``csv_delimiter`` is set, sheets saved as CSV files are also loaded.
    """
    run = Run(spark, data_dir, out_dir)
    apply_price_files(run, run.inbox(), csv_delimiter)
    return run.prices().select("ts_utc", "month_start", *PRICE_COLUMNS, "completed")


def load_metering_csv(spark, data_dir, out_dir=None) -> DataFrame:
    """Load the sites' metering CSV files, each of which overwrites an entire site-month."""
    run = Run(spark, data_dir, out_dir)
    apply_metering_csv_files(run, run.inbox())
    return metering.unpack_revisions(run.metering_months()).select(*METERING_COLUMNS)


def load_metering_hub(spark, data_dir, out_dir=None) -> DataFrame:
    """Load the metering hub's workbooks, each of which overwrites one revision of the site-months it covers."""
    run = Run(spark, data_dir, out_dir)
    apply_metering_hub_files(run, run.inbox())
    return metering.unpack_revisions(run.metering_months()).select(*METERING_COLUMNS)


def load_tariffs(spark, data_dir, out_dir=None) -> DataFrame:
    """Append the quarterly tariff workbooks to the tariff table. ``is_new`` flags rows loaded from a file."""
    run = Run(spark, data_dir, out_dir)
    apply_tariff_files(run, run.inbox())
    input_df = run.input("tariffs")
    tariffs_df = overlay_tariffs(input_df, run.store("tariffs").read())
    return tariffs_df.select(*input_df.columns, F.isnotnull("file_id").alias("is_new"))


def load_meter_facts(spark, data_dir, out_dir=None) -> DataFrame:
    """Load the daily meter files into the fact table, adding placeholder meter points to retain unmatched readings."""
    run = Run(spark, data_dir, out_dir)
    apply_meter_files(run, run.inbox())
    return run.store("meter_facts").read().drop("file_id")


def register_meter_points(spark, data_dir, out_dir=None) -> DataFrame:
    """Register and return a placeholder for each channel that has readings but no valid meter point."""
    run = Run(spark, data_dir, out_dir)
    channel_days_df = (
        meter_files.ingest_meter_files(run.inbox())
        .rows.select("file_date", *meters.CHANNEL_KEY)
        .distinct()
    )
    enriched_df = meters.meter_point_lookup(channel_days_df, run.input("meter_points"))
    placeholders_df = _add_placeholders(run, enriched_df).drop("load_no")
    channel_cols = ["serial_number", "parameter_number"]
    return placeholders_df.select(
        *channel_cols, *placeholders_df.drop(*channel_cols).columns
    )


def record_corrections(spark, data_dir, out_dir=None) -> DataFrame:
    """Append one window per day for each new correction request, and propagate withdrawals to the stored windows."""
    run = Run(spark, data_dir, out_dir)
    apply_correction_requests(run)
    return run.store("corrections").read().drop("load_no")


def load_forecast(
    spark,
    data_dir,
    out_dir=None,
    *,
    hours=None,
    data_type=DATA_TYPES["real"],
    updated_utc=DEFAULT_UPDATE_TIME,
) -> DataFrame:
    """Upsert an hourly forecast of any data type into the forecast table, and return the full table.

    ``hours`` is a DataFrame or a Parquet path with ``site_id``, ``ts_utc`` and ``forecast_kwh``; it defaults to the
    hours covered by the submitted updates. Rows missing a site ID or a mid-hour timestamp are skipped and reported.
    Duplicates for a site and hour resolve to the maximum value.
    """
    if not data_type:
        raise ValueError("A forecast needs a data type")
    run = Run(spark, data_dir, out_dir)
    if hours is None:
        hours = overlay_updates(run.table("forecast_updates")).where(
            F.isnotnull("update_version")
        )
    hours = checkpoint(
        _to_dataframe(run, hours).select(
            F.col("site_id").cast("long"), "ts_utc", "forecast_kwh"
        )
    )
    is_valid = (
        F.isnotnull("site_id")
        & F.isnotnull("ts_utc")
        & clock.is_hour_midpoint("ts_utc")
    )
    run.report(
        "load_forecast",
        build_findings(
            hours.where(~is_valid), "no plant or no stamp", "ts_utc", subject="site_id"
        ),
    )

    batch_df = (
        hours.where(is_valid)
        .groupBy("site_id", "ts_utc")
        .agg(F.max("forecast_kwh").alias("forecast_kwh"))
    )
    date_range = hours.agg(
        *(clock.local_date(agg_fn("ts_utc")) for agg_fn in (F.min, F.max))
    ).first()
    apply_forecast(
        Run(spark, data_dir, run.out_dir, tuple(date_range)),
        batch_df,
        data_type,
        updated_utc,
    )
    return run.table("forecasts")


def load_telemetry(
    spark, data_dir, out_dir=None, *, first_date=None, last_date=None, sites=None
) -> DataFrame:
    """Load the landed monitoring responses, and return live hourly yield per site from the combined telemetry.

    A repeated poll replaces the earlier one unless it has no samples. ``n_landed`` counts each hour's samples that are
    missing from the input telemetry table. Date and site filters apply only to the returned yield, not to the load.
    """
    run = Run(spark, data_dir, out_dir, (first_date, last_date), sites)
    apply_telemetry_files(run, run.inbox())
    samples_df = telemetry.overlay_telemetry(
        run.input("telemetry"), run.store("telemetry").read()
    )
    landed_df = samples_df.where(
        F.isnotnull("file_id") & run.scope.instants("time_metric")
    )
    device_counts_df = landed_df.groupBy(
        *telemetry.DEVICE_KEY, clock.to_hour_midpoint("time_metric").alias("ts_utc")
    ).count()
    join_keys = ["site_id", "kind", "ts_utc"]
    counts_df = device_counts_df.join(
        run.devices(*telemetry.DEVICE_KINDS), telemetry.DEVICE_KEY
    ).join(run.sites(), "w_code")
    live_df = run.live_yield(*telemetry.DEVICE_KINDS).join(
        counts_df.groupBy(*join_keys).agg(F.sum("count").alias("count")),
        join_keys,
        "left",
    )
    return live_df.select(
        *join_keys,
        "n_devices",
        F.col("live_kwh").alias("yield_kwh"),
        F.zeroifnull("count").alias("n_landed"),
    )


def load_vendor_archive(
    spark,
    data_dir,
    out_dir=None,
    *,
    logbook=None,
    archive_dir=None,
    year=None,
    month=None,
    sites=None,
) -> DataFrame:
    """Parse vendor files into the stored archive used by the replay jobs, and return a summary of each entry.

    ``logbook`` is the vintage log, as a DataFrame or a Parquet path; it defaults to the ``vintages`` table. Each
    entry's content is read from ``<supplier>/<file_name>`` under ``archive_dir`` if set, otherwise from its ``body``
    column. ``year`` and ``month`` filter entries by issue time. Reloading an entry overwrites its stored data.
    """
    run = Run(spark, data_dir, out_dir, period_bounds(year, month), sites)
    in_scope = run.scope.instants("issued_utc") & run.scope.plants()
    entries_df = (
        run.input("vintages") if logbook is None else _to_dataframe(run, logbook)
    ).where(in_scope)
    if archive_dir is not None:
        entries_df = checkpoint(
            read_vintages(entries_df.drop("body"), str(archive_dir))
        )
    return archive.summarize_entries(
        apply_vendor_files(run, entries_df, "load_vendor_archive").where(in_scope)
    )


def month_end_close(
    spark, data_dir, out_dir=None, *, year=None, month=None
) -> DataFrame:
    """Load prices, tariffs and metering, then publish the ``real`` forecast's settlement statement per site and month.

    ``previous_cost_net_uah`` is the baseline cost from the input tables alone, which shows the effect of the loaded
    files. ``year`` and ``month`` filter only the statement, not the loads.
    """
    run = Run(spark, data_dir, out_dir, period_bounds(year, month))
    inbox = run.inbox()

    def compute_baseline_costs() -> DataFrame:
        totals_df = settlement.period_totals(
            Run(spark, data_dir, dates=period_bounds(year, month)).settled_real()
        )
        return checkpoint(
            totals_df.select(
                *SITE_MONTH_KEY,
                to_uah(F.col("cost_net_mkop")).alias("previous_cost_net_uah"),
            )
        )

    load_steps = (
        partial(step, run, inbox)
        for step in (apply_metering_files, apply_price_files, apply_tariff_files)
    )
    baseline_df, *_ = run.concurrently(compute_baseline_costs, *load_steps)
    monthly_df = settlement.with_revenue(
        settlement.period_totals(run.settled_real(), "revision"), run.tariffs()
    )
    metric_cols = ["n_hours", "yield_kwh", "revenue_uah", "cost_net_uah", "star_uah"]
    statement_df = settlement.with_money_in_uah(monthly_df).select(
        *SITE_MONTH_KEY, metering.yield_version(), *metric_cols
    )
    return run.publish(
        "month_end_close",
        statement_df.join(baseline_df, SITE_MONTH_KEY, "left"),
        ["month_start"],
    )


def apply_forecast(
    run: Run, hours: DataFrame, data_type: str, updated_utc: datetime
) -> None:
    """Upsert an hourly forecast. ``hours`` must be within the run's scope, which avoids a full scan of the input."""
    in_scope = run.scope.days() & run.scope.plants() & (F.col("data_type") == data_type)
    merged_df = run.with_bucket(
        upsert_forecast(
            run.input("forecasts").where(in_scope), hours, data_type, updated_utc
        )
    )
    run.store("forecasts").refresh(
        merged_df, FORECAST_KEY, in_scope & run.scope.months() & run.in_own_buckets
    )
    if data_type == DATA_TYPES["real"]:
        refresh_loaded_coverage(run)


def apply_correction_requests(run: Run) -> None:
    table = run.store("corrections")
    changes = corrections.detect_correction_changes(
        table.read(), run.input("correction_requests"), run.table("sites")
    )
    table.upsert(run.accept("record_corrections", changes), ["correction_id"])


def apply_vendor_files(run: Run, vintages: DataFrame, job_name: str) -> DataFrame:
    """Upsert the vintages and their parsed values into the vendor archive, and return their stored rows."""
    parsed = ingest_vendor_hourly(vintages.where(F.isnotnull("body")), keep=checkpoint)
    missing_df = build_findings(
        vintages.where(F.isnull("body")),
        "missing file",
        "supplier",
        "file_name",
        subject="vintage_id",
    )
    table = run.store("vendor_archive")
    run.concurrently(
        lambda: table.upsert(
            archive.pack_vintage_entries(vintages, parsed.rows), ["vintage_id"]
        ),
        lambda: run.report(job_name, union_findings(parsed.findings, missing_df)),
    )
    return table.read().join(vintages, "vintage_id", "semi")


def _to_dataframe(run: Run, source: DataFrame | str) -> DataFrame:
    return (
        source if isinstance(source, DataFrame) else run.spark.read.parquet(str(source))
    )


def _incremental_load(
    load_name: str, folder_filter: Callable[[Column], Column]
) -> Callable:
    """Decorate a load step to process only unarchived inbox files in matching folders, and archive them on success.

    The step must return ``_select_load_stats`` for the rows it read. It must also be idempotent, because a job that
    fails before archiving reprocesses the same files.
    """

    def decorator(step: Callable[..., DataFrame]) -> Callable[..., None]:
        @wraps(step)
        def wrapper(run: Run, inbox: DataFrame, *args) -> None:
            pending_df = run.pending(
                load_name, inbox.where(folder_filter(F.col("folder")))
            )
            if not pending_df.isEmpty():
                run.archive(load_name, pending_df, step(run, pending_df, *args))

        return wrapper

    return decorator


def apply_price_files(
    run: Run, inbox: DataFrame, csv_delimiter: str | None = None
) -> None:
    """Load price files. CSV files are archived separately, so a workbook-only load leaves them pending."""
    if csv_delimiter is None:
        _apply_price_workbooks(run, inbox)
    else:
        _apply_price_workbooks(run, inbox.where(~is_csv()))
        _apply_price_csv_files(run, inbox.where(is_csv()), csv_delimiter)


def _store_prices(
    run: Run, files: DataFrame, csv_delimiter: str | None = None
) -> DataFrame:
    """Upsert price deliveries and rebuild the affected months from their full delivery history.

    The history is retained because a month's prices combine several file types that arrive separately.
    """
    parsed = price_sheets.ingest_prices(files, checkpoint, csv_delimiter)
    deliveries_table = run.store("price_deliveries")
    deliveries_table.upsert(
        prices.pack_price_deliveries(
            parsed.rows, single_sheets=csv_delimiter is not None
        ),
        ["file_id"],
    )

    history_df = deliveries_table.read()
    months_df = history_df.join(files, "file_id", "semi").select("month_start")
    replayed = prices.upsert_prices_guarded(
        run.input("price_months"), history_df.join(months_df, "month_start", "semi")
    )
    findings_df = union_findings(parsed.findings, replayed.findings)
    run.concurrently(
        lambda: run.store("price_months").replace(
            replayed.rows, months_df, ["month_start"]
        ),
        lambda: run.report(
            "load_price_csv" if csv_delimiter else "load_market_prices", findings_df
        ),
    )
    return _select_load_stats(parsed.rows, F.col("month_start"))


_apply_price_workbooks = _incremental_load(
    "prices", lambda folder: folder.isin(*price_sheets.FOLDERS)
)(_store_prices)
_apply_price_csv_files = _incremental_load(
    "price_csv", lambda folder: folder.isin(*price_sheets.FOLDERS)
)(_store_prices)


def apply_metering_files(run: Run, inbox: DataFrame) -> None:
    """Load metering CSV files and hub workbooks sequentially, since both write to the same table."""
    apply_metering_csv_files(run, inbox)
    apply_metering_hub_files(run, inbox)


@_incremental_load(
    "metering_csv", lambda folder: folder.startswith(f"{metering_csv.FOLDER}/")
)
def apply_metering_csv_files(run: Run, files: DataFrame) -> DataFrame:
    parsed = metering_csv.ingest_metering_csv(files, keep=checkpoint)
    matched = match_sites(
        checkpoint(metering_updates.pack_metering_months(parsed.rows)),
        run.table("sites"),
    )
    deliveries_df = metering_updates.csv_deliveries(matched.rows)
    run.concurrently(
        lambda: run.store("metering_months").merge(
            deliveries_df, metering_updates.latest_deliveries
        ),
        lambda: run.report(
            "load_metering_csv", union_findings(parsed.findings, matched.findings)
        ),
    )
    return _select_load_stats(parsed.rows, F.col("month_start"))


@_incremental_load(
    "metering_hub", lambda folder: folder.isin(*metering_hub.REVISION_BY_FOLDER)
)
def apply_metering_hub_files(run: Run, files: DataFrame) -> DataFrame:
    """Merge hub workbooks, dropping superseded deliveries before the site join because sites can share a code."""
    parsed = metering_hub.ingest_metering_wide(files, keep=checkpoint)
    monthly_df = checkpoint(parsed.rows)
    latest_df = latest_per_key(
        monthly_df, ["zv_code", "month_start", "revision"], DELIVERY_ORDER
    )
    matched = match_sites(latest_df, run.table("sites"), on="zv_code")
    deliveries_df = metering_updates.hub_deliveries(matched.rows)
    run.concurrently(
        lambda: run.store("metering_months").merge(
            deliveries_df, metering_updates.latest_deliveries
        ),
        lambda: run.report(
            "load_metering_hub", union_findings(parsed.findings, matched.findings)
        ),
    )
    return _select_load_stats(monthly_df, F.col("month_start"), F.size("hours"))


@_incremental_load("tariffs", lambda folder: folder == tariff_sheets.FOLDER)
def apply_tariff_files(run: Run, files: DataFrame) -> DataFrame:
    """Append tariffs as one new partition per load. Rows record their ``file_id`` so no file is appended twice."""
    table = run.store("tariffs")
    existing_df = table.read()
    parsed = tariff_sheets.ingest_tariffs(files, run.table("sites"), keep=checkpoint)
    incoming_df = run.accept("load_tariffs", parsed).join(
        existing_df.select("file_id").distinct(), "file_id", "anti"
    )
    max_id, max_number, max_load_no = get_max_values(
        stack(run.input("tariffs"), existing_df), "tariff_id", "number", "load_no"
    )
    new_df = assign_ids(
        incoming_df, "number", [*DELIVERY_ORDER, "site_id", "row_no"], after=max_number
    )
    new_df = new_df.withColumns(
        {"follows_id": F.lit(max_id).cast("long"), "load_no": F.lit(max_load_no + 1)}
    )
    table.upsert(new_df, ["number"])
    return _select_load_stats(parsed.rows, F.col("valid_from"))


@_incremental_load("meter", lambda folder: folder == meter_files.FOLDER)
def apply_meter_files(run: Run, files: DataFrame) -> DataFrame:
    """Merge readings into the fact table, writing placeholder meter points first to preserve referential integrity."""
    parsed = meter_files.ingest_meter_files(files, keep=checkpoint)

    def upsert_facts() -> None:
        latest_df = meters.get_latest_readings(
            meters.dedupe_meter_readings(parsed.rows)
        )
        enriched_df = checkpoint(
            meters.meter_point_lookup(latest_df, run.input("meter_points"))
        )
        _add_placeholders(run, enriched_df)
        facts_df = meters.build_meter_facts(
            enriched_df, run.store("meter_points").read()
        )
        run.store("meter_facts").merge(facts_df, meters.upsert_meter_fact)

    run.concurrently(
        upsert_facts, lambda: run.report("load_meter_facts", parsed.findings)
    )
    return _select_load_stats(parsed.rows, F.col("file_date"))


@_incremental_load("telemetry", lambda folder: folder == telemetry_json.FOLDER)
def apply_telemetry_files(run: Run, files: DataFrame) -> DataFrame:
    """Merge polled samples into the telemetry table.

    Polls with the same file name cover the same day, so replacing one rewrites a single partition.
    """
    samples_df = run.accept(
        "load_telemetry", telemetry_json.ingest_telemetry(files, keep=checkpoint)
    )
    polls_df = files.select(
        "file_id",
        "file_name",
        F.col("modified_utc").alias("received_utc"),
        telemetry_json.polled_day("file_name").alias("polled_day"),
    )
    run.store("telemetry").merge(
        samples_df.drop("record_no").join(polls_df, "file_id"), telemetry.latest_polls
    )
    return _select_load_stats(samples_df, clock.local_date("time_metric"))


def _select_load_stats(
    df: DataFrame, day: Column, n_rows: Column | int = 1
) -> DataFrame:
    return df.select("file_id", day.alias("day"), F.lit(n_rows).alias("n_rows"))


def _add_placeholders(run: Run, enriched_df: DataFrame) -> DataFrame:
    table = run.store("meter_points")
    placeholders_df = meters.register_meter_points(
        enriched_df, run.input("meter_points"), table.read()
    )
    table.upsert(placeholders_df, ["point_id"])
    return placeholders_df
