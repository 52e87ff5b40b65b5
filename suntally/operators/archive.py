"""Read the supplier forecast archive, held as raw text in ``vintages`` or preloaded as one packed row per file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import SITE_HOUR_KEY, SITE_MONTH_KEY, stack
from suntally.session import repartition_by_keys
from suntally.sources.vendor_hourly import ingest_vendor_hourly

VINTAGE_LOG_COLUMNS = [
    "vintage_id",
    "site_id",
    "supplier",
    "file_name",
    "from_date",
    "issued_utc",
]
MISSING = "missing"
REJECTED = "rejected"
LOADED = "loaded"


def pack_vintage_entries(vintages: DataFrame, values: DataFrame) -> DataFrame:
    """Return each vintage log entry with its ``status``, ``issue_month`` and parsed values as an ``hours`` array."""
    hour_struct = F.struct("ts_utc", "value_kwh")
    hours = values.groupBy("vintage_id").agg(
        F.sort_array(F.collect_list(hour_struct)).alias("hours")
    )
    entries = vintages.select(
        *VINTAGE_LOG_COLUMNS, F.isnull("body").alias("is_missing")
    ).join(hours, "vintage_id", "left")
    status = (
        F.when(F.col("is_missing"), MISSING)
        .when(F.isnull("hours"), REJECTED)
        .otherwise(LOADED)
    )
    issue_month = clock.month_of(clock.utc_date("issued_utc"))
    return entries.select(
        *VINTAGE_LOG_COLUMNS,
        status.alias("status"),
        "hours",
        issue_month.alias("issue_month"),
    )


def summarize_entries(entries: DataFrame) -> DataFrame:
    """Return the timestamp and value counts, time range and total energy of each packed entry."""
    values = F.array_compact("hours.value_kwh")
    zero = F.lit(0).cast("decimal(24,3)")
    total = F.aggregate(
        values, zero, lambda acc, value: (acc + value).cast("decimal(24,3)")
    )
    return entries.select(
        *("vintage_id", "site_id", "supplier", "file_name", "status"),
        F.zeroifnull(F.array_size("hours")).cast("long").alias("n_stamps"),
        F.zeroifnull(F.array_size(values)).cast("long").alias("n_values"),
        F.array_min("hours.ts_utc").alias("first_ts_utc"),
        F.array_max("hours.ts_utc").alias("last_ts_utc"),
        F.when(F.array_size(values) > 0, total).alias("total_kwh"),
    )


def merge_vintage_logs(vintages: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Return the input log entries plus any loaded entries whose ``vintage_id`` is not in the input."""
    entries = vintages.select(*VINTAGE_LOG_COLUMNS)
    return (
        entries
        if loaded is None
        else entries.unionByName(
            loaded.select(*VINTAGE_LOG_COLUMNS).join(entries, "vintage_id", "anti")
        )
    )


def read_archived_values(
    vintages: DataFrame,
    loaded: DataFrame | None,
    requested: DataFrame,
    predicate: Column,
) -> DataFrame:
    """Return ``vintage_id``, ``ts_utc`` and ``value_kwh`` for the requested files, parsing only those not yet loaded.

    ``predicate`` filters the vintage log to prune the scans, so every requested entry must satisfy it.
    """
    requested_ids = requested.select("vintage_id")

    def parse_files(ids: DataFrame) -> DataFrame:
        # Repartition explicitly: Spark would coalesce the join's partitions by compressed size, before parsing expands them.
        files, ids = (
            repartition_by_keys(df, "vintage_id")
            for df in (vintages.where(predicate), ids)
        )
        files = files.join(ids.hint("shuffle_hash"), "vintage_id", "semi")
        return ingest_vendor_hourly(files).rows.select(
            "vintage_id", "ts_utc", "value_kwh"
        )

    if loaded is None:
        return parse_files(requested_ids)
    loaded_entries = loaded.where(predicate & (F.col("status") == LOADED))
    stored_values = loaded_entries.join(requested_ids, "vintage_id", "semi").select(
        "vintage_id", F.inline("hours")
    )
    return stored_values.unionByName(
        parse_files(requested_ids.join(loaded_entries, "vintage_id", "anti"))
    )


def accuracy_by_lead(
    entries: DataFrame, values: DataFrame, metered: DataFrame
) -> DataFrame:
    """Compute forecast error metrics per site, supplier and lead time in whole hours. Duplicate files count once."""
    # Force a sort-merge join: Spark estimates the values' size from the compressed files and would broadcast them.
    future_values = (
        values.dropna()
        .join(entries.hint("merge"), "vintage_id")
        .where(F.col("ts_utc") >= F.col("issued_utc"))
    )
    forecasts = future_values.withColumn(
        "month_start", clock.month_of(clock.local_date("ts_utc"))
    )
    lead_micros = F.unix_micros("ts_utc") - F.unix_micros("issued_utc")
    lead_hours = F.call_function(
        "div", lead_micros, F.lit(clock.HOUR * 1_000_000)
    ).cast("int")
    error = F.col("yield_kwh") - F.col("forecast_kwh")
    return (
        _join_metered_yield(forecasts, metered)
        .groupBy("site_id", "supplier", lead_hours.alias("lead_hours"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("yield_kwh").alias("yield_kwh"),
            F.sum("forecast_kwh").cast("decimal(24,3)").alias("forecast_kwh"),
            F.sum(F.abs(error)).cast("decimal(24,3)").alias("abs_error_kwh"),
            (F.sum(error).cast("double") / F.count("*")).alias("bias"),
            (F.sum(F.abs(error)).cast("double") / F.count("*")).alias("mae"),
            F.sqrt(F.avg(F.pow(error, 2))).alias("rmse"),
        )
    )


def _join_metered_yield(forecasts: DataFrame, metered: DataFrame) -> DataFrame:
    """Pair ``forecast_kwh`` with the hour's ``yield_kwh``, keeping the highest ``vintage_id`` per hour and issue.

    Both inputs are unioned, partitioned by site and month, and sorted together. Unlike a join on the hour, this keeps
    a site's pairs co-located, so they are partially aggregated before the next shuffle.
    """
    issue_key = ["supplier", "issued_utc"]
    forecasts = forecasts.select(
        *SITE_HOUR_KEY,
        *issue_key,
        "vintage_id",
        F.col("value_kwh").alias("forecast_kwh"),
    )
    combined = repartition_by_keys(
        stack(forecasts, metered.select(*SITE_HOUR_KEY, "yield_kwh")).dropna(
            subset=SITE_HOUR_KEY
        ),
        *SITE_MONTH_KEY,
    )
    issue_window = Window.partitionBy(*SITE_HOUR_KEY).orderBy(*issue_key, "vintage_id")
    hour_window = issue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_supplier, same_issue_time = (
        F.lead(name).over(issue_window).eqNullSafe(F.col(name)) for name in issue_key
    )
    window_columns = {
        "yields": F.collect_list("yield_kwh").over(hour_window),
        "is_logged_again": same_supplier & same_issue_time,
    }
    deduplicated = combined.withColumns(window_columns).where(
        F.isnotnull("forecast_kwh") & ~F.col("is_logged_again")
    )
    return deduplicated.select(
        *SITE_HOUR_KEY,
        *issue_key,
        "forecast_kwh",
        F.explode("yields").alias("yield_kwh"),
    )
