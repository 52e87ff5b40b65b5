"""Stored forecasts and their intraday updates.

The *raw* forecast is the supplier's; the *real* one is what was submitted after the operators' corrections. The
*proposed* one is the raw forecast with the currently recorded corrections applied.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import mwh_to_kwh, truncate
from suntally.operators.bloom import flag_possible_matches
from suntally.operators.joins import stack

DATA_TYPES = {
    "real": "forecast_applied_corrected",
    "raw": "forecast_applied_raw",
    "proposed": "forecast_proposed",
}
UNITS = "kWh"
FORECAST_KEY = ["site_id", "data_type", "local_date", "hour_no"]
SITE_DAY_KEY = ["site_id", "local_date"]
EXTENSION_DAYS = 3
# Larger than the difference between any two longs, so the version always takes precedence over the value when ranking.
VERSION_WEIGHT = Decimal(10**20)


def scan_forecast(forecasts: DataFrame, *kinds: str) -> DataFrame:
    """Read the hourly series of ``real_kwh``, ``raw_kwh`` or both in a single scan, truncated to whole kWh.

    Each hour has one row per kind; ``align_series`` merges them into one.
    """
    data_type = F.col("data_type")
    value = F.col("value_kwh")
    return forecasts.where(
        data_type.isin(*(DATA_TYPES[kind] for kind in kinds)) & value.isNotNull()
    ).select(
        "site_id",
        clock.month_of("local_date").alias("month_start"),
        "ts_utc",
        *(
            F.when(data_type == DATA_TYPES[kind], truncate(value)).alias(f"{kind}_kwh")
            for kind in kinds
        ),
    )


def unpack_updates(updates: DataFrame) -> DataFrame:
    """Explode the update arrays into ``forecast_kwh`` rows, dropping elements with a null timestamp or value."""
    exploded = updates.select(
        *SITE_DAY_KEY,
        "update_version",
        F.inline(F.arrays_zip("timestamps_utc", "energy_mwh")),
    )
    return exploded.dropna(subset=["timestamps_utc", "energy_mwh"]).select(
        *SITE_DAY_KEY,
        "update_version",
        F.col("timestamps_utc").alias("ts_utc"),
        truncate(mwh_to_kwh(F.col("energy_mwh"))).alias("forecast_kwh"),
    )


def scan_forecast_packed(updates: DataFrame) -> DataFrame:
    """Return the initial submissions (version 0) as hourly rows. Days stored twice are not deduplicated."""
    return unpack_updates(updates.where(F.col("update_version") == 0)).drop(
        "update_version"
    )


def overlay_updates(updates: DataFrame) -> DataFrame:
    """Return every hour of each submitted day with its latest update's value, or 0. Version 0 values are ignored."""
    values = unpack_updates(updates.where(F.col("update_version") > 0))
    values = values.where(
        clock.is_hour_midpoint("ts_utc")
        & (clock.local_date("ts_utc") == F.col("local_date"))
    )
    defaults = updates.select(
        *SITE_DAY_KEY,
        F.explode(clock.day_hour_midpoints("local_date")).alias("ts_utc"),
        F.lit(0).alias("forecast_kwh"),
    )
    return highest_update(values, defaults)


def highest_update(*hours: DataFrame) -> DataFrame:
    """Keep the highest version per site and hour, breaking ties by the larger value.

    Taking a maximum is order-independent and idempotent, so this can also merge new hours into stored ones. Version
    and value are combined into one numeric rank, because the maximum of a struct requires a sort-based aggregation.
    """
    rank = F.zeroifnull("update_version") * F.lit(VERSION_WEIGHT) + F.col(
        "forecast_kwh"
    )
    aggregates = F.max("update_version").alias("update_version"), F.max_by(
        "forecast_kwh", rank
    ).alias("forecast_kwh")
    return stack(*hours).groupBy("site_id", "ts_utc", "local_date").agg(*aggregates)


def forecast_spans(forecast: DataFrame) -> DataFrame:
    """Return each site's first and last forecast hour."""
    return forecast.groupBy("site_id").agg(
        F.min("ts_utc").alias("first_ts_utc"), F.max("ts_utc").alias("last_ts_utc")
    )


def extend_forecast(
    real_forecast: DataFrame,
    spans: DataFrame,
    updates: DataFrame,
    days: int = EXTENSION_DAYS,
) -> DataFrame:
    """Extend the real forecast with updates for the days after each site's span, as ``forecast_kwh`` and ``origin``."""
    last_days = spans.select(
        "site_id", clock.local_date("last_ts_utc").alias("last_day")
    )
    extension_dates = last_days.select(
        "site_id",
        F.explode(
            F.sequence(F.date_add("last_day", 1), F.date_add("last_day", days))
        ).alias("local_date"),
    )
    extension = overlay_updates(
        stack(updates.join(extension_dates, SITE_DAY_KEY, "semi"), extension_dates)
    ).select(
        "site_id",
        clock.month_of("local_date").alias("month_start"),
        "ts_utc",
        "forecast_kwh",
    )
    return stack(
        real_forecast.withColumnRenamed("real_kwh", "forecast_kwh").withColumn(
            "origin", F.lit("real")
        ),
        extension.withColumn("origin", F.lit("update")),
    )


def upsert_forecast(
    given: DataFrame, hours: DataFrame, data_type: str, updated_utc: datetime
) -> DataFrame:
    """Build the rows that upsert ``forecast_kwh`` from ``hours`` into the ``given`` forecasts.

    Updated rows keep their existing ``units``.
    """
    existing_row = F.struct("units", _row_version(given).alias("version")).alias("old")
    # Force a sort-merge join: hourly rows compress so well that Spark would try to broadcast millions of them.
    existing = (
        given.where(F.col("data_type") == data_type)
        .select("site_id", "ts_utc", existing_row)
        .hint("merge")
    )
    joined = hours.select("site_id", "ts_utc", "forecast_kwh").join(
        existing, ["site_id", "ts_utc"], "left"
    )
    return joined.withColumn("local_date", clock.local_date("ts_utc")).select(
        "site_id",
        F.lit(data_type).alias("data_type"),
        "local_date",
        clock.hour_no("ts_utc").alias("hour_no"),
        "ts_utc",
        F.col("forecast_kwh").try_cast("decimal(15,3)").alias("value_kwh"),
        F.when(F.isnull("old"), UNITS).otherwise(F.col("old.units")).alias("units"),
        F.lit(updated_utc).alias("updated_utc"),
        F.col("old.version").alias("replaces"),
        clock.month_of("local_date").alias("month_start"),
    )


def overlay_forecasts(given: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge the ``loaded`` rows from ``upsert_forecast`` into the ``given`` forecasts.

    Only input rows that a load may have replaced are shuffled: those in the loaded data types and date range that also
    pass a Bloom filter of the loaded site-days. All other rows bypass the shuffle.
    """
    data_types, *date_range = loaded.agg(
        F.collect_set("data_type"), F.min("local_date"), F.max("local_date")
    ).first()
    if not data_types:
        return given
    versioned = given.withColumn("version", _row_version(given))
    flagged = flag_possible_matches(
        versioned, loaded, [*SITE_DAY_KEY, "data_type"], "may_be_loaded"
    )
    may_conflict = (
        F.col("data_type").isin(data_types)
        & F.col("local_date").between(*date_range)
        & F.col("may_be_loaded")
    )
    parts = flagged.where(~may_conflict), _resolve_write_conflicts(
        stack(flagged.where(may_conflict), loaded)
    )
    return stack(*(part.select(*given.columns) for part in parts))


def _row_version(given: DataFrame) -> Column:
    """Hash all columns of an input row. A load stores this hash in the ``replaces`` column of the replacement row."""
    return F.xxhash64(*given.columns)


def _resolve_write_conflicts(df: DataFrame) -> DataFrame:
    """Keep each loaded row if the input row is absent, matches ``replaces`` or is older; otherwise keep the input row."""
    key_window = Window.partitionBy(*FORECAST_KEY)
    is_loaded = F.isnull("version")
    input_hash, replaced_hash = (
        F.max(name).over(key_window) for name in ("version", "replaces")
    )
    input_ts, loaded_ts = (
        F.max(F.when(condition, F.col("updated_utc"))).over(key_window)
        for condition in (~is_loaded, is_loaded)
    )
    keep_loaded = F.coalesce(
        input_hash.isNull() | (input_hash == replaced_hash) | (input_ts < loaded_ts),
        F.lit(False),
    )
    return df.withColumn("load_holds", keep_loaded).where(
        is_loaded == F.col("load_holds")
    )
