"""Live yield from device telemetry.

Samples are by far the largest input and may be heavily skewed towards one station. They are aggregated map-side to a
count and a sum per device and hour, and all downstream steps use those aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import round_half_even
from suntally.operators.bloom import flag_possible_matches
from suntally.operators.joins import stack
from suntally.session import is_small

INVERTER = "inverter"
POWER_METER = "power_meter"
DEVICE_KINDS = (INVERTER, POWER_METER)
DEVICE_KEY = ["station_id", "device_id"]
DEVICE_HOUR_KEY = [*DEVICE_KEY, "ts_utc"]
MAX_PUSHDOWN_STATIONS = 1000


def select_devices(devices_df: DataFrame, *kinds: str) -> DataFrame:
    """Classify devices by name and return one row per device and matching ``kind``. A device can match both kinds."""
    name = F.col("device_name")
    kind_predicates = {
        INVERTER: name.startswith("Inverter"),
        POWER_METER: name.endswith("out"),
    }
    matched_kinds = F.array_compact(
        F.array(*(F.when(kind_predicates[kind], kind) for kind in kinds))
    )
    return devices_df.select(
        *DEVICE_KEY, "w_code", F.explode(matched_kinds).alias("kind")
    )


def prefilter_by_devices(samples_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Filter samples to the selected devices with a semi join if ``devices_df`` is small enough to broadcast.

    Otherwise filtering is deferred until after aggregation to avoid shuffling the raw samples.
    """
    return (
        samples_df.join(F.broadcast(devices_df.select(*DEVICE_KEY)), DEVICE_KEY, "semi")
        if is_small(devices_df)
        else samples_df
    )


def push_down_station_filter(samples_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Push a filter on the devices' stations down to the scan, if there are at most ``MAX_PUSHDOWN_STATIONS``."""
    station_ids = [
        row[0]
        for row in devices_df.select("station_id")
        .distinct()
        .take(MAX_PUSHDOWN_STATIONS + 1)
    ]
    return (
        samples_df.where(F.col("station_id").isin(station_ids))
        if len(station_ids) <= MAX_PUSHDOWN_STATIONS
        else samples_df
    )


def latest_polls(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the samples from the latest response per file name. Reloading a response does not create duplicates."""
    combined_df = stack(stored, new.withColumn("is_new", F.lit(True)))
    recency_window = Window.partitionBy("file_name").orderBy(
        *map(F.desc, ["received_utc", "file_id", "is_new"])
    )
    return (
        combined_df.withColumn("place", F.rank().over(recency_window))
        .where(F.col("place") == 1)
        .drop("place", "is_new")
    )


def overlay_telemetry(given: DataFrame, landed: DataFrame) -> DataFrame:
    """Append the ``landed`` samples whose device and timestamp are not in ``given``, keeping their ``file_id``.

    ``given`` is prefiltered with a Bloom filter of the landed device-days, so only possible matches are shuffled.
    """
    min_ts, max_ts = (
        landed.agg(agg_fn("time_metric")).scalar() for agg_fn in (F.min, F.max)
    )
    in_range_df = given.where(F.col("time_metric").between(min_ts, max_ts))
    device_day_key = [*DEVICE_KEY, clock.utc_date("time_metric")]
    candidates_df = flag_possible_matches(
        in_range_df, landed, device_day_key, "may_be_landed"
    ).where("may_be_landed")
    new_samples_df = landed.join(candidates_df, [*DEVICE_KEY, "time_metric"], "anti")
    return stack(given, new_samples_df).select(*given.columns, "file_id")


def aggregate_samples(samples_df: DataFrame) -> DataFrame:
    """Count and sum the power readings per device and hour. Hours with only null readings still produce a row."""
    return (
        samples_df.where(F.col("time_metric").isNotNull())
        .groupBy(*DEVICE_KEY, clock.to_hour_midpoint("time_metric").alias("ts_utc"))
        .agg(
            F.count("active_power_kw").alias("n_samples"),
            F.sum("active_power_kw").alias("sum_kw"),
            F.max("received_utc").alias("last_received_utc"),
        )
    )


def device_hourly_mean(totals_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Compute ``mean_kw`` per selected device for every hour from its first to its last sample of a local day.

    Gaps are filled with 0 for inverters, where no data means no output, and with null for meters, where it is unknown.
    """
    hourly_df = totals_df.join(devices_df, DEVICE_KEY).withColumn(
        "local_date", clock.local_date("ts_utc")
    )
    day_window = Window.partitionBy("kind", "device_id", "local_date").orderBy("ts_utc")
    fill_end = F.coalesce(
        clock.add_seconds(F.lead("ts_utc").over(day_window), -clock.HOUR),
        F.col("ts_utc"),
    )
    spans_df = hourly_df.withColumns(
        {"until": fill_end, "is_first": F.row_number().over(day_window) == 1}
    )
    filled_df = spans_df.withColumn(
        "stamp", F.explode(F.sequence("ts_utc", "until", F.expr("INTERVAL 1 HOUR")))
    )

    is_observed = F.col("stamp") == F.col("ts_utc")
    observed_mean = F.when(is_observed, F.try_divide("sum_kw", "n_samples"))
    return filled_df.select(
        "kind",
        *DEVICE_KEY,
        "w_code",
        "local_date",
        F.col("stamp").alias("ts_utc"),
        (is_observed & F.col("is_first")).alias("opens_day"),
        F.when(is_observed, F.col("n_samples")).otherwise(0).alias("n_samples"),
        F.coalesce(observed_mean, F.when(F.col("kind") == INVERTER, 0.0)).alias(
            "mean_kw"
        ),
    )


def site_live_yield(device_hours_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum the device means into ``live_kwh`` per site, kind and hour, dropping hours where it is 0.

    A partial sum would look like a drop in output, so an hour is kept only if every device that reported on that day
    has a non-null mean for it.
    """
    day_key = ["w_code", "kind", "local_date"]
    hourly_df = device_hours_df.groupBy(*day_key, "ts_utc").agg(
        round_half_even(F.round(F.sum("mean_kw"), 6)).alias("live_kwh"),
        F.count("mean_kw").alias("n_covering"),
        F.count_if("opens_day").alias("n_starting"),
    )
    hourly_df = hourly_df.withColumn(
        "n_devices", F.sum("n_starting").over(Window.partitionBy(*day_key))
    )
    return (
        hourly_df.where(
            (F.col("n_covering") == F.col("n_devices")) & (F.col("live_kwh") != 0)
        )
        .join(sites.select("site_id", "w_code"), "w_code")
        .select(
            "site_id",
            clock.month_of("local_date").alias("month_start"),
            "ts_utc",
            "kind",
            "n_devices",
            "live_kwh",
        )
    )


def inverter_outages(device_hours_df: DataFrame, inverters_df: DataFrame) -> DataFrame:
    """Find outages: maximal runs of a station's active hours in which an inverter produced nothing.

    An hour is active if any of the station's inverters is producing. Lost output is estimated as the median of the
    producing inverters. Active hours are numbered and outages are detected as gaps in each inverter's sequence (gaps
    and islands), which avoids a cross join of a station's inverters and hours.
    """
    producing_df = device_hours_df.where(F.round("mean_kw", 6) > 0)
    station_window = Window.partitionBy("station_id")
    active_hours_df = (
        producing_df.groupBy("station_id", "ts_utc")
        .agg(F.median("mean_kw").alias("typical_kw"))
        .withColumn("number", F.row_number().over(station_window.orderBy("ts_utc")))
    )
    sentinels_df = active_hours_df.groupBy("station_id").agg(
        (F.max("number") + 1).alias("number"), F.lit(True).alias("is_ongoing")
    )
    numbered_df = stack(
        producing_df.join(active_hours_df, ["station_id", "ts_utc"]),
        inverters_df.join(sentinels_df, "station_id"),
    )
    prev_number = F.lag("number", default=0).over(
        Window.partitionBy(*DEVICE_KEY).orderBy("number")
    )
    gaps_df = numbered_df.withColumn("opens", prev_number + 1).where(
        F.col("opens") < F.col("number")
    )
    idle_hour_number = F.explode(F.sequence("opens", F.col("number") - 1)).alias(
        "number"
    )
    return (
        gaps_df.select(
            *DEVICE_KEY,
            "opens",
            F.isnotnull("is_ongoing").alias("is_ongoing"),
            idle_hour_number,
        )
        .join(active_hours_df, ["station_id", "number"])
        .groupBy(*DEVICE_KEY, "opens", "is_ongoing")
        .agg(
            F.min("ts_utc").alias("first_ts_utc"),
            F.max("ts_utc").alias("last_ts_utc"),
            F.count("*").alias("n_hours"),
            F.sum("typical_kw").alias("missing_kwh"),
        )
        .select(
            "device_id",
            "first_ts_utc",
            "station_id",
            "last_ts_utc",
            "n_hours",
            "missing_kwh",
            "is_ongoing",
        )
    )
