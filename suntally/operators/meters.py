"""Meter readings and the metering point registry, which has one point per meter channel and validity interval."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.constants import lookup
from suntally.operators.joins import SITE_HOUR_KEY, stack, interval_join
from suntally.operators.ranking import assign_ids, get_max_values, latest_per_key
from suntally.operators.timelines import VALIDITY_COLUMNS
from suntally.sources.schemas import DELIVERY_ORDER

CHANNEL_KEY = ["serial_number", "channel"]
FACT_KEY = ["date_id", *CHANNEL_KEY]

# Placeholder IDs start above this offset so they cannot collide with registry IDs.
PLACEHOLDER_ID_OFFSET = 10**15

# Quantity measured by each meter channel: active and reactive energy, in each direction.
PARAMETER_BY_CHANNEL = {1: "A+", 2: "A-", 3: "R+", 4: "R-"}
CHANNEL_BY_DIRECTION = {"generation": 2, "consumption": 1}

# Default attributes for a channel that reports before it is registered (a late-arriving dimension).
PLACEHOLDER_DEFAULTS = {
    "point_name": "noname",
    "site_id": 100000,
    "z_code": "62Z0000000000000",
    "valid_to": date(9999, 12, 31),
    "is_active": False,
    "is_border": False,
    "is_inverter": False,
    "weight_factor": 1.0,
}


def dedupe_meter_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per file and channel: the first with the largest total, or the first if the totals sum to 0."""
    key = ["file_id", *CHANNEL_KEY]
    total = F.col("daily_total")
    ranked = readings.withColumn(
        "merit", F.when(F.sum(total).over(Window.partitionBy(*key)) != 0, total)
    )
    return latest_per_key(ranked, key, ["merit", -F.col("line_no")]).drop("merit")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per day and channel across all files, since redeliveries may be incomplete."""
    latest = latest_per_key(readings, ["file_date", *CHANNEL_KEY], DELIVERY_ORDER)
    return latest.withColumnRenamed("modified_utc", "availability_utc")


def meter_point_lookup(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``point_id`` and ``site_id`` of the point valid on the reading's date; both are null if there is no match."""
    channels = points.select(
        "serial_number",
        F.col("parameter_number").alias("channel"),
        "point_id",
        "site_id",
        "valid_from",
        "valid_to",
    )
    return interval_join(
        readings, channels, CHANNEL_KEY, "file_date", tie_break="point_id"
    ).drop("valid_from", "valid_to")


def register_meter_points(
    enriched_readings: DataFrame, registered: DataFrame, placeholders: DataFrame
) -> DataFrame:
    """Return placeholder points to upsert: one per unmatched channel, valid from its earliest unmatched reading.

    An existing placeholder keeps its ID and is returned only if its ``valid_from`` must be backdated.
    """
    channel_key = ["serial_number", "parameter_number"]
    existing = placeholders.select(
        *channel_key, "point_id", "load_no", F.col("valid_from").alias("covered_from")
    )
    unmatched = (
        enriched_readings.where(F.col("point_id").isNull())
        .groupBy("serial_number", F.col("channel").alias("parameter_number"))
        .agg(F.min("file_date").alias("valid_from"))
        .join(existing, channel_key, "left")
        .where(F.isnull("covered_from") | (F.col("valid_from") < F.col("covered_from")))
    )
    max_id, max_load_no = get_max_values(
        stack(registered, placeholders), "point_id", "load_no"
    )
    numbered = assign_ids(
        unmatched,
        "new_id",
        ["point_id", *channel_key],
        after=max(max_id, PLACEHOLDER_ID_OFFSET),
    )
    return numbered.withColumns(
        {
            "point_id": F.coalesce("point_id", "new_id"),
            "load_no": F.coalesce("load_no", F.lit(max_load_no + 1)),
            "parameter_name": lookup(PARAMETER_BY_CHANNEL, "parameter_number"),
            **{name: F.lit(value) for name, value in PLACEHOLDER_DEFAULTS.items()},
        }
    ).to(placeholders.schema)


def build_meter_facts(
    enriched_readings: DataFrame, placeholders: DataFrame
) -> DataFrame:
    """Build fact rows, falling back to the channel's placeholder only where the lookup found no registered point."""
    fallback_points = placeholders.select(
        "serial_number",
        F.col("parameter_number").alias("channel"),
        F.struct("point_id", "site_id").alias("stand_in"),
    )
    return enriched_readings.join(fallback_points, CHANNEL_KEY, "left").select(
        clock.date_id("file_date").alias("date_id"),
        *CHANNEL_KEY,
        F.coalesce("site_id", "stand_in.site_id").alias("site_id"),
        F.coalesce("point_id", "stand_in.point_id").alias("metering_point_id"),
        "availability_utc",
        "daily_total",
        "sub_hourly_values",
        "file_id",
    )


def upsert_meter_fact(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the latest delivery per channel and day, regardless of load order or assigned metering point."""
    return latest_per_key(
        stored.unionByName(new), FACT_KEY, ["availability_utc", "file_id"]
    )


def border_energy(facts: DataFrame, points: DataFrame) -> DataFrame:
    """Aggregate weighted border meter generation and consumption per plant and hour, along with ``n_channels``.

    Each reading is attributed to the point valid on its date, regardless of the point assigned at load time. An hour
    consists of two consecutive slots; slots after the day's last hour are ignored.
    """
    factor = F.col("weight_factor")
    weight = (
        F.when(F.abs(factor) < math.inf, factor)
        .otherwise(1)
        .try_cast("decimal(20,6)")
        .alias("weight")
    )
    channel = F.col("parameter_number").alias("channel")
    registry = points.select(
        "serial_number",
        channel,
        "point_id",
        "site_id",
        "is_border",
        weight,
        *VALIDITY_COLUMNS,
    )
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("local_date")
    is_active_energy = F.col("channel").isin(*CHANNEL_BY_DIRECTION.values())
    readings = facts.where(is_active_energy).select(
        *CHANNEL_KEY, day, "sub_hourly_values"
    )
    days = interval_join(
        readings,
        registry.where(is_active_energy),
        CHANNEL_KEY,
        "local_date",
        "point_id",
    ).where("is_border")
    hours = days.select(
        "*",
        F.posexplode(clock.day_hour_midpoints("local_date")).alias(
            "position", "ts_utc"
        ),
    )
    first_half, second_half = (
        F.get("sub_hourly_values", 2 * F.col("position") + half) for half in (0, 1)
    )
    energy = (first_half + second_half) * F.col("weight")
    sums = (
        F.sum(F.when(F.col("channel") == channel, energy).otherwise(0))
        .try_cast("decimal(28,9)")
        .alias(f"{direction}_kwh")
        for direction, channel in CHANNEL_BY_DIRECTION.items()
    )
    by_hour = hours.withColumn("month_start", clock.month_of("local_date")).groupBy(
        *SITE_HOUR_KEY
    )
    return by_hour.agg(F.count("*").alias("n_channels"), *sums)
