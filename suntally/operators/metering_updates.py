"""Apply metering deliveries: full plant-months from CSV files and individual revisions from the hub.

Loads store one packed row per plant-month, holding its latest CSV and the latest hub delivery of each revision. These
are merged into the base metering on read, CSV first, so the result is independent of arrival time and order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import truncate
from suntally.operators.joins import SITE_MONTH_KEY, stack
from suntally.operators.metering import net_energy, zip_revision_hours
from suntally.sources.schemas import DELIVERY_ORDER, DIRECTIONS, READINGS, REVISIONS

MONTH_VALUE_COLUMNS = ["completed", "timestamps_utc", *READINGS]


def pack_metering_months(readings: DataFrame) -> DataFrame:
    """Collect each metering CSV's hourly rows (at most 745) into arrays. A reading array with any null is emptied."""
    hour = F.struct("ts_utc", *(truncate(F.col(name)).alias(name) for name in READINGS))
    packed = readings.groupBy("file_id", "modified_utc", "site", "month_start").agg(
        F.sort_array(F.collect_list(hour)).alias("hours")
    )
    packed = packed.withColumn("timestamps_utc", F.col("hours.ts_utc"))
    packed = packed.withColumns(
        {name: _empty_if_any_null(F.col("hours")[name]) for name in READINGS}
    )
    packed = packed.withColumns(
        {f"total_v{n}": F.array_compact(net_energy(n)) for n in REVISIONS}
    )
    is_final = (F.size(f"total_v{REVISIONS[-1]}") > 0) & clock.reaches_month_end(
        "timestamps_utc", "month_start"
    )
    return packed.withColumn("completed", is_final).drop("hours")


def csv_deliveries(packed: DataFrame) -> DataFrame:
    return packed.select(
        *SITE_MONTH_KEY, F.struct(_delivery(), *MONTH_VALUE_COLUMNS).alias("csv")
    )


def hub_deliveries(revisions: DataFrame) -> DataFrame:
    payload = F.struct(_delivery(), "hours")
    return revisions.select(
        *SITE_MONTH_KEY,
        *(
            F.when(F.col("revision") == n, payload).alias(f"hub_v{n}")
            for n in REVISIONS
        ),
    )


def latest_deliveries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per plant-month with the latest delivery of each kind."""
    latest = (
        F.max_by(kind, f"{kind}.delivery").alias(kind)
        for kind in stored.columns
        if kind not in SITE_MONTH_KEY
    )
    return stack(stored, new).groupBy(*SITE_MONTH_KEY).agg(*latest)


def overlay_metering(given: DataFrame, delivered: DataFrame) -> DataFrame:
    updated = upsert_metering_revision(
        upsert_metering_month(delivered.join(given, SITE_MONTH_KEY, "left"))
    )
    return given.join(delivered, SITE_MONTH_KEY, "anti").unionByName(
        updated.select(*given.columns)
    )


def upsert_metering_month(months: DataFrame) -> DataFrame:
    """Overwrite all revisions of each plant-month with its ``csv`` delivery, if any, even if the month is completed."""
    csv = F.col("csv")
    return months.withColumns(
        {
            name: F.when(csv.isNull(), F.col(name)).otherwise(csv[name])
            for name in MONTH_VALUE_COLUMNS
        }
    )


def upsert_metering_revision(months: DataFrame) -> DataFrame:
    """Overwrite each revision delivered by the hub with its ``hours``, preserving the month's other revisions.

    The latest delivery across all revisions determines whether the month is completed.
    """
    latest = F.greatest(*(f"hub_v{n}.delivery" for n in REVISIONS))
    final = F.col(f"hub_v{REVISIONS[-1]}")
    is_final = latest.eqNullSafe(final["delivery"]) & clock.reaches_month_end(
        final["hours"]["ts_utc"], "month_start"
    )
    updates = {
        f"hours_v{n}": F.coalesce(f"hub_v{n}.hours", _filter_hours_with_readings(n))
        for n in REVISIONS
    }
    updates["completed"] = F.when(latest.isNull(), F.col("completed")).otherwise(
        is_final
    )
    return _repack(months.withColumns(updates), only_if=latest.isNotNull())


def _delivery() -> Column:
    return F.struct(*DELIVERY_ORDER).alias("delivery")


def _filter_hours_with_readings(revision: int) -> Column:
    return F.filter(
        zip_revision_hours(revision),
        lambda hour: hour["ts_utc"].isNotNull()
        & F.coalesce(
            *(hour[f"{direction}_kwh"] for direction in DIRECTIONS)
        ).isNotNull(),
    )


def _repack(months: DataFrame, only_if: Column) -> DataFrame:
    """Convert ``hours_v1`` to ``hours_v3``, whose timestamps may differ, back into arrays aligned on their union."""
    all_timestamps = F.sort_array(
        F.array_distinct(F.concat(*(f"hours_v{n}.ts_utc" for n in REVISIONS)))
    )
    months = months.withColumn("all_stamps", all_timestamps)
    arrays = {"timestamps_utc": F.col("all_stamps")}
    for n in REVISIONS:
        hours = F.col(f"hours_v{n}")
        empty_arrays = (
            F.array().cast("array<long>").alias(f"{direction}_kwh")
            for direction in DIRECTIONS
        )
        missing_hours = F.arrays_zip(
            F.array_except("all_stamps", hours["ts_utc"]).alias("ts_utc"), *empty_arrays
        )
        padded = F.when(
            F.size(hours) > 0, F.sort_array(F.concat(hours, missing_hours))
        ).otherwise(hours)
        months = months.withColumn(f"hours_v{n}", padded)
        arrays |= {
            f"{direction}_v{n}": hours[f"{direction}_kwh"] for direction in DIRECTIONS
        }
    return months.withColumns(
        {
            name: F.when(only_if, values).otherwise(F.col(name))
            for name, values in arrays.items()
        }
    )


def _empty_if_any_null(values: Column) -> Column:
    return F.when(F.exists(values, lambda value: value.isNull()), F.array()).otherwise(
        values
    )
