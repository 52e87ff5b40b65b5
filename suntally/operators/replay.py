"""Point-in-time replay: reconstruct an update schedule's forecast from the files available at the time.

A *vintage* is one issue of a supplier's forecast. A *cutoff* is a time at which a schedule selects the latest vintage.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.clock import DAY, HALF_HOUR, HOUR, MINUTE
from suntally.functions.constants import typed_literal
from suntally.operators.archive import read_archived_values, merge_vintage_logs
from suntally.operators.joins import SITE_MONTH_KEY, asof_join
from suntally.operators.sites import asof_base_load
from suntally.session import checkpoint, repartition_by_keys

Schedules = Mapping[str, Sequence[int]]


def cutoff_offset(day: int, hour: int, minute: int) -> int:
    """Convert a day offset from the delivery day and a UTC time to seconds from the delivery day's UTC midnight."""
    return day * DAY + hour * HOUR + minute * MINUTE


# Cutoffs for each update schedule, in chronological order.
SCHEDULES = {
    "2dah": [cutoff_offset(-2, 14, 15)],
    "1dah": [cutoff_offset(-1, 14, 15)],
    "basic": [
        cutoff_offset(-1, 22, 0),
        *(cutoff_offset(0, hour, 40) for hour in (0, 6, 12, 18)),
    ],
    "pro": [
        cutoff_offset(-1, 22, 15),
        *(cutoff_offset(0, hour, 10) for hour in range(4, 20)),
    ],
    "restored": [
        cutoff_offset(-1, 22, 15),
        *(cutoff_offset(0, hour, 10) for hour in range(3, 15)),
    ],
    "last": [cutoff_offset(0, 22, 0)],
}
TWO_DAYS_AHEAD_EVENING = {"2dah_evening": [cutoff_offset(-2, 22, 0)]}
GATE_CLOSURE = 3 * HOUR
SCHEDULE_DAY_KEY = ["site_id", "local_date", "schedule"]


def cutoff_schedule(
    days: DataFrame, schedules: Schedules = SCHEDULES, gate_closure: int = GATE_CLOSURE
) -> DataFrame:
    """List each ``cutoff_utc`` that affects an hour, per plant-day and schedule. ``first_ts_utc`` is its earliest hour.

    A schedule's first cutoff covers the whole day. Later ones affect only timestamps more than ``gate_closure`` seconds
    ahead.
    """
    cutoff_rows = [
        {"schedule": name, "at": cutoff, "reach": start}
        for name, cutoffs in schedules.items()
        for cutoff, start in _get_cutoff_start_offsets(cutoffs, gate_closure)
    ]
    first_hour = clock.nth_hour_midpoint("local_date", F.lit(1))
    with_bounds = days.withColumns(
        {"day_first": first_hour, "day_end": clock.day_end("local_date")}
    )
    return (
        with_bounds.select(
            "*",
            F.inline(
                typed_literal(
                    cutoff_rows, "ARRAY<STRUCT<schedule: STRING, at: INT, reach: INT>>"
                )
            ),
        )
        .withColumns(
            {
                "cutoff_utc": clock.make_utc_timestamp("local_date", F.col("at")),
                "first_ts_utc": F.greatest(
                    "day_first", clock.make_utc_timestamp("local_date", F.col("reach"))
                ),
            }
        )
        .where(F.col("first_ts_utc") < F.col("day_end"))
        .select(*days.columns, "schedule", "cutoff_utc", "first_ts_utc")
    )


def asof_vintage(
    days: DataFrame,
    vintages: DataFrame,
    schedules: Schedules = SCHEDULES,
    gate_closure: int = GATE_CLOSURE,
) -> DataFrame:
    """Return ``cutoff_schedule`` with the ``vintage_id`` and ``issued_utc`` selected at each cutoff, if any.

    A cutoff selects the latest vintage issued strictly before it whose ``from_date`` is on or before the UTC date of
    the first affected timestamp. That date is the cutoff date plus a small ``lead``, and for a fixed lead both
    conditions reduce to a lower bound on the cutoff time. One as-of join per lead therefore gives the same result as a
    range join of all cutoffs with all vintages. Times are rounded up to the cutoff grid, so a plant with very many log
    entries is reduced to one vintage per grid step before sorting.
    """
    step = math.gcd(
        DAY, *(cutoff for cutoffs in schedules.values() for cutoff in cutoffs)
    )
    next_step = (F.floor(F.unix_seconds("issued_utc") / step) + 1) * step
    coverage_start = clock.make_utc_timestamp(F.date_sub("from_date", F.col("lead")))
    candidates = vintages.withColumn(
        "lead", F.explode(F.lit(_get_lead_days(schedules, gate_closure)))
    ).select(
        "site_id",
        "lead",
        F.greatest(F.timestamp_seconds(next_step), coverage_start).alias("cutoff_utc"),
        F.struct("issued_utc", "vintage_id").alias("newest"),
    )
    cutoffs = cutoff_schedule(days, schedules, gate_closure)
    probes = cutoffs.withColumn(
        "lead", F.datediff(clock.utc_date("first_ts_utc"), clock.utc_date("cutoff_utc"))
    )
    joined = asof_join(
        probes, candidates, ["site_id", "lead"], time="cutoff_utc", value="newest"
    )
    return joined.select(*cutoffs.columns, "newest.vintage_id", "newest.issued_utc")


def replay_forecast(
    days: DataFrame,
    vintages: DataFrame,
    schedules: Schedules = SCHEDULES,
    gate_closure: int = GATE_CLOSURE,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Return ``forecast_kwh`` per plant, schedule and hour from the latest cutoff whose vintage covers that hour.

    Days with no vintage at their first cutoff are dropped. Only selected files are parsed, once each, skipping those
    already in ``loaded``. Values are joined to the selected vintages by date, so the cost of a long file stays linear
    in its line count even if many days fall back on it. Extra columns in ``days`` are passed through to the output.
    """
    selected = checkpoint(
        _get_selected_vintages(
            asof_vintage(
                days, merge_vintage_logs(vintages, loaded), schedules, gate_closure
            )
        )
    )
    # Push the selected issue time range down to the scans, so replaying one month does not read years of files.
    issued = F.unix_micros("issued_utc")
    issued_range = (
        F.timestamp_micros(F.lit(micros))
        for micros in selected.agg(F.min(issued), F.max(issued)).first()
    )
    values = read_archived_values(
        vintages, loaded, selected, F.col("issued_utc").between(*issued_range)
    )
    values = values.where(
        F.col("value_kwh").isNotNull() & clock.is_hour_midpoint("ts_utc")
    )

    with_date = values.withColumn("local_date", clock.local_date("ts_utc"))
    candidates = with_date.join(selected.hint("merge"), ["vintage_id", "local_date"])
    candidates = candidates.where(F.col("ts_utc") >= F.col("first_ts_utc"))
    latest = (
        repartition_by_keys(candidates, *SITE_MONTH_KEY)
        .groupBy(*days.columns, "month_start", "schedule", "ts_utc")
        .agg(
            F.max("last_cutoff").alias("last_cutoff"),
            F.max_by("vintage_id", "last_cutoff").alias("vintage_id"),
            F.max_by("value_kwh", "last_cutoff").alias("forecast_kwh"),
        )
    )
    effective_cutoff = F.least(
        "last_cutoff", _last_applicable_cutoff(schedules, gate_closure)
    )
    return latest.withColumn("cutoff_utc", effective_cutoff).drop("last_cutoff")


def with_base_load(days: DataFrame, sites: DataFrame, as_of_date: Column) -> DataFrame:
    """Add the ``base_load_kwh`` on record at ``as_of_date`` to each plant-day, defaulting to 0."""
    base_load = asof_base_load(as_of_date, F.month("local_date")).alias("base_load_kwh")
    return days.join(sites.select("site_id", "base_loads"), "site_id", "left").select(
        *days.columns, base_load
    )


def add_base_load(replayed: DataFrame) -> DataFrame:
    """Add the plant's base load to hours with no forecast generation, since suppliers forecast generation only."""
    forecast = F.col("forecast_kwh")
    adjusted = F.when(forecast <= 0, forecast + F.col("base_load_kwh")).otherwise(
        forecast
    )
    return replayed.withColumn("forecast_kwh", adjusted.cast("decimal(15,3)")).drop(
        "base_load_kwh"
    )


def _get_selected_vintages(selections: DataFrame) -> DataFrame:
    """Return one row per schedule-day and selected vintage, for days that have a vintage at their first cutoff.

    A vintage available at one cutoff is available at all later ones. The cutoffs that select a vintage are therefore
    consecutive, ``last_cutoff`` ranks the vintages for all hours of the day, and only leading cutoffs can be unmatched.
    """
    runs = selections.groupBy(
        *selections.drop("cutoff_utc", "first_ts_utc").columns
    ).agg(
        F.min("first_ts_utc").alias("first_ts_utc"),
        F.max("cutoff_utc").alias("last_cutoff"),
    )
    has_initial_vintage = F.bool_and(F.col("vintage_id").isNotNull()).over(
        Window.partitionBy(*SCHEDULE_DAY_KEY)
    )
    valid_runs = (
        runs.withColumn("is_opened", has_initial_vintage)
        .where("is_opened")
        .drop("is_opened")
    )
    return valid_runs.withColumn("month_start", clock.month_of("local_date"))


def _last_applicable_cutoff(schedules: Schedules, gate_closure: int) -> Column:
    """Return the last cutoff in a row's schedule that affects its timestamp."""
    previous_day_start = clock.make_utc_timestamp("local_date", -DAY)
    hour = (
        (F.unix_seconds("ts_utc") - F.unix_seconds(previous_day_start)) / HOUR
    ).cast("int")
    cutoffs_by_hour = {
        name: [
            max(
                cutoff
                for cutoff, start in _get_cutoff_start_offsets(cutoffs, gate_closure)
                if start is None or start <= midpoint
            )
            for midpoint in range(-DAY + HALF_HOUR, DAY, HOUR)
        ]
        for name, cutoffs in schedules.items()
    }
    return clock.make_utc_timestamp(
        "local_date",
        typed_literal(cutoffs_by_hour, "MAP<STRING, ARRAY<INT>>")[F.col("schedule")][
            hour
        ],
    )


def _get_cutoff_start_offsets(
    cutoffs: Sequence[int], gate_closure: int
) -> list[tuple[int, int | None]]:
    """Pair each cutoff with the first hour midpoint past gate closure. The first cutoff is exempt and gets ``None``."""
    first, *rest = cutoffs
    return [
        (first, None),
        *(
            (cutoff, (cutoff + gate_closure + HALF_HOUR) // HOUR * HOUR + HALF_HOUR)
            for cutoff in rest
        ),
    ]


def _get_lead_days(schedules: Schedules, gate_closure: int) -> list[int]:
    """Return the distinct lead times, in UTC days, from each cutoff to its first affected timestamp.

    A local day begins on the previous UTC day.
    """
    offsets = (
        pair
        for cutoffs in schedules.values()
        for pair in _get_cutoff_start_offsets(cutoffs, gate_closure)
    )
    return sorted(
        {
            (-1 if start is None else max(start // DAY, -1)) - cutoff // DAY
            for cutoff, start in offsets
        }
    )
