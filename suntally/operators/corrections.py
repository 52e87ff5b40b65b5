"""Operators' forecast corrections: a scaling factor or a cap applied over a local time range."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.findings import ParseResult, build_findings
from suntally.functions import clock
from suntally.functions.numbers import to_exact_uah
from suntally.operators.joins import SITE_HOUR_KEY, SITE_MONTH_KEY
from suntally.operators.ranking import assign_ids, get_max_values
from suntally.session import repartition_by_keys

# The part of each day that a multi-day correction covers: 06:00 to 18:00.
DAYLIGHT_START = 6 * clock.HOUR
DAYLIGHT_END = 18 * clock.HOUR

DAYS_PER_CHUNK = 32


def expand_corrections(requests: DataFrame, sites: DataFrame) -> ParseResult:
    """Expand each request into one ``from_utc`` to ``to_utc`` window per local day, reporting rejects as findings."""
    joined = requests.join(sites.select("site_id", "site"), "site", "left")
    start = F.col("start_local")
    end = F.col("end_local")
    reject_reason = (
        F.when(F.col("site_id").isNull(), "unknown site")
        .when(start.isNull() | end.isNull(), "start or end missing")
        .when(end < start, "ends before it starts")
    )

    day = F.col("local_date")
    first_day = start.cast("date")
    last_day = end.cast("date")
    repeats_daily = F.coalesce("repeat_daily", F.lit(False))
    start_secs = F.when(
        repeats_daily | (day == first_day), clock.seconds_of_day(start)
    ).otherwise(DAYLIGHT_START)
    end_secs = F.when(
        repeats_daily | (day == last_day), clock.seconds_of_day(end)
    ).otherwise(DAYLIGHT_END)
    windows = (
        _explode_date_range(joined.where(reject_reason.isNull()), first_day, last_day)
        .withColumns(
            {
                "from_utc": clock.make_local_timestamp(day, start_secs),
                "to_utc": clock.make_local_timestamp(day, end_secs),
            }
        )
        .withColumn("correction_date", clock.utc_date("from_utc"))
        .drop("site")
    )
    rejected = joined.where(reject_reason.isNotNull())
    return ParseResult(
        windows,
        build_findings(
            rejected,
            reject_reason,
            "site",
            "start_local",
            "end_local",
            subject="request_id",
        ),
    )


def assign_correction_ids(windows: DataFrame, after: int = 0) -> DataFrame:
    return assign_ids(windows, "correction_id", ["request_id", "local_date"], after)


def detect_correction_changes(
    existing: DataFrame, requests: DataFrame, sites: DataFrame
) -> ParseResult:
    """Return new requests' windows, with IDs after the existing ones, plus existing windows whose validity changed."""
    last_id, last_load_no = get_max_values(existing, "correction_id", "load_no")
    expanded = expand_corrections(requests.join(existing, "request_id", "anti"), sites)
    new_windows = assign_correction_ids(expanded.rows, after=last_id).withColumn(
        "load_no", F.lit(last_load_no + 1)
    )
    changes = new_windows.select(*existing.columns).unionByName(
        get_validity_changes(existing, requests)
    )
    return ParseResult(changes, expanded.findings)


def get_validity_changes(corrections: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored windows whose request has since been withdrawn or reinstated, with ``is_valid`` updated."""
    joined = corrections.join(
        requests.select("request_id", F.col("is_valid").alias("valid_now")),
        "request_id",
    )
    changed = joined.where(~F.col("is_valid").eqNullSafe(F.col("valid_now")))
    return changed.withColumn("is_valid", F.col("valid_now")).drop("valid_now")


def get_active_corrections(corrections: DataFrame) -> DataFrame:
    """Return each site-hour's ``factor`` or ``level_kw`` from the valid window with the highest ``correction_id``."""
    correction_type = F.col("correction_type")
    factor = F.col("factor")
    params = {
        "factor": F.when(
            (correction_type == "factor") & (F.abs(factor) < math.inf), factor
        ),
        "level_kw": F.when(correction_type == "cut", F.col("level_kw")),
    }
    applicable = (
        corrections.where("is_valid")
        .withColumns(params)
        .dropna(how="all", subset=list(params))
    )
    day = clock.local_date("from_utc")
    hours = applicable.withColumns(
        {
            "month_start": clock.month_of(day),
            "ts_utc": F.explode(clock.day_hour_midpoints(day)),
        }
    )
    covered = hours.where(
        (F.col("ts_utc") >= F.col("from_utc")) & (F.col("ts_utc") < F.col("to_utc"))
    )
    latest_params = (F.max_by(name, "correction_id").alias(name) for name in params)
    return covered.groupBy(*SITE_HOUR_KEY).agg(
        F.max("correction_id").alias("correction_id"), *latest_params
    )


def corrected_kwh() -> Column:
    """Apply the factor or cap from ``get_active_corrections`` to ``raw_kwh``.

    Factors are rounded to 6 decimal places, and the scaled value is rounded half to even.
    """
    scaled = F.col("raw_kwh").cast("decimal(13,0)") * F.col("factor").try_cast(
        "decimal(24,6)"
    )
    capped = F.least("raw_kwh", "level_kw")
    return F.when(F.isnull("factor"), capped).otherwise(
        F.bround(scaled, 0).try_cast("long")
    )


def list_corrections(corrections: DataFrame, as_of: Column) -> DataFrame:
    """Return the valid corrections dated on or after ``as_of``; ``on_date`` flags those on that exact date."""
    upcoming = corrections.where(
        F.col("is_valid") & (F.col("correction_date") >= as_of)
    )
    return upcoming.withColumn("on_date", F.col("correction_date") == as_of)


def correction_benefit(corrections: DataFrame, settled: DataFrame) -> DataFrame:
    """Compare the cost of the ``real`` and ``raw`` scenarios over the settled hours in each correction window.

    A window never crosses a local day boundary, so each day's hours are collected into one small array and the
    interval join becomes an equi-join. All windows on the same day read the same array.
    """
    hour_struct = F.struct(
        "ts_utc",
        (F.col("scenario") == "real").alias("is_real"),
        F.col("cost_net_mkop").alias("cost"),
    )
    days = (
        settled.groupBy(*SITE_MONTH_KEY, "local_date")
        .agg(F.collect_list(hour_struct).alias("hours"))
        .drop("month_start")
    )
    windows = corrections.withColumn("local_date", clock.local_date("from_utc")).join(
        days, ["site_id", "local_date"], "left"
    )

    def get_costs(is_real: bool) -> Column:
        def is_matching_hour(hour: Column) -> Column:
            in_window = (hour["ts_utc"] >= F.col("from_utc")) & (
                hour["ts_utc"] < F.col("to_utc")
            )
            return in_window & (hour["is_real"] == is_real)

        return F.coalesce(F.filter("hours", is_matching_hour)["cost"], F.array())

    real_cost, raw_cost = (
        F.aggregate(get_costs(is_real), F.lit(0).cast("long"), lambda acc, x: acc + x)
        for is_real in (True, False)
    )
    return windows.withColumns({"real": real_cost, "raw": raw_cost}).select(
        "correction_id",
        "request_id",
        "site_id",
        F.size(get_costs(True)).cast("long").alias("n_hours"),
        to_exact_uah(F.col("real")).alias("real_cost_uah"),
        to_exact_uah(F.col("raw")).alias("raw_cost_uah"),
        to_exact_uah(F.col("raw") - F.col("real")).alias("saving_uah"),
    )


def _explode_date_range(
    requests: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Explode each request into one row per ``local_date``.

    A request may span centuries, so its range is first split into chunks and repartitioned to avoid skew.
    """
    offsets = F.sequence(
        F.lit(0), F.date_diff(last_day, first_day), F.lit(DAYS_PER_CHUNK)
    )
    chunks = repartition_by_keys(
        requests.withColumn("days_before", F.explode(offsets)),
        "request_id",
        "days_before",
    )
    chunk_start = F.date_add(first_day, "days_before")
    days = F.sequence(
        chunk_start, F.least(F.date_add(chunk_start, DAYS_PER_CHUNK - 1), last_day)
    )
    return chunks.withColumn("local_date", F.explode(days)).drop("days_before")
