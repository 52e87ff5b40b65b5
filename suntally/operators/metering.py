"""Market metering, stored as one row per site and month with parallel arrays for three successive revisions.

A site's *yield* is generation minus its own consumption, so it is negative at night.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import SITE_MONTH_KEY
from suntally.session import repartition_by_keys
from suntally.sources.schemas import DIRECTIONS, REVISIONS

SETTLEMENT_REVISIONS = (2, 1)
NEWEST_REVISION_FIRST = (3, 2, 1)
NAIVE_LAG_HOURS = 48


def net_energy(revision: int) -> Column:
    """Return a revision's yield array, parallel to the timestamps; null where the timestamp or either direction is null."""
    generation, consumption = (
        F.col(f"{direction}_v{revision}") for direction in DIRECTIONS
    )
    return F.transform(
        "timestamps_utc",
        lambda ts, i: F.when(
            ts.isNotNull(), F.get(generation, i) - F.get(consumption, i)
        ),
    )


def select_preferred_revision(
    metering_months: DataFrame, preference: Sequence[int] = SETTLEMENT_REVISIONS
) -> DataFrame:
    """Select the first ``revision`` in ``preference`` that has data, and its ``yields`` array, per site and month.

    Revisions are never mixed within a month. Both columns are null if no listed revision has data.
    """
    with_yields = metering_months.withColumns(
        {f"v{revision}": net_energy(revision) for revision in preference}
    )
    candidates = (
        F.when(
            F.array_max(f"v{n}").isNotNull(),
            F.struct(F.lit(n).alias("revision"), F.col(f"v{n}").alias("yields")),
        )
        for n in preference
    )
    return with_yields.select(
        *SITE_MONTH_KEY, "timestamps_utc", F.inline(F.array(F.coalesce(*candidates)))
    )


def scan_metered(
    metering_months: DataFrame, preference: Sequence[int] = SETTLEMENT_REVISIONS
) -> DataFrame:
    """Return the hourly series of ``yield_kwh`` and its ``revision``."""
    return _explode_months(
        select_preferred_revision(metering_months, preference),
        yield_kwh=F.col("yields"),
    )


def scenario_naive(metering_months: DataFrame, lag: int = NAIVE_LAG_HOURS) -> DataFrame:
    """Return ``scan_metered`` rows with ``naive_kwh``, the persistence forecast: the yield ``lag`` metered hours earlier.

    The lag is applied to the packed arrays by prepending the last ``lag`` values of the preceding months, so the
    window sorts a few rows per site instead of its whole hourly history.
    """
    metered_timestamps = F.filter(
        "timestamps_utc", lambda _, i: F.get("yields", i).isNotNull()
    )
    months = select_preferred_revision(
        repartition_by_keys(metering_months, "site_id")
    ).where(F.col("revision").isNotNull())
    months = months.withColumns(
        {"timestamps_utc": metered_timestamps, "yields": F.array_compact("yields")}
    )

    def get_padded_tail(values: Column) -> Column:
        return F.slice(
            F.concat(F.array_repeat(F.lit(None).cast("long"), lag), values), -lag, lag
        )

    lookback_window = (
        Window.partitionBy("site_id").orderBy("month_start").rowsBetween(-lag, -1)
    )
    months = months.withColumn(
        "lead_in",
        F.flatten(
            F.collect_list(get_padded_tail(F.col("yields"))).over(lookback_window)
        ),
    )
    lagged_yields = F.concat(get_padded_tail(F.array_compact("lead_in")), "yields")
    return _explode_months(months, yield_kwh=F.col("yields"), naive_kwh=lagged_yields)


def with_dependent_months(
    changed: DataFrame, metering_months: DataFrame, lag: int = NAIVE_LAG_HOURS
) -> DataFrame:
    """Return the changed site-months plus later months whose naive forecast looks back into or across one of them."""
    n_hours = F.coalesce(F.array_size(F.array_compact("yields")), F.lit(0))
    months = select_preferred_revision(
        metering_months.join(changed, "site_id", "semi")
    ).withColumn("n_hours", n_hours)
    running_window = Window.partitionBy("site_id").orderBy("month_start")
    hours_since_change = (
        F.col("end")
        - F.col("n_hours")
        - F.max(F.when(F.col("is_changed"), F.col("end"))).over(running_window)
    )
    return (
        months.join(
            changed.withColumn("is_changed", F.lit(True)), SITE_MONTH_KEY, "left"
        )
        .withColumn("end", F.sum("n_hours").over(running_window))
        .withColumn("is_reached", hours_since_change < lag)
        .where("is_reached")
        .select(*SITE_MONTH_KEY)
    )


def yield_per_revision(metering_months: DataFrame) -> DataFrame:
    """Return the hourly series of ``yield_v1`` to ``yield_v3``."""
    yields = (
        net_energy(revision).alias(f"yield_v{revision}") for revision in REVISIONS
    )
    return metering_months.select(
        *SITE_MONTH_KEY,
        F.inline(F.arrays_zip(F.col("timestamps_utc").alias("ts_utc"), *yields)),
    )


def flag_curtailed_days(hours: DataFrame, curtailed_days: DataFrame) -> DataFrame:
    """Add ``is_curtailed``: 1 if the row's site and UTC date appear in ``curtailed_days``, else 0."""
    flagged_days = curtailed_days.withColumn("is_curtailed", F.lit(1))
    with_date = hours.withColumn("curtailed_date", clock.utc_date("ts_utc"))
    return (
        with_date.join(flagged_days, ["site_id", "curtailed_date"], "left")
        .drop("curtailed_date")
        .fillna(0, ["is_curtailed"])
    )


def yield_version() -> Column:
    return F.concat(F.lit("v"), F.col("revision").cast("string")).alias("yield_version")


def unpack_revisions(metering_months: DataFrame) -> DataFrame:
    """Explode into one row per site, revision and hour, dropping rows with a null timestamp, generation or consumption."""
    revisions = (
        F.struct(F.lit(n).alias("revision"), zip_revision_hours(n).alias("hours"))
        for n in REVISIONS
    )
    return (
        metering_months.select(
            *SITE_MONTH_KEY, "completed", F.inline(F.array(*revisions))
        )
        .select(*SITE_MONTH_KEY, "completed", "revision", F.inline("hours"))
        .dropna(subset=["ts_utc", "generation_kwh", "consumption_kwh"])
        .withColumn("total_kwh", F.col("generation_kwh") - F.col("consumption_kwh"))
    )


def zip_revision_hours(revision: int) -> Column:
    """Zip a revision's arrays into one array of ``ts_utc``, ``generation_kwh`` and ``consumption_kwh`` structs."""
    energy_arrays = (
        F.coalesce(f"{direction}_v{revision}", F.array()).alias(f"{direction}_kwh")
        for direction in DIRECTIONS
    )
    return F.arrays_zip(
        F.coalesce("timestamps_utc", F.array()).alias("ts_utc"), *energy_arrays
    )


def _explode_months(months: DataFrame, **arrays: Column) -> DataFrame:
    hours = F.arrays_zip(
        F.col("timestamps_utc").alias("ts_utc"),
        *(array.alias(name) for name, array in arrays.items()),
    )
    return months.select(*SITE_MONTH_KEY, "revision", F.inline(hours)).where(
        F.col("yield_kwh").isNotNull()
    )
