"""Checks on the completeness and uniqueness of time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import SITE_MONTH_KEY, stack, to_long
from suntally.operators.metering import SETTLEMENT_REVISIONS, net_energy
from suntally.sources.schemas import REVISIONS

STANDARD_DAY_HOURS = 24


def audit_day_length(days: DataFrame) -> DataFrame:
    """Return the days whose ``n_hours`` is not 24. A complete DST transition day has zero ``missing_hours``."""
    return (
        days.where(F.col("n_hours") != STANDARD_DAY_HOURS)
        .withColumns(
            {
                "n_hours": F.col("n_hours").cast("int"),
                "expected_hours": clock.hours_in_day("local_date"),
            }
        )
        .withColumn("missing_hours", F.col("expected_hours") - F.col("n_hours"))
    )


def revision_completeness(metering_months: DataFrame) -> DataFrame:
    """Compare actual and expected hour counts per site, month and revision, and flag the revision used for settlement.

    The counts are computed on the packed arrays, which avoids exploding them or shuffling.
    """
    hour_counts = {
        f"hours_v{n}": F.size(F.array_compact(net_energy(n))) for n in REVISIONS
    }
    settled_revision = F.coalesce(
        *(F.when(F.col(f"hours_v{n}") > 0, n) for n in SETTLEMENT_REVISIONS)
    )
    months = metering_months.withColumns(
        {
            "expected_hours": F.size(clock.month_hour_midpoints("month_start")),
            **hour_counts,
        }
    )
    return to_long(
        months, "revision", "n_hours", {n: F.col(f"hours_v{n}") for n in REVISIONS}
    ).select(
        *SITE_MONTH_KEY,
        "revision",
        "n_hours",
        "expected_hours",
        (F.col("expected_hours") - F.col("n_hours")).alias("missing_hours"),
        F.col("revision").eqNullSafe(settled_revision).alias("is_settled"),
    )


def audit_duplicates(*series: DataFrame) -> DataFrame:
    """Find duplicate timestamps per source in DataFrames of ``series``, ``source_id``, ``ts_utc`` and ``value``.

    ``n_values`` above 1 means the duplicates conflict. Each input is aggregated separately to preserve its value type.
    """
    counts = (
        df.where(F.col("ts_utc").isNotNull())
        .groupBy("series", "source_id", "ts_utc")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("value").alias("n_values"))
        for df in series
    )
    return stack(*counts).where(F.col("n_rows") > 1)


def idle_consumption(mart: DataFrame) -> DataFrame:
    """Return each site's mean yield and forecast over idle hours: non-positive yield with a negative forecast."""
    idle_hours = mart.where((F.col("yield_kwh") <= 0) & (F.col("forecast_kwh") < 0))
    return idle_hours.groupBy("site").agg(
        F.count("*").alias("n_hours"),
        F.avg("yield_kwh").alias("mean_yield_kwh"),
        F.avg("forecast_kwh").alias("mean_forecast_kwh"),
    )
