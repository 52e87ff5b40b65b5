"""Analyses of hourly settlement data: what-if cost comparisons and the impact of data revisions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.numbers import percent, to_exact_uah
from suntally.operators import settlement
from suntally.operators.joins import SITE_MONTH_KEY
from suntally.operators.prices import attach_prices
from suntally.operators.scenarios import SWEEP_TENTHS, scale_positive

QUANTILES = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
QUANTILE_RANK_ERROR = 0.001


def best_scaling_factor(
    hourly_df: DataFrame, prices_df: DataFrame, factors: Iterable[int] = SWEEP_TENTHS
) -> DataFrame:
    """Find the raw forecast scaling factor that minimizes net cost per site and month.

    Ties go to the factor closest to 1, then to the lower factor.
    """
    factor_tenths = F.col("tenths")
    scaled_df = (
        attach_prices(hourly_df.dropna(subset=["yield_kwh", "raw_kwh"]), prices_df)
        .withColumn("tenths", F.explode(F.lit(sorted({*factors, 10}))))
        .withColumn("forecast_kwh", scale_positive(F.col("raw_kwh"), factor_tenths))
    )
    best = F.min(F.struct("cost_net_mkop", F.abs(factor_tenths - 10), "tenths"))
    raw_cost = F.max(F.when(factor_tenths == 10, F.col("cost_net_mkop")))
    return (
        settlement.period_totals(settlement.imbalance_costs(scaled_df), "tenths")
        .groupBy(*SITE_MONTH_KEY, "n_hours")
        .agg(
            (best["tenths"] / 10).cast("decimal(2,1)").alias("best_factor"),
            to_exact_uah(best["cost_net_mkop"]).alias("best_cost_uah"),
            to_exact_uah(raw_cost).alias("raw_cost_uah"),
            to_exact_uah(raw_cost - best["cost_net_mkop"]).alias("saving_uah"),
        )
    )


def update_schedule_value(settled_df: DataFrame, baseline: str) -> DataFrame:
    """Compute the monthly cost of each update schedule (``scenario``) and its savings over the baseline schedule."""
    cost = F.col("cost_net_mkop")
    baseline_cost = F.max(F.when(F.col("scenario") == baseline, cost)).over(
        Window.partitionBy(*SITE_MONTH_KEY)
    )
    return settlement.period_totals(settled_df, "scenario").select(
        *SITE_MONTH_KEY,
        F.col("scenario").alias("schedule"),
        "n_hours",
        "abs_error_kwh",
        to_exact_uah(cost).alias("cost_net_uah"),
        to_exact_uah(F.col("star_mkop")).alias("star_uah"),
        to_exact_uah(baseline_cost - cost).alias("saving_uah"),
    )


def revision_impact(settled_df: DataFrame) -> DataFrame:
    """Compute the monthly yield and cost for each ``revision``, and their change from the previous available one."""
    revision_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy("revision")
    energy = F.col("yield_kwh")
    cost = F.col("cost_net_mkop")
    return settlement.period_totals(settled_df, "revision").select(
        *SITE_MONTH_KEY,
        "revision",
        "n_hours",
        "yield_kwh",
        to_exact_uah(cost).alias("cost_net_uah"),
        (energy - F.lag(energy).over(revision_window)).alias("yield_change_kwh"),
        to_exact_uah(cost - F.lag(cost).over(revision_window)).alias("cost_change_uah"),
    )


def error_quantiles(aligned_df: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of the absolute error per region, month and scenario.

    A region has too many rows to sort in one task, so each task builds a small sketch and the sketches are merged.
    """
    abs_error = F.abs(F.col("yield_kwh") - F.col("forecast_kwh"))
    quantiles = F.percentile_approx(
        abs_error.cast("double"),
        list(QUANTILES.values()),
        round(1 / QUANTILE_RANK_ERROR),
    )
    return (
        aligned_df.fillna({"region": "unknown"})
        .groupBy("region", "month_start", "scenario")
        .agg(
            F.count("*").alias("n_hours"),
            F.max(abs_error).alias("max_error_kwh"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def reconcile_live_metered(aligned_df: DataFrame) -> DataFrame:
    """Reconcile ``live_kwh`` against the metered ``yield_kwh`` of the same hours, per site, ``kind`` and day."""
    abs_diff = F.abs(F.col("live_kwh") - F.col("yield_kwh"))
    live_total = F.sum("live_kwh")
    metered_total = F.sum("yield_kwh")
    return (
        aligned_df.groupBy(
            *SITE_MONTH_KEY, "kind", clock.local_date("ts_utc").alias("local_date")
        )
        .agg(
            F.count("*").alias("n_hours"),
            live_total.alias("live_kwh"),
            metered_total.alias("metered_kwh"),
            F.sum(abs_diff).alias("abs_gap_kwh"),
            F.max(abs_diff).alias("max_gap_kwh"),
            percent(live_total - metered_total, metered_total).alias("gap_pct"),
        )
        .drop("month_start")
    )
