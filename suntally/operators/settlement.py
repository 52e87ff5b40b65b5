"""Settlement operators: forecast error against actual yield, and the resulting imbalance costs at market prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock, day_slots, imbalance
from suntally.functions.numbers import (
    KWH_PER_MWH,
    MKOP_PER_UAH,
    scaled_int_to_decimal,
    percent,
    to_uah,
)
from suntally.operators import scenarios as what_if
from suntally.operators.joins import SITE_MONTH_KEY
from suntally.operators.prices import SETTLEMENT_PRICES, attach_prices
from suntally.session import presort_partitions

SCENARIO_MONTH_KEY = [*SITE_MONTH_KEY, "scenario"]
SCENARIO_DAY_KEY = [*SCENARIO_MONTH_KEY, "local_date"]
HOURLY_ORDER = ["month_start", "scenario"]
COST_COLUMNS = [
    "cost_excess",
    "cost_shortage",
    "cost_net",
    "star_positive",
    "star_negative",
    "star",
]
TOTAL_COST_COLUMNS = ["cost_net", "star"]

ACCURACY_METRICS = """
    n_hours yield_kwh forecast_kwh abs_error_kwh abs_error_pct max_yield_kwh max_error_kwh mae median_ae mse rmse r2
    in_band_hours in_band_pct excess_kwh excess_pct shortage_kwh shortage_pct""".split()
DUAL_PRICE_METRICS = """
    max_forecast_kwh revenue_uah cost_excess_uah cost_excess_pct cost_shortage_uah cost_shortage_pct
    cost_net_uah cost_net_pct cost_net_per_mwh""".split()
SINGLE_PRICE_METRICS = """
    star_uah star_pct star_positive_uah star_positive_pct star_negative_uah star_negative_pct star_per_mwh""".split()
FORECAST_ENERGY_COLUMNS = [
    "forecast_kwh",
    "abs_error_kwh",
    "max_error_kwh",
    "excess_kwh",
    "shortage_kwh",
    "max_forecast_kwh",
]


def forecast_error(
    df: DataFrame, tolerance_pct: int = imbalance.TOLERANCE_PCT
) -> DataFrame:
    """Add the error (``yield_kwh - forecast_kwh``), its excess and shortage components, and the ``charged`` flag."""
    error = F.col("error_kwh")
    excess, shortage = imbalance.split_by_sign(error)
    is_charged = imbalance.is_outside_tolerance(
        error, F.col("forecast_kwh"), tolerance_pct
    )
    return df.withColumn(
        "error_kwh", F.col("yield_kwh") - F.col("forecast_kwh")
    ).withColumns(
        {"excess_kwh": excess, "shortage_kwh": shortage, "charged": is_charged}
    )


def imbalance_costs(
    priced_df: DataFrame, tolerance_pct: int = imbalance.TOLERANCE_PCT
) -> DataFrame:
    """Add the forecast error and ``COST_COLUMNS``, in millikopecks, to rows with a yield, a forecast and prices."""
    excess = F.col("excess_kwh")
    shortage = F.col("shortage_kwh")
    is_charged = F.col("charged")
    dam, imsp, positive_price, negative_price = (
        F.col(f"{name}_mkop") for name in SETTLEMENT_PRICES
    )
    cost_components = {
        "cost_excess_mkop": imbalance.cost_dual_price(
            excess, is_charged, dam, positive_price
        ),
        "cost_shortage_mkop": imbalance.cost_dual_price(
            shortage, is_charged, dam, negative_price
        ),
        "star_positive_mkop": imbalance.cost_single_price(
            excess, is_charged, dam, imsp
        ),
        "star_negative_mkop": imbalance.cost_single_price(
            shortage, is_charged, dam, imsp
        ),
    }
    total_costs = {
        "cost_net_mkop": F.col("cost_excess_mkop") + F.col("cost_shortage_mkop"),
        "star_mkop": F.col("star_positive_mkop") + F.col("star_negative_mkop"),
    }
    return (
        forecast_error(priced_df, tolerance_pct)
        .withColumns(cost_components)
        .withColumns(total_costs)
    )


def align_actual_forecast(
    hourly_df: DataFrame, scenarios: what_if.Scenarios
) -> DataFrame:
    """Return one row per scenario and aligned hour that has both a yield and a forecast for that scenario."""
    return what_if.union_scenarios(
        hourly_df.where(F.col("yield_kwh").isNotNull()), scenarios
    )


def settle_hours(
    hourly_df: DataFrame, prices_df: DataFrame, scenarios: what_if.Scenarios
) -> DataFrame:
    """Compute each scenario's imbalance costs for every aligned hour that has a yield, a forecast and prices."""
    return imbalance_costs(
        align_actual_forecast(attach_prices(hourly_df, prices_df), scenarios)
    )


def revenue_mkop() -> Column:
    """Return the feed-in tariff revenue in millikopecks. It is negative for hours of net consumption."""
    return F.col("yield_kwh") * (F.col("tariff_uah") * MKOP_PER_UAH).cast("long")


def with_money_in_uah(df: DataFrame) -> DataFrame:
    """Add a ``_uah`` column for the revenue and for each cost."""
    return df.withColumns(
        {
            f"{name}_uah": to_uah(F.col(f"{name}_mkop"))
            for name in ["revenue", *COST_COLUMNS]
        }
    )


def with_revenue(df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join each site's monthly terms, which must include ``tariff_uah``, and add ``revenue_mkop``."""
    return df.join(terms_df, SITE_MONTH_KEY).withColumn("revenue_mkop", revenue_mkop())


def accuracy_metrics(
    errors_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate hourly errors into ``ACCURACY_METRICS`` and any extra aggregates per group.

    The exact median buffers a group's errors in memory. A group is a day or a month of one series, so at most 745 rows.
    """
    actual = F.col("yield_kwh")
    forecast = F.col("forecast_kwh")
    abs_error = F.col("abs_error_kwh")
    errors_df = errors_df.withColumns(
        {"abs_error_kwh": F.abs("error_kwh"), "slot": day_slots.slot("ts_utc")}
    )
    median = (
        day_slots.median("abs_error_kwh", "slot")
        if "local_date" in group_cols
        else F.median(abs_error)
    )
    totals_df = errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_hours"),
        *(
            F.sum(name).alias(name)
            for name in ("yield_kwh", "forecast_kwh", "excess_kwh", "shortage_kwh")
        ),
        F.max(actual).alias("max_yield_kwh"),
        F.max(forecast).alias("max_forecast_kwh"),
        F.max(abs_error).alias("max_error_kwh"),
        median.alias("median_ae"),
        F.avg(F.pow(abs_error, 2)).alias("mse"),
        F.var_pop(actual).alias("yield_variance"),
        F.count_if(~F.col("charged")).alias("in_band_hours"),
        *extra_aggs,
    )
    n_hours = F.col("n_hours")
    mse = F.col("mse")
    variance = F.col("yield_variance")
    total_abs_error = F.col("excess_kwh") - F.col("shortage_kwh")
    return totals_df.withColumns(
        {
            "abs_error_kwh": total_abs_error,
            "abs_error_pct": percent(total_abs_error, forecast),
            "excess_pct": percent(F.col("excess_kwh"), forecast),
            "shortage_pct": percent(F.col("shortage_kwh"), forecast),
            "in_band_pct": percent(F.col("in_band_hours"), n_hours),
            "mae": total_abs_error.cast("double") / n_hours,
            "rmse": F.sqrt(mse),
            "r2": F.when(n_hours < 2, None)
            .when(variance > 0, 1 - mse / variance)
            .when(mse == 0, 1.0)
            .otherwise(0.0),
        }
    )


def accuracy_daily(aligned_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``ACCURACY_METRICS`` per site, scenario and local day. Prices are not required."""
    errors_df = forecast_error(aligned_df).withColumn(
        "local_date", clock.local_date("ts_utc")
    )
    return accuracy_metrics(errors_df, [*SCENARIO_DAY_KEY, "revision"], *extra_aggs)


def energy_daily(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the hour count, yield and forecast per site, scenario and local day."""
    return aligned_df.groupBy(
        *SCENARIO_MONTH_KEY, clock.local_date("ts_utc").alias("local_date"), "revision"
    ).agg(
        F.count("*").alias("n_hours"),
        *(F.sum(name).alias(name) for name in ("yield_kwh", "forecast_kwh")),
    )


def cost_totals() -> list[Column]:
    """Return a sum expression for each of ``COST_COLUMNS``."""
    return [F.sum(f"{name}_mkop").alias(f"{name}_mkop") for name in COST_COLUMNS]


def period_totals(settled_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate the hour count, yield, absolute error and costs per site, month and any extra grouping columns."""
    return settled_df.groupBy(*SITE_MONTH_KEY, *extra_group_cols).agg(
        F.count("*").alias("n_hours"),
        F.sum("yield_kwh").alias("yield_kwh"),
        F.sum(F.abs("error_kwh")).alias("abs_error_kwh"),
        *cost_totals(),
    )


def with_cost_metrics(totals_df: DataFrame) -> DataFrame:
    """Add the aggregated costs in UAH, as a percentage of revenue and per MWh of yield."""
    pct_of_revenue = {
        f"{name}_pct": percent(F.col(f"{name}_mkop"), F.col("revenue_mkop"))
        for name in COST_COLUMNS
    }
    per_mwh = {
        f"{name}_per_mwh": F.try_divide(F.col(f"{name}_uah") * KWH_PER_MWH, "yield_kwh")
        for name in TOTAL_COST_COLUMNS
    }
    return with_money_in_uah(totals_df).withColumns(pct_of_revenue | per_mwh)


def settle_periods(
    settled_df: DataFrame,
    terms_df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute all settlement metrics per ``SCENARIO_DAY_KEY`` or ``SCENARIO_MONTH_KEY``.

    A tariff is constant within a month, so it is joined after the aggregation.
    """
    totals_df = accuracy_metrics(
        settled_df, [*group_cols, "revision"], *cost_totals(), *extra_aggs
    )
    return with_cost_metrics(with_revenue(totals_df, terms_df))


def settle_hourly(
    hourly_df: DataFrame, prices_df: DataFrame, terms_df: DataFrame
) -> DataFrame:
    """Compute all hourly metrics for the real, raw and zero forecasts and six unrounded scalings of the raw forecast.

    Energy is scaled to tenths of a kWh to keep the arithmetic in integers, and converted back afterwards.
    Each partition is sorted by month and scenario. The sort runs before terms, prices and metrics widen the rows.
    """
    base_scenarios = {
        name: kwh * 10
        for name, kwh in what_if.scenarios_by_name("real", "raw", "zero").items()
    }
    df = align_actual_forecast(
        hourly_df, base_scenarios | what_if.scenario_scaled_all()
    )
    df = presort_partitions(
        df.select(*SCENARIO_MONTH_KEY, "ts_utc", "yield_kwh", "forecast_kwh"),
        *HOURLY_ORDER,
    )
    df = with_revenue(df, terms_df.hint("shuffle_hash"))
    df = attach_prices(
        df, prices_df, clock.format_local_time("ts_utc").alias("local_time")
    )
    df = df.withColumns(
        {"whole_yield": F.col("yield_kwh"), "yield_kwh": F.col("yield_kwh") * 10}
    )
    scaled_cols = ["forecast_kwh", "error_kwh", "excess_kwh", "shortage_kwh"]
    return imbalance_costs(df).withColumns(
        {
            "yield_kwh": F.col("whole_yield"),
            "revenue_uah": to_uah(F.col("revenue_mkop")),
            "error_pct": percent(F.col("error_kwh"), F.col("forecast_kwh")),
            "price_gap": to_uah(F.col("dam_mkop") - F.col("imsp_mkop")),
            **{name: to_uah(F.col(f"{name}_mkop")) for name in SETTLEMENT_PRICES},
            **{name: scaled_int_to_decimal(F.col(name), 1) for name in scaled_cols},
            **{
                f"{name}_uah": F.col(f"{name}_mkop") / (10 * MKOP_PER_UAH)
                for name in COST_COLUMNS
            },
            **{
                f"{name}_flag": F.col(f"{name}_mkop") > 0
                for name in ("star", "star_positive", "star_negative")
            },
        }
    )
