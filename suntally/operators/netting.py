"""Settle an owner's plants as one group, so that opposite forecast errors within an hour net out.

The owner key can be skewed, as one owner may hold much of the fleet. Plants are only ever summed, with map-side partial
aggregation, so each owner key receives one row per task and hour regardless of the number of plants.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions.numbers import decimal_sum, to_exact_uah
from suntally.operators import settlement
from suntally.operators.joins import SITE_MONTH_KEY, to_long
from suntally.operators.prices import attach_prices
from suntally.operators.scenarios import Scenarios, scenarios_by_name
from suntally.session import repartition_by_keys

OWNER_DAY_KEY = ["legal_entity", "month_start", "local_date"]


def settle_by_entity(
    hours: DataFrame, prices: DataFrame, terms: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Aggregate netted hours into daily metrics per ``legal_entity`` and scenario. Revenue uses each plant's tariff."""
    priced = attach_prices(hours.where(F.col("yield_kwh").isNotNull()), prices)
    netted = _net_hours(
        priced,
        prices,
        terms,
        scenarios,
        "local_date",
        {"revenue_mkop": settlement.revenue_mkop()},
    )
    daily_metrics = settlement.accuracy_metrics(
        netted,
        [*OWNER_DAY_KEY, "scenario"],
        *settlement.cost_totals(),
        F.sum("revenue_mkop").alias("revenue_mkop"),
        F.sum("new_sites").alias("n_sites"),
    )
    return settlement.with_cost_metrics(daily_metrics)


def netting_benefit(
    settled_real: DataFrame, prices: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compare the real forecast's cost under per-plant and group settlement, for each owner and month."""
    separate_costs = {"separate_mkop": F.col("cost_net_mkop")}
    netted = _net_hours(
        settled_real,
        prices,
        terms,
        scenarios_by_name("real"),
        "month_start",
        separate_costs,
    )
    separate_total = decimal_sum("separate_mkop")
    netted_total = decimal_sum("cost_net_mkop")
    return netted.groupBy("legal_entity", "month_start").agg(
        F.sum("new_sites").alias("n_sites"),
        to_exact_uah(separate_total).alias("separate_cost_uah"),
        to_exact_uah(netted_total).alias("netted_cost_uah"),
        to_exact_uah(separate_total - netted_total).alias("saving_uah"),
    )


def _net_hours(
    hours: DataFrame,
    prices: DataFrame,
    terms: DataFrame,
    scenarios: Scenarios,
    period_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum energy and ``amounts`` per owner, scenario and hour over plants with a forecast, then settle the totals.

    ``new_sites`` counts each plant only in its first hour of the period, so summing it gives the distinct plant count
    without a count-distinct shuffle. Scenarios stay in wide format through the shuffles and are unpivoted last.
    """
    site_window = Window.partitionBy(*SITE_MONTH_KEY, period_col)
    with_owner = hours.join(
        terms.where(F.col("legal_entity").isNotNull()), SITE_MONTH_KEY
    )
    start_times = {
        f"{name}_start": F.min(_when_forecast_present(kwh, F.col("ts_utc")))
        for name, kwh in scenarios.items()
    }
    with_owner = with_owner.withColumns(
        {name: start.over(site_window) for name, start in start_times.items()}
    )

    def aggregate_scenario(name: str, kwh: Column) -> Column:
        measures = {"yield_kwh": F.col("yield_kwh"), "forecast_kwh": kwh, **amounts}
        totals = (
            F.sum(_when_forecast_present(kwh, value)).alias(measure)
            for measure, value in measures.items()
        )
        new_sites = F.count_if(F.col("ts_utc") == F.col(f"{name}_start")).alias(
            "new_sites"
        )
        return F.when(F.count(kwh) > 0, F.struct(*totals, new_sites)).alias(name)

    summed = with_owner.groupBy(*OWNER_DAY_KEY, "ts_utc").agg(
        *(aggregate_scenario(name, kwh) for name, kwh in scenarios.items())
    )
    priced = repartition_by_keys(
        attach_prices(summed.drop("local_date"), prices), *OWNER_DAY_KEY
    )
    netted = to_long(
        priced, "scenario", "sums", {name: F.col(name) for name in scenarios}
    )
    return settlement.imbalance_costs(netted.select("*", "sums.*"))


def _when_forecast_present(forecast: Column, value: Column) -> Column:
    return F.when(forecast.isNotNull(), value)
