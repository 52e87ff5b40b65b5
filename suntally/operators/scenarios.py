"""What-if forecast scenarios.

A scenario set maps names to arbitrary column expressions over aligned hourly data. Scenarios are unpivoted into rows
only after the shuffle, so adding scenarios does not increase the amount of data read or shuffled.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions.numbers import rounded_quotient
from suntally.operators.joins import to_long

Scenarios = Mapping[str, Column]

STANDARD_SCENARIOS = ("real", "raw", "zero", "naive")
SWEEP_TENTHS = (3, 4, 5, 6, 7, 8, 9, 11, 12, 13)
HOURLY_TENTHS = (7, 8, 9, 11, 12, 13)


def scenarios_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its ``<name>_kwh`` column, except ``zero``, which is 0 for every hour with a real forecast."""
    return {
        name: scenario_zero() if name == "zero" else F.col(f"{name}_kwh")
        for name in names
    }


def scenario_zero() -> Column:
    return F.col("real_kwh") * 0


def scaling_name(tenths: int) -> str:
    """Return the scenario name for a scale factor in tenths, e.g. ``decreased_30`` for 7 or ``increased_10`` for 11."""
    return f"{'decreased' if tenths < 10 else 'increased'}_{abs(tenths - 10) * 10}"


def scale_positive(forecast: Column, tenths: Column | int) -> Column:
    """Scale generation and round to whole kWh. Consumption is unchanged because it does not depend on irradiance."""
    return F.when(forecast > 0, rounded_quotient(forecast * tenths, 10)).otherwise(
        forecast
    )


def scenario_scaled_positive(
    factors: Iterable[int] = SWEEP_TENTHS,
) -> dict[str, Column]:
    return {
        scaling_name(tenths): scale_positive(F.col("raw_kwh"), tenths)
        for tenths in factors
    }


def scenario_scaled_all(factors: Iterable[int] = HOURLY_TENTHS) -> dict[str, Column]:
    """Scale every raw value without rounding. Results are in tenths of a kWh so they remain integers."""
    return {scaling_name(tenths): F.col("raw_kwh") * tenths for tenths in factors}


def scenario_curtailed(scenarios: Scenarios) -> dict[str, Column]:
    """Subtract hourly curtailment from each scenario, without clamping at zero."""
    return {
        f"{name}_curtailed": kwh - F.coalesce("curtailed_kwh", F.lit(0))
        for name, kwh in scenarios.items()
    }


def union_scenarios(hours: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Unpivot to one row per hour and ``scenario`` with a non-null ``forecast_kwh``."""
    return to_long(hours, "scenario", "forecast_kwh", scenarios)
