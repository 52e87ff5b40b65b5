"""Hourly imbalance settlement rules. Forecast error is actual yield minus forecast, so a surplus is positive."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE_PCT = 5
PRICE_MARGIN = Decimal("0.05")


def split_by_sign(value: Column) -> tuple[Column, Column]:
    """Split a value into positive and negative parts. The negative part keeps its sign, so they sum to the value."""
    return F.greatest(value, F.lit(0)), F.least(value, F.lit(0))


def is_outside_tolerance(
    error: Column, forecast: Column, tolerance_pct: int = TOLERANCE_PCT
) -> Column:
    """Check whether the error is strictly outside the tolerance band, which makes the hour chargeable.

    Avoids division, so the boundary is exact and any nonzero error on a zero forecast is charged.
    """
    return F.abs(error) * 100 > F.abs(forecast) * tolerance_pct


def imbalance_prices(
    dam: Column, imsp: Column, margin: Decimal = PRICE_MARGIN
) -> tuple[Column, Column]:
    """Return the surplus and shortage prices: the less favorable of the two market prices, with a penalty margin."""
    surplus_price = F.least(dam, imsp) * F.lit(1 - margin)
    shortage_price = F.greatest(dam, imsp) * F.lit(1 + margin)
    return F.bround(surplus_price, 2).cast("decimal(12,2)"), F.bround(
        shortage_price, 2
    ).cast("decimal(12,2)")


def cost_dual_price(
    energy: Column, is_charged: Column, dam: Column, imbalance_price: Column
) -> Column:
    """Compute the loss from settling a surplus or shortage at its imbalance price instead of the day-ahead price."""
    return F.when(is_charged, energy * (dam - imbalance_price)).otherwise(0)


def cost_single_price(
    energy: Column, is_charged: Column, dam: Column, imsp: Column
) -> Column:
    """Compute the imbalance cost at the single settlement price (the "star" cost), floored at zero."""
    return F.greatest(cost_dual_price(energy, is_charged, dam, imsp), F.lit(0))
