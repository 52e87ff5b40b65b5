"""Unit conversion, rounding and division.

Money is stored as integer millikopecks (``_mkop``, 0.00001 UAH). A price in kopecks per MWh equals the price in
millikopecks per kWh, so costs are exact integer products whose sums do not depend on the order of addition.
A 64-bit amount holds up to 9e13 UAH; use ``decimal_sum`` for monthly totals across many plants to avoid overflow.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KWH_PER_MWH = 1000
MKOP_PER_UAH = 100_000


def truncate(value: Column) -> Column:
    """Truncate toward zero."""
    return value.cast("long")


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, with ties to even."""
    return F.bround(value, 0).cast("long")


def rounded_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers and round half-even. Return null if the divisor is 0.

    Exact for dividends below 2**52, where the floating-point quotient is a tie only if the exact quotient is.
    """
    return F.rint(F.try_divide(dividend, F.lit(divisor))).cast("long")


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round half-even to 2 decimal places. Return null if the divisor is 0."""
    return scaled_int_to_decimal(rounded_quotient(dividend * 100, divisor), 2)


def scaled_int_to_decimal(value: Column, scale: int) -> Column:
    """Convert a fixed-point integer with ``scale`` implied decimal places to an exact decimal."""
    return (value.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(18,{scale})"
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0 or null."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def mwh_to_kwh(energy_mwh: Column) -> Column:
    return energy_mwh * KWH_PER_MWH


def price_in_mkop(uah_per_mwh: Column) -> Column:
    """Convert a market price in UAH per MWh, with 2 decimal places, to millikopecks per kWh."""
    return (uah_per_mwh * (MKOP_PER_UAH // KWH_PER_MWH)).cast("long")


def to_uah(amount_mkop: Column) -> Column:
    return amount_mkop.cast("double") / MKOP_PER_UAH


def to_exact_uah(amount_mkop: Column) -> Column:
    return (amount_mkop.cast("decimal(24,0)") * F.lit(Decimal(1) / MKOP_PER_UAH)).cast(
        "decimal(24,5)"
    )


def decimal_sum(amount_mkop: str) -> Column:
    """Sum monetary amounts as exact decimals to avoid 64-bit overflow across many plants."""
    return F.sum(F.col(amount_mkop).cast("decimal(28,0)"))


def convert_currency(amount_uah: Column, uah_per_unit: Column) -> Column:
    """Convert a UAH amount to another currency. Return null if the exchange rate is missing or 0."""
    return F.try_divide(amount_uah.cast("double"), uah_per_unit.cast("double"))
