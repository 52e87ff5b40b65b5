"""An exact, codegen-friendly median over the hours of one day.

Spark's built-in ``median`` keeps an object per group, which forces a fallback to sort-based aggregation with millions
of groups. A day has at most 25 hours, so each hour can use a primitive field (slot) in the aggregation buffer instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from suntally.functions.clock import HOUR

MAX_HOURS_PER_DAY = 25


def slot(ts_col: str) -> Column:
    """Return a slot index that is unique to each hour within a day."""
    return F.expr(f"pmod(unix_seconds({ts_col}) div {HOUR}, {MAX_HOURS_PER_DAY})")


def median(value_col: str, slot_col: str) -> Column:
    """Aggregate a group to its interpolated median. Requires at most one row per slot in each group."""
    slot_aggs = ", ".join(
        f"max({value_col}) FILTER (WHERE {slot_col} = {i})"
        for i in range(MAX_HOURS_PER_DAY)
    )
    sorted_values = f"sort_array(array_compact(array({slot_aggs})))"
    median_expr = "(double(found[(size(found) - 1) div 2]) + double(found[size(found) div 2])) / 2"
    return F.expr(f"transform(array({sorted_values}), found -> {median_expr})[0]")
