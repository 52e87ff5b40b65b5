"""Flatten overlapping validity ranges into a timeline with a sweep-line algorithm that avoids a self-join.

The range with the latest start takes precedence, and an older range can apply again once it ends. Tracking this usually
requires a stack. Instead, each range is split into a few segments, each ending on the boundary of a calendar block of
some size. Blocks of the same size do not overlap, so a running maximum per size gives its top-ranked active segment.

Segments are aggregated to one per key, day and size before the shuffle, so the sweep's input for a key is bounded by
the calendar regardless of how many ranges the key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions.constants import typed_literal

VALIDITY_COLUMNS = ["valid_from", "valid_to"]

# Each size divides the next. Blocks are aligned to the end of year 9999, so an open-ended range is a single segment.
BLOCK_DAYS = (1, 2**3, 2**6, 2**9, 2**12, 2**16, 2**22)
CALENDAR_END = (date.max - date(1970, 1, 1)).days + 1


def sweep_ranges(
    ranges_df: DataFrame, key_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Return each key's change points: the ``day``, effective range (``winner``) and active count (``n_ranges``).

    A range covers ``valid_from`` to ``valid_to`` inclusive. The latest ``valid_from`` takes precedence, then the
    greatest ``tie_break``. ``winner`` is a struct of the range's non-key columns, or null in a gap. A day may appear
    more than once.
    """
    order_cols = ["valid_from", tie_break]
    entry = F.struct(
        *order_cols,
        *(name for name in ranges_df.columns if name not in (*key_cols, *order_cols)),
    )
    bounds = F.unix_date("valid_from").alias("start"), (
        F.unix_date("valid_to") + 1
    ).alias("stop")
    spans_df = (
        ranges_df.dropna(subset=list(key_cols))
        .select(*key_cols, entry.alias("entry"), *bounds)
        .where("start < stop")
    )
    end_events_df = spans_df.select(
        *key_cols, F.col("stop").alias("day"), F.lit(-1).alias("change")
    )
    events_df = _split_into_blocks(spans_df, key_cols).unionByName(
        end_events_df, allowMissingColumns=True
    )
    events_df = events_df.groupBy(*key_cols, "day", "size").agg(
        F.max("piece").alias("piece"), F.sum("change").alias("change")
    )

    running_window = Window.partitionBy(*key_cols).orderBy("day")
    latest_segments = F.array(
        *(
            F.expr(f"max(if(size = {size}, piece, NULL))").over(running_window)
            for size in BLOCK_DAYS
        )
    )
    state_df = events_df.select(
        *key_cols,
        "day",
        latest_segments.alias("latest"),
        F.sum("change").over(running_window).alias("n_ranges"),
    )
    effective_range = F.array_max(
        F.filter("latest", lambda segment: segment["until"] > F.col("day"))["entry"]
    )
    return state_df.select(
        *key_cols,
        effective_range.alias("winner"),
        "n_ranges",
        F.date_from_unix_date("day").alias("day"),
    )


def flatten_ranges(
    ranges_df: DataFrame, key_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Return each key's maximal intervals (``first_date`` to ``last_date``) with one ``winner`` from ``sweep_ranges``.

    Gaps between a key's ranges are returned as intervals too. ``max_ranges`` is the peak number of ranges active on
    any day of an interval.
    """
    day_window = Window.partitionBy(*key_cols).orderBy("day")
    is_interval_start = ~F.col("winner").eqNullSafe(F.lag("winner").over(day_window))
    return (
        sweep_ranges(ranges_df, key_cols, tie_break)
        .withColumns(
            {"opens": is_interval_start, "next": F.lead("day").over(day_window)}
        )
        .where(F.isnotnull("next"))
        .withColumn("stretch", F.count_if("opens").over(day_window))
        .groupBy(*key_cols, "stretch", "winner")
        .agg(
            F.min("day").alias("first_date"),
            F.date_sub(F.max("next"), 1).alias("last_date"),
            F.max("n_ranges").alias("max_ranges"),
        )
        .drop("stretch")
    )


def _split_into_blocks(spans_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Split each range into block-aligned segments, working backwards from ``stop``.

    Each block size is used until it reaches a boundary of the next larger size or the start of the range.
    """

    def last_boundary(size_col: str) -> Column:
        return F.col("stop") - F.pmod(F.col("stop") - CALENDAR_END, size_col)

    levels = [
        {"size": size, "larger": next_size}
        for size, next_size in zip(BLOCK_DAYS, [*BLOCK_DAYS[1:], None])
    ]
    levels_df = spans_df.select(
        "*", F.inline(typed_literal(levels, "ARRAY<STRUCT<size: INT, larger: INT>>"))
    )
    upper = last_boundary("size")
    lower = F.greatest("start", last_boundary("larger"))
    blocks_df = levels_df.where(upper > lower).withColumn(
        "until", F.explode(F.sequence(upper, lower + 1, -F.col("size")))
    )
    start_day = F.greatest("start", F.col("until") - F.col("size"))
    count_delta = (start_day == F.col("start")).cast("int").alias("change")
    return blocks_df.select(
        *key_cols,
        start_day.alias("day"),
        "size",
        F.struct("until", "entry").alias("piece"),
        count_delta,
    )
