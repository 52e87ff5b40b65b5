"""Forecast coverage, represented as runs of consecutive hours from ``first_ts_utc`` to ``last_ts_utc``.

Runs are a mergeable summary: merging the runs of two sets of rows gives the runs of their union, regardless of order
or duplicates. A stored table of runs can therefore be updated incrementally from new rows alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.joins import stack

SERIES_KEY = ["site_id", "data_type"]
BOUND_COLUMNS = ["first_ts_utc", "last_ts_utc"]
BLOCK_HOURS = 60


def compute_hour_runs(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Find runs of consecutive stored hours per site, data type and block. ``is_covered`` is false for runs of nulls.

    Each block's hours are aggregated into a bitmask on the map side to avoid shuffling individual hours.
    """
    epoch_hour = F.floor(F.unix_seconds("ts_utc") / clock.HOUR)
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(epoch_hour, F.lit(BLOCK_HOURS)).cast("int"),
    )
    flagged = forecasts.withColumns(
        {
            "is_covered": F.isnotnull("value_kwh"),
            "block": F.floor(epoch_hour / BLOCK_HOURS),
        }
    )
    blocks = flagged.groupBy(*SERIES_KEY, *group_cols, "is_covered", "block").agg(
        F.bit_or(hour_bit).alias("hours")
    )

    def get_edge_timestamps(neighbor_mask: Column) -> Column:
        edge_mask = F.col("hours").bitwiseAND(F.bitwise_not(neighbor_mask))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(BLOCK_HOURS - 1)),
            lambda pos: F.getbit(edge_mask, pos) == 1,
        )
        first_midpoint = F.col("block") * BLOCK_HOURS * clock.HOUR + clock.HALF_HOUR
        return F.transform(
            positions,
            lambda pos: F.timestamp_seconds(first_midpoint + pos * clock.HOUR),
        )

    bounds = (
        get_edge_timestamps(shift("hours", 1)).alias(name)
        for name, shift in zip(BOUND_COLUMNS, (F.shiftleft, F.shiftright))
    )
    return blocks.select(
        *SERIES_KEY, *group_cols, "is_covered", F.inline(F.arrays_zip(*bounds))
    )


def join_runs(*tables: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs that match on all other columns."""
    runs = stack(*tables)
    group_cols = [name for name in runs.columns if name not in BOUND_COLUMNS]
    series_window = Window.partitionBy(*group_cols).orderBy(*BOUND_COLUMNS)
    max_previous_end = F.max("last_ts_utc").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "follows_gap",
            F.col("first_ts_utc") > clock.add_seconds(max_previous_end, clock.HOUR),
        )
        .withColumn("run", F.count_if("follows_gap").over(series_window))
        .groupBy(*group_cols, "run")
        .agg(*_bound_aggregates())
        .drop("run")
    )


def compute_runs_and_gaps(runs: DataFrame) -> DataFrame:
    """Return the covered runs with their ``n_hours`` and the ``gap_hours`` until the next run (null for the last)."""

    def hours_between(start: Column | str, end: Column | str) -> Column:
        return ((F.unix_seconds(end) - F.unix_seconds(start)) / clock.HOUR).cast("long")

    next_start = F.lead("first_ts_utc").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_ts_utc")
    )
    lengths = (hours_between(*BOUND_COLUMNS) + 1).alias("n_hours"), (
        hours_between(BOUND_COLUMNS[1], next_start) - 1
    ).alias("gap_hours")
    return runs.where("is_covered").select(*SERIES_KEY, *BOUND_COLUMNS, *lengths)


def compute_coverage_spans(runs: DataFrame) -> DataFrame:
    """Return each site's first and last covered hour, given runs from several sources of one data type.

    ``is_disputed`` is true if another source has a null for either of those hours.
    """
    spans = runs.where("is_covered").groupBy("site_id").agg(*_bound_aggregates())
    null_runs = runs.where(~F.col("is_covered")).select(
        "site_id", F.struct(*BOUND_COLUMNS).alias("void")
    )
    null_at_start, null_at_end = (
        F.col(name).between(*(F.col("void")[bound] for bound in BOUND_COLUMNS))
        for name in BOUND_COLUMNS
    )
    is_disputed = (F.count_if(null_at_start | null_at_end) > 0).alias("is_disputed")
    return (
        spans.join(null_runs, "site_id", "left")
        .groupBy("site_id", *BOUND_COLUMNS)
        .agg(is_disputed)
    )


def _bound_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name)
        for name, agg_func in zip(BOUND_COLUMNS, (F.min, F.max))
    ]
