"""Time series joins that have no built-in Spark operator."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.operators.timelines import sweep_ranges
from suntally.session import estimate_partition_count, repartition_by_keys

SITE_MONTH_KEY = ["site_id", "month_start"]
SITE_HOUR_KEY = [*SITE_MONTH_KEY, "ts_utc"]


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def align_series(*series: DataFrame) -> DataFrame:
    """Full outer join any number of hourly series in a single shuffle.

    Each series must have the ``SITE_HOUR_KEY`` columns and at most one value per hour in every other column. The result
    is partitioned by site and month. A month has at most 745 hours, so there are no hot keys. Joins on
    ``SITE_MONTH_KEY`` and aggregations whose keys include it reuse this partitioning.

    A task holds its whole partition in memory, so the partition count scales with the input size.
    """
    combined = stack(*series)
    combined = combined.repartition(estimate_partition_count(combined), *SITE_MONTH_KEY)
    return combined.groupBy(*SITE_HOUR_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in combined.columns
            if name not in SITE_HOUR_KEY
        )
    )


def to_wide(
    series: DataFrame, label_col: str, value: Column, column_names: Mapping[object, str]
) -> DataFrame:
    """Move each label's value into its own column, so that ``align_series`` can pivot them into one row per hour."""
    return series.select(
        *SITE_HOUR_KEY,
        *(
            F.when(F.col(label_col) == label, value).alias(name)
            for label, name in column_names.items()
        )
    )


def to_long(
    df: DataFrame, label_col: str, value: str, columns: Mapping[object, Column]
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null value. Unlike ``unpivot``, a generator preserves partitioning."""
    pairs = (
        F.struct(F.lit(label).alias(label_col), column.alias(value))
        for label, column in columns.items()
    )
    return df.select("*", F.inline(F.array(*pairs))).where(F.col(value).isNotNull())


def densify(series: DataFrame, grid: DataFrame, value: str) -> DataFrame:
    """Return every hour of the grid for each site and month in the series, filling missing values with 0."""
    month_timestamps = grid.groupBy("month_start").agg(
        F.collect_list("ts_utc").alias("stamps")
    )
    site_grid = (
        series.select(*SITE_MONTH_KEY).distinct().join(month_timestamps, "month_start")
    )
    site_grid = site_grid.select(
        *SITE_MONTH_KEY,
        F.explode("stamps").alias("ts_utc"),
        F.lit(True).alias("on_grid")
    )
    return (
        align_series(series, site_grid)
        .where("on_grid")
        .drop("on_grid")
        .fillna(0, [value])
    )


def interval_join(
    probes: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    date_col: str,
    tie_break: str,
) -> DataFrame:
    """Left join each probe row to the single dimension row that is valid on its date, with both bounds inclusive.

    Overlaps are resolved by the latest ``valid_from``, then the greatest ``tie_break``. The ranges are flattened into
    change points and as-of joined, so overlapping ranges never cause fan-out.
    """
    changes = sweep_ranges(dimension, on, tie_break)
    changes = changes.select(
        *on, F.col("day").alias(date_col), F.struct("day", "winner").alias("_change")
    )
    attributes = (
        F.col("_change.winner")[name].alias(name)
        for name in dimension.columns
        if name not in on
    )
    return asof_join(probes, changes, on, date_col, "_change").select(
        *probes.columns, *attributes
    )


def asof_join(
    probes: DataFrame, events: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add to each probe row the maximum ``value`` of the events with the same keys and an equal or earlier ``time``.

    Probes and events are unioned and a running maximum fills the value forward, which takes one sort instead of a
    per-key cross join. Events are first aggregated to one row per key and time. The result is partitioned by the
    first key.
    """
    unique_events = events.groupBy(*by, time).agg(F.max(value).alias(value))
    timeline = stack(
        probes.withColumn("_is_probe", F.lit(True)),
        unique_events.withColumn("_is_probe", F.lit(False)),
    )
    running_window = (
        Window.partitionBy(*by)
        .orderBy(time, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_keys(timeline, by[0])
        .withColumn(value, F.max(value).over(running_window))
        .where("_is_probe")
        .drop("_is_probe")
    )
