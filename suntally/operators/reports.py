"""Yield and forecast ratios, and the pivot tables that present them to operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.imbalance import split_by_sign
from suntally.functions.numbers import ratio, rounded_quotient
from suntally.operators.joins import SITE_MONTH_KEY, to_long
from suntally.operators.ranking import assign_ids

RATIOS = ["real_ratio", "raw_ratio", "factor"]
DAY_COLUMNS = [f"day_{day:02}" for day in range(1, 32)]
PLANTS_PER_PAGE = 25


def correction_factor(hours: DataFrame) -> DataFrame:
    """Add ``factor``, the ratio of the real forecast to the raw forecast, which measures the operators' adjustment."""
    return hours.withColumn("factor", ratio(F.col("real_kwh"), F.col("raw_kwh")))


def realisation_ratio(hours: DataFrame) -> DataFrame:
    """Add ``real_ratio`` and ``raw_ratio``, the yield divided by each forecast."""
    actual = F.col("yield_kwh")
    return hours.withColumns(
        {
            f"{kind}_ratio": ratio(actual, F.col(f"{kind}_kwh"))
            for kind in ("real", "raw")
        }
    )


def intraday_accuracy(hours: DataFrame) -> DataFrame:
    """Add the correction factor and the yield as a whole percentage of each forecast.

    The dashboard cannot display gaps, so a null input or 0/0 gives 0. Only a nonzero value divided by zero is null.
    """
    actual = F.col("yield_kwh")
    real = F.col("real_kwh")
    raw = F.col("raw_kwh")

    def default_to_zero(quotient: Column, dividend: Column, divisor: Column) -> Column:
        return F.when(
            dividend.isNull() | divisor.isNull() | (dividend == 0), 0
        ).otherwise(quotient)

    return hours.withColumns(
        {
            "factor": default_to_zero(ratio(real, raw), real, raw),
            "real_accuracy": default_to_zero(
                rounded_quotient(actual * 100, real), actual, real
            ),
            "raw_accuracy": default_to_zero(
                rounded_quotient(actual * 100, raw), actual, raw
            ),
        }
    ).fillna(0, ["yield_kwh", "real_kwh", "raw_kwh"])


def daily_generation_consumption(
    series: DataFrame, energy_col: str, *keys: str
) -> DataFrame:
    """Sum positive and negative hourly energy separately, grouped by plant, day of the month and any extra ``keys``."""
    generation, consumption = split_by_sign(F.col(energy_col))
    return series.groupBy(
        *SITE_MONTH_KEY, *keys, F.dayofmonth(clock.local_date("ts_utc")).alias("day")
    ).agg(
        F.sum(generation).alias("generation"), F.sum(consumption).alias("consumption")
    )


def pivot_site_by_day(days: DataFrame, *keys: str) -> DataFrame:
    """Pivot daily totals into ``DAY_COLUMNS``, with one row per plant, month and ``measure``."""
    measures = to_long(
        days,
        "measure",
        "kwh",
        {name: F.col(name) for name in ("generation", "consumption")},
    )
    pivot_exprs = (
        F.max(F.when(F.col("day") == day, F.col("kwh"))).alias(name)
        for day, name in enumerate(DAY_COLUMNS, 1)
    )
    return measures.groupBy(*SITE_MONTH_KEY, *keys, "measure").agg(*pivot_exprs)


def matrix_cells(ratios: DataFrame) -> DataFrame:
    """Unpivot to one ``value`` per ``matrix``, plant and forecast hour, omitting yield ratios where yield is null."""
    cells = F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("matrix"), F.col(name).alias("value"))
                for name in RATIOS
            )
        )
    )
    unpivoted = ratios.select("site_id", "site", "ts_utc", "yield_kwh", cells)
    return unpivoted.where(
        (F.col("matrix") == "factor") | F.isnotnull("yield_kwh")
    ).drop("yield_kwh")


def paginate_plants(sites: DataFrame, page_size: int = PLANTS_PER_PAGE) -> DataFrame:
    """Paginate plants in name order, assigning each a 1-based ``page_no`` and ``column_no``."""
    position = F.col("position") - 1
    return assign_ids(sites.select("site_id", "site"), "position", ["site"]).select(
        "site_id",
        "site",
        (F.floor(position / page_size) + 1).cast("int").alias("page_no"),
        (position % page_size + 1).cast("int").alias("column_no"),
    )


def pivot_time_by_site(
    ratios: DataFrame, pages: DataFrame, headers: Sequence[str]
) -> DataFrame:
    """Pivot to one row per ``measure``, page and hour, with one column per plant on the page, named by ``headers``.

    Pagination keeps the column count fixed regardless of fleet size. ``plants`` lists the plant names in column order.
    """
    paginated = ratios.join(pages.drop("site"), "site_id")
    columns = [str(number) for number in range(1, len(headers) + 1)]
    pivot_exprs = (
        F.max(F.when(F.col("column_no") == int(name), F.col("ratio"))).alias(name)
        for name in columns
    )
    pivoted = (
        to_long(paginated, "measure", "ratio", {name: F.col(name) for name in RATIOS})
        .groupBy("measure", "page_no", "ts_utc")
        .agg(*pivot_exprs)
    )
    plants_by_page = pages.groupBy("page_no").agg(
        F.sort_array(F.collect_list(F.struct("column_no", "site")))["site"].alias(
            "plants"
        )
    )
    return pivoted.join(plants_by_page, "page_no").select(
        "measure",
        "page_no",
        "ts_utc",
        clock.local_label("ts_utc").alias("local_label"),
        *(F.col(name).alias(header) for name, header in zip(columns, headers)),
        "plants",
    )
