"""Market prices, stored as one row per month. Data volume grows over time but is independent of fleet size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.findings import ParseResult, build_findings
from suntally.functions import clock
from suntally.functions.imbalance import imbalance_prices
from suntally.functions.numbers import price_in_mkop
from suntally.operators.joins import stack
from suntally.operators.ranking import latest_per_key
from suntally.session import broadcast_if_small
from suntally.sources.schemas import DELIVERY_ORDER

MARKETS = ["dam", "idm", "imsp"]
SETTLEMENT_PRICES = ["dam", "imsp", "positive_price", "negative_price"]
DAYTIME_HOURS = (8, 18)


def scan_prices(price_months: DataFrame) -> DataFrame:
    """Return one row per hour that has both a day-ahead and an imbalance settlement price, in UAH/MWh."""
    positive, negative = imbalance_prices(F.col("dam"), F.col("imsp"))
    return (
        price_months.select(
            "month_start",
            "completed",
            "uah_per_eur",
            F.inline(F.arrays_zip("timestamps_utc", *MARKETS)),
        )
        .withColumnRenamed("timestamps_utc", "ts_utc")
        .dropna(subset=["ts_utc", "dam", "imsp"])
        .withColumns(
            {
                "local_date": clock.local_date("ts_utc"),
                "positive_price": positive,
                "negative_price": negative,
            }
        )
    )


def attach_prices(
    hours: DataFrame, prices: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Add ``local_date`` and the settlement prices in millikopecks per kWh. Hours without prices are dropped.

    A year has at most 8,784 price rows, and broadcasting them avoids shuffling ``hours``. Any ``extra_cols`` are
    computed once per price row.
    """
    prices_mkop = (
        price_in_mkop(F.col(name)).alias(f"{name}_mkop") for name in SETTLEMENT_PRICES
    )
    return hours.join(
        broadcast_if_small(
            prices.select("ts_utc", "local_date", *prices_mkop, *extra_cols)
        ),
        "ts_utc",
    )


def price_spreads(prices: DataFrame) -> DataFrame:
    """Compute the cost per MWh of a surplus or a shortage for each daytime hour."""
    return prices.where(clock.local_hour("ts_utc").between(*DAYTIME_HOURS)).select(
        "ts_utc",
        clock.local_label("ts_utc").alias("local_label"),
        "dam",
        "imsp",
        (F.col("dam") - F.col("positive_price"))
        .cast("decimal(12,2)")
        .alias("excess_spread"),
        (F.col("negative_price") - F.col("dam"))
        .cast("decimal(12,2)")
        .alias("shortage_spread"),
    )


def price_correlation(prices: DataFrame) -> DataFrame:
    """Compute Pearson's r and the linear regression of ``imsp`` on ``dam``, per month and overall (period ``all``)."""
    month = F.substring(F.col("month_start").cast("string"), 1, 7)
    stddev_product = F.stddev_pop("dam") * F.stddev_pop("imsp")
    return (
        prices.withColumn("period", month)
        .rollup("period")
        .agg(
            F.count("*").alias("n_hours"),
            F.try_divide(F.covar_pop("dam", "imsp"), stddev_product).alias(
                "correlation"
            ),
            F.regr_slope("imsp", "dam").alias("slope"),
            F.regr_intercept("imsp", "dam").alias("intercept"),
        )
        .fillna({"period": "all"})
    )


def pack_price_deliveries(
    price_rows: DataFrame, single_sheets: bool = False
) -> DataFrame:
    """Return one row per price file with a timestamp-to-price map per market. Fails on duplicate timestamps.

    A market missing from a workbook gets an empty map. A single sheet does not cover other markets, so they are null.
    """
    entries = (
        F.collect_list(
            F.when(F.col("market") == market, F.struct("ts_utc", "price"))
        ).alias(market)
        for market in MARKETS
    )
    packed = price_rows.groupBy("file_id", "modified_utc", "month_start").agg(*entries)
    is_provided = {
        market: F.size(market) > 0 if single_sheets else F.lit(True)
        for market in MARKETS
    }
    return packed.withColumns(
        {
            market: F.when(is_provided[market], _build_price_map(F.col(market)))
            for market in MARKETS
        }
    )


def assemble_prices(deliveries: DataFrame) -> DataFrame:
    """Snapshot the month after each delivery: latest prices per market, their ``file_ids`` and common timestamps."""
    running_window = Window.partitionBy("month_start").orderBy(*DELIVERY_ORDER)
    is_from_grid = F.coalesce(F.array_size(F.map_keys("imsp")) > 0, F.lit(False))
    is_source_for = {"dam": ~is_from_grid, "idm": ~is_from_grid, "imsp": is_from_grid}

    def get_latest(market: str, column: str) -> Column:
        return F.last(
            F.when(is_source_for[market] & F.isnotnull(market), F.col(column)),
            ignorenulls=True,
        ).over(running_window)

    sources = {
        "file_ids": F.array(*(get_latest(market, "file_id") for market in MARKETS))
    }
    dam_hours, idm_hours, imsp_hours = map(F.map_keys, MARKETS)
    common_hours = F.sort_array(
        F.array_intersect(F.array_intersect(dam_hours, idm_hours), imsp_hours)
    )
    return (
        deliveries.withColumns(
            sources | {market: get_latest(market, market) for market in MARKETS}
        )
        .withColumn("timestamps_utc", common_hours)
        .withColumn(
            "completed", clock.reaches_month_end("timestamps_utc", "month_start")
        )
    )


def upsert_prices_guarded(
    price_months: DataFrame, deliveries: DataFrame
) -> ParseResult:
    """Apply deliveries in order and return the resulting monthly rows, plus findings for rejected deliveries.

    A month is closed once it is completed, either by an earlier delivery or in ``price_months``. The latter can change
    after the load, so the returned rows do not depend on it and ``overlay_prices`` resolves precedence.
    """
    preceding_window = (
        Window.partitionBy("month_start")
        .orderBy(*DELIVERY_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_closed = F.coalesce(F.bool_or("completed").over(preceding_window), F.lit(False))
    versions = assemble_prices(deliveries).withColumn("closed", is_closed)
    accepted = versions.where(~F.col("closed") & (F.size("timestamps_utc") > 0))
    price_arrays = {
        name: _lookup_prices(F.col(name), F.col("timestamps_utc")) for name in MARKETS
    }
    latest = latest_per_key(accepted, ["month_start"], DELIVERY_ORDER).withColumns(
        price_arrays
    )
    base_status = price_months.select(
        "month_start", F.col("completed").alias("was_completed")
    )
    rejected = versions.join(base_status, "month_start", "left").where(
        "closed OR was_completed"
    )
    rows = latest.select(*price_months.drop("uah_per_eur").columns, "file_ids")
    return ParseResult(
        rows, build_findings(rejected, "refused: the month is completed", "month_start")
    )


def overlay_prices(price_months: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge the rows from ``upsert_prices_guarded`` into ``price_months`` without overwriting completed months.

    Exchange rates always come from ``price_months``.
    """
    base_months = price_months.drop("uah_per_eur")
    priority = (
        F.when(F.isnotnull("file_ids"), 1).when(F.col("completed"), 2).otherwise(0)
    )
    months = latest_per_key(
        stack(base_months, loaded), ["month_start"], [priority]
    ).select(*base_months.columns)
    return months.join(
        price_months.select("month_start", "uah_per_eur"), "month_start", "left"
    )


def _build_price_map(entries: Column) -> Column:
    has_duplicates = F.size(F.array_distinct(entries["ts_utc"])) < F.size(entries)
    error = F.raise_error(
        F.concat(F.lit("A stamp repeats in price file "), F.col("file_id"))
    )
    return F.when(has_duplicates, error).otherwise(F.map_from_entries(entries))


def _lookup_prices(prices: Column, timestamps: Column) -> Column:
    return F.transform(timestamps, lambda ts: prices[ts])
