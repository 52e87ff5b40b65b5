"""The operations mart: hourly yield versus forecast, denormalized with site attributes for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.imbalance import split_by_sign
from suntally.operators.sites import SITE_ATTRIBUTES, with_site_attributes

MART_KEY = ["site", "utc_date", "utc_hour"]
MART_COLUMNS = [
    *(
        *MART_KEY,
        *SITE_ATTRIBUTES,
        "ts_utc",
        "datetime_tz",
        "yield_kwh",
        "forecast_kwh",
    ),
    *("error_kwh", "error_positive", "error_negative", "error_abs", "error_type"),
]


def stitch_actuals(hours: DataFrame) -> DataFrame:
    """Fill missing ``yield_kwh`` from ``live_kwh``. Official metering takes precedence when both are present."""
    return hours.withColumn("yield_kwh", F.coalesce("yield_kwh", "live_kwh"))


def trim_to_forecast_start(hours: DataFrame, spans: DataFrame) -> DataFrame:
    """Drop the hours before each site's start in ``forecast_spans``. Sites without a forecast are dropped entirely."""
    joined = hours.join(spans.select("site_id", "first_ts_utc"), "site_id")
    return joined.where(F.col("ts_utc") >= F.col("first_ts_utc")).drop("first_ts_utc")


def operations_mart(hours: DataFrame, sites: DataFrame, *extra_cols: str) -> DataFrame:
    """Build mart rows from aligned ``yield_kwh`` and ``forecast_kwh``. The error is 0 if either is null.

    The output has ``MART_COLUMNS``, then the storage keys ``site_id`` and ``local_date``, then ``extra_cols``.
    """
    error = F.coalesce(F.col("yield_kwh") - F.col("forecast_kwh"), F.lit(0))
    positive_error, negative_error = split_by_sign(error)
    return with_site_attributes(hours, sites).select(
        "site",
        clock.utc_date("ts_utc").alias("utc_date"),
        (clock.utc_hour("ts_utc") + 1).alias("utc_hour"),
        *SITE_ATTRIBUTES,
        "ts_utc",
        clock.format_offset_datetime("ts_utc").alias("datetime_tz"),
        F.coalesce("yield_kwh", F.lit(0)).alias("yield_kwh"),
        F.coalesce("forecast_kwh", F.lit(0)).alias("forecast_kwh"),
        error.alias("error_kwh"),
        positive_error.alias("error_positive"),
        negative_error.alias("error_negative"),
        F.abs(error).alias("error_abs"),
        F.when(error < 0, "negative").otherwise("positive").alias("error_type"),
        "site_id",
        clock.local_date("ts_utc").alias("local_date"),
        *extra_cols,
    )
