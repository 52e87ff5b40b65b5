"""A calibration model that can replace the operators' manual corrections of the raw forecast.

A supplier's forecast is usually off by a constant factor per site, for example due to soiling or an incorrect capacity.
The model therefore has two parameters per site: a ``scale`` for hours with a positive forecast and an
``idle_offset_kwh`` for the rest. Both come from plain aggregates, so fitting scales like any other aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions.numbers import rounded_quotient

STEPS_PER_UNIT = 200
PRIOR_HOURS = 6


def fit_correction(pairs: DataFrame) -> DataFrame:
    """Fit a model for each site that has at least one pair of ``raw_kwh`` and ``yield_kwh``.

    The scale that minimizes absolute error is the forecast-weighted median of the yield-to-forecast ratio; unlike a
    ratio of sums, it is robust to outages and curtailment. It is computed from a histogram of the ratios. Sites with
    little data are shrunk toward no correction, as if they had ``PRIOR_HOURS`` extra hours with an exact forecast.
    """
    raw, actual = F.col("raw_kwh"), F.col("yield_kwh")
    ratio_bin = rounded_quotient(actual * STEPS_PER_UNIT, raw)
    histogram = pairs.groupBy("site_id", F.when(raw > 0, ratio_bin).alias("step")).agg(
        F.count("*").alias("n_hours"),
        F.sum(F.greatest(raw, F.lit(0))).alias("weight"),
        F.sum(actual - raw).alias("gap"),
    )

    site_window = Window.partitionBy("site_id")
    at_or_above_median = 2 * F.sum("weight").over(site_window.orderBy("step")) >= F.sum(
        "weight"
    ).over(site_window)
    is_idle = F.col("step").isNull()
    site_stats = (
        histogram.withColumn("past_half", at_or_above_median)
        .groupBy("site_id")
        .agg(
            (F.min(F.when(F.col("past_half"), F.col("step"))) / STEPS_PER_UNIT).alias(
                "median"
            ),
            F.sum(F.when(~is_idle, F.col("n_hours")).otherwise(0)).alias("sunny_hours"),
            F.sum(F.when(is_idle, F.col("n_hours")).otherwise(0)).alias("idle_hours"),
            F.sum(F.when(is_idle, F.col("gap")).otherwise(0)).alias("idle_gap"),
        )
    )
    data_weight = F.col("sunny_hours") / (F.col("sunny_hours") + PRIOR_HOURS)
    return site_stats.select(
        "site_id",
        "sunny_hours",
        "idle_hours",
        (1 + data_weight * (F.coalesce("median", F.lit(1.0)) - 1)).alias("scale"),
        (F.col("idle_gap") / (F.col("idle_hours") + PRIOR_HOURS)).alias(
            "idle_offset_kwh"
        ),
    )


def apply_correction(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_kwh``, falling back to the raw forecast for sites that are not in the model."""
    raw = F.col("raw_kwh")
    corrected = F.when(raw > 0, raw * F.col("scale")).otherwise(
        raw + F.col("idle_offset_kwh")
    )
    return hours.join(model, "site_id", "left").select(
        *hours.columns, F.coalesce(corrected, raw.cast("double")).alias("predicted_kwh")
    )


def score_correction(predictions: DataFrame) -> DataFrame:
    """Compare the absolute error of the model and the raw forecast per site. A ratio below 1 is an improvement."""
    raw_error, model_error = (
        F.sum(F.abs(F.col("yield_kwh") - F.col(name)))
        for name in ("raw_kwh", "predicted_kwh")
    )
    return predictions.groupBy("site_id").agg(
        F.count("*").alias("n_hours"),
        raw_error.alias("raw_error_kwh"),
        model_error.alias("model_error_kwh"),
        F.try_divide(model_error, raw_error).alias("error_ratio"),
    )
