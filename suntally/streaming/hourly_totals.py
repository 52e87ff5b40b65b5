"""Running totals per device and hour in Spark's state store, with bounded state and no loss of late samples.

An event-time watermark would drop late samples, and without a watermark the state would grow indefinitely. The state is
therefore also keyed by a processing-time *period*, on which the watermark is defined. No sample is ever behind that
watermark, and state for old periods is evicted. Each stored hour keeps one subtotal per contributing period. A batch
overwrites its period's subtotal instead of incrementing it, so replays are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators.telemetry import DEVICE_KEY, DEVICE_HOUR_KEY
from suntally.plans.run import Run

PERIOD_SECONDS = 6 * clock.HOUR
# Retain state longer than necessary in case the driver's clock is set back.
RETAINED_PERIODS = 2


def compute_running_totals(samples: DataFrame, with_seconds: bool = False) -> DataFrame:
    """Return a stream of the device-hours updated by each batch, with the current period's ``subtotal``.

    With ``with_seconds``, ``seconds`` lists the hour's whole seconds that have samples (at most 3,600); else it is empty.
    """
    period = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.current_timestamp()) / PERIOD_SECONDS) * PERIOD_SECONDS
    )
    seconds = (
        F.collect_set(second_of_hour("time_metric"))
        if with_seconds
        else F.array().cast("ARRAY<SMALLINT>")
    )
    return (
        samples.withColumn("period", period)
        .withWatermark("period", f"{RETAINED_PERIODS * PERIOD_SECONDS} seconds")
        .groupBy("period", *DEVICE_KEY, F.window("time_metric", "1 hour"))
        .agg(
            F.count("active_power_kw").alias("n_samples"),
            F.sum("active_power_kw").alias("sum_kw"),
            F.max("received_utc").alias("last_received_utc"),
            seconds.alias("seconds"),
        )
        .select(
            *DEVICE_KEY,
            clock.to_hour_midpoint("window.start").alias("ts_utc"),
            F.struct("period", "n_samples", "sum_kw").alias("subtotal"),
            "last_received_utc",
            "seconds",
        )
    )


def upsert_totals(run: Run, table: str, changed: DataFrame) -> None:
    """Upsert a ``compute_running_totals`` batch into a table partitioned by hour, so only changed hours are rewritten."""
    updates = changed.withColumns(
        {"local_date": clock.local_date("ts_utc"), "hour_no": clock.hour_no("ts_utc")}
    )
    run.store(table).merge(run.with_bucket(updates, "device_id"), _merge_subtotals)


def second_of_hour(timestamp_col: str) -> Column:
    """Return the seconds since the start of the hour, or null if the timestamp has fractional seconds."""
    is_whole_second = F.unix_micros(timestamp_col) % 1_000_000 == 0
    return F.when(
        is_whole_second,
        F.pmod(F.unix_seconds(timestamp_col), F.lit(clock.HOUR)).cast("smallint"),
    )


def _merge_subtotals(stored: DataFrame, changed: DataFrame) -> DataFrame:
    join_keys = [*DEVICE_HOUR_KEY, "local_date", "hour_no", "bucket"]
    new = F.col("new")
    joined = stored.join(
        changed.select(
            *join_keys, F.struct(*changed.drop(*join_keys).columns).alias("new")
        ),
        join_keys,
        "full",
    )
    other_subtotals = F.filter(
        "subtotals",
        lambda subtotal: ~subtotal["period"].eqNullSafe(new["subtotal"]["period"]),
    )
    subtotals = F.array_compact(
        F.array_append(F.coalesce(other_subtotals, F.array()), new["subtotal"])
    )

    def sum_subtotals(field: str, data_type: str) -> Column:
        return F.aggregate(
            f"subtotals.{field}",
            F.lit(0).cast(data_type),
            lambda acc, x: acc + F.zeroifnull(x),
        )

    aggregates = {
        "n_samples": sum_subtotals("n_samples", "long"),
        "sum_kw": sum_subtotals("sum_kw", "double"),
        "last_received_utc": F.greatest("last_received_utc", new["last_received_utc"]),
        "seconds": F.coalesce(
            F.array_union("seconds", new["seconds"]), "seconds", new["seconds"]
        ),
    }
    merged = joined.withColumn("subtotals", subtotals).withColumns(aggregates)
    return merged.withColumn("mean_kw", F.try_divide("sum_kw", "n_samples"))
