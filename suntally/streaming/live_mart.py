"""Recompute the site-days of a live mart that are affected by new samples, polls or forecasts.

A device's first sample of a day can invalidate hours covered by the site's other devices, and replacing a poll can
remove an entire day. Each affected day is therefore recomputed in full, from hourly totals rather than raw samples.
The result is compared with the stored data, and only the changed hours are written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.operators import telemetry
from suntally.operators.forecasts import SITE_DAY_KEY
from suntally.operators.joins import stack
from suntally.operators.mart import operations_mart
from suntally.operators.telemetry import DEVICE_KEY, DEVICE_HOUR_KEY
from suntally.plans.run import Run
from suntally.scope import Scope
from suntally.session import checkpoint
from suntally.sinks.tables import distinct_values
from suntally.sources.telemetry_json import parse_device_key
from suntally.streaming.hourly_totals import second_of_hour, upsert_totals

DEVICE_DAY_KEY = [*DEVICE_KEY, "local_date"]
CODE_DAY_KEY = ["w_code", "local_date"]


@dataclass(frozen=True)
class LiveMart:
    """A mart for the given device kinds, backed by an hourly totals table that its stream maintains."""

    table: str
    totals_table: str
    kinds: Sequence[str]

    def update(
        self, run: Run, totals: DataFrame, polls: DataFrame, *forecast_days: DataFrame
    ) -> None:
        """Apply a batch: ``compute_running_totals`` rows, each loaded poll's ``file_name``, and site-days with new forecasts."""
        devices = run.devices(*self.kinds)
        sites = run.sites().select("site_id", "w_code")
        upsert_totals(run, self.totals_table, totals.join(devices, DEVICE_KEY, "semi"))
        sampled_days = stack(
            totals.withColumn("local_date", clock.local_date("ts_utc")),
            _find_polled_days(run, polls),
        )
        affected_by_samples = (
            sampled_days.join(devices, DEVICE_KEY)
            .select(*CODE_DAY_KEY)
            .distinct()
            .join(sites, "w_code")
        )
        affected_by_forecasts = (
            days.distinct().join(sites, "site_id") for days in forecast_days
        )
        affected_days = checkpoint(
            run.with_bucket(
                stack(affected_by_samples, *affected_by_forecasts).distinct()
            )
        )
        if dates := distinct_values(affected_days, "local_date"):
            device_days = devices.join(
                affected_days.select(*CODE_DAY_KEY).distinct(), "w_code"
            ).select(*DEVICE_DAY_KEY)
            site_hours = self._plant_hours(
                run,
                checkpoint(self._all_totals(run, device_days, dates)),
                affected_days,
            )
            mart_rows = run.with_bucket(
                operations_mart(site_hours, run.sites(), "kind", "n_landed")
            )
            run.store(self.table).replace(
                mart_rows.withColumn("hour_no", clock.hour_no("ts_utc")),
                affected_days,
                SITE_DAY_KEY,
            )

    def _all_totals(self, run: Run, device_days: DataFrame, dates: list) -> DataFrame:
        """Combine streamed totals with polled samples at timestamps missing from the stream, counted in ``n_landed``."""
        streamed = run.store(self.totals_table).read(local_date=dates)
        polled = (
            run.store("telemetry")
            .read()
            .where(Scope(min(dates), max(dates)).instants("time_metric"))
        )
        polled = polled.select(
            *DEVICE_KEY,
            clock.local_date("time_metric").alias("local_date"),
            clock.to_hour_midpoint("time_metric").alias("ts_utc"),
            second_of_hour("time_metric").alias("second"),
            F.isnotnull("active_power_kw").cast("long").alias("n_samples"),
            F.col("active_power_kw").alias("sum_kw"),
            F.lit(1).alias("n_landed"),
        )
        streamed, polled = (
            df.join(device_days, DEVICE_DAY_KEY, "semi") for df in (streamed, polled)
        )
        is_superseded = F.coalesce(
            F.array_contains("seconds", F.col("second")), F.lit(False)
        )
        polled_only = polled.join(
            streamed.select(*DEVICE_HOUR_KEY, "seconds"), DEVICE_HOUR_KEY, "left"
        ).where(~is_superseded)
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_samples", "sum_kw", "n_landed")
        )
        return (
            stack(streamed, polled_only)
            .groupBy(*DEVICE_HOUR_KEY, "local_date")
            .agg(*sums)
        )

    def _plant_hours(
        self, run: Run, totals: DataFrame, affected_days: DataFrame
    ) -> DataFrame:
        """Return hourly yield and forecast per site and device kind, for the affected days on which that kind reported."""
        devices = run.devices(*self.kinds)
        join_keys = ["site_id", "kind", "ts_utc"]
        grouped_by_code = totals.join(devices, DEVICE_KEY).groupBy(
            *CODE_DAY_KEY, "kind", "ts_utc"
        )
        reported_hours = grouped_by_code.agg(F.sum("n_landed").alias("n_landed")).join(
            affected_days, CODE_DAY_KEY
        )
        live_yield = telemetry.site_live_yield(
            telemetry.device_hourly_mean(totals, devices), run.sites()
        )
        yields = live_yield.select(
            *join_keys, F.col("live_kwh").alias("yield_kwh")
        ).join(reported_hours.select(*join_keys, "n_landed"), join_keys)

        real_forecast = run.forecast("real", on=distinct_values(totals, "local_date"))
        real_forecast = real_forecast.withColumn(
            "local_date", clock.local_date("ts_utc")
        )
        forecasts = real_forecast.join(
            reported_hours.select(*SITE_DAY_KEY, "kind").distinct(), SITE_DAY_KEY
        )
        forecasts = forecasts.select(
            *join_keys, F.col("real_kwh").alias("forecast_kwh")
        )
        return yields.join(forecasts, join_keys, "full").fillna(0, ["n_landed"])


def _find_polled_days(run: Run, polls: DataFrame) -> DataFrame:
    """Return the device-days with samples in any version of these polls, since replacing a poll retracts its samples."""
    versions = run.archived("telemetry", beside=polls).join(
        polls.select("file_name"), "file_name", "semi"
    )
    return versions.select(
        *parse_device_key("file_name"), F.explode("days").alias("local_date")
    )
