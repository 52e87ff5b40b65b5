"""Streaming jobs for power telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.operators.forecasts import DATA_TYPES, SITE_DAY_KEY
from suntally.operators.joins import stack
from suntally.operators.mart import MART_COLUMNS
from suntally.operators.telemetry import DEVICE_HOUR_KEY, DEVICE_KINDS, POWER_METER
from suntally.plans.loads import apply_telemetry_files
from suntally.plans.run import Run
from suntally.sources import telemetry_json
from suntally.sources.inbox import filter_by_folder
from suntally.streaming.hourly_totals import compute_running_totals, upsert_totals
from suntally.streaming.live_mart import LiveMart
from suntally.streaming.runner import (
    select_feed,
    follow,
    merge_feeds,
    on_written_batch,
    read_archive_stream,
    read_stream,
)

POWER_METER_MART = LiveMart("live_mart", "power_meter_hours", [POWER_METER])
OPERATIONS_MART = LiveMart("live_operations", "operations_hours", DEVICE_KINDS)


def stream_device_hourly(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Maintain the hourly mean power per device. A late-arriving sample updates the hour it belongs to."""
    run = Run(spark, data_dir, out_dir)

    def upsert_batch(batch_run: Run, batch: DataFrame, _batch_no: int) -> None:
        upsert_totals(batch_run, "device_hours", batch)

    follow(
        run,
        "device_hourly",
        compute_running_totals(read_stream(run, "telemetry", files_per_batch)),
        upsert_batch,
        every,
    )
    return (
        run.store("device_hours")
        .read()
        .select(*DEVICE_HOUR_KEY, "n_samples", "mean_kw", "last_received_utc")
    )


def stream_mart_refresh(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Maintain a mart comparing power meter yield with the real forecast, for the days on which meters report.

    This job does not load polls itself, but includes those that other jobs load into the same ``out_dir``.
    """
    run = Run(spark, data_dir, out_dir)

    @on_written_batch
    def refresh_mart(batch_run: Run, batch: DataFrame, _batch_no: int) -> None:
        POWER_METER_MART.update(
            batch_run, select_feed(batch, "totals"), select_feed(batch, "loaded")
        )

    follow(
        run,
        "mart_refresh",
        merge_feeds(**_build_sample_feeds(run, files_per_batch)),
        refresh_mart,
        every,
    )
    return run.store(POWER_METER_MART.table).read().select(*MART_COLUMNS)


def stream_live_operations(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Maintain a mart of inverter and power meter yield from telemetry, landed polls and forecasts in one query.

    A site has rows for a ``kind`` on the days on which a device of that kind reports. A repeated poll replaces the
    previous one, and a telemetry sample supersedes polled samples with the same device and timestamp, regardless of
    arrival order. ``n_landed`` counts the remaining polled samples that contribute to a yield. Polls are written to the
    stored telemetry as in ``load_telemetry``.
    """
    run = Run(spark, data_dir, out_dir)

    @on_written_batch
    def refresh_mart(batch_run: Run, batch: DataFrame, _batch_no: int) -> None:
        apply_telemetry_files(batch_run, select_feed(batch, "landed"))
        polls = stack(
            *(
                select_feed(batch, name).select("file_name")
                for name in ("landed", "loaded")
            )
        )
        OPERATIONS_MART.update(
            batch_run,
            select_feed(batch, "totals"),
            polls,
            select_feed(batch, "forecasts"),
        )

    landed_files, forecasts = (
        read_stream(run, table, files_per_batch)
        for table in ("landed_files", "forecasts")
    )
    feeds = merge_feeds(
        **_build_sample_feeds(run, files_per_batch),
        landed=filter_by_folder(landed_files, telemetry_json.FOLDER).drop(
            "sheets", "xlsx"
        ),
        forecasts=forecasts.where(F.col("data_type") == DATA_TYPES["real"]).select(
            *SITE_DAY_KEY
        ),
    )
    follow(run, "live_operations", feeds, refresh_mart, every)
    site_col, *other_cols = MART_COLUMNS
    return (
        run.store(OPERATIONS_MART.table)
        .read()
        .select(site_col, "kind", *other_cols, "n_landed")
    )


def _build_sample_feeds(run: Run, files_per_batch: int | None) -> dict[str, DataFrame]:
    totals = compute_running_totals(
        read_stream(run, "telemetry", files_per_batch), with_seconds=True
    )
    return {
        "totals": totals,
        "loaded": read_archive_stream(run, "telemetry").select("file_name"),
    }
