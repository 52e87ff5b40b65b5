"""Streaming jobs for forecasts and their intraday updates."""

from pyspark.sql import DataFrame

from suntally.operators.coverage import compute_runs_and_gaps
from suntally.operators.forecasts import highest_update, overlay_updates
from suntally.plans.coverage import merge_forecast_coverage, source_file_metadata
from suntally.plans.run import Run
from suntally.streaming.runner import follow, read_stream


def stream_forecast_updates(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Keep each site's current forecast up to date. A late-arriving lower version only fills gaps."""
    run = Run(spark, data_dir, out_dir)
    follow(
        run,
        "forecast_updates",
        read_stream(run, "forecast_updates", files_per_batch),
        lay_over_current,
        every,
    )
    return run.store("current_forecasts").read()


def stream_forecast_coverage(
    spark, data_dir, out_dir=None, *, every=None, files_per_batch=None
) -> DataFrame:
    """Maintain the contiguous runs of forecast hours, and the gaps between them, per site and data type.

    An hour is covered if it has a value, and a late row that fills a gap merges two runs. The marts use the same stored
    runs to determine where a real forecast starts and ends.
    """
    run = Run(spark, data_dir, out_dir)

    def merge_batch(batch_run: Run, batch: DataFrame, _batch_no: int) -> None:
        merge_forecast_coverage(batch_run, batch, batch.select("file.*").distinct())

    forecasts = read_stream(run, "forecasts", files_per_batch)
    follow(
        run,
        "coverage",
        forecasts.select(
            "site_id", "data_type", "ts_utc", "value_kwh", source_file_metadata()
        ),
        merge_batch,
        every,
    )
    return compute_runs_and_gaps(run.store("forecast_runs").read())


def lay_over_current(run: Run, updates: DataFrame, _batch_no: int) -> None:
    run.store("current_forecasts").merge(overlay_updates(updates), highest_update)
