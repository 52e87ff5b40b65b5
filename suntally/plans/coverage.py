"""Forecast coverage, stored as runs of consecutive hours so marts can find a forecast's bounds without a full scan.

``forecast_runs`` summarizes the input files tracked in ``summarised_files``. ``loaded_forecast_runs`` summarizes the
real forecasts written by loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.operators import coverage
from suntally.operators.forecasts import DATA_TYPES, forecast_spans
from suntally.operators.joins import stack
from suntally.plans.run import Run
from suntally.scope import Scope
from suntally.session import checkpoint

FILE_KEY = ["file_name", "file_size", "file_modification_time"]


def source_file_metadata() -> Column:
    """Return a metadata struct that identifies a row's source file and the version of that file."""
    return F.struct(
        *(f"_metadata.{name}" for name in FILE_KEY), F.lit("forecasts").alias("input")
    ).alias("file")


def merge_forecast_coverage(
    run: Run, forecasts: DataFrame, files_df: DataFrame
) -> None:
    """Merge input rows into the stored coverage runs, then record their files as processed. This is idempotent."""
    run.store("forecast_runs").merge(
        run.with_bucket(coverage.compute_hour_runs(forecasts)), coverage.join_runs
    )
    run.store("summarised_files").upsert(files_df, FILE_KEY)


def refresh_coverage(run: Run) -> None:
    """Update coverage incrementally from new input files, or rebuild it if a processed file was changed or deleted.

    Files are listed before they are read, so a file is never marked as processed unless its rows were included.
    """
    listing_df = (
        run.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(run.input_path("forecasts"))
    )
    current_files_df = listing_df.select(source_file_metadata()).select("file.*")
    manifest = run.store("summarised_files")
    diff_df = current_files_df.join(
        manifest.read().withColumnRenamed("input", "known"), FILE_KEY, "full"
    )
    min_new_mtime_expr = F.min(
        F.when(F.isnull("known"), F.unix_micros("file_modification_time"))
    )
    n_stale_files, min_new_mtime = diff_df.agg(
        F.count_if(F.isnull("input")), min_new_mtime_expr
    ).first()
    forecasts = run.read_input("forecasts")
    if n_stale_files:
        hour_runs_df = coverage.join_runs(
            run.with_bucket(coverage.compute_hour_runs(forecasts))
        )
        run.store("forecast_runs").overwrite(hour_runs_df, F.lit(True))
        manifest.overwrite(current_files_df, F.lit(True))
    elif min_new_mtime is not None:
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_new_mtime)
        )
        merge_forecast_coverage(run, forecasts.where(is_recent), current_files_df)


def refresh_loaded_coverage(run: Run) -> None:
    """Recompute coverage of the loaded real forecast for the month and bucket partitions loaded by ``run``."""
    partition_filter = run.scope.months() & run.in_own_buckets
    loaded_df = (
        run.store("forecasts").read().where(partition_filter & _is_real_forecast())
    )
    hour_runs_df = coverage.join_runs(
        coverage.compute_hour_runs(loaded_df, "month_start", "bucket")
    )
    run.store("loaded_forecast_runs").overwrite(hour_runs_df, partition_filter)


def get_real_forecast_spans(run: Run) -> DataFrame:
    """Return the first and last hour of each site's real forecast across all history, ignoring the job's date range.

    A job with no date bounds scans every hour anyway; other jobs use the stored coverage runs. A site's history is
    then scanned only if loaded and input data conflict on whether its first or last hour has a value.
    """
    if run.scope.first_date is None and run.scope.last_date is None:
        return forecast_spans(run.forecast("real"))
    refresh_coverage(run)
    hour_runs_df = stack(
        run.store("forecast_runs").read(), run.store("loaded_forecast_runs").read()
    )
    spans_df = checkpoint(
        coverage.compute_coverage_spans(
            hour_runs_df.where(_is_real_forecast() & run.scope.plants())
        )
    )
    resolved_df = spans_df.where(~F.col("is_disputed")).drop("is_disputed")
    conflicts_df = spans_df.where("is_disputed")
    if conflicts_df.isEmpty():
        return resolved_df
    return resolved_df.unionByName(
        forecast_spans(
            run.forecast("real", scope=Scope(site_ids=conflicts_df.select("site_id")))
        )
    )


def _is_real_forecast() -> Column:
    return F.col("data_type") == DATA_TYPES["real"]
