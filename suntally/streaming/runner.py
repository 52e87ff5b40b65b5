"""Helpers for reading inputs as streams and processing their micro-batches with ``foreachBatch``."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from suntally.operators.joins import stack
from suntally.plans.run import Run
from suntally.session import get_shared_dir, stream_defaults
from suntally.sinks import folders
from suntally.sources.schemas import INPUT_SCHEMAS
from suntally.warehouse import ARCHIVE_SCHEMA

BatchStep = Callable[[Run, DataFrame, int], None]

CHORE_INTERVAL_SECONDS = 60


def build_file_reader(run: Run, files_per_batch: int | None = None) -> DataStreamReader:
    """Build a stream reader that accepts files of any age."""
    reader = run.spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_stream(run: Run, table: str, files_per_batch: int | None = None) -> DataFrame:
    return (
        build_file_reader(run, files_per_batch)
        .schema(INPUT_SCHEMAS[table])
        .parquet(_to_glob_pattern(run.input_path(table)))
    )


def read_archive_stream(run: Run, load_name: str) -> DataFrame:
    """Stream a load's archive of processed files, which acts as its store's change feed whichever job runs the load."""
    reader = (
        build_file_reader(run)
        .schema(ARCHIVE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(_to_glob_pattern(run.archive_folder(load_name)))


def merge_feeds(**feeds: DataFrame) -> DataFrame:
    """Union streams with different schemas so that a single checkpoint tracks all their offsets."""
    return stack(*(df.select(F.struct("*").alias(name)) for name, df in feeds.items()))


def select_feed(batch: DataFrame, name: str) -> DataFrame:
    """Select one feed's rows from a ``merge_feeds`` batch."""
    return batch.where(F.isnotnull(name)).select(f"{name}.*")


def on_written_batch(step: BatchStep) -> BatchStep:
    """Wrap ``step`` to materialize each batch once, in a temporary table that is deleted after the step succeeds.

    Otherwise the batch is recomputed on every use without column pruning and, if the stream is stateful, without
    adaptive query execution.
    """

    def materialize_and_process(run: Run, batch: DataFrame, batch_no: int) -> None:
        with folders.scratch_folder(run.spark, get_shared_dir(run.spark)) as temp_dir:
            batch.write.parquet(f"{temp_dir}/batch")
            step(
                run,
                run.spark.read.schema(batch.schema).parquet(f"{temp_dir}/batch"),
                batch_no,
            )

    return materialize_and_process


def follow(
    run: Run,
    job_name: str,
    stream: DataFrame,
    step: BatchStep,
    every: str | None = None,
    chore: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query, calling ``step`` for each batch with a new ``Run`` that reads the current static tables.

    ``chore`` runs after all available data is processed, or about once a minute with ``every``, never during a batch.
    """
    batch_lock = threading.Lock()

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with batch_lock:
            step(
                Run(
                    run.spark,
                    run.data_dir,
                    run.out_dir,
                    run_label=f"{job_name}-{batch_no}",
                ),
                batch,
                batch_no,
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with stream_defaults(run.spark):
        query = writer.option(
            "checkpointLocation", f"{run.out_dir}/streams/{job_name}"
        ).start()
    try:
        while every and not query.awaitTermination(CHORE_INTERVAL_SECONDS):
            with batch_lock:
                chore()
        if not every:
            query.awaitTermination()
            chore()
    finally:
        query.stop()


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, which the file source requires for a single file or a folder that does not exist yet."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"
