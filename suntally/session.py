"""Spark session setup, the shared working directory, and helpers for partitioning and checkpointing."""

import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.sinks import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
BUCKETS_SETTING = "spark.suntally.buckets"
SHUFFLE_PARTITIONS_PER_BUCKET = 64
BROADCAST_LIMIT_BYTES = 8 * 2**20
SMALL_TASK_BYTES = 16 * 2**20
# Parquet stores an hourly value in a few bytes, so this is about a million values.
FILE_BYTES_PER_PARTITION = 4 * 2**20

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load overflows the default codegen cache, which would make a stream recompile in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Hourly series compress so well that one megabyte of shuffle output takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A row can contain a whole file or month, and the reader holds a full batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
LOCAL_TUNING_SETTINGS = {
    # On a local disk, listing files on the driver is faster than running a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # On a local disk, the default manager spawns several processes for each file that a stream renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
STREAM_SETTINGS = {
    # Keep state on executor disks instead of the heap, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Expired state emits no output, so eviction can wait for the next micro-batch with input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_stream_start_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Their results do not depend on the tuning.

    ``overrides`` and any values set by the cluster or ``spark-submit`` take precedence over ``TUNING_SETTINGS``.
    """
    builder = SparkSession.builder.appName("suntally").config(
        map=STARTUP_SETTINGS | (overrides or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_settings = (
        LOCAL_TUNING_SETTINGS | {PARTITIONS_SETTING: sc.defaultParallelism}
        if _is_local(spark)
        else {}
    )
    for key, value in (TUNING_SETTINGS | local_settings).items():
        if not sc.getConf().contains(key) and key not in (overrides or {}):
            spark.conf.set(key, value)
    return spark


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STREAM_SETTINGS``. A streaming query copies them when it starts."""
    with _stream_start_lock:
        defaults = STREAM_SETTINGS | {PARTITIONS_SETTING: _shuffle_partitions(spark)}
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the advisory partition size for adaptive query execution (AQE) at ``SMALL_TASK_BYTES``.

    AQE measures compressed bytes, and hourly rows take many times that much memory when a task sorts them.
    """
    previous_size = spark.conf.get(TASK_SIZE_SETTING)
    previous_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_size
        )
    )
    spark.conf.set(TASK_SIZE_SETTING, min(SMALL_TASK_BYTES, previous_bytes))
    try:
        yield
    finally:
        spark.conf.set(TASK_SIZE_SETTING, previous_size)


@contextmanager
def enough_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to at least ``estimate_partition_count(rows)``.

    AQE coalesces the small partitions of an aggregation or window, but never splits a large one.
    """
    conf = rows.sparkSession.conf
    previous = conf.get(INITIAL_PARTITIONS_SETTING, None)
    conf.set(
        INITIAL_PARTITIONS_SETTING,
        max(
            estimate_partition_count(rows),
            int(previous or conf.get(PARTITIONS_SETTING)),
        ),
    )
    try:
        yield
    finally:
        if previous is None:
            conf.unset(INITIAL_PARTITIONS_SETTING)
        else:
            conf.set(INITIAL_PARTITIONS_SETTING, previous)


def bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count for new tables, or derive one from the shuffle partition count."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or -(-_shuffle_partitions(spark) // SHUFFLE_PARTITIONS_PER_BUCKET)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a folder in Spark's warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_suntally"
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` across all shuffle partitions, ahead of a large fan-out.

    The count is explicit because AQE would otherwise coalesce partitions based on their size before the fan-out.
    Downstream windows, aggregations and joins on the same keys need no further shuffle.
    """
    return rows.repartition(_shuffle_partitions(rows.sparkSession), *keys)


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate one partition per ``FILE_BYTES_PER_PARTITION`` of input, with the session's count as the minimum.

    The size-based estimate is capped at the bypass merge threshold. Above it, Spark uses a sort-based shuffle in which
    each map task buffers its entire output, which for exploded hourly rows is many times the size of its input.
    """
    spark = rows.sparkSession
    size_based_count = -(-_scanned_bytes(rows) // FILE_BYTES_PER_PARTITION)
    return max(
        _shuffle_partitions(spark),
        min(
            size_based_count, int(spark.conf.get(BYPASS_MERGE_THRESHOLD_SETTING, "200"))
        ),
    )


def presort_partitions(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions before joins widen the rows. Hash joins preserve order, so a writer need not re-sort.

    The optimizer eliminates a sort that precedes a join. The always-true filter acts as an optimization barrier.
    """
    return rows.sortWithinPartitions(*keys).where(F.spark_partition_id() >= 0)


def is_small(rows: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame is file-backed and its input files total at most ``limit`` bytes."""
    files = rows.inputFiles()
    cumulative_sizes = accumulate(
        folders.size(rows.sparkSession, file) for file in files
    )
    return bool(files) and all(size <= limit for size in cumulative_sizes)


def broadcast_if_small(
    rows: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the input files fit in ``limit`` bytes; otherwise let Spark choose the join strategy."""
    return F.broadcast(rows) if is_small(rows, limit) else rows


def concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps with independent outputs in parallel, so that small writes do not leave the cluster idle.

    All steps finish before the first exception, if any, is re-raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Local mode skips the default of 200, which only adds tasks and files."""
    initial_count = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    if (
        initial_count is None
        and spark.conf.get(PARTITIONS_SETTING, None) is None
        and _is_local(spark)
    ):
        return spark.sparkContext.defaultParallelism
    return int(initial_count or spark.conf.get(PARTITIONS_SETTING))


def _scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of all file scans in the plan. Sizes come from the file listing, so no data is read."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(scan.relation().sizeInBytes() for scan in scans)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
