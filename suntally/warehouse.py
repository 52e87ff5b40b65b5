"""Access to a job's input and output directories.

``data_dir`` holds the input tables as ``<name>.parquet``. ``out_dir`` holds all job output::

    tables/<name>/          tables maintained by batch loads and streams
    results/<job>/          settlement results and reports, as Parquet
    exports/<job>/          CSV and text files, organized by date and plant selection, then by version
    findings/<job>/         records that each run rejected or flagged
    archived_files/<load>/  log of the inbox files that a load has processed
    streams/<job>/          streaming checkpoints

Loads store only their changes to an input table. Jobs with the same ``out_dir`` merge those changes into the current
input at read time.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from suntally.findings import FINDINGS_SCHEMA
from suntally.operators.forecasts import overlay_forecasts
from suntally.operators.joins import stack
from suntally.operators.metering_updates import overlay_metering
from suntally.operators.prices import overlay_prices
from suntally.operators.sites import overlay_tariffs
from suntally.operators.telemetry import overlay_telemetry
from suntally.session import bucket_count, new_temp_path
from suntally.sinks import folders
from suntally.sinks.layouts import LAYOUTS
from suntally.sinks.tables import StoredTable, distinct_values, partition_writer
from suntally.sources.schemas import INPUT_SCHEMAS
from suntally.sources.telemetry_json import polled_day

ARCHIVE_SCHEMA = """
    file_id BIGINT, folder STRING, file_name STRING, modified_utc TIMESTAMP, n_rows BIGINT, days ARRAY<DATE>"""

# Telemetry has one file per device and day, so its archive alone is partitioned, by the date in the file name.
ARCHIVE_PARTITIONERS = {"telemetry": polled_day}

MERGE_FUNCTIONS = {
    "forecasts": overlay_forecasts,
    "meter_points": stack,
    "metering_months": overlay_metering,
    "price_months": overlay_prices,
    "tariffs": overlay_tariffs,
    "telemetry": overlay_telemetry,
}

_parse_schema = cache(StructType.fromDDL)


class Warehouse:
    """Job input and output storage. ``out_dir`` defaults to a new folder in the shared checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        run_label: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.run_label = (
            run_label
            or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.out_dir = str(out_dir).rstrip("/") if out_dir else new_temp_path(spark)
        self._inputs: dict[str, DataFrame] = {}
        self._buckets_folder = f"{self.out_dir}/tables/_buckets"

    def input(self, name: str) -> DataFrame:
        """Return an input table without changes from loads, reusing the DataFrame across calls."""
        if name not in self._inputs:
            self._inputs[name] = self.read_input(name)
        return self._inputs[name]

    def read_input(self, name: str) -> DataFrame:
        """Read an input table with a fresh file listing."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.input_path(name)
        )

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return an input table merged with any changes stored by loads."""
        input_df = self.input(name)
        return (
            MERGE_FUNCTIONS[name](input_df, self.store(name).read())
            if self.has_stored(name)
            else input_df
        )

    def has_stored(self, name: str) -> bool:
        return name in LAYOUTS and self.store(name).exists()

    def store(
        self, name: str, opening: Callable[[], DataFrame] | None = None
    ) -> StoredTable:
        """Return a maintained table, initialized from ``opening`` if given and otherwise empty."""
        schema, partition_by, compact = LAYOUTS[name]
        path = f"{self.out_dir}/tables/{name}"
        compact = compact or ("bucket" in partition_by and self.n_buckets > 1)
        return StoredTable(
            self.spark, path, _parse_schema(schema), partition_by, opening, compact
        )

    @cached_property
    def n_buckets(self) -> int:
        """Number of hash buckets in large tables, so that updating a few plants rewrites only their buckets.

        The count comes from the session until rows are first bucketed, after which it is persisted in ``out_dir``.
        """
        marker_paths = folders.children(self.spark, self._buckets_folder)
        return (
            int(marker_paths[0].rpartition("/")[2])
            if marker_paths
            else bucket_count(self.spark)
        )

    def with_bucket(self, df: DataFrame, key_col: str = "site_id") -> DataFrame:
        folders.touch(self.spark, f"{self._buckets_folder}/{self.n_buckets}")
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(key_col), F.lit(self.n_buckets)).cast("int")
        )

    def results(
        self,
        job: str,
        schema: StructType,
        partition_by: Sequence[str],
        compact: bool = True,
        dense: bool = False,
    ) -> StoredTable:
        path = f"{self.out_dir}/results/{job}"
        return StoredTable(
            self.spark, path, schema, partition_by, compact=compact, dense=dense
        )

    def export_folder(self, job: str) -> str:
        return f"{self.out_dir}/exports/{job}"

    def report(self, job: str, findings: DataFrame) -> None:
        """Write this run's findings to their own partition, preserving those of earlier runs."""
        labelled_df = findings.hint("rebalance").withColumn(
            "run", F.lit(self.run_label)
        )
        partition_writer(labelled_df, ["run"]).parquet(f"{self.out_dir}/findings/{job}")

    def findings(self, job: str) -> DataFrame:
        return self.spark.read.schema(f"{FINDINGS_SCHEMA}, run STRING").parquet(
            f"{self.out_dir}/findings/{job}"
        )

    def archived(self, load: str, beside: DataFrame | None = None) -> DataFrame:
        """Return the files a load has processed, with each file's row count (``n_rows``) and dates (``days``).

        If ``beside`` is given, list and read only the partitions that match its ``file_name`` values.
        """
        pattern = self.archive_folder(load)
        if (
            beside is not None
            and load in ARCHIVE_PARTITIONERS
            and self._has_archived(load)
        ):
            partitions = distinct_values(
                beside.select(_archive_partition(load)), "shelf"
            )
            pattern += "/shelf={" + ",".join(map(str, partitions)) + "}"
        reader = self.spark.read.schema(ARCHIVE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(pattern)
            if folders.glob_exists(self.spark, pattern)
            else reader.parquet().limit(0)
        )

    def pending(self, load: str, files: DataFrame) -> DataFrame:
        """Return the files a load has not archived yet. Archive entries older than all of ``files`` are not read."""
        if not self._has_archived(load):
            return files
        (min_mtime,) = files.agg(F.unix_micros(F.min("modified_utc"))).first()
        archived_df = self.archived(load, beside=files).where(
            F.col("modified_utc") >= F.timestamp_micros(F.lit(min_mtime))
        )
        return files.join(archived_df, "file_id", "anti")

    def archive(self, load: str, files: DataFrame, row_counts: DataFrame) -> None:
        """Mark files as processed by a load, without moving them.

        ``row_counts`` holds the ``file_id``, ``day`` and ``n_rows`` of the data read from them.
        """
        metadata_cols = ["folder", "file_name", "modified_utc"]
        entries = stack(files.select("file_id", *metadata_cols), row_counts).groupBy(
            "file_id"
        )
        aggregates = F.zeroifnull(F.sum("n_rows")).alias("n_rows"), F.collect_set(
            "day"
        ).alias("days")
        entries = entries.agg(
            *(F.max(name).alias(name) for name in metadata_cols), *aggregates
        )
        writer = (
            entries.select("*", _archive_partition(load)).write.partitionBy("shelf")
            if load in ARCHIVE_PARTITIONERS
            else entries.write
        )
        writer.mode("append").parquet(self.archive_folder(load))

    def archive_folder(self, load: str) -> str:
        return f"{self.out_dir}/archived_files/{load}"

    def _has_archived(self, load: str) -> bool:
        return folders.exists(self.spark, self.archive_folder(load))


def _archive_partition(load: str) -> Column:
    return F.zeroifnull(ARCHIVE_PARTITIONERS[load]("file_name")).alias("shelf")
