"""Read files from the inbox and supplier archive directories into DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from suntally.sinks import folders

TEXT_EXTENSION_PATTERN = r"(?i)\.(csv|txt|json)\z"
XLSX_SUFFIX_PATTERN = r"(?i)\.xlsx\z"
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` with their ``content``. A new modification time means a new delivery with a new ID.

    Spark's scan skips empty files; see ``list_empty_files``.
    """
    root = folders.qualify_path(spark, root)
    return _select_file_columns(_scan(spark, root), root)


def stream_files(spark: SparkSession, reader: DataStreamReader, root: str) -> DataFrame:
    """Stream files with the ``list_files`` schema. Each path is emitted once, when it is first discovered."""
    root = folders.qualify_path(spark, root)
    files = (
        reader.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(root)
    )
    return _select_file_columns(files, root)


def list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """List zero-byte files with the ``list_files`` schema. Only paths are known, so ``modified_utc`` is the epoch."""
    root = folders.qualify_path(spark, root)
    files = _scan(spark, root)
    skipped = _listed_paths(files).subtract(
        files.select(_normalize_path(F.col("path")))
    )
    placeholders = {
        "modificationTime": F.timestamp_seconds(F.lit(0)),
        "content": F.lit(b""),
    }
    return _select_file_columns(skipped.withColumns(placeholders), root)


def filter_new_files(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Return files not in ``landed``. A metadata-only pass finds the oldest new file so older ones are not opened."""
    (min_modified_micros,) = (
        files.join(landed, "file_id", "anti")
        .agg(F.unix_micros(F.min("modified_utc")))
        .first()
    )
    return files.where(
        F.col("modified_utc") >= F.timestamp_micros(F.lit(min_modified_micros))
    ).join(landed, "file_id", "anti")


def to_landed_files(files: DataFrame) -> DataFrame:
    """Convert listed files to the ``landed_files`` schema, with text in ``body`` and workbook bytes in ``xlsx``."""
    file_name = F.col("file_name")
    return files.select(
        *("file_id", "folder", "file_name", "modified_utc"),
        F.when(file_name.rlike(TEXT_EXTENSION_PATTERN), _decode_content()).alias(
            "body"
        ),
        F.lit(None)
        .cast("ARRAY<STRUCT<sheet: STRING, grid: ARRAY<ARRAY<STRING>>>>")
        .alias("sheets"),
        F.when(file_name.rlike(XLSX_SUFFIX_PATTERN), F.col("content")).alias("xlsx"),
    )


def read_vintages(manifest: DataFrame, archive_dir: str) -> DataFrame:
    """Add each file's ``body`` to a manifest of forecast vintages, from an archive with one folder per supplier.

    Missing files get a null body. Spark's scan skips empty files, so those are detected from the file listing. The
    listing also gives the modification time range of the manifest's files; no file outside that range is opened.
    """
    root = folders.qualify_path(manifest.sparkSession, archive_dir)
    files = _scan(manifest.sparkSession, root)
    join_keys = ["supplier", "file_name"]
    supplier_files = _select_file_columns(files, root).withColumnRenamed(
        "folder", "supplier"
    )
    time_range = (
        supplier_files.join(manifest, join_keys, "semi")
        .agg(*(F.unix_micros(agg_fn("modified_utc")) for agg_fn in (F.min, F.max)))
        .first()
    )
    in_time_range = F.col("modified_utc").between(
        *(F.timestamp_micros(F.lit(bound)) for bound in time_range)
    )
    bodies = supplier_files.where(in_time_range).select(
        *join_keys, _decode_content().alias("text")
    )
    listed = (
        _listed_paths(files)
        .select(*_split_path(_relative_path(root)), F.lit(""))
        .toDF(*join_keys, "if_empty")
    )
    joined = manifest.join(bodies, join_keys, "left").join(listed, join_keys, "left")
    return joined.select(
        *manifest.columns, F.coalesce("text", "if_empty").alias("body")
    )


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )


def _select_file_columns(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        F.shiftrightunsigned(
            F.xxhash64(_relative_path(root), "modificationTime"), 1
        ).alias("file_id"),
        *_split_path(_relative_path(root)),
        F.col("modificationTime").alias("modified_utc"),
        "content",
    )


def _listed_paths(files: DataFrame) -> DataFrame:
    return folders.list_scan_files(files).select(
        _normalize_path(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))).alias(
            "path"
        )
    )


def _normalize_path(path: Column) -> Column:
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def _relative_path(root: str) -> Column:
    return F.substr(_normalize_path(F.col("path")), F.lit(len(root) + 2))


def _split_path(path: Column) -> tuple[Column, Column]:
    return F.regexp_extract(path, r"^(.*)/", 1).alias("folder"), F.substring_index(
        path, "/", -1
    ).alias("file_name")


def _decode_content() -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), "^\N{BYTE ORDER MARK}", ""
    )
