"""File exports for users and downstream systems: one sorted file per key, each in its own ``key=value`` directory.

Rows stream through a sort that can spill to disk and are never collected in memory. Directories are named by ids and
dates rather than plant names, which are not valid on every file system.

Every export goes to a new directory, so it contains no stale output and never overwrites files already delivered.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.session import repartition_by_keys
from suntally.sinks import folders

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Match Spark's conventions for the success marker and for null partition values in directory names.
SUCCESS_MARKER = "_SUCCESS"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_csv(
    df: DataFrame, path: str, file_per: Sequence[str], order_by: Sequence[str]
) -> None:
    sorted_df = _repartition_and_sort_by_file(df, file_per, order_by)
    data_columns = df.drop(*file_per).columns
    if folders.mounted_path(df.sparkSession, path):
        header, line = (
            F.to_csv(F.struct(*map(to_column, data_columns)), CSV_OPTIONS)
            for to_column in (F.lit, F.col)
        )
        (header_text,) = (
            df.sparkSession.range(1, numPartitions=1).select(header).first()
        )
        _write_to_mounted_disk(
            sorted_df,
            path,
            file_per,
            line,
            "csv",
            line_end="\n",
            opening=f"{header_text}\n",
        )
    else:
        sorted_df.write.partitionBy(*file_per).options(**CSV_OPTIONS).csv(path)


def write_csv_parts(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Export a stored table as CSV. The table grows with the fleet, so each task writes its own part file.

    ``partitionBy`` would sort each task's input, which is many times the size of its Parquet files. Instead, output
    partitions are written sequentially, straight from the scan. They should be few and align with the table's own.
    """
    partitions_df = (
        df.select(*partition_by).distinct().select(_partition_path(partition_by))
    )
    for (partition_dir,) in partitions_df.collect():
        filtered_df = df.where(_partition_path(partition_by) == partition_dir).drop(
            *partition_by
        )
        filtered_df.write.options(**CSV_OPTIONS).csv(f"{path}/{partition_dir}")
    folders.touch(df.sparkSession, f"{path}/{SUCCESS_MARKER}")


def read_csv_export(source_df: DataFrame, path: str) -> DataFrame:
    """Read a CSV export using the schema of the DataFrame it was written from."""
    reader = source_df.sparkSession.read.schema(source_df.schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def write_lines(
    df: DataFrame, path: str, file_per: Sequence[str], order_by: str, text: str
) -> None:
    lines_df = _repartition_and_sort_by_file(df, file_per, [order_by]).select(
        *file_per, text
    )
    if folders.mounted_path(df.sparkSession, path):
        _write_to_mounted_disk(
            lines_df, path, file_per, F.col(text), "txt", line_end="\r\n"
        )
    else:
        lines_df.write.partitionBy(*file_per).text(path, lineSep="\r\n")


def _write_to_mounted_disk(
    df: DataFrame,
    path: str,
    file_per: Sequence[str],
    line: Column,
    extension: str,
    line_end: str,
    opening: str = "",
) -> None:
    """Write rows, already partitioned and sorted by file, directly from the tasks to a local or mounted disk.

    On such disks, Spark's writer spawns several processes per file and the driver then moves the files one by one,
    which takes far longer than writing a small file. Here each completed file is atomically renamed to a deterministic
    name, so task retries publish no partial or duplicate files.
    """
    root = folders.mounted_path(df.sparkSession, path)

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["folder"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            yield from zip(
                runs.values.to_pylist(),
                (text.as_buffer() for text in pc.binary_join(lines, b"")),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        for partition_dir, chunks in groupby(
            iter_chunks(batches), key=lambda chunk: chunk[0]
        ):
            os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
            with open(f"{root}/{partition_dir}/{temp_name}", "xb") as file:
                file.write(opening.encode())
                file.writelines(text for _, text in chunks)
            os.replace(file.name, f"{root}/{partition_dir}/part-00000.{extension}")
        return iter(())

    os.makedirs(root)
    line_bytes = F.concat_ws("", line, F.lit(line_end)).cast("binary")
    df.select(
        _partition_path(file_per).alias("folder"), line_bytes.alias("line")
    ).mapInArrow(write_partition, "folder STRING").collect()
    folders.touch(df.sparkSession, f"{path}/{SUCCESS_MARKER}")


def _partition_path(keys: Sequence[str]) -> Column:
    """Build the ``key=value`` partition path for id and date columns, whose values need no escaping."""
    values = (
        F.coalesce(F.col(key).cast("string"), F.lit(NULL_PARTITION_VALUE))
        for key in keys
    )
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{key}="), value) for key, value in zip(keys, values))
    )


def _repartition_and_sort_by_file(
    df: DataFrame, file_per: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Colocate each output file's rows in one partition and sort them.

    Repartition by a hash of the keys: after a join on the same keys, Spark eliminates a shuffle on the raw keys and may
    then split or broadcast that join, which would spread one file's rows across several tasks.
    """
    return repartition_by_keys(df, F.xxhash64(*file_per)).sortWithinPartitions(
        *file_per, *order_by
    )
