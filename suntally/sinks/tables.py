"""Partitioned Parquet tables with merge support, since ``MERGE INTO`` does not work on plain Parquet.

A merge lists, reads and rewrites only the affected partitions. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from suntally.session import checkpoint
from suntally.sinks import folders

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Empty marker files: the table's first write is complete; a staged copy is complete; it has been swapped in.
CREATED_MARKER = "_CREATED"
STAGED_MARKER = "_STAGED"
SWAPPED_MARKER = "_SWAPPED"

# Parquet compresses pages independently, so larger pages repeat the prices and timestamps shared by plants less often.
HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.page.row.count.limit": 2**17,
}


def partition_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer in dynamic overwrite mode, which replaces only the partitions present in ``df``."""
    if not partition_by:
        raise ValueError(
            "Without partition columns, the writer would replace the whole folder"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def distinct_values(df: DataFrame, partition_column: str) -> list:
    """Collect the distinct days or months as literals for partition pruning. The date range bounds their number."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``. Before its first write, reads return the initial rows from ``opening``, if any.

    The first non-partition column must never be null. Partition columns must have low cardinality (months, days,
    buckets), because the list of affected partitions is collected to the driver.

    ``compact`` rebalances rows before writing, coalescing small partitions into a few files and splitting large ones.
    Hourly tables disable it: each task already has enough data for a file, and the shuffle would be the widest one.
    ``dense`` enables stronger compression, for tables many times the size of their input.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    opening: Callable[[], DataFrame] | None = None
    compact: bool = True
    dense: bool = False

    def exists(self) -> bool:
        return self._is_marked(self.path, CREATED_MARKER)

    def read(self, **partition_filters: Collection) -> DataFrame:
        """Read the table, optionally restricted to the partition values in ``partition_filters``.

        Unlike a ``where`` clause, these filters avoid listing other partitions, so the cost does not grow with the
        table. Partitions affected by an interrupted merge are read from its staged copy.
        """
        if self.exists():
            df = self._scan_folders(partition_filters)
            for staged_df in map(self._scan, self._unfinished_swaps()):
                df = df.where(~self._within(self._partitions(staged_df))).unionByName(
                    staged_df.where(~self._is_blank)
                )
            df = df.select(*self.schema.names)
        else:
            df = self._no_rows()
            df = (
                df.unionByName(self.opening(), allowMissingColumns=True)
                if self.opening
                else df
            )
        for name, values in partition_filters.items():
            df = df.where(F.col(name).isin(set(values)))
        return df

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing any existing rows with the same key."""
        self.merge(
            df.select(*self.schema.names),
            lambda existing_df, new_df: _replace_rows_by_key(
                existing_df, new_df, new_df, key
            ),
        )

    def refresh(self, df: DataFrame, key: Sequence[str], where: Column) -> None:
        """Upsert only the rows that are new or changed compared with the existing rows matching ``where``.

        Unchanged partitions are read but not rewritten.
        """
        if self.exists():
            self._finish_swaps()
            df = self._differences(df, self.read().where(where), row_key=key).where(
                "_is_new"
            )
        self.upsert(df, key)

    def replace(self, df: DataFrame, groups: DataFrame, key: Sequence[str]) -> None:
        """Replace whole groups of existing rows with ``df``. Groups with no replacement rows are deleted.

        ``groups`` must contain each group's key and at least one of the table's partition columns. Only partitions
        with changed rows are rewritten.
        """
        if not self.exists():
            self._create(
                _replace_rows_by_key(
                    self.read(), groups, df.select(*self.schema.names), key
                )
            )
            return
        self._finish_swaps()
        partition_values = (
            F.collect_set(name).alias(name)
            for name in self.partition_by
            if name in groups.columns
        )
        existing_df = self.read(**groups.agg(*partition_values).first().asDict())
        diff_df = checkpoint(
            self._differences(
                df, existing_df.join(groups.select(*key), list(key), "semi")
            )
        )
        inserts_df, deletes_df = (
            diff_df.where(F.col("_is_new") == is_new).drop("_is_new")
            for is_new in (True, False)
        )

        def apply_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            target_df, keyed_deletes_df = (
                side_df.withColumn("_row", F.struct(*self.schema.names))
                for side_df in (target_df, deletes_df)
            )
            return (
                target_df.join(keyed_deletes_df, [*key, "_row"], "anti")
                .drop("_row")
                .unionByName(source_df)
            )

        self.merge(inserts_df, apply_changes, deletes_df)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        extra_partitions_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions in ``changes_df`` and ``extra_partitions_df`` as ``merge_fn(existing_df, changes_df)``.

        Swapping partitions is not atomic, so the result is staged first whenever it would overwrite existing rows.
        If the job is interrupted, the next write completes the swap from the staged copy without data loss.
        """
        if not self.exists():
            self._create(merge_fn(self.read(), changes_df))
            return
        self._finish_swaps()
        changes_df = checkpoint(changes_df)
        changed_partitions = self._partitions(changes_df)
        extra_partitions = (
            set()
            if extra_partitions_df is None
            else self._partitions(extra_partitions_df) - changed_partitions
        )
        if not (affected_partitions := changed_partitions | extra_partitions):
            return
        existing_df = self.read(
            **dict(zip(self.partition_by, zip(*affected_partitions)))
        ).where(self._within(affected_partitions))
        merged_df = merge_fn(existing_df, changes_df).select(*self.schema.names)
        if existing_df.isEmpty():
            self._write(merged_df, self.path)
            return
        empty_partitions = set()
        if extra_partitions:
            merged_df = checkpoint(merged_df)
            empty_partitions = extra_partitions - self._partitions(merged_df)
            merged_df = merged_df.unionByName(self._blanks(empty_partitions))
        with folders.scratch_folder(self.spark, self._staging) as staging_path:
            self._write(merged_df, staging_path)
            self._mark(staging_path, STAGED_MARKER)
            self._swap_in(staging_path, empty_partitions)

    def overwrite(self, df: DataFrame, where: Column) -> None:
        """Overwrite the partitions matching ``where`` with ``df``, truncating those that receive no rows.

        Intended for results that a rerun can recompute, so nothing is staged.
        """
        if not self.exists():
            self._create(df)
            return
        self._finish_swaps()
        previous_files = self._file_per_partition(where)
        self._write(df, self.path)
        self._write_nothing(
            {
                partition
                for partition, _ in previous_files & self._file_per_partition(where)
            }
        )

    def _differences(
        self, new_df: DataFrame, existing_df: DataFrame, row_key: Sequence[str] = ()
    ) -> DataFrame:
        """Return the symmetric difference, with ``_is_new`` marking the rows from ``new_df``.

        If given, ``row_key`` is used to repartition first. Otherwise each scan buffers all its rows for map-side
        aggregation.
        """
        tagged_dfs = (
            df.select(*self.schema.names, F.lit(df is new_df).alias("_side"))
            for df in (new_df, existing_df)
        )
        union_df = DataFrame.union(*tagged_dfs)
        grouped = (union_df.repartition(*row_key) if row_key else union_df).groupBy(
            *self.schema.names
        )
        compared_df = grouped.agg(
            F.min("_side").alias("_is_new"), F.max("_side").alias("_side")
        )
        return compared_df.where("_is_new = _side").drop("_side")

    def _create(self, df: DataFrame) -> None:
        self._write(df, self.path)
        self._mark(self.path, CREATED_MARKER)

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _scan_folders(self, partition_filters: dict[str, Collection]) -> DataFrame:
        """Scan the table, pruning directories by non-string filters only, since Spark escapes strings in paths."""
        prunable_columns = [
            name
            for name in partition_filters
            if not isinstance(self.schema[name].dataType, StringType)
        ]
        if not prunable_columns:
            return self._scan(self.path)
        value_globs = {
            name: "{" + ",".join(sorted(set(map(str, partition_filters[name])))) + "}"
            for name in prunable_columns
        }
        path_columns = self.partition_by[
            : max(map(self.partition_by.index, prunable_columns)) + 1
        ]
        pattern = "/".join(
            [
                self.path,
                *(f"{name}={value_globs.get(name, '*')}" for name in path_columns),
            ]
        )
        if not folders.glob_exists(self.spark, pattern):
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(pattern)
        )

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(1).select(*self._null_columns(keep=[])).where(F.lit(False))
        )

    def _write(self, df: DataFrame, path: str) -> None:
        self._writer(
            df.hint("rebalance", *self.partition_by) if self.compact else df
        ).parquet(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build the table's writer. Computed doubles rarely repeat, so dictionary encoding is disabled for them."""
        double_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, DoubleType)
        )
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in double_columns
        }
        options = encoding_options | (HIGH_COMPRESSION_OPTIONS if self.dense else {})
        return partition_writer(
            df.select(*self.schema.names), self.partition_by
        ).options(**options)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    def _mark(self, path: str, marker: str) -> None:
        folders.touch(self.spark, f"{path}/{marker}")

    def _is_marked(self, path: str, marker: str) -> bool:
        return folders.exists(self.spark, f"{path}/{marker}")

    def _swap_in(self, staging_path: str, empty_partitions: set[tuple]) -> None:
        self._writer(self._scan(staging_path).where(~self._is_blank)).parquet(self.path)
        self._write_nothing(empty_partitions)
        self._mark(staging_path, SWAPPED_MARKER)

    def _unfinished_swaps(self) -> list[str]:
        staging_paths = folders.children(self.spark, self._staging)
        return [
            path
            for path in staging_paths
            if self._is_marked(path, STAGED_MARKER)
            and not self._is_marked(path, SWAPPED_MARKER)
        ]

    def _finish_swaps(self) -> None:
        for staging_path in self._unfinished_swaps():
            self._swap_in(
                staging_path,
                self._partitions(self._scan(staging_path).where(self._is_blank)),
            )

    def _partitions(self, df: DataFrame) -> set[tuple]:
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def _within(self, partitions: set[tuple]) -> Column:
        partition_keys = sorted(
            "/".join(map(str, partition)) for partition in partitions
        )
        return F.concat_ws("/", *self.partition_by).isin(partition_keys)

    def _file_per_partition(self, where: Column) -> set[tuple[tuple, str]]:
        """Return each partition's first file name. Names are unique per job, so an unchanged name means no rewrite."""
        files_df = (
            self._scan(self.path)
            .where(where)
            .select(*self.partition_by, "_metadata.file_name")
        )
        first_files = (
            files_df.groupBy(*self.partition_by).agg(F.min("file_name")).collect()
        )
        return {(tuple(partition), file_name) for *partition, file_name in first_files}

    def _write_nothing(self, partitions: set[tuple]) -> None:
        """Truncate partitions with a static ``INSERT OVERWRITE``, since dynamic overwrite skips those with no rows."""
        partition_spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        for partition in partitions:
            df = self._scan(self.path)
            view_name = f"table_{uuid.uuid4().hex}"
            if not df.where(self._within({partition})).isEmpty():
                df.createTempView(view_name)
                sql_args = dict(zip(self.partition_by, map(str, partition)))
                self.spark.sql(
                    f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                    sql_args,
                )
                self.spark.catalog.dropTempView(view_name)

    @property
    def _is_blank(self) -> Column:
        return F.isnull(
            next(name for name in self.schema.names if name not in self.partition_by)
        )

    def _blanks(self, partitions: set[tuple]) -> DataFrame:
        """Build one null tombstone row per partition to truncate. Tombstones are staged but never published."""
        partition_schema = StructType([self.schema[name] for name in self.partition_by])
        return self.spark.createDataFrame(sorted(partitions), partition_schema).select(
            *self._null_columns(keep=self.partition_by)
        )

    def _null_columns(self, keep: Sequence[str]) -> list[Column | str]:
        return [
            (
                field.name
                if field.name in keep
                else F.lit(None).cast(field.dataType.simpleString()).alias(field.name)
            )
            for field in self.schema
        ]


def _replace_rows_by_key(
    existing_df: DataFrame,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    return existing_df.join(deletes_df.select(*key), list(key), "anti").unionByName(
        inserts_df
    )
