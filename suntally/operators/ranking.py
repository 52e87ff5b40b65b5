"""Deduplication and sequential ID assignment that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.functions.constants import typed_literal
from suntally.session import checkpoint


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row per key, sorted by ``order_by`` descending with nulls last.

    Spark also applies the top-1 limit on the map side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_by))
    )
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def assign_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive IDs to the rows sorted by ``order_by``, starting at ``after + 1``.

    Rows are range-partitioned and sorted, and each partition's IDs are offset by the sizes of the preceding ones. The
    rows are checkpointed so a task retry cannot change the boundaries. Only one summary row per partition is collected.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min(id_col).alias("first"))
        .collect()
    )

    start_ids = accumulate((stats.size for stats in partition_stats), initial=after + 1)
    offsets = {
        stats["_range"]: start_id - stats.first
        for stats, start_id in zip(partition_stats, start_ids)
    }
    offset_array = typed_literal(
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)],
        "ARRAY<BIGINT>",
    )
    return partitioned.withColumn(
        id_col, F.col(id_col) + F.get(offset_array, F.col("_range"))
    ).drop("_range")


def get_max_values(df: DataFrame, *columns: str) -> tuple[int, ...]:
    """Return the maximum of each integer column, or 0 if it has no non-null values."""
    return tuple(
        df.agg(*(F.coalesce(F.max(column), F.lit(0)) for column in columns)).first()
    )
