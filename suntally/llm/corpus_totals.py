"""Attach corpus-wide totals to every occurrence of a word, shingle or phrase.

This is an aggregate joined back to its input, with two optimizations that matter when there is a key for every few
bytes of text. Keys are shuffled as packed arrays, at a few bytes each and without their positions. They are also
pre-aggregated within each shard of documents, so even a hot key shuffles only one value per shard::

    documents --by shard--> distinct keys and partial sums --by key range--> totals --by shard--> the same documents

The first and last stages reuse the same shuffle of the texts. Nothing is broadcast, and a task holds one shard's worth
of data at a time.
"""

from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from suntally.llm.arrays import run_start_mask, runs
from suntally.llm.frames import DOC_KEY
from suntally.llm.texts import ROW_OVERHEAD_BYTES, pack, unpack

SHARD_BYTES = 4 * 2**20
SHARDS_PER_TASK = 8


class KeyOccurrences(NamedTuple):
    """The 64-bit keys extracted from a shard, the weight each adds to its total, and context for the second pass."""

    keys: np.ndarray
    weights: np.ndarray | int
    context: Any


def map_with_totals(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], KeyOccurrences],
    finalize: Callable[[Any, np.ndarray], pa.Table],
    schema: str,
    *,
    key_type: type = np.uint64,
    total_type: type = np.uint64,
) -> DataFrame:
    """Run ``finalize(context, totals)`` on each shard of keyed texts, with a total for each key from ``extract_keys``.

    ``extract_keys`` runs twice per shard and must return the same keys regardless of row order. A 32-bit ``key_type``
    halves the shuffle size, but about one key in 10,000 then collides with another. Totals may then be overestimated
    but never underestimated, and equal keys still get equal totals. Totals saturate at the maximum of ``total_type``.

    Duplicate rows land in the same shard and may have been merged; ``copies`` is how many input rows a row represents.
    """
    spark = texts.sparkSession
    texts, n_bytes = _with_copy_counts(texts)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        n_cores, min(n_partitions, -(-n_bytes // (SHARD_BYTES * SHARDS_PER_TASK)))
    )
    n_shards = n_tasks * max(1, -(-n_bytes // (SHARD_BYTES * n_tasks)))

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)

    def to_sort_keys(keys: np.ndarray) -> np.ndarray:
        """For a 32-bit ``key_type``, replace the high 32 bits of each key with its key range id."""
        return (
            keys
            if key_type is np.uint64
            else get_key_range(keys) << 32 | keys & 0xFFFFFFFF
        )

    def get_key_range(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * n_shards >> 32

    def sum_shard(shard: pa.Table) -> pa.Table:
        occurrences = extract_keys(shard)
        keys, _, sums = _sum_by_key(
            to_sort_keys(occurrences.keys), occurrences.weights, total_type
        )
        key_ranges = get_key_range(keys) if key_type is np.uint64 else keys >> 32
        range_starts, _ = runs(key_ranges)
        offsets = np.append(range_starts, len(keys))
        return pa.table(
            {
                "key_range": key_ranges[range_starts].astype(np.int32),
                "sender": pa.repeat(shard["shard"][0], len(range_starts)),
                "keys": pack(keys.astype(key_type), offsets),
                "sums": pack(sums, offsets),
            }
        )

    def sum_key_range(partials: pa.Table) -> pa.Table:
        keys, offsets = unpack(partials["keys"], key_type)
        _, inverse, totals = _sum_by_key(
            keys, unpack(partials["sums"], total_type)[0], total_type
        )
        return partials.select(["sender", "key_range"]).append_column(
            "totals", pack(totals[inverse], offsets)
        )

    def finalize_shard(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        occurrences = extract_keys(shard)
        totals, _ = unpack(shard_totals.sort_by("key_range")["totals"], total_type)
        return finalize(
            occurrences.context,
            totals[np.unique(to_sort_keys(occurrences.keys), return_inverse=True)[1]],
        )

    shards = repartition_and_group(
        texts.withColumn(
            "shard", F.pmod(F.xxhash64(*DOC_KEY), F.lit(n_shards)).cast("int")
        ),
        "shard",
    )
    partial_sums = shards.applyInArrow(
        sum_shard, "key_range INT, sender INT, keys BINARY, sums BINARY"
    )
    totals = repartition_and_group(partial_sums, "key_range").applyInArrow(
        sum_key_range, "sender INT, key_range INT, totals BINARY"
    )
    return shards.cogroup(repartition_and_group(totals, "sender")).applyInArrow(
        finalize_shard, schema
    )


def distinct_documents(shard: pa.Table) -> pa.Table:
    """Sort and deduplicate a shard by ``DOC_KEY``. Duplicate rows are always in the same shard."""
    shard = shard.sort_by([(name, "ascending") for name in DOC_KEY])
    return shard.filter(run_start_mask(*(shard[name].to_numpy() for name in DOC_KEY)))


def _with_copy_counts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a ``copies`` column, and their total size in bytes.

    Duplicate rows are merged if any document's duplicates exceed the shard size. Merging costs another shuffle of the
    texts, so the skew is first checked using only keys and sizes.
    """
    row_bytes = F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    doc_sizes = texts.groupBy(*DOC_KEY).agg(
        F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("in_all")
    )
    stats = doc_sizes.agg(
        F.sum("once"), F.sum("in_all"), F.max(F.col("in_all") - F.col("once"))
    ).first()
    distinct_bytes, total_bytes, max_duplicate_bytes = (stat or 0 for stat in stats)
    if max_duplicate_bytes > SHARD_BYTES:
        return (
            texts.groupBy(*texts.columns).agg(F.count("*").alias("copies")),
            distinct_bytes,
        )
    return texts.withColumn("copies", F.lit(1).cast("long")), total_bytes


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray | int, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the sum of weights per distinct key."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(sums, inverse, np.asarray(weights, np.uint64))
    return distinct_keys, inverse, np.minimum(sums, np.iinfo(dtype).max).astype(dtype)
