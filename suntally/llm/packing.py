"""Length-bucketed training batches that minimize padding for a given number of buckets."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from suntally.llm.arrays import lengths_to_offsets
from suntally.llm.frames import materialize, text_or_empty
from suntally.llm.texts import WORD_PATTERN

LANE_BITS = 12
RUN_ROWS = 1024


def estimate_token_count() -> Column:
    """Estimate the token count without a tokenizer: the number of words in ``text`` plus one end token."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1


def bucket_batches(
    docs: DataFrame,
    tokens: Column | str,
    *,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign each to a batch of sequences with the same padded length.

    ``tokens`` is either an array of token ids, in which case each sequence includes its slice as ``ids``, or a token
    count, for planning batches only.

    A document longer than ``max_length`` is split, not truncated. The result has one row per sequence: ``doc_id``,
    ``piece``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. All indices are
    zero-based. A batch holds as many padded sequences from one bucket as fit in ``token_budget``, in a random order
    that depends only on the seed. Only the last batch of a bucket can be partial.

    A document with a null or empty array, or a count below 1, produces no sequences. Null document ids and duplicate
    rows are batched like any other row. Other input columns are dropped.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "Expected 0 < max_length <= token_budget and at least one bucket"
        )
    assign_batches = partial(
        _assign_batches, n_buckets=n_buckets, token_budget=token_budget, seed=seed
    )
    docs = docs.select("doc_id", tokens).toDF("doc_id", "ids")
    if not isinstance(docs.schema["ids"].dataType, ArrayType):
        return assign_batches(
            _split_into_sequences(docs.withColumnRenamed("ids", "length"), max_length)
        )

    # Materialize the token ids and assign batches by digest, so the ids are shuffled only once, in the final join.
    pieces = _split_into_sequences(
        docs.withColumn("length", F.array_size("ids")), max_length
    )
    pieces = pieces.withColumn(
        "ids", F.slice("ids", F.col("token_start") + 1, F.col("n_tokens"))
    )
    pieces = materialize(
        pieces.withColumn("digest", F.xxhash64("doc_id", "piece", "ids"))
    )
    token_ids = pieces.select("digest", F.hash("doc_id", "piece").alias("owner"), "ids")
    join_keys = ["digest", "owner"]
    if not token_ids.groupBy(*join_keys).count().where(F.col("count") > 1).isEmpty():
        token_ids = materialize(token_ids.dropDuplicates(join_keys))
    assigned = assign_batches(pieces.drop("ids")).withColumn(
        "owner", F.hash("doc_id", "piece")
    )
    return assigned.hint("shuffle_hash").join(token_ids, join_keys).drop(*join_keys)


def padded_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate the output of ``bucket_batches`` into one row per batch.

    ``input_ids`` is a padded 2D array, ordered by slot like ``lengths`` and ``doc_ids``. No row exceeds the token
    budget.
    """
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    padded_row = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("ids", padding).alias("ids")
    )
    batches = sequences.groupBy("batch_id", "bucket").agg(
        F.sort_array(F.collect_list(padded_row)).alias("lines")
    )
    fields = {"doc_ids": "doc_id", "lengths": "n_tokens", "input_ids": "ids"}
    return batches.withColumns(
        {name: F.col("lines")[field] for name, field in fields.items()}
    ).drop("lines")


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Choose up to ``n_buckets`` of the ascending ``lengths`` as bucket upper bounds that minimize total padding.

    Uses dynamic programming: ``min_costs[end]`` is the minimum padded token count for the first ``end`` lengths with
    the buckets so far. The optimal start of the last bucket is non-decreasing in ``end``, which narrows the search.
    Ties go to the lower boundary.
    """
    cum_counts = lengths_to_offsets(counts)
    min_costs = np.append(0, lengths * cum_counts[1:])
    last_bucket_starts = [np.zeros(len(min_costs), np.int64)]
    for _ in range(1, min(n_buckets, len(lengths))):
        prev_costs = min_costs.copy()
        starts = np.zeros(len(min_costs), np.int64)
        for end in range(1, len(min_costs)):
            min_start = starts[end - 1]
            costs = prev_costs[min_start:end] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[min_start:end]
            )
            starts[end], min_costs[end] = min_start + costs.argmin(), costs.min()
        last_bucket_starts.append(starts)
    ends = [len(lengths)]
    for starts in reversed(last_bucket_starts):
        ends.append(starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def _assign_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int, seed: int
) -> DataFrame:
    runs = materialize(_group_duplicate_sequences(sequences))
    histogram = np.array(
        sorted(runs.groupBy("n_tokens").sum("count").collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    boundaries = optimal_boundaries(lengths, counts, n_buckets)
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries, "right")],
        prepend=0,
    )
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    def for_bucket(values: np.ndarray) -> Column:
        return F.get(_long_array_literal(values), F.col("bucket"))

    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries),
            lambda boundary: boundary < F.col("n_tokens"),
        )
    )
    numbered = _number_within_buckets(runs.withColumn("bucket", bucket), seed)
    return numbered.select(
        *sequences.columns,
        "bucket",
        for_bucket(boundaries).alias("padded_length"),
        (
            for_bucket(batch_offsets)
            + F.call_function("div", F.col("number"), for_bucket(batch_sizes))
        ).alias("batch_id"),
        (F.col("number") % for_bucket(batch_sizes)).alias("slot"),
    )


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Split each document into sequences of at most ``max_length`` tokens.

    Avoids filtering on the length, which would make Spark compute the token count twice.
    """
    length = F.col("length").cast("long")
    starts = F.when(
        length > 0,
        F.sequence(F.lit(0).cast("long"), length - 1, F.lit(max_length).cast("long")),
    )
    pieces = docs.select("*", F.posexplode(starts).alias("piece", "token_start"))
    return pieces.withColumn(
        "n_tokens", F.least(length - F.col("token_start"), F.lit(max_length))
    ).drop("length")


def _group_duplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Count identical rows (from null or duplicate ids) and split them into runs that can go to different tasks."""
    run_starts = F.sequence(
        F.lit(0).cast("long"), F.col("count") - 1, F.lit(RUN_ROWS).cast("long")
    )
    runs = (
        sequences.groupBy(*sequences.columns)
        .count()
        .withColumn("run", F.explode(run_starts))
    )
    return runs.withColumn(
        "count", F.least(F.col("count") - F.col("run"), F.lit(RUN_ROWS))
    )


def _number_within_buckets(runs: DataFrame, seed: int) -> DataFrame:
    """Number each bucket's sequences from 0 in parallel, partitioning by the top bits of a random sort key."""
    key_cols = runs.drop("token_start", "count", "bucket").columns
    sort_key = F.xxhash64(F.lit(seed), *key_cols)
    with_lanes = runs.withColumns(
        {"order": sort_key, "lane": F.shiftright(sort_key, 64 - LANE_BITS)}
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - F.col("count")
    lane_sizes = with_lanes.groupBy("bucket", "lane").agg(F.sum("count").alias("count"))
    with_offsets = with_lanes.join(
        lane_sizes.select("bucket", "lane", lane_offset.alias("before")),
        ["bucket", "lane"],
    )
    end = F.col("before") + F.sum("count").over(
        Window.partitionBy("bucket", "lane").orderBy("order", *key_cols)
    )
    row_numbers = F.sequence(F.col("end") - F.col("count"), F.col("end") - 1)
    return with_offsets.withColumn("end", end).withColumn(
        "number", F.explode(row_numbers)
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("ARRAY<BIGINT>")
