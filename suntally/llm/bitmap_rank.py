"""Rank rows by id within each group using compressed bitmaps instead of a sort.

A group's ids are stored as bits in 64-bit words. Each container spans 64 words and stores only the nonzero ones. Tasks
pre-aggregate their own rows into words, so each shuffles at most one word per 64 ids. Popcount directories hold the
number of rows before each word in a container and before each container in a group. A row's position is the sum of
those two offsets and the number of set bits below its own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.llm.frames import let, materialize
from suntally.operators.ranking import assign_ids

SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
# Each page of the container directory sums at most 2 ** 18 counts; three levels of pages cover the 64-bit id range.
PAGE_BITS = 18


def with_positions(df: DataFrame, tie_break: str) -> DataFrame:
    """Add ``position``, the 0-based row number within each ``group`` ordered by ``id``. Neither column may be null.

    A bitmap cannot distinguish duplicate ids, so only the rows of words with duplicates fall back to a distributed
    sort by id and ``tie_break`` for their rank within the word. ``df`` is read several times, so materialize it first.
    """
    containers = materialize(_build_containers(df))
    directory = _with_offsets(containers, 64 - 2 * SLOT_BITS)
    word_index = _bits_below(F.col("present"), slot_of(F.shiftright("id", SLOT_BITS)))
    bits = F.col("words")[word_index]
    word_offsets = F.col("before")
    ranked = df.withColumn("key", F.shiftright("id", 2 * SLOT_BITS)).join(
        directory, ["group", "key"]
    )
    ranked = ranked.select(
        *df.columns,
        (F.col("offset") + word_offsets[word_index]).alias("word_start"),
        _bits_below(bits, slot_of(F.col("id"))).alias("place"),
        (
            word_offsets[word_index + 1] - word_offsets[word_index] > F.bit_count(bits)
        ).alias("has_ties"),
    )
    if not containers.where("has_ties").isEmpty():
        ranked = ranked.where(~F.col("has_ties")).unionByName(
            _break_ties(ranked.where("has_ties"), tie_break)
        )
    return ranked.select(
        *df.columns, (F.col("word_start") + F.col("place")).alias("position")
    )


def slot_of(index: Column) -> Column:
    return index.bitwiseAND(SLOTS - 1).cast("int")


def slot_array(index: Column, value: Column | str) -> Column:
    """Aggregate values into an array ordered by ``slot_of(index)``, omitting empty slots."""
    values_by_slot = F.map_from_entries(F.collect_list(F.struct(slot_of(index), value)))
    slots = F.sequence(F.min(slot_of(index)), F.max(slot_of(index)))
    return let(
        values_by_slot,
        lambda values: F.array_compact(F.transform(slots, lambda slot: values[slot])),
    )


def _build_containers(df: DataFrame) -> DataFrame:
    """Build one bitmap container per group and range of 4,096 ids.

    Each has a ``present`` word mask, the nonzero ``words``, the row count ``before`` each word and the total ``size``.
    """
    words = df.groupBy("group", F.shiftright("id", SLOT_BITS).alias("word")).agg(
        F.bit_or(_bit(slot_of(F.col("id")))).alias("bits"), F.count("*").alias("size")
    )
    sizes = slot_array(F.col("word"), "size")
    initial = F.array(F.lit(0).cast("long"))
    word_offsets = F.aggregate(
        sizes,
        initial,
        lambda acc, size: F.array_append(acc, F.element_at(acc, -1) + size),
    )
    return words.groupBy("group", F.shiftright("word", SLOT_BITS).alias("key")).agg(
        F.bit_or(_bit(slot_of(F.col("word")))).alias("present"),
        slot_array(F.col("word"), "bits").alias("words"),
        word_offsets.alias("before"),
        F.bool_or(F.col("size") > F.bit_count("bits")).alias("has_ties"),
        F.sum("size").alias("size"),
    )


def _with_offsets(entries: DataFrame, key_bits: int) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` in ``key`` order within each group, computed per page."""

    def prefix_sum(*partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("group", *partition_cols).orderBy("key")
        ) - F.col("size")

    if key_bits <= PAGE_BITS:
        return entries.withColumn("offset", prefix_sum())
    paged = entries.withColumn("page", F.shiftright("key", PAGE_BITS))
    pages = paged.groupBy("group", F.col("page").alias("key")).agg(
        F.sum("size").alias("size")
    )
    starts = _with_offsets(pages, key_bits - PAGE_BITS).select(
        "group", F.col("key").alias("page"), "offset"
    )
    return (
        paged.join(starts, ["group", "page"])
        .withColumn("offset", F.col("offset") + prefix_sum("page"))
        .drop("page")
    )


def _break_ties(df: DataFrame, tie_break: str) -> DataFrame:
    """Rank rows within each word by id and ``tie_break``. ``copy`` lets the sort split duplicates across partitions."""
    with_row_ids = materialize(df.withColumn("copy", F.monotonically_increasing_id()))
    ranked = assign_ids(with_row_ids, "turn", ["group", "id", tie_break, "copy"])
    min_ranks = ranked.groupBy("group", "word_start").agg(
        F.min("turn").alias("first_turn")
    )
    joined = ranked.join(materialize(min_ranks), ["group", "word_start"])
    return joined.withColumn("place", F.col("turn") - F.col("first_turn")).select(
        *df.columns
    )


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), slot)


def _bits_below(bits: Column, slot: Column) -> Column:
    high_mask = F.call_function("shiftleft", F.lit(-1).cast("long"), slot)
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(high_mask)))
