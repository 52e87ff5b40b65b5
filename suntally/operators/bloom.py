"""A Bloom filter on join keys that identifies most non-matching rows before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2 ** 20 64-bit words. The false positive rate is about 2% at 6 million keys and rises beyond that.
ADDRESS_BITS = 20
BITS_PER_KEY = 4


def flag_possible_matches(
    probe_side: DataFrame,
    build_side: DataFrame,
    join_key: Sequence[Column | str],
    flag_col: str,
    address_bits: int = ADDRESS_BITS,
) -> DataFrame:
    """Add a flag that is true for every row whose key is in ``build_side``, and false for nearly all other rows.

    All bits of a key fall in one word, so the filter is stored as a table of its non-zero words. Its size is bounded
    by both the number of keys and the address space, which makes it safe to broadcast.
    """
    key_hash = F.xxhash64(*join_key)
    address = F.shiftrightunsigned(key_hash, 64 - address_bits).alias("_address")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = build_side.groupBy(address).agg(F.bit_or(mask).alias("_word"))
    probed = probe_side.select("*", address).join(
        F.broadcast(bloom_filter), "_address", "left"
    )
    return probed.select(
        *probe_side.columns,
        F.col("_word").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )
